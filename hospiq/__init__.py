"""hospiq: hospitality analytics on Spark DataFrames.

The package turns hotel stays, restaurant bills and property-sales leads into
daily marts, KPI reports, features, forecasts, lead scores and bulk answers to
KPI questions.  Every operator is a function from DataFrames (plus plain
parameters) to a DataFrame, so the same code serves one property or a chain.

Layout:

* ``sources``   typed reads, version reduction, loaders and sinks
* ``functions`` column-expression helpers (rounding, calendar, text rules)
* ``operators`` marts, reports, features, models and evaluation
* ``plans``     ready-to-run jobs of ``(spark, data_dir)`` with default parameters
* ``streaming`` Structured Streaming jobs that keep marts and tags current
"""

__version__ = "0.1.0"
