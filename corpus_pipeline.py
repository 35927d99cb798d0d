"""Prepare the documents of a data folder for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns the documents for the next one; the last returns packed sequences.
``run`` writes every stage as Parquet below the shared checkpoint folder and
reads it back, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.llm import decontaminate, language, near_duplicates, packing, personal_data
from hospiq.llm.common import read
from hospiq.session import work_dir

# Text in a learned language takes about 2.5 bits a letter, random letters take over 4.5.
MOST_BITS_PER_LETTER = 4.2
JUDGED_CHARS = 100


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and longer ones that resemble no language of the labelled documents.

    Null texts have no letter.  Repeated rows all stay.  Without labelled documents
    no language is known, and every document with a letter stays.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model)
    foreign = (F.col("bits_per_letter") > MOST_BITS_PER_LETTER) & (F.length("text") >= JUDGED_CHARS)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & ~foreign).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents are told apart by their id and text, so different texts with one id,
    or without any, are judged each by itself.  Of repeated rows one stays.
    """
    number = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("none"))
    row = F.concat_ws(" ", number, F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    classes = near_duplicates.join_near_duplicates(docs.select(row.alias("row"), "text"), doc_id="row")
    kept = classes.where("class_id = doc_id").select(F.col("doc_id").alias("row"))
    return docs.withColumn("row", row).join(kept, "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.find_benchmark_text(docs, read(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by the name of their kind."""
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifier(docs))
    text = F.when(F.size("base_spans") + F.size("added_spans") > 0,
                  personal_data.redact(F.col("text"), F.concat("base_spans", "added_spans"))).otherwise(F.col("text"))
    return (found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into power-of-two sequences."""
    return packing.pack_power_of_two(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed sequences."""
    docs = read(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
