"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.session import work_dir


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that models must not learn from (false for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The stored rows cut the lineage, so that a lost executor does not repeat
    the steps before them.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    longest = max(map(len, taken), default=0)
    return [name if name.lower() not in taken else name.ljust(longest + 1, "_") for name in names]


def groups_of(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key from batches sorted by it."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start = 0
        for cut in cuts:
            yield batch.iloc[start:cut]
            start = cut
        rest = batch.iloc[start:]
    if rest is not None and len(rest):
        yield rest


class Remembered(dict):
    """Results of ``make`` by argument; at most ``most`` are held, and those in use outlive the others."""

    def __init__(self, make: Callable[[str], bytes], most: int = 600_000):
        super().__init__()
        self._make, self._half, self._older = make, most // 2, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        self[key] = value
        return value
