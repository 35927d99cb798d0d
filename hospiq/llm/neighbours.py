"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform)
turns each unit vector; its hash is the signed axis nearest to it.  Several
independent rotations give several tables.  A query looks into the buckets of
its nearest few axes in every table, and all vectors found there are reranked
by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hospiq.llm.common import stored


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, d = x.shape
    h = 1
    while h < d:
        x = x.reshape(n, -1, 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        h *= 2
    return x.reshape(n, d) / np.sqrt(d)


def rotations(vectors: np.ndarray, tables: int, seed: int) -> Iterator[np.ndarray]:
    """The unit vectors, padded to a power of two of dimensions, under each table's pseudo-rotation."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    random = np.random.default_rng(seed)
    for _ in range(tables):
        y = x
        for signs in random.choice([-1.0, 1.0], (3, width)):
            y = _hadamard(y * signs)
        yield y


def nearest_axes(vectors: np.ndarray, tables: int, axes: int, seed: int) -> np.ndarray:
    """Numbers of the buckets of each vector's ``axes`` nearest signed axes in every table, nearest first."""
    found = []
    for t, y in enumerate(rotations(vectors, tables, seed)):
        both = np.concatenate([y, -y], axis=1)
        n = min(axes, both.shape[1])
        best = np.argsort(-both, axis=1, kind="stable")[:, :n] if n > 1 else both.argmax(axis=1)[:, None]
        found.append(best + t * both.shape[1])
    return np.concatenate(found, axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the table's most frequent length, finite components only and one that is not zero."""
    v = F.col(vector)
    size = (vectors.where(v.isNotNull()).groupBy(F.size(v).alias("n")).count()
            .orderBy(F.desc("count"), F.desc("n")).limit(1).collect())
    n = size[0]["n"] if size else 0
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(v.isNotNull() & (F.size(v) == n) & ~odd & F.exists(v, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", tables: int = 12, probes: int = 8, seed: int = 7,
                       block: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows found for every query row: ``query_id, rank, vec_id, score``.

    ``is_query`` marks the queries; all other rows and the other queries are
    candidates.  ``score`` is the exact cosine of the given vectors; ties go to
    the smaller id.  Queries whose buckets hold fewer than ``k`` candidates are
    compared with all vectors.

    A vector that is null, zero, of another length than most, or that holds a
    null or non-finite component takes no part.  Of equal vectors only the
    ``k + 1`` smallest ids can be among the results, so the others are left out
    before the search.  Repeated ids count once; rows with a null id take no part.  Buckets with more
    than ``block`` rows or queries are searched in blocks by several tasks.
    """
    kind = dict(vectors.dtypes)
    real = "<f8" if kind[vector] == "array<double>" else "<f4"
    good = (usable(vectors.where(F.col(key).isNotNull()), vector)
            .select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")))
    same = Window.partitionBy("vector").orderBy("id")
    few = (good.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth"))
    schema = f"id {kind[key]}, vector binary, buckets array<int>"

    def hashed(axes: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 4000):
                    part = batch.iloc[at:at + 4000]
                    x = np.stack(part["vector"].to_list()).astype(real)
                    yield pd.DataFrame({"id": part["id"].array, "vector": [v.tobytes() for v in x],
                                        "buckets": list(nearest_axes(x, tables, axes, seed).astype(np.int32))})
        return run

    rows = stored(few.select("id", "vector").mapInPandas(hashed(1), schema), "hashed-vectors")
    asked = stored(good.where("asks").select("id", "vector").mapInPandas(hashed(probes), schema), "hashed-queries")

    # One count per bucket: at most tables * 2 * dimensions rows.
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
            F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))

    sizes = F.broadcast(parts(rows, "row_parts").join(parts(asked, "query_parts"), "bucket"))

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int").alias(f"{own}_part")
        return (df.select("id", "vector", F.explode("buckets").alias("bucket")).join(sizes, "bucket")
                .select("id", "vector", "bucket", mine,
                        F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part")))

    def best(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(found):
            ids = found["id"].to_numpy()
            v = np.frombuffer(b"".join(found["vector"]), real).reshape(len(found), -1)
            unit = v / np.linalg.norm(v.astype(np.float64), axis=1, keepdims=True)
            for at in range(0, len(queries), 256):
                part = queries.iloc[at:at + 256]
                q = np.frombuffer(b"".join(part["vector"]), real).reshape(len(part), -1)
                norms = np.linalg.norm(q.astype(np.float64), axis=1, keepdims=True)
                near = (q / norms) @ unit.T
                own = part["id"].to_numpy()
                near[own[:, None] == ids[None, :]] = -2
                n = min(k, len(ids))
                least = np.partition(near, len(ids) - n, axis=1)[:, len(ids) - n]
                r, c = np.nonzero((near >= least[:, None] - 1e-6) & (near > -1.5))
                out.append(pd.DataFrame({"query_id": own[r], "vec_id": ids[c], "score": cosines(q[r], v[c])}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["bucket", "row_part", "query_part"]
    found = (spread(asked, "query", "row").groupBy(*keys).cogroup(spread(rows, "row", "query").groupBy(*keys))
             .applyInPandas(best, f"query_id {kind[key]}, vec_id {kind[key]}, score double"))
    found = stored(found, "neighbours-found")
    enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
    rest = stored(asked.join(enough, F.col("id") == F.col("query_id"), "left_anti").select("id", "vector"), "neighbours-rest")
    if rest.head(1):
        blocks = -(-rows.count() // block)
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
        own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
        found = found.unionByName(
            rest.select("id", "vector", every).groupBy("block").cogroup(rows.select("id", "vector", own).groupBy("block"))
            .applyInPandas(best, f"query_id {kind[key]}, vec_id {kind[key]}, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
