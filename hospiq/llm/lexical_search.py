"""Rank documents for many queries at once by the rare words they share.

Documents and queries are points with one coordinate per term, and a score is
their inner product.  Every task arranges its documents and the queries in two
trees whose nodes hold the largest value of each coordinate below them.  The
product of two nodes bounds all scores between their documents and queries, so a
whole batch of pairs is skipped once the bound is under the weakest of the best
``k`` scores that those queries have found.  Nothing that could rank is skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hospiq.llm.common import stored

# ASCII letters (in lower case), digits and all bytes of other characters belong to terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BATCH = 1024  # documents in one tree
COLUMNS = 4096  # terms of the queries in one tree


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class Tree:
    """Points in a tree of halves; every node holds the largest value of each coordinate.

    A node's points are split at the median of the direction in which they vary
    most, of 16 random ones.  ``order`` lists the rows by leaf, and the nodes of
    ``levels[l]`` begin at its entries ``starts(l)``.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        self.height = max(0, math.ceil(math.log2(len(points) / leaf)))
        self.order = np.arange(len(points))
        shadows = points @ np.random.default_rng(0).standard_normal((points.shape[1], 16))
        for level in range(self.height):
            for start, end in pairwise(self.starts(level)):
                own = self.order[start:end]
                widest = shadows[own].var(axis=0).argmax()
                self.order[start:end] = own[np.argsort(shadows[own, widest], kind="stable")]
        self.levels = [np.maximum.reduceat(points[self.order], self.starts(self.height)[:-1])]
        for _ in range(self.height):
            self.levels.insert(0, np.maximum(self.levels[0][::2], self.levels[0][1::2]))

    def starts(self, level: int) -> np.ndarray:
        """First entries of the nodes of a level, and the end."""
        return np.arange((1 << level) + 1) * len(self.order) >> level


class Best:
    """The ``k`` highest positive scores of each query; equal scores by position."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.empty(0)] * queries
        self.places = [np.empty(0, np.int64)] * queries
        self.weakest = np.ones(queries)  # a score below it can't rank; scores are integers

    def add(self, query: int, scores: np.ndarray, places: np.ndarray) -> None:
        scores = np.concatenate([self.scores[query], scores])
        places = np.concatenate([self.places[query], places])
        order = np.lexsort((places, -scores))[:self.k]
        self.scores[query], self.places[query] = scores[order], places[order]
        if len(order) == self.k:
            self.weakest[query] = scores[order[-1]]


class QueryTree:
    """Queries whose terms fill at most ``COLUMNS`` columns (more if one query alone has more)."""

    def __init__(self, numbers: list[int], terms: list[np.ndarray]):
        self.numbers = np.array(numbers)
        self.columns = np.unique(np.concatenate(terms))
        self.points = np.zeros((len(terms), len(self.columns)))
        for row, own in zip(self.points, terms):
            row[np.searchsorted(self.columns, own)] = 1
        self.tree = Tree(self.points, 4)

    def search(self, documents: np.ndarray, first: int, best: Best) -> None:
        """Rank documents, given by their weighted coordinates, whose positions start at ``first``."""
        tree = Tree(documents, 8)
        weakest = best.weakest[self.numbers[self.tree.order]]
        alive = np.ones((1, 1), bool)
        for depth in range(max(self.tree.height, tree.height) + 1):
            asking, asked = min(depth, self.tree.height), min(depth, tree.height)
            if depth:
                alive = alive.repeat(1 + (depth <= self.tree.height), axis=0).repeat(1 + (depth <= tree.height), axis=1)
            rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            bounds = self.tree.levels[asking][rows] @ tree.levels[asked][columns].T
            needed = np.minimum.reduceat(weakest, self.tree.starts(asking)[:-1])
            alive[np.ix_(rows, columns)] &= bounds >= needed[rows, None]
        leaves = np.repeat(np.arange(alive.shape[1]), np.diff(tree.starts(tree.height)))
        for node, (start, end) in enumerate(pairwise(self.tree.starts(self.tree.height))):
            left = tree.order[alive[node][leaves]]
            if len(left):
                rows, used = self.tree.order[start:end], np.flatnonzero(self.tree.levels[-1][node])
                scores = self.points[np.ix_(rows, used)] @ documents[np.ix_(left, used)].T
                for number, own in zip(self.numbers[rows], scores):
                    ranked = own >= best.weakest[number]
                    if ranked.any():
                        best.add(number, own[ranked], first + left[ranked])


def query_trees(queries: list[np.ndarray]) -> list[QueryTree]:
    """Trees over queries, given by the numbers of their terms."""
    trees, numbers, columns = [], [], set()
    for number, terms in enumerate(queries):
        if numbers and len(columns.union(terms)) > COLUMNS:
            trees.append(QueryTree(numbers, [queries[n] for n in numbers]))
            numbers, columns = [], set()
        numbers.append(number)
        columns.update(terms)
    return [*trees, QueryTree(numbers, [queries[n] for n in numbers])]


def _count_terms(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the numbers and counts of its terms in the vocabulary."""
    numbers = {term.encode(): n for n, term in enumerate(vocabulary)}

    @F.pandas_udf("n long, terms array<int>, counts array<long>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                counts = Counter(words := split_terms(text))
                found = [(numbers[term], count) for term, count in counts.items() if term in numbers]
                rows.append((len(words), np.array([f[0] for f in found], np.int32), np.array([f[1] for f in found], np.int64)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return stored(documents.select("doc_id", counted("text").alias("found")).select("doc_id", "found.*"), "term-counts")


def _rank_block(documents: DataFrame, queries: list[tuple[int, list[str]]], k: int) -> DataFrame | None:
    """Best documents of a bounded block of queries, each a number and its terms; at most ``k`` for each from every task."""
    vocabulary = sorted({term for _, terms in queries for term in terms})
    index = _count_terms(documents, vocabulary)
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs:
        return None
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], float)
    column = {term: n for n, term in enumerate(vocabulary)}
    asked = [np.array(sorted(column[t] for t in terms)) for _, terms in queries]
    names = np.array([number for number, _ in queries])
    result = T.StructType([T.StructField("query", T.LongType()), index.schema["doc_id"], T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, best = query_trees(asked), Best(len(asked), k)
        kept, ids, first = np.empty(0, np.int64), None, 0
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                doc_id, n, terms, counts = part.columns
                row = np.repeat(np.arange(len(part)), np.diff(terms.offsets))
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                length = 50 + 50 * n.to_numpy() * n_docs // n_terms
                value = 1_000_000_000 * tf // (1000 * tf + 20 * length[row]) * weights[term]
                for tree in trees:
                    at = np.searchsorted(tree.columns, term)
                    own = tree.columns[np.minimum(at, len(tree.columns) - 1)] == term
                    points = np.zeros((len(part), len(tree.columns)))
                    points[row[own], at[own]] = value[own]
                    tree.search(points, first, best)
                places = np.unique(np.concatenate(best.places))
                new = doc_id.take(pa.array(places[places >= first] - first))
                old = places[places < first]
                ids = new if ids is None else pa.concat_arrays([ids.take(pa.array(np.searchsorted(kept, old))), new])
                kept, first = places, first + len(part)
        if len(kept):
            found = np.concatenate(best.places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, [len(p) for p in best.places])), ids.take(pa.array(np.searchsorted(kept, found))),
                 pa.array(np.concatenate(best.scores).astype(np.int64))], names=["query", "doc_id", "score"])

    # Rows in the order of their ids make equal scores fall to the smaller id.
    return index.where(F.size("terms") > 0).sortWithinPartitions("doc_id").mapInArrow(search, result)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text", block_terms: int = 200_000) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_id, rank, doc_id, score``.

    A term that ``df`` of the ``N`` documents with any term hold weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``.  It adds its weight times
    ``10^9 tf div (1000 tf + 20 m)`` to the score of a document that holds it
    ``tf`` times, where ``m`` is 50 plus 50 times the document's length relative to
    the mean.  Only scores above 0 rank, and equal ones rank by ``doc_id``.

    Queries are taken in blocks of about ``block_terms`` terms, each with one pass
    over the documents, so memory does not grow with their number.  Null and empty
    texts have no terms: such a query finds nothing and such a document is never
    found.  Repeated rows are ranked each by itself; other columns are ignored.
    """
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({term.decode() for term in split_terms(text)}) for text in texts], dtype=object)

    asked = stored(queries.select(F.col(query_id).alias("item_id"), distinct_terms(F.col(query_text)).alias("terms"))
                   .withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms)
    found = None
    for block in range(blocks):
        rows = (asked.where((F.size("terms") > 0) & (F.pmod(F.xxhash64("query"), F.lit(blocks)) == block))
                .select("query", "terms").orderBy("query").collect())
        ranked = _rank_block(docs, [(r["query"], r["terms"]) for r in rows], k) if rows else None
        if ranked is not None:
            found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        found = docs.sparkSession.createDataFrame([], T.StructType([
            T.StructField("query", T.LongType()), docs.schema["doc_id"], T.StructField("score", T.LongType())]))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(asked.select("query", "item_id"), "query")
            .select(F.col("item_id").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score"))
