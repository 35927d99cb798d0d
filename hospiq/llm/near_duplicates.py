"""Near-duplicate join on word n-grams with banded MinHash signatures.

Documents become sets of hashed word n-grams; equal sets are joined as one.  Each
tree hashes a fixed number of MinHash values of a set to one node, and two sets
are compared if they share the node of any tree.  That number is the largest at
which a pair at the similarity threshold is found with the target probability.
All pairs found are
verified by their exact Jaccard similarity.

Crowded nodes are compared in blocks, and a pair that shares several trees is
verified only in the first.  Pairs are never listed: each block returns, per
set, its number of links and one edge to its group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospiq.llm.common import groups_of, stored

_WORD = re.compile(r"\w+")


def search_depth(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` meets in some tree with probability ``recall``."""
    depth = longest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


class Shingler:
    """Sets of hashed word n-grams and their places in the forest."""

    def __init__(self, n: int, trees: int, depth: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.n, self.trees, self.depth = n, trees, depth
        self.mix = random.integers(1, 1 << 63, n, dtype=np.uint64) | np.uint64(1)
        self.scale = random.integers(1, 1 << 63, trees * depth, dtype=np.uint64) | np.uint64(1)
        self.shift = random.integers(0, 1 << 63, trees * depth, dtype=np.uint64)
        self.words: dict[str, int] = {}

    def shingles(self, text: str) -> np.ndarray:
        """Sorted distinct hashes; a text with fewer than ``n`` words has one n-gram, one without words has none."""
        found = _WORD.findall(text.lower())
        known = self.words
        if len(known) > 600_000:
            known.clear()
        for w in set(found).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        h = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        if not len(h):
            return h
        size = max(1, len(h) - self.n + 1)
        total = np.zeros(size, np.uint64)
        for j in range(min(self.n, len(h))):
            total += h[j:j + size] * self.mix[j]
        total ^= total >> np.uint64(31)
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        return np.unique(total)

    def nodes(self, shingles: np.ndarray) -> bytes:
        """The node of the set in each tree, 8 bytes each."""
        lows = np.empty(self.trees * self.depth, np.uint64)
        for i in range(len(lows)):
            x = shingles * self.scale[i]
            x += self.shift[i]
            lows[i] = x.min()
        return b"".join(xxhash.xxh3_64_digest(row.tobytes()) for row in lows.reshape(self.trees, self.depth))


def _new_pairs(group: pd.DataFrame, trees: int) -> np.ndarray:
    """Upper triangle of pairs in a block that share this tree's node and no earlier tree's."""
    nodes = np.frombuffer(b"".join(group["nodes"]), np.uint64).reshape(-1, trees)
    part = group["part"].to_numpy()
    tree = int(group["tree"].iloc[0])
    new = np.triu(np.ones((len(nodes), len(nodes)), bool), 1)
    if group["low"].iloc[0] != group["high"].iloc[0]:
        new &= part[:, None] != part[None, :]
    for t in range(tree):
        new &= nodes[:, t][:, None] != nodes[:, t][None, :]
    return new


def _similar(sets: list[np.ndarray], pairs: np.ndarray, threshold: float) -> np.ndarray:
    """The marked pairs whose Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(s) for s in sets], np.float64)
    pairs = pairs & (np.minimum(sizes[:, None], sizes) >= threshold * np.maximum(sizes[:, None], sizes))
    a, b = np.nonzero(pairs)
    found = np.zeros_like(pairs)
    if not len(a):
        return found
    if len(a) <= 4 * len(sets):
        both = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)])
        found[a, b] = both >= threshold * (sizes[a] + sizes[b] - both)
        return found
    used = np.unique(np.concatenate([a, b]))
    values, column, count = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(used)), sizes[used].astype(int))
    shared = count > 1
    order = np.cumsum(shared) - 1
    row, column = row[shared[column]], order[column[shared[column]]]
    common = np.zeros((len(used), len(used)), np.float32)
    by = np.argsort(column, kind="stable")
    row, column = row[by], column[by]
    for start in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        x = np.zeros((len(used), 4096), np.float32)
        x[row[lo:hi], column[lo:hi] - start] = 1
        common += x @ x.T
    union = sizes[used][:, None] + sizes[used] - common
    found[np.ix_(used, used)] = common >= threshold * union
    return found & pairs


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row of its connected group."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label, len(linked)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b`` (long): the smallest node that it is connected to.

    Alternates large-star and small-star steps, each a grouped minimum and a
    join, until the edges no longer change.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large.where("a != b"), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
        edges = stored(small.where("a != b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def join_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                         threshold: float = 0.8, trees: int = 16, longest: int = 8, recall: float = 0.999,
                         block: int = 1000) -> DataFrame:
    """One row per document: ``doc_id, class_id, copy_of, n_links``.

    ``n_links`` counts the other documents whose sets of ``n``-word shingles
    have a Jaccard similarity of ``threshold`` or more with this one's, copies
    included.  ``class_id`` is the smallest id among all documents connected
    by such links, ``copy_of`` the smallest id with an equal set.

    Words are compared in lower case without punctuation.  A text of fewer
    words than ``n`` is one shingle.  Null texts and texts without words link to
    nothing and form their own class.  Repeated rows are copies of each other.
    """
    depth = search_depth(threshold, trees, longest, recall)
    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("key binary, nodes binary")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(n, trees, depth)
        for batch in batches:
            keys, nodes = [], []
            for t in batch.array:
                s = shingler.shingles(t) if isinstance(t, str) else ()
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                nodes.append(shingler.nodes(s) if len(s) else None)
            yield pd.DataFrame({"key": keys, "nodes": nodes}, dtype=object)

    rows = stored(chosen.select("doc_id", place("text").alias("place")).select("doc_id", "place.*"), "shingled")
    sets = stored(rows.where("key IS NOT NULL").groupBy("key", "nodes")
                  .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                  .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")

    # Nodes of the forest with several sets, and the blocks that each is compared in.
    trees_of = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.substring("nodes", t * 8 + 1, 8)))
    members = sets.select("id", "nodes", trees_of.alias("tree", "node"))
    shared = (members.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
              .withColumn("parts", F.ceil(F.col("size") / block).cast("int")).drop("size"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = (members.join(shared, ["tree", "node"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "nodes", "tree", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      F.xxhash64("tree", "node", F.least("part", "other"), F.greatest("part", "other")).alias("block")))

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, held = [], 0
        for group in groups_of(batches, "block"):
            new = _new_pairs(group, trees)
            keep = new.any(axis=0) | new.any(axis=1)
            if keep.any():
                out.append(group[keep])
                held += int(keep.sum())
            if held > 20_000:
                yield pd.concat(out)
                out, held = [], 0
        if out:
            yield pd.concat(out)

    schema = "id long, nodes binary, tree int, part int, low int, high int, block long"
    compared = stored(blocks.repartition("block").sortWithinPartitions("block").mapInPandas(needed, schema), "compared-sets")

    # The shingles of the sets to compare, from one document each.
    wanted = (compared.select("id").distinct().join(sets.select("id", "key", "first_id", "copies"), "id"))

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(n, trees, depth)
        for batch in batches:
            s = [shingler.shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"key": [xxhash.xxh3_128_digest(x.tobytes()) for x in s], "shingles": [x.tobytes() for x in s]})

    texts = (chosen.where(F.col("text").isNotNull())
             .join(wanted.select("first_id"), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select("text"))
    contents = texts.mapInPandas(shingle, "key binary, shingles binary").join(wanted.drop("first_id"), "key").drop("key")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, held = [], 0
        for group in groups_of(batches, "block"):
            group = group.drop_duplicates("id")
            new = _new_pairs(group, trees)
            linked = _similar([np.frombuffer(s, np.uint64) for s in group["shingles"]], new, threshold)
            linked |= linked.T
            some = linked.any(axis=1)
            if some.any():
                ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
                out.append(pd.DataFrame({"a": ids, "b": ids[_local_groups(linked)], "links": linked @ copies})[some])
                held += int(some.sum())
            if held > 20_000:
                yield pd.concat(out)
                out, held = [], 0
        if out:
            yield pd.concat(out)

    links = stored(compared.join(contents, "id").repartition("block").sortWithinPartitions("block")
                   .mapInPandas(verify, "a long, b long, links long"), "links")
    groups = connected_groups(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    placed = (sets.select("id", "key", "first_id", "copies").join(counts, "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id")))
    first = placed.where("links IS NOT NULL").groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = stored(placed.join(first, "root", "left")
                     .select("key", F.coalesce("class_id", "first_id").alias("class_id"), F.col("first_id").alias("copy_of"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "near-duplicate-classes")
    return (rows.select("doc_id", "key").join(classes, "key", "left")
            .select("doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("copy_of")).alias("copy_of"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
