"""Find benchmark text in documents with a prefix-filtered containment join.

Every item is cut into windows of consecutive words.  A document that holds a
window holds each of its words, so it is enough to join on one of them: the one
that is rarest in the corpus.  The position of that word fixes where the window
would start; the length bound drops starts that leave no room, and the words of
the document at that place are compared with the window's.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospiq.llm.common import free_names, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: Column) -> Column:
    """Words in order: runs of ASCII digits, ASCII letters (in lower case) and characters beyond ASCII.

    All that stands between words becomes a space, since text is cut at a single character much faster than at a pattern.
    """
    spaced = F.translate(text, _UPPER + _BETWEEN, _LOWER + " " * len(_BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """Number of ``words``, which is the same whatever the letter case."""
    return F.size(F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"), ""))


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """``window array<string>, items array<string>``: every distinct window and the items that have it."""
    w = (items.where(F.col(item_id).isNotNull() & F.col(text).isNotNull())
         .select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words"))
         .where(F.size("words") > 0))
    last = F.greatest(F.size("words") - size, F.lit(0))
    return (w.select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .select("item", F.slice("words", F.col("at") + 1, size).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _rarest(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """``windows`` with ``word, offset``: the window's rarest word in ``documents``; windows with an unseen word go."""
    tokens = windows.select("id", F.size("window").alias("length"), F.posexplode("window").alias("offset", "word"))
    vocabulary = F.broadcast(tokens.select("word").distinct())
    counts = (documents.select(F.explode("words").alias("word")).join(vocabulary, "word", "left_semi")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    first = (tokens.join(counts, "word").groupBy("id", "length")
             .agg(F.min(F.struct("n", "offset", "word")).alias("first"), F.count(F.lit(1)).alias("seen"))
             .where(F.col("seen") == F.col("length"))
             .select("id", "first.word", "first.offset"))
    return windows.join(first, "id")


def _covered(spans: Column) -> Column:
    """Words inside any of the spans, which are sorted by start."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")))["n"]


def find_benchmark_text(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", size: int = 10,
                        block: int = 100_000) -> DataFrame:
    """``documents`` with ``n_words, n_hit, hit_items, hit_spans`` added.

    A window is ``size`` consecutive words of an item, or all of a shorter
    item.  ``n_hit`` counts the words of the document inside any occurrence of
    a window, ``hit_items`` lists the ids of those items as sorted strings, and
    ``hit_spans`` the occurrences as ``start, end`` in words.

    A null text has no words; items without words or without an id have no
    window.  Repeated documents each get their result.  Columns of the added
    names are replaced.  Windows are broadcast in blocks of at most ``block``
    windows, one pass over the documents for each.
    """
    added = ["n_words", "n_hit", "hit_items", "hit_spans"]
    documents = documents.drop(*added)
    same = [F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_hash")]
    split = documents.select(*same, words(F.col(text)).alias("words"))
    windows = stored(item_windows(items, item_id, item_text, size).withColumn("id", F.monotonically_increasing_id()),
                     "benchmark-windows")
    blocks = max(1, -(-windows.count() // block))
    found = []
    for n in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n) if blocks > 1 else windows
        prefix = stored(_rarest(own, split), "benchmark-prefixes")
        start = F.col("at") - F.col("offset")
        length = F.size("window")
        found.append(split.select("_id", "_hash", "words", F.posexplode("words").alias("at", "word"))
                     .join(F.broadcast(prefix), "word")
                     .where((start >= 0) & (start + length <= F.size("words"))
                            & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")))
                     .select("_id", "_hash", start.alias("start"), (start + length).alias("end"), "items"))
    own_hash, hit_id, hit_hash = free_names(documents, "_hash", "_hit_id", "_hit_hash")
    hits = (reduce(DataFrame.unionByName, found).groupBy("_id", "_hash")
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("hit_spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("hit_items"))
            .withColumnsRenamed({"_id": hit_id, "_hash": hit_hash}))
    joined = (documents.withColumns({own_hash: same[1], "n_words": F.coalesce(word_count(F.col(text)), F.lit(0))})
              .withColumn("n_words", F.greatest("n_words", F.lit(0)).cast("long"))
              .join(hits, F.col(doc_id).eqNullSafe(F.col(hit_id)) & (F.col(own_hash) == F.col(hit_hash)), "left"))
    return (joined.withColumns({"n_hit": F.coalesce(_covered(F.col("hit_spans")), F.lit(0)).cast("long"),
                                "hit_items": F.coalesce("hit_items", F.array().cast("array<string>"))})
            .drop(own_hash, hit_id, hit_hash))
