"""Remove long byte strings that occur more than once, with suffix arrays of shards.

Every string of ``length`` bytes has an anchor: the third of it with the
smallest hash, the leftmost of several.  Equal strings have equal anchors at the
same place, so only strings around anchors that occur more than once can repeat.
Neighbouring strings with one anchor form a stretch, and each string lies in one
stretch only.  Equal stretches are counted; of those that differ, one of each
goes into a shard, where all stretches of an anchor meet.

A shard's suffix array is built by induced sorting: suffixes are classified as
smaller (S) or larger (L) than their successor, the leftmost-S substrings are
sorted and named, their order is found recursively, and one pass per type
induces the order of all other suffixes.  Common prefixes of neighbours, kept in
text order (permuted), tell which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospiq.llm.common import free_names, groups_of, stored

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int, base: int) -> np.ndarray:
    x = np.full(n, base, np.uint64)
    x[:1] = 1
    return np.multiply.accumulate(x)


class RollingHash:
    """Hashes of all substrings of one length, by prefix sums of bytes times powers modulo 2**64."""

    def __init__(self, seed: int = 3):
        self.base = int(np.random.default_rng(seed).integers(1 << 60, 1 << 62)) * 8 + 5
        self.inverse = pow(self.base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)
        self.values = np.random.default_rng(seed + 1).integers(1, 1 << 63, 256, dtype=np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        n = len(data) + 1
        if len(self.up) < n:
            self.up, self.down = _powers(2 * n, self.base), _powers(2 * n, self.inverse)
        out = np.zeros(n, np.uint64)
        np.cumsum(self.values[data] * self.up[:n - 1], out=out[1:])
        return out

    def between(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (prefix[end] - prefix[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= _ODD
        return h ^ (h >> np.uint64(29))


def stretches(data: np.ndarray, length: int, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash of the anchor and hash of the bytes of every stretch of ``data``, which holds ``length`` bytes or more."""
    width = max(1, length // 3)
    prefix = rolling.prefix(data)
    at = np.arange(len(data) - width + 1)
    h = rolling.between(prefix, at, at + width)
    # Least hash of each string; the position in the low half makes the leftmost of equal hashes the least.
    least = (h & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchors, seen = length - width + 1, 1
    while seen < anchors:
        step = min(seen, anchors - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate([[0], cuts])
    last = np.concatenate([cuts, [len(least)]]) + length - 1
    anchor = h[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return first, last, anchor, rolling.between(prefix, first, last) ^ ((last - first).astype(np.uint64) * _ODD)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order, by induced sorting.

    ``text`` holds non-negative integers, the last of which is 0 and unique.
    """
    n = len(text)
    if n < 3:
        return np.arange(n)[::-1].copy()
    # S: smaller than the next suffix.  Equal neighbours take the type of the end of their run.
    change = np.flatnonzero(text[1:] != text[:-1])
    run_end = change[np.minimum(np.searchsorted(change, np.arange(n)), len(change) - 1)]
    is_s = text[run_end] < text[np.minimum(run_end + 1, n - 1)]
    is_s[n - 1] = True
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    first = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def induce(sorted_lms: np.ndarray) -> np.ndarray:
        """All suffixes in the order that the given order of leftmost-S suffixes induces."""
        sa = np.full(n, -1, np.int64)
        letters = np.flatnonzero(np.diff(first))
        lms_letter = text[sorted_lms]
        lms_at = np.searchsorted(lms_letter, letters), np.searchsorted(lms_letter, letters, side="right")
        head, tail = first[:-1].copy(), first[1:].copy()

        def place(before: np.ndarray, ends: np.ndarray, down: bool) -> None:
            letter = text[before]
            if len(before) > 1 and (letter != letter[0]).any():
                order = np.argsort(letter, kind="stable")
                before, letter = before[order], letter[order]
                cuts = np.flatnonzero(letter[1:] != letter[:-1]) + 1
                starts = np.concatenate([[0], cuts])
                sizes = np.diff(np.concatenate([starts, [len(letter)]]))
                rank = np.arange(len(letter)) - np.repeat(starts, sizes)
                which = letter[starts]
            else:
                rank, sizes, which = np.arange(len(before)), len(before), letter[:1]
            if down:
                sa[ends[letter] - 1 - rank] = before
                ends[which] -= sizes
            else:
                sa[ends[letter] + rank] = before
                ends[which] += sizes

        for k, c in enumerate(letters):
            done = first[c]
            while done < head[c]:
                part = sa[done:head[c]]
                done = head[c]
                before = part[part > 0] - 1
                before = before[~is_s[before]]
                if len(before):
                    place(before, head, False)
            before = sorted_lms[lms_at[0][k]:lms_at[1][k]]
            before = before[before > 0] - 1
            if len(before):
                place(before, head, False)
        sa[0] = n - 1
        for c in letters[::-1]:
            done = first[c + 1]
            while done > tail[c]:
                part = sa[tail[c]:done][::-1]
                done = tail[c]
                before = part[part > 0] - 1
                before = before[is_s[before]]
                if len(before):
                    place(before, tail, True)
            part = sa[first[c]:head[c]][::-1]
            before = part[part > 0] - 1
            before = before[is_s[before]]
            if len(before):
                place(before, tail, True)
        return sa

    order = induce(lms[np.argsort(text[lms], kind="stable")])
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    by_substring = order[is_lms[order]]
    # Name equal leftmost-S substrings alike.
    ends = np.append(lms[1:], n - 1)
    size = np.zeros(n, np.int64)
    size[lms] = ends - lms + 1
    a, b = by_substring[:-1], by_substring[1:]
    same = size[a] == size[b]
    live = np.flatnonzero(same)
    step = 0
    while len(live):
        differs = text[a[live] + step] != text[b[live] + step]
        same[live[differs]] = False
        step += 1
        live = live[~differs]
        live = live[size[a[live]] > step]
    names = np.empty(n, np.int64)
    names[by_substring] = np.concatenate([[0], np.cumsum(~same)])
    reduced = names[lms]
    if reduced.max() + 1 == len(reduced):
        return induce(by_substring)
    return induce(lms[_sort_names(reduced)])


def _sort_names(reduced: np.ndarray) -> np.ndarray:
    """Suffix array of the string of names: recursively while its letters are few, else by doubling ranks."""
    if reduced.max() < 2048:
        return suffix_array(reduced)
    rank, step, n = reduced, 1, len(reduced)
    while True:
        follower = np.zeros(n, np.int64)
        follower[:n - step] = rank[step:] + 1
        key = rank * (n + 1) + follower
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if new[order[-1]] == n - 1:
            return order
        rank, step = new, 2 * step


def permuted_common_prefixes(text: np.ndarray, sa: np.ndarray, most: int) -> np.ndarray:
    """For each position, in text order, the length (up to ``most``) that its suffix shares with the one sorted before it."""
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[sa[1:]] = sa[:-1]
    previous[sa[0]] = -1
    padded = np.concatenate([text.astype(np.uint8), np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    words = np.ascontiguousarray(eight[:n]).view(np.uint64).ravel()
    shared = np.zeros(n, np.int32)
    live = np.flatnonzero(previous >= 0)
    for step in range(0, most, 8):
        i, j = live + step, previous[live] + step
        inside = (i < n) & (j < n)
        live, i, j = live[inside], i[inside], j[inside]
        equal = words[i] == words[j]
        rest = live[~equal]
        if len(rest):
            bits = words[i[~equal]] ^ words[j[~equal]]
            low = bits & (~bits + np.uint64(1))
            shared[rest] = step + np.log2(low.astype(np.float64)).astype(np.int32) // 8
        live = live[equal]
        shared[live] = step + 8
    return np.minimum(shared, most)


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes in a shard, sorted: start in the joined pieces, whether it repeats, and whether it is the first of its equals.

    Pieces are joined by a byte that UTF-8 does not use.
    """
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    sizes = np.array([len(p) for p in pieces])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    text = np.append(data.astype(np.int64) + 1, 0)
    sa = suffix_array(text)
    shared = permuted_common_prefixes(text, sa, length)
    left = np.repeat(starts + sizes, sizes + 1) - np.arange(len(data))
    order = sa[1:]
    order = order[left[order] >= length]
    # A string that does not fit its piece never equals one that does, so neighbours stay neighbours.
    lead = shared[order] < length
    return order, ~lead | np.append(~lead[1:], False), lead


def find_repeats(documents: DataFrame, text: str, length: int, block: int = 4000, shard_bytes: int = 4 << 20) -> DataFrame:
    """``hash, n_bytes, start, end``: byte ranges that cover the strings found in two places of different texts or of one.

    Texts are known by their hash and length, so copies of a whole text are one
    text here.  The stretches of an anchor with more than ``block`` different
    ones are spread over several shards, whose remaining strings are then
    compared by hash.
    """
    t = F.col(text)
    rows = (documents.where(F.octet_length(t) >= length)
            .select(F.xxhash64(t).alias("hash"), F.octet_length(t).alias("n_bytes"), t.cast("binary").alias("data")))

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash()
        for batch in batches:
            out = []
            for h, n, data in zip(batch["hash"].to_numpy(), batch["n_bytes"].to_numpy(), batch["data"]):
                first, last, anchor, content = stretches(np.frombuffer(data, np.uint8), length, rolling)
                out.append((np.full(len(first), h), np.full(len(first), n), first.astype(np.int32), last.astype(np.int32),
                            anchor.view(np.int64), content.view(np.int64)))
            if out:
                yield pd.DataFrame(dict(zip(("hash", "n_bytes", "first", "last", "anchor", "content"), map(np.concatenate, zip(*out)))))

    found = stored(rows.mapInPandas(locate, "hash long, n_bytes int, first int, last int, anchor long, content long"), "stretches")
    place = F.xxhash64("hash", "n_bytes", "first")
    # Stored, so that the join can split an anchor that very many texts share.
    repeated = stored(found.select("anchor", place.alias("place")).groupBy("anchor")
                      .agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b").select("anchor"), "repeated-keys")
    found = stored(found.join(repeated, "anchor", "left_semi"), "repeated-anchors")
    distinct = stored(found.groupBy("anchor", "content")
                      .agg(F.min(F.struct("hash", "n_bytes", "first", "last")).alias("one"), F.min(place).alias("a"), F.max(place).alias("b"))
                      .select("anchor", "content", "one.*", (F.col("a") != F.col("b")).alias("equal")), "distinct-stretches")

    # Bytes of one of each stretch whose anchor has others.
    several = (distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("anchor", F.ceil(F.col("n") / block).cast("int").alias("parts")))
    wanted = (distinct.join(several, "anchor").groupBy("hash", "n_bytes")
              .agg(F.collect_list(F.struct("anchor", "content", "parts", "first", "last")).alias("wanted")))
    pieces = (rows.join(wanted, ["hash", "n_bytes"])
              .select(F.explode(F.transform("wanted", lambda w: F.struct(
                  w["anchor"].alias("anchor"), w["content"].alias("content"), w["parts"].alias("parts"),
                  F.substring("data", w["first"] + 1, w["last"] - w["first"]).alias("bytes")))).alias("w"))
              .select("w.*").dropDuplicates(["anchor", "content"])
              .withColumn("shard", F.xxhash64("anchor", F.pmod(F.xxhash64("content"), F.col("parts")))))

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def compare() -> pd.DataFrame:
            shard = pd.concat(held, ignore_index=True)
            held.clear()
            contents = shard["bytes"].to_list()
            order, repeats, lead = repeated_starts(contents, length)
            begins = np.concatenate([[0], np.cumsum([len(p) + 1 for p in contents])])
            piece, start, end = [], [], []
            if repeats.any():
                # Pieces are a byte apart and strings fill them, so a range of starts never leaves its piece.
                at = np.sort(order[repeats])
                cuts = np.flatnonzero(np.diff(at) > 1) + 1
                a, b = at[np.concatenate([[0], cuts])], at[np.concatenate([cuts - 1, [len(at) - 1]])]
                piece = np.searchsorted(begins, a, side="right") - 1
                start, end = a - begins[piece], b - begins[piece] + length
            marks = pd.DataFrame({"piece": piece, "start": start, "end": end, "string": None})
            # Strings of anchors in several shards: one of each, to be compared with the other shards.
            open_at = order[lead]
            own = np.searchsorted(begins, open_at, side="right") - 1
            spread = shard["parts"].to_numpy()[own] > 1
            own, a = own[spread], open_at[spread] - begins[own[spread]]
            strings = [xxhash.xxh3_128_digest(contents[p][i:i + length]) for p, i in zip(own, a)]
            marks = pd.concat([marks, pd.DataFrame({"piece": own, "start": a, "end": a + length, "string": strings})])
            source = shard.iloc[marks["piece"].to_numpy(np.int64)]
            return pd.DataFrame({"anchor": source["anchor"].to_numpy(), "content": source["content"].to_numpy(),
                                 "start": marks["start"].to_numpy(np.int32), "end": marks["end"].to_numpy(np.int32),
                                 "string": marks["string"].to_numpy(object)})

        size = 0
        for group in groups_of(batches, "shard"):
            held.append(group)
            size += int(group["bytes"].str.len().sum())
            if size >= shard_bytes:
                yield compare()
                size = 0
        if held:
            yield compare()

    marks = stored(pieces.repartition("shard").sortWithinPartitions("shard").mapInPandas(
        sort, "anchor long, content long, start int, end int, string binary"), "sorted-shards")
    open_strings = marks.where("string IS NOT NULL")
    across = open_strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    spans = (marks.where("string IS NULL").drop("string")
             .unionByName(open_strings.join(across, "string", "left_semi").drop("string"))
             .unionByName(distinct.where("equal").select("anchor", "content", F.lit(0).alias("start"),
                                                         (F.col("last") - F.col("first")).alias("end"))))
    return (found.join(spans, ["anchor", "content"])
            .select("hash", "n_bytes", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
            .dropDuplicates())


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, spans``: the ranges ``start, end`` of each key in order, with those that touch or overlap made one."""
    before = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``documents`` with ``n_bytes, removed, kept`` added, for texts taken as UTF-8 bytes.

    ``removed`` lists, as ``start, end``, the maximal ranges of bytes that are
    covered by a string of ``length`` bytes which also starts at another place
    of any document; ``kept`` holds the other bytes in order.  Strings are judged
    on the input, not on what is left, and never cross documents.

    A null text counts as empty; texts shorter than ``length`` stay whole.
    Repeated rows repeat each other.  Columns of the added names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    documents = documents.drop("n_bytes", "removed", "kept")
    key = documents.select(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("n_bytes")).where(F.col("n_bytes") >= length)
    copied = (key.groupBy("hash", "n_bytes").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
              .select("hash", "n_bytes", F.lit(0).alias("start"), F.col("n_bytes").alias("end")))
    spans = stored(merge_ranges(find_repeats(documents, text, length).unionByName(copied), ["hash", "n_bytes"]), "repeated-spans")
    own_hash, own_bytes, own_spans = free_names(documents, "_hash", "_bytes", "_spans")
    spans = spans.withColumnsRenamed({"hash": own_hash, "n_bytes": own_bytes, "spans": own_spans})
    zero = F.array().cast("array<struct<start:int,end:int>>")
    data = t.cast("binary")
    kept = F.aggregate(F.col("removed"), F.struct(F.lit(0).alias("at"), F.lit(b"").alias("data")), lambda a, s: F.struct(
        s["end"].alias("at"), F.concat(a["data"], F.substring(data, a["at"] + 1, s["start"] - a["at"])).alias("data")),
        lambda a: F.concat(a["data"], F.substring(data, a["at"] + 1, F.octet_length(data))))
    return (documents.join(spans, (F.xxhash64(text) == F.col(own_hash)) & (F.octet_length(text) == F.col(own_bytes)), "left")
            .withColumns({"n_bytes": F.octet_length(t), "removed": F.coalesce(own_spans, zero)})
            .withColumn("kept", kept).drop(own_hash, own_bytes, own_spans))
