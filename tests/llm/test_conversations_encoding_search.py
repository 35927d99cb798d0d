"""Conversation repair, SentencePiece encoding and ranked search against brute force and the reference library.

All turns and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hospiq.llm import conversations, lexical_search, pieces, queries


# Conversations

def cheapest_by_search(turns: list) -> tuple[float, str]:
    """Cost and letters of the best repair, by trying edits in the order of their cost."""
    valid, begun = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)?\Z")
    best, found, heap = math.inf, [], [(0, "", 0, "")]
    while heap and heap[0][0] <= best:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and valid.match(roles):
            best = cost
            found.append(edits)
        elif begun.match(roles) and len(roles) <= len(turns) + 3:
            for role in "ua":
                heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role))
            if at < len(turns):
                initial, fault = turns[at]
                heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))
                if fault < conversations.UNUSABLE:
                    heapq.heappush(heap, (cost + fault, edits + "K", at + 1, roles + (initial or "x")))
                    for role in "ua":
                        heapq.heappush(heap, (cost + 2 + fault, edits + "R", at + 1, roles + role))
    return best, min(found)


def test_repairs_are_the_first_of_the_cheapest():
    rng = random.Random(3)
    for _ in range(600):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.randint(1, 6))]
        edits = list(conversations.repair_turns(turns))
        assert (sum(e[2] for e in edits), "".join(e[1] for e in edits)) == cheapest_by_search(turns), turns


def test_conversations_are_reported_and_repaired(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi there"), (1, 1, "user", "Hi there"), (1, 4, "assistant", "Yes."),
             (2, 0, "assistant", "Well?"), (2, None, "user", None), (None, 0, "user", "Lost."), (3, 5, None, " \t")]
    turns += [(4, n, "ua"[n % 2] + "ser", "word " * n + "!") for n in range(3000)]  # the second role is not a known one
    edits = conversations.repair_conversations(
        spark.createDataFrame([(*t, "own") for t in turns], "conv_id long, turn long, role string, text string, place string")).cache()
    report = {r.conv_id: r for r in conversations.repair_report(edits).collect()}
    short = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in report.items()}
    assert short[1] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert short[2] == (0, 1, 0, 0, 0, 5, "DIK") and short[3] == (0, 1, 0, 0, 0, 3, "D") and short[None] == (0, 0, 0, 0, 0, 2, "KI")
    assert report[4].audit == "K" * 3000
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1].repaired_sha256 == sha("system:Be brief.\nuser:Hi there\nassistant:Yes.")
    assert report[2].repaired_sha256 == sha("user:\nassistant:Well?") and report[3].repaired_sha256 == sha("")
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(conversations.repair_conversations(empty)).count() == 0


# SentencePiece

@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_ids_equal_those_of_the_library(model):
    encode = pieces.piece_encoder(pieces.default_model())
    parts = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.get_piece_size(), 3)]
    parts += ["\n", "  ", " " * 7, "\x00", "ẍ", "\U0001F600", "a" * 9, "\r\n", "▁"] * 100
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(8000)]
    texts += ["".join(rng.choices("abetin hsor", k=rng.randint(0, 30))) for _ in range(8000)]
    texts += [" " * n + "a" + " " * (n // 2) for n in range(70)] + ["theinginter" * 20_000]
    assert all(encode(text).tolist() == model.encode(text) for text in texts)


def test_tasks_of_a_process_share_one_encoder(model):
    encode = pieces.piece_encoder(pieces.default_model())
    assert encode is pieces.piece_encoder(pieces.default_model())
    rng = random.Random(2)
    words = ["one,", "(two)", "3rd", "naïve!", "中文a", "\n", "x\ny", "it's", "don't.\n", "…"]  # made up for the test
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(2000)]
    assert all(encode(text).tolist() == model.encode(text) for text in texts)


def test_encoded_columns_decode_again(spark, model):
    texts = ["Some words, naïve 中文.", "", None, " two  spaces\n"]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    path = pieces.default_model()
    got = rows.select("doc_id", pieces.encode_pieces(F.col("text"), path).alias("found")).select("doc_id", "found.*")
    got = got.withColumn("again", pieces.decode_pieces(F.col("ids"), path)).orderBy("doc_id").collect()
    assert [r.ids for r in got] == [model.encode(t or "") for t in texts]
    assert [r.decoded for r in got] == [r.again for r in got] == [t or "" for t in texts]


# Ranked search

def ranked_by_hand(documents: list, queries: list, k: int) -> list:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    total, holding = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    n_docs, out = sum(bool(c) for _, c in counts), []
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c), doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score]
    return out


def test_search_ranks_like_a_full_comparison(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdE", weights=[9, 5, 3, 2, 1], k=rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    documents = [(i, text(rng.randint(1, 60))) for i in range(700)] + [(800 + i, "aa Bé-cc") for i in range(60)]
    documents += [(900, None), (901, ""), (902, "--"), (903, text(20_000))]
    items = [(i, text(rng.randint(1, 12))) for i in range(30)] + [(40, None), (41, "unknownword"), (42, "bé"), (43, "aa Bé-cc")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for block_terms in (200_000, 40):  # in one block and in several
        got = lexical_search.rank_documents(docs, asked, k=20, block_terms=block_terms)
        assert sorted(map(tuple, got.collect())) == sorted(ranked_by_hand(documents, items, 20))
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


# The queries over a data folder

def test_queries_return_digests_of_whole_tables(spark, sf0001, model):
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, queries.ranked_documents(spark, sf0001).collect())) == sorted(ranked_by_hand(documents, items, 50))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = {doc_id: model.encode(text or "") for doc_id, text in documents}
    assert {tuple(r) for r in queries.piece_ids(spark, sf0001).collect()} == {
        (doc_id, len(own), sha(",".join(map(str, own))), sha(model.decode(own))) for doc_id, own in ids.items()}
