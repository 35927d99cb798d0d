"""The text operators on small hand-built rows, against brute force, exact round trips or held-out rows.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hospiq.llm import (decontaminate, html_text, language, near_duplicates, neighbours, packing, personal_data,
                        repeated_text, toxicity, warc)
from hospiq.llm.common import Remembered

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(words))


def texts(spark, values: list, schema: str = "doc_id long, text string, kept_sha256 string, rank int"):
    """Rows with these texts, ids from 0, and extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(values)], schema)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


# Packing

def test_pieces_are_binary_lengths_and_join_to_the_tokens(spark):
    values = ["Hello, WORLD 42's", "", None, "naïve Ünï – “x” 中文 ²½ don't\x0b!", prose(1, 900), "   ", "it's we'll",
              "one<|endoftext|> two <|startoftext|>three", "中文 <|endoftext|> x"]
    path = packing.default_tokenizer()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    rows = packing.pack_power_of_two(texts(spark, values), path, max_length=256).collect()
    for i, value in enumerate(values):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == plain.encode(value or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.doc_tokens == len(ids) for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_words_in_use_are_encoded_once():
    made = []
    known = Remembered(lambda word: made.append(word) or word.encode(), 10)
    for n in range(100):
        assert known["often"] == b"often" and known[f"once {n}"] == f"once {n}".encode()
    assert made.count("often") == 1 and len(known) <= 10
    path = packing.default_tokenizer()
    assert packing.word_encoder(path) is packing.word_encoder(path)  # tasks of a process share its words


# Repeated text

def removed_by_hand(values: list, length: int) -> list:
    data = [(v or "").encode() for v in values]
    seen: dict[bytes, int] = {}
    for d in data:
        for k in range(len(d) - length + 1):
            seen[d[k:k + length]] = seen.get(d[k:k + length], 0) + 1
    out = []
    for d in data:
        gone = set()
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone.update(range(k, k + length))
        out.append(bytes(b for k, b in enumerate(d) if k not in gone))
    return out


def test_repeated_strings_go_and_all_else_stays(spark):
    passage, own = prose(2, 60), [prose(10 + i, 60) for i in range(12)]
    values = [o + " " + passage + " " + own[0][:k * 9] for k, o in enumerate(own)]
    values += [values[0], None, "", "short", "ab" * 300, "é" * 150, passage[:199], passage[3:203], "x" + prose(9, 400)]
    result = repeated_text.remove_repeats(texts(spark, values)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in result] == removed_by_hand(values, 200)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept) for r in result)


def test_crowded_anchors_in_several_shards_give_the_same_result(spark):
    passage = prose(3, 60)
    values = [prose(50 + i, 40) + passage[i:230 + i] + prose(90 + i, 40) for i in range(25)]
    found = repeated_text.find_repeats(texts(spark, values), "text", 200, block=3, shard_bytes=2000)
    ranges: dict[int, list] = {}
    for r in found.collect():
        ranges.setdefault(r.hash, []).append((r.start, r.end))
    gone = sum(e - s for spans in ranges.values() for s, e in merge(spans))
    assert gone == sum(len(v) for v in values) - sum(map(len, removed_by_hand(values, 200)))


def merge(spans: list) -> list:
    out: list = []
    for s, e in sorted(spans):
        if out and out[-1][1] >= s:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out


def test_induced_sorting_equals_plain_sorting():
    r = np.random.default_rng(0)
    for _ in range(300):
        s = np.append(r.integers(1, r.integers(2, 6), r.integers(1, 60)), 0)
        assert repeated_text.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


# Near duplicates

def test_links_and_classes_match_all_pairs(spark):
    base = [prose(i, 120) for i in range(6)]
    values = list(base)
    for i, b in enumerate(base[:4]):
        w = b.split()
        values += [" ".join(w[:k] + ["changed"] + w[k + 1:]) for k in range(5, 5 + 6 * i)]
    values += [base[0].upper() + "!", None, "", "...", "two words", "Two, words", "a"]
    sets = []
    for v in values:
        w = re.findall(r"\w+", (v or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    near = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(sets))]
    for block in (1000, 4):
        rows = near_duplicates.join_near_duplicates(texts(spark, values), block=block).orderBy("doc_id").collect()
        assert [(r.class_id, r.n_links) for r in rows] == [(label[i], len(near[i])) for i in range(len(sets))]


def test_chains_of_links_form_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 40)], "a long, b long")
    roots = {r.node: r.root for r in near_duplicates.connected_groups(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 21)}, 40: 30}


# Benchmark text

def test_only_whole_windows_count(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, ""), (None, "unnamed item"), (5, item)],
                                  "item_id long, text string")
    values = ["x " + item.upper().replace(" ", ", ") + " y", " ".join(item.split()[:9]), "a short-item b short  item", None, "",
              item.replace("five", "5"), " ".join(item.split()[1:11]) * 1]
    rows = decontaminate.find_benchmark_text(texts(spark, values), items).orderBy("doc_id").collect()
    assert [r.n_hit for r in rows] == [12, 0, 4, 0, 0, 0, 10]
    assert [r.n_words for r in rows] == [14, 9, 6, 0, 0, 12, 10]
    assert rows[0].hit_items == ["1", "5"] and rows[2].hit_items == ["2"]
    in_blocks = decontaminate.find_benchmark_text(texts(spark, values), items, block=2).orderBy("doc_id").collect()
    assert [r.n_hit for r in in_blocks] == [r.n_hit for r in rows]


def test_words_are_cut_and_counted_alike(spark):
    """Every ASCII character that is no letter or digit stands between words; the text is not cut at a pattern."""
    values = ["".join(map(chr, range(128))), "".join(f"{chr(i)}x" for i in range(128)), " The  CAT's\tÉtude-N°5\r\n", "naïve 日本語 😀A b\u00a0c İI",
              "...", "", None, "a", "\x00Z\x7f", "[x]^_`{y}|~@Q"]
    rows = texts(spark, values).select("text", decontaminate.words(F.col("text")).alias("words"),
                                       decontaminate.word_count(F.col("text")).alias("n")).collect()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for r in rows:
        want = r.text if r.text is None else re.findall(r"[0-9a-z\x80-\U0010ffff]+", r.text.translate(lower))
        assert r.words == want and (r.text is None or r.n == len(want))
    assert "\\x" not in str(decontaminate.words(F.col("text")))


# Personal data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_base_spans_equal_the_plain_patterns(spark):
    values = ["mail a.b+c@x-y.example.org, a@b@c.d.e. or ü@é.x x@y", "at 10.0.0.1.2.3.4.5 and 999.1.1.1 and 007.1.1.1",
              "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111", "call +1 (315) 555-7034 190. or +12 3", None, "",
              "😀 +44 20 7946 0958 é a@b.co%d@e.fr", "1" * 3000 + "." + "a" * 3000 + "@", "+1" + "(" * 2000]
    weights = {**{f: 0.0 for f in personal_data.features()}, "bias": -1.0}
    rows = personal_data.find_personal_data(texts(spark, values), weights).orderBy("doc_id").collect()

    def luhn(d: str) -> bool:
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def valid(kind: str, m: str) -> bool:
        d = re.sub(r"\D", "", m)
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m.split(".")),
                "card": 13 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15}[kind]

    for r, v in zip(rows, values):
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, v or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.base_spans] == want


def test_credentials_are_learned_and_redacted(spark):
    values = [f'login {prose(i, 3)} password=k{i}9x8y7z6w5 end' for i in range(40)] + [f"plain {prose(i, 9)}" for i in range(40)]
    docs = texts(spark, values)
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifier(docs))
    rows = found.select("text", personal_data.redact(F.col("text"), F.col("added_spans")).alias("clean")).collect()
    assert all(("<secret>" in r.clean) == ("password" in r.text) and "9x8y7" not in r.clean for r in rows)


def test_long_and_prefixed_credentials_go_whole(spark):
    # Made-up credentials.
    long = "".join(f"k{i}Zq." for i in range(200))
    named = [f"access_token={long}", f"client_secret='{long}'", "DB_PASSWORD=k1x8y7z6w5", "my_token_api-key: k1x8y7z6w5", "sk_" + "a1B2c3D4" * 60,
             f"token={long}&ip=10.0.0.1&x={long}"]
    values = [f"login {v} end" for v in named] + [f"login {prose(i, 3)} password=k{i}9x8y7z6w5 end" for i in range(40)]
    values += ["the secretary: Johnson1 spoke", "tokentoken" * 20000 + " password: me@mail.example.org"]
    docs = texts(spark, values)
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifier(docs)).orderBy("doc_id")
    clean = [r[0] for r in found.select(personal_data.redact(F.col("text"), F.concat("base_spans", "added_spans"))).collect()]
    assert clean[:5] == ["login <secret> end"] * 5 and clean[5] == "login <secret><ip><secret> end"
    assert clean[-2] == values[-2] and clean[-1].endswith("token password: <email>")


# Language

def test_held_out_texts_get_their_language(spark):
    kinds = {"aa": "abcdefg", "bb": "hijklmn", "cc": "defghij"}
    docs = spark.createDataFrame([(i, prose(i, 40, s), k, None, 0) for i, (k, s) in enumerate(list(kinds.items()) * 30)]
                                 + [(900, None, "aa", None, 0), (901, "text", None, None, 0)], DOCUMENT)
    model = language.fit_language_model(docs)
    asked = texts(spark, [prose(500 + i, 30, s) for i, s in enumerate(kinds.values())] + [None, "", "12 %", prose(7, 9000, "hijklmn")])
    rows = language.identify_languages(asked, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "cc", "und", "und", "und", "bb"]
    assert [r.lang_score for r in rows[3:6]] == [0, 0, 0] and all(0 <= r.lang_score <= 1 for r in rows)


def test_copies_of_a_text_do_not_fill_the_sample(spark):
    rows = [(i, prose(i, 40), "aa", None, 0) for i in range(30)]
    once = language.fit_language_model(spark.createDataFrame(rows, DOCUMENT), excerpts=20)
    copied = language.fit_language_model(spark.createDataFrame(rows * 25, DOCUMENT), excerpts=20)
    assert np.array_equal(copied.tables[0], once.tables[0])


def test_phrases_equal_a_greedy_parse():
    sample, width = [1, 2, 1, 3, 1, 2, 2], 5
    table = language._parse_table(sample, width)
    r = random.Random(1)
    known = {tuple(sample[i:j]) for i in range(7) for j in range(i + 1, 8)}
    for _ in range(100):
        line = [r.randint(1, 3) for _ in range(20)]
        count, start = 1, 0
        for end in range(1, 21):
            if tuple(line[start:end]) not in known:
                count, start = count + 1, end - 1
        assert language.phrases(np.array(line, np.int32)[:, None], table, width)[0] == count


# Toxicity

def test_held_out_toxic_texts_score_high(spark):
    rows = [(i, prose(i, 60) + (" you grumbol " + prose(i + 1, 9) + " GRUMBOL!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(labelled.where("doc_id < 400"), trees=5)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600))
    odd = toxicity.score_toxicity(texts(spark, [None, "", "?!"]), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


# Neighbours

def test_recall_against_all_pairs_and_exact_scores(spark):
    x = np.random.default_rng(2).normal(size=(600, 20)).astype("float32")
    x[500:560] = x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 20), (702, [float("nan")] * 20), (703, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, block=40).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    right = 0
    for q in range(0, 600, 50):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        s = unit @ unit[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-round(s[i], 9), i))[:5]
        right += len({r.vec_id for r in own} & set(best))
        assert all(abs(r.score - s[r.vec_id]) < 1e-12 for r in own) and len(own) == 5
        if q == 500:
            assert [r.vec_id for r in own] == [501, 502, 503, 504, 505]
    assert right >= 0.9 * 60 and {r.query_id for r in found} == set(range(0, 600, 50))


# Web pages

PAGE = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a> Site</header>
<nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav><div class="cookie-notice">We use cookies on this site, really.</div>
<article><h1>A &amp; B</h1><p><b>First   paragraph of the article<br>goes on.<p>Second&nbsp;one with <a href=x>a link</a>.
<script>var t="</p>";</script></article><aside>Aside text</aside><div id=comments><p>Nice article, thanks a lot for it!</div><footer>(c)</footer>"""


def test_main_text_leaves_page_parts_out(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "plain &lt;text"), (5, "<p><<a>"), (6, "<div>" * 5000 + "deep")],
                                  "page_id long, html string")
    rows = {r.page_id: r.main_text for r in html_text.extract_main_text(pages).collect()}
    assert rows[1] == "A & B\nFirst paragraph of the article goes on.\nSecond one with a link."
    assert (rows[2], rows[3], rows[4], rows[6]) == ("", "", "plain <text", "deep")


def test_wrappers_named_like_page_parts_keep_their_article():
    article = "".join(f"<p>{prose(i, 40)}.</p>" for i in range(4))
    want = "\n".join(f"{prose(i, 40)}." for i in range(4))
    side = "<div class=sidebar><p>Short side text</p></div>"
    talk = "<div id=comments>" + "".join(f"<p>{prose(50 + i, 60)}</p>" for i in range(9)) + "</div>"
    for start, end in [("<div class='content has-sidebar'>", "</div>"), ("<form id=aspnetForm>", "</form>"), ("<div class='page widget'>", "</div>"),
                       ("<div class='elementor-widget elementor-widget-text-editor'>", "</div>")]:
        assert html_text.main_text(f"<body>{start}{article}{side}{end}{talk}</body>") == want
    parts = "".join(f"<div class='elementor-widget elementor-widget-text-editor'><p>{prose(i, 40)}.</p></div>" for i in range(4))
    assert html_text.main_text(f"<body><div>{parts}</div>{side}</body>") == want
    assert html_text.main_text(f"<body><article>{article}</article><div class=sidebar>{talk}</div></body>") == want


def test_archives_round_trip(spark):
    long = "<p>" + prose(4, 100) + "</p>"
    pages = spark.createDataFrame([(i, f"http://x/{i}", "<html>" + prose(i, 200)) for i in range(300)]
                                  + [(900, "u\r\nX: y", long), (800, None, long), (901, "u", "tiny"), (902, "u", "tiny"), (903, "u", None)],
                                  "page_id long, url string, html string")
    manifest = warc.write_archives(pages.coalesce(1), warc.archive_folder(pages), archive_bytes=200_000, sample_bytes=100_000, dictionary_bytes=4096)
    assert manifest.count() > 1
    rows = {int(r.record_id): r for r in warc.read_archives(manifest).collect()}
    given = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert set(rows) == set(given)
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {900: "800"}
    assert all(bytes(r.payload) == given[k] for k, r in rows.items() if r.record_type == "response")
    assert all(r.payload_bytes == len(given[k]) for k, r in rows.items())


# Empty tables and the pipeline

def test_empty_tables_give_empty_results(spark, empty):
    assert packing.pack_power_of_two(empty, packing.default_tokenizer()).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert near_duplicates.join_near_duplicates(empty).count() == 0
    assert decontaminate.find_benchmark_text(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert personal_data.find_personal_data(empty, personal_data.train_span_classifier(empty)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages))).count() == 0


def test_pipeline_decisions_take_effect(spark, tmp_path):
    item = prose(77, 12)
    values = [prose(i, 80) for i in range(20)]
    values += [values[3] + " end", "12345", values[5] + " " + item + " " + prose(99, 80), prose(60, 80) + " me@mail.example.org"]
    rows = [(i, t, "xx", "s", len(t)) for i, t in enumerate(values)] + [(30, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(20), 23} and kept[23].endswith(" <email>")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)


def test_unlabelled_and_empty_tables_have_a_result(spark, empty, tmp_path):
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int, lang string")
    docs = texts(spark, ["some words", "123", None])
    for rows, n in ((empty, 0), (docs, 3)):
        scores = toxicity.score_toxicity(rows, toxicity.fit_toxicity_model(labelled)).collect()
        found = language.identify_languages(rows, language.fit_language_model(labelled)).collect()
        assert [r.score for r in scores] == [0.0] * n and [r.lang_pred for r in found] == ["und"] * n
    for name, rows in {"none": [], "unlabelled": [(1, "some words", None, "s", 10), (2, "12", None, "s", 2)]}.items():
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == ({1} if rows else set())


def test_large_ids_stay_unchanged_beside_a_null_id(spark, tmp_path):
    ids = [2 ** 60 + i for i in range(1, 21)] + [None, 2 ** 60 + 1]
    rows = [(i, prose(k, 40), None, "s", 1) for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, DOCUMENT).coalesce(1)
    given = sorted(ids, key=str)
    packed = packing.pack_power_of_two(docs, packing.default_tokenizer()).select("doc_id", "doc_tokens", "length").collect()
    assert {r.doc_id for r in packed} == set(ids)
    assert sum(r.length for r in packed) == sum({(r.doc_id, r.doc_tokens): r.doc_tokens for r in packed}.values())
    classes = near_duplicates.join_near_duplicates(docs).collect()
    assert sorted((r.doc_id for r in classes), key=str) == given and not any(r.n_links for r in classes)
    # Different texts stay, also those that share an id or have none.
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in kept), key=str) == given
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    records = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages))).collect()
    assert sorted((r.record_id for r in records), key=str) == sorted((i and str(i) for i in ids), key=str)


def test_small_tables_return_all_candidates(spark):
    rows = [(i, np.random.default_rng(i).normal(size=64).tolist()) for i in range(4)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(a, b) for a in range(4) for b in range(4) if a != b]


def test_the_whole_article_is_kept_around_its_densest_part():
    long, more = (f"<p>{prose(i, 80)}.</p>" * 3 for i in (1, 2))
    text = lambda page: html_text.main_text(f"<body><nav><a href=/>Home</a></nav>{page}<footer>(c)</footer></body>").split("\n")
    assert text(f"<article><section>{long}{more}</section><section><p>Short end.</p></section></article>")[-1] == "Short end."
    for tag in ("article", "main", "div"):
        lines = text(f"<{tag}><div><h1>Headline</h1></div><div>{long}{more}</div><ul><li>One<li>Two</ul><p>Bye.</p></{tag}>")
        assert (lines[0], lines[-3:], len(lines)) == ("Headline", ["One", "Two", "Bye."], 10)
    menu = "<ul><li><a href=a>Other page</a><li><a href=b>Another page</a></ul>"
    assert "Other page" not in text(f"<div>{menu}<div>{long}{more}</div></div>")


def test_broken_attributes_lose_no_text_and_no_time():
    import time
    assert html_text.main_text('<p class="x"">One.</p><p>Two.</p>') == "One.\nTwo."
    assert html_text.main_text("<img alt=Don't><p>One.</p><p title='a>b'>Two.</p><p id = \"c\"class=d>Three.</p><br/>") == "One.\nTwo.\nThree."
    for part in ("<p class=\"x\"\">text ", "<a b='c\" ", "<p a=\"", "<p '", "< p <", "<a =\"'>"):
        start = time.process_time()
        html_text.main_text(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 20, part


def test_columns_named_like_working_ones_are_kept(spark):
    docs = spark.createDataFrame([(1, prose(1, 80), 5, 6, 7), (2, prose(1, 80), 5, 6, 7)], "doc_id long, text string, _hash int, _spans int, _hit_id int")
    items = spark.createDataFrame([(1, prose(1, 12))], "item_id long, text string")
    for found in (repeated_text.remove_repeats(docs), decontaminate.find_benchmark_text(docs, items)):
        assert {(r["_hash"], r["_spans"], r["_hit_id"]) for r in found.collect()} == {(5, 6, 7)}
    assert {bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()} == {b""}
    assert all(r.n_hit == 12 for r in decontaminate.find_benchmark_text(docs, items).collect())
