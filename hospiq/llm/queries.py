"""The text operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.llm import (decontaminate, html_text, language, lexical_search, near_duplicates, neighbours, packing,
                        personal_data, pieces, repeated_text, toxicity, warc)
from hospiq.llm.common import held_out, read


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    documents = read(spark, data_dir, "documents")
    labelled = (documents.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
                .join(read(spark, data_dir, "labels").where(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id"))
    model = toxicity.fit_toxicity_model(labelled)
    return (toxicity.score_toxicity(documents, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and list the records."""
    pages = read(spark, data_dir, "pages")
    kind = dict(pages.dtypes)["page_id"]
    manifest = warc.write_archives(pages, warc.archive_folder(pages))
    return (warc.read_archives(manifest, with_payload=False)
            .select(F.expr(f"try_cast(record_id AS {kind})").alias("page_id"), "payload_bytes", "payload_digest",
                    "record_type", F.col("refers_to").cast(kind).alias("refers_to")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = read(spark, data_dir, "documents")
    model = language.fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    return (language.identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    "bits_per_letter"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th embedding."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return (html_text.extract_main_text(read(spark, data_dir, "pages"), into="text")
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in power-of-two sequences of at most 4096 tokens."""
    pieces = packing.pack_power_of_two(read(spark, data_dir, "documents"), packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 10 words in every document."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(documents, read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.train_span_classifier(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base_spans", "added_spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.join_near_duplicates(read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur more than once."""
    found = repeated_text.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.col("n_bytes").cast("long"), removed.cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to, as checksums."""
    encoded = (read(spark, data_dir, "documents")
               .select("doc_id", pieces.encode_pieces(F.col("text"), pieces.default_model()).alias("found"))
               .select("doc_id", "found.*"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
