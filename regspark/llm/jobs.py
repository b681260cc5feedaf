"""Ready-to-run corpus jobs: each takes ``(spark, data_folder)`` and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regspark.llm import (
    fingerprints,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    sampled_pieces,
    secrets,
    simhash,
    text_search,
    token_files,
)
from regspark.llm.common import read_documents
from regspark.llm.spans import span_list
from regspark.session import fresh_run_folder

HELD_OUT_REST = 2


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three documents in four."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    rest = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = docs.withColumn("held_out", F.coalesce(rest == HELD_OUT_REST, F.lit(False)))
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents in id order, read back: place, length and checksum of each."""
    out = fresh_run_folder(spark, "token-files")
    parts = token_files.write_token_files(read_documents(spark, folder), out,
                                          tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(parts, out)


def _digest(found: str, base: tuple[str, ...]) -> list[Column]:
    """Counts by base kind, the hash of the base spans and the list of all spans."""
    def of(*kinds: str) -> Column:
        return F.filter(found, lambda s: s["kind"].isin(*kinds))

    in_base = of(*base)
    return [*[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base], F.sha2(span_list(in_base), 256).alias("base_sha256"),
            span_list(F.col(found)).alias("spans")]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, places and the highest score."""
    found = personal_data.find_personal_data(read_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", *_digest("found", personal_data.BASE_KINDS),
                        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("top_score"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, and how many of them look live; the source is repository and owner."""
    found = secrets.scan_secrets(read_documents(spark, folder), repository="source", owner="source")
    return found.select("doc_id", *_digest("found", secrets.BASE_KINDS),
                        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.find_licenses(read_documents(spark, folder))
    phrases = F.filter("places", lambda p: p["strict"])

    def labels(places: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["word"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.filter("places", lambda p: p["strict"] | p["meant"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["cover"])), F.lit(0.0)).alias("score"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, beside those of an edited text and of the next document."""
    return fingerprints.fingerprint_edits(read_documents(spark, folder))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that a source weighs the square root of its size, shuffled."""
    docs = read_documents(spark, folder)
    return mixing.mix(docs, mixing.source_rates(docs))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, and the one of each that is kept."""
    return near_duplicates.near_duplicates(read_documents(spark, folder))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Two different sampled SentencePiece segmentations of every document."""
    return sampled_pieces.sample_pieces(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the whole text of every document whose id 20 divides."""
    docs = read_documents(spark, folder)
    queries = docs.where(F.col("doc_id") % 20 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return text_search.search(text_search.build_index(docs), queries, k=10)


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups whose fingerprints differ in few bits."""
    return simhash.simhash_duplicates(read_documents(spark, folder).select("doc_id", "text"))
