"""From raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, data_folder)`` that works on all the
documents that the stage before it left; its result is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regspark.llm import language_id, mixing, near_duplicates, personal_data, sampled_pieces
from regspark.llm.common import read_documents, staged
from regspark.llm.jobs import tokenizer_file

# A text of which the likeliest language knows less than this share of n-grams is in none of them.
LEAST_KNOWN = 0.2
# That limit fits a language if it passes this share of at least so many of its labelled texts.
LEARNED_SHARE, LEARNED_TEXTS, TRIED_TEXTS = 0.75, 10, 400


def _learned_languages(docs: DataFrame, model: language_id.LanguageFilter) -> list[str]:
    """The labels with enough text to learn from, judged on about ``TRIED_TEXTS`` different texts each."""
    labelled = docs.select("lang", "text").where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    tried = (labelled.join(F.broadcast(counts), "lang")
             .where(F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(1_000_000)) * F.col("n") < TRIED_TEXTS * 1_000_000)
             .select("lang", "text").distinct())
    passed = F.avg((F.col("known") >= LEAST_KNOWN).cast("int"))
    return [r["lang"] for r in language_id.identify(tried, model).groupBy("lang")
            .agg(F.count("*").alias("n"), passed.alias("passed"))
            .where((F.col("n") >= LEARNED_TEXTS) & (F.col("passed") >= LEARNED_SHARE)).collect()]


def known_language(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Drop documents in no learned language, such as those without letters; fill in missing labels.

    A labelled document with letters stays if its language had too little text to learn from.
    Without a single labelled document nothing can be learned and all stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    found = language_id.identify(docs, model)
    unlearned = F.col("lang").isNotNull() & ~F.col("lang").isin(_learned_languages(docs, model))
    return (found.where((F.col("lang_pred") != language_id.UNKNOWN) & ((F.col("known") >= LEAST_KNOWN) | unlearned))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    return (personal_data.redact(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Repeat or thin out each source's documents to its weight, and shuffle them all."""
    return mixing.mix(docs, mixing.source_rates(docs)).select(*docs.columns)


def token_pieces(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Two sampled segmentations of every document as piece ids."""
    return sampled_pieces.sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("token pieces", token_pieces),
]


def run(spark: SparkSession, data_folder: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_documents(spark, data_folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_folder), "pipeline-" + name.replace(" ", "-"))
    return docs
