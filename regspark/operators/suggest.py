"""Suggesting a region for facilities whose region id is null or unknown.

Evidence comes from the facilities whose region resolves:

1. twins: resolved records with the same normalised address, or the same
   normalised name and date, vote for their regions (repeated loads leave
   such copies);
2. tokens: otherwise a multinomial naive Bayes over the words of the name and
   address scores the regions that share at least one word with the record;
3. prior: with no shared evidence at all, the region with the most facilities.

Every step is a grouped count or a join on a word or key, whose fan-out is
bounded by the number of regions; no record is compared with every region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regspark.functions.text import match_key
from regspark.operators.sizing import broadcast_if_small, written_copy

SMOOTHING = 1.0
# The most frequent words, whose counts per region are sent to the records instead of joined by word.
COMMON_WORDS = 10_000


def _resolved(facts: DataFrame, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    ids = broadcast_if_small(dim.select("region_id").where(F.col("region_id").isNotNull()).distinct())
    resolved = facts.join(ids, "region_id", "left_semi")
    unresolved = facts.join(ids, "region_id", "left_anti")
    return resolved, unresolved


def _twin_keys(df: DataFrame) -> DataFrame:
    addr, name = match_key("address"), match_key("name")
    keys = F.array_compact(F.array(
        F.when(addr != "", F.struct(F.lit("address").alias("kind"), addr.alias("text"), F.lit("").alias("date"))),
        F.when((name != "") & F.col("date").isNotNull(),
               F.struct(F.lit("name").alias("kind"), name.alias("text"), F.col("date").alias("date")))))
    return df.select("object_id", "region_id", F.explode(keys).alias("key"))


def _tokens(df: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("address", F.lit(""))))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return df.select("object_id", "region_id", F.explode(F.array_distinct(words)).alias("token"))


def _best(scored: DataFrame, score: str) -> DataFrame:
    order = F.struct(F.col(score), F.col("suggested_region_id") * -1)
    return scored.groupBy("object_id").agg(
        F.max_by("suggested_region_id", order).alias("suggested_region_id"),
        F.max(score).alias("score"))


def _token_predictions(train: DataFrame, targets: DataFrame) -> DataFrame:
    """Multinomial naive Bayes over words: ``object_id, suggested_region_id, confidence``.

    A region's score is log P(r) + sum over the record's words of
    log((c(w, r) + a) / (N_r + a V)), with N_r the region's word total and V the
    vocabulary size. Words a region never saw add log(a / (N_r + a V)); written
    as that term times the record's word count plus a correction for the words
    the region did see, only regions sharing a word with the record need a row.

    Records with the same words, such as copies from repeated loads, have the same
    scores, so one of them is scored for all: a common word meets every region that
    uses it once for each distinct text, not once for each record. The regions of common
    words are looked up where a record's evidence is added up, so they are not shuffled.
    """
    token_counts = written_copy(_tokens(train).groupBy("token", "region_id").agg(F.count(F.lit(1)).alias("c")),
                                "word-counts")
    region_words = token_counts.groupBy("region_id").agg(F.sum("c").alias("words"))
    region_rows = train.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_r"))
    vocabulary = token_counts.select("token").distinct().agg(F.count(F.lit(1))).scalar()
    total = train.agg(F.count(F.lit(1))).scalar()
    sizes = broadcast_if_small(region_rows.join(region_words, "region_id"))
    target_words = _tokens(targets).select("object_id", "token").distinct()
    # A set of words is told by its size and two combined hashes, which need no list of the words.
    same_words = ["n_words", "hash_a", "hash_b"]
    word_sets = target_words.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_words"), F.bit_xor(F.xxhash64("token")).alias("hash_a"),
        F.bit_xor(F.xxhash64(F.lit(1), "token")).alias("hash_b"))
    scored_sets = word_sets.groupBy(*same_words).agg(F.min("object_id").alias("object_id"))
    unseen = F.log(F.lit(SMOOTHING)) - F.log(F.col("words") + SMOOTHING * vocabulary)
    common = F.broadcast(token_counts.groupBy("token").agg(F.sum("c").alias("n"))
                         .orderBy(F.desc("n"), "token").limit(COMMON_WORDS).select("token"))
    common_counts = broadcast_if_small(written_copy(token_counts.join(common, "token", "left_semi"), "common-words")
                                       .withColumnsRenamed({"region_id": "common_region", "c": "common_c"}))
    scored_words = target_words.join(scored_sets.select("object_id"), "object_id", "left_semi")
    other_counts = scored_words.join(token_counts.join(common, "token", "left_anti"), "token")
    found = (scored_words.join(common, "token", "left_semi")
             .unionByName(other_counts.select("object_id", "region_id", "c"), allowMissingColumns=True)
             .repartition("object_id").join(common_counts, "token", "left")
             .select("object_id", F.coalesce("region_id", "common_region").alias("region_id"),
                     F.coalesce("c", "common_c").alias("c")))
    evidence = found.groupBy("object_id", "region_id").agg(
        F.sum(F.log(F.col("c") + SMOOTHING) - F.log(F.lit(SMOOTHING))).alias("seen"))
    scored = (evidence.join(scored_sets, "object_id").join(sizes, "region_id")
              .select("object_id", F.col("region_id").alias("suggested_region_id"),
                      (F.log(F.col("n_r") / total) + F.col("n_words") * unseen + F.col("seen"))
                      .alias("score")))
    per_object = Window.partitionBy("object_id")
    posterior = scored.withColumn("p", F.exp(F.col("score") - F.max("score").over(per_object)))
    shares = posterior.withColumn("share", F.col("p") / F.sum("p").over(per_object))
    best = _best(shares, "share").join(scored_sets, "object_id").drop("object_id")
    return word_sets.join(best, same_words).select("object_id", "suggested_region_id",
                                                   F.col("score").alias("confidence"))


def held_out(resolved: DataFrame, share: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Split of resolved facts into training and held-out rows by content, so that copies stay together."""
    bucket = F.pmod(F.xxhash64(match_key("name"), match_key("address")), F.lit(1000)) < int(share * 1000)
    return resolved.where(~bucket), resolved.where(bucket)


def token_accuracy(resolved: DataFrame) -> tuple[float, float]:
    """Held-out accuracy of the word model and of always guessing the largest region."""
    train, test = held_out(resolved)
    truth = test.groupBy("object_id").agg(F.min("region_id").alias("truth"))
    predicted = _token_predictions(train, test).join(truth, "object_id")
    n = truth.count()
    if n == 0:
        return 0.0, 0.0
    prior = train.groupBy("region_id").count().orderBy(F.col("count").desc(), "region_id").first()
    hits = predicted.where(F.col("suggested_region_id") == F.col("truth")).count()
    prior_hits = truth.where(F.col("truth") == (prior["region_id"] if prior else None)).count()
    return hits / n, prior_hits / n


def suggest_regions(facts: DataFrame, dim: DataFrame, use_tokens: bool | None = None) -> DataFrame:
    """``object_id, region_id, suggested_region_id, suggested_region, method, confidence``.

    One row per distinct id among facts whose region id is null or unknown.
    ``confidence`` is the winning share of twin votes, the posterior share of
    the winning region for tokens, or the prior region's share. The word model
    is used only when it beats the prior on held-out resolved facts, unless
    ``use_tokens`` decides.
    """
    resolved, unresolved = _resolved(facts, dim)
    targets = unresolved.groupBy("object_id").agg(F.first("region_id", ignorenulls=True).alias("region_id"))

    votes = _twin_keys(resolved).groupBy("key", "region_id").agg(F.count(F.lit(1)).alias("votes"))
    twin = (_twin_keys(unresolved).select("object_id", "key").distinct()
            .join(votes, "key")
            .groupBy("object_id", F.col("region_id").alias("suggested_region_id"))
            .agg(F.sum("votes").alias("votes")))
    twin_total = twin.groupBy("object_id").agg(F.sum("votes").alias("total"))
    twin_best = (_best(twin, "votes").join(twin_total, "object_id")
                 .select("object_id", "suggested_region_id",
                         (F.col("score") / F.col("total")).alias("confidence"),
                         F.lit("twin").alias("method")))
    chosen = twin_best
    if use_tokens is None:
        tokens_acc, prior_acc = token_accuracy(resolved)
        use_tokens = tokens_acc > prior_acc
    if use_tokens:
        rest = unresolved.join(twin_best.select("object_id"), "object_id", "left_anti")
        chosen = chosen.unionByName(_token_predictions(resolved, rest)
                                    .withColumn("method", F.lit("tokens")))

    total = resolved.agg(F.count(F.lit(1))).scalar()
    prior = resolved.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_r")) \
        .orderBy(F.col("n_r").desc(), F.col("region_id")).limit(1)
    prior_id = prior.select("region_id").scalar()
    prior_share = prior.select(F.col("n_r") / total).scalar()
    names = broadcast_if_small(dim.groupBy("region_id").agg(F.min("region").alias("suggested_region")))
    out = (targets.join(chosen, "object_id", "left")
           .select("object_id", "region_id",
                   F.coalesce("suggested_region_id", prior_id).alias("suggested_region_id"),
                   F.coalesce("method", F.lit("prior")).alias("method"),
                   F.coalesce("confidence", prior_share).cast("double").alias("confidence")))
    return (out.join(names.withColumnRenamed("region_id", "suggested_region_id"), "suggested_region_id", "left")
            .select("object_id", "region_id", "suggested_region_id", "suggested_region", "method",
                    "confidence"))
