"""Secrets in texts, told from copied examples by who else has them.

Patterns propose candidates: assignments to a password-like name, access keys,
long hex strings, and opaque tokens that mix letters of both cases with digits.
The candidates' hashes are then counted over the whole corpus by distinct
repository and owner. A value that several owners have is a widely copied
example; one that a single owner has looks live. Opaque tokens are reported
only if they look live, because nothing but their ownership speaks for them.

Null texts count as empty; a null repository or owner counts as one of its own.
Repeated rows are one owner's. Everything is built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regspark.llm.common import staged, text_or_empty
from regspark.llm.spans import find_spans

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""")
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
OPAQUE = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9A-Z_-]*+[a-z])(?=[0-9a-z_-]*+[A-Z])"
          r"[A-Za-z0-9_-]{24,}+")
# Name, pattern, group that holds the secret itself, least length of that group.
KINDS = (("assign", ASSIGN, 1, 8), ("access", ACCESS, 0, 16), ("hex", HEX, 0, 32), ("opaque", OPAQUE, 0, 24))
BASE_KINDS = ("assign", "access", "hex")


def _candidates(text: Column) -> Column:
    def of(rank: int, name: str, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(find_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)
        return F.transform(long_enough, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"),
            s["end"].alias("end"), F.sha2(s["value"], 256).alias("value_hash")))
    return F.sort_array(F.concat(*[of(i, *k) for i, k in enumerate(KINDS)]))


def scan_secrets(docs: DataFrame, repository: str, owner: str, shared_by: int = 3) -> DataFrame:
    """``doc_id, found`` for every row: spans with ``owners``, ``repositories`` and ``live``.

    ``found`` is ordered by start, then kind. A value is live if fewer than
    ``shared_by`` owners have it.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                              F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                              F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                              _candidates(text_or_empty()).alias("found")), "secret-candidates")
    each = rows.select("row", "repository", "owner", F.inline("found"))
    # Pairs first: a value copied a million times within one repository is one row from here on.
    owned = (each.groupBy("value_hash", "repository", "owner").agg(F.lit(1).alias("one"))
             .groupBy("value_hash").agg(F.countDistinct("owner").alias("owners"),
                                        F.countDistinct("repository").alias("repositories")))
    judged = (each.join(owned, "value_hash")
              .withColumn("live", F.col("owners") < shared_by)
              .where(F.col("kind").isin(*BASE_KINDS) | F.col("live"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", "rank", "kind", "end", "value_hash", "owners", "repositories", "live"))).alias("found")))
    with_any = rows.where(F.size("found") > 0).select("row", "doc_id").join(judged, "row", "left")
    without = rows.where(F.size("found") == 0).select("row", "doc_id", F.lit(None).cast(
        judged.schema["found"].dataType).alias("found"))
    return (with_any.unionByName(without)
            .select("doc_id", F.coalesce("found", F.array().cast(judged.schema["found"].dataType)).alias("found")))
