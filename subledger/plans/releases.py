"""Failures of subscription events by app release, to decide which release to revert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.plans.oracle import with_layers

RELEASE = r"^[0-9]+\.[0-9]+\.[0-9]+\z"


def release_failure_check(landed_a: DataFrame) -> DataFrame:
    """Per app version, how many attempts failed, compared with the release before by a two-proportion z-score.

    Copies of a delivered attempt count once; attempts still in progress don't
    count. Releases are ordered number by number. Versions of another form than
    three numbers are listed, but have no release before them.
    """
    status = F.lower("processing_status")
    attempts = (landed_a.where(F.col("app_version").isNotNull() & status.isin("completed", "failed"))
                .select("app_version", "event_id", "event_timestamp", status.alias("status")).distinct())
    versions = attempts.groupBy("app_version").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == F.lit("failed")).alias("failed"))
    # Numbers of any length compare by their length, then digit by digit, once leading zeros are gone.
    numbers = F.transform(F.split("app_version", r"\."), lambda n: F.regexp_replace(n, "^0+", ""))
    order = F.when(F.col("app_version").rlike(RELEASE), F.transform(numbers, lambda n: F.struct(F.length(n).alias("digits"), n.alias("number"))))
    # One row per release: a small table, however many events there are.
    before = Window.partitionBy(F.col("order").isNotNull()).orderBy("order", "app_version")
    earlier = F.lag(F.struct("app_version", "attempts", "failed")).over(before)
    ranked = versions.withColumn("order", order).withColumn("previous", F.when(F.col("order").isNotNull(), earlier))
    n1, n0 = F.col("attempts"), F.col("previous.attempts")
    failed = F.col("failed") + F.col("previous.failed")
    share = failed / (n1 + n0)
    z = (F.col("failed") / n1 - F.col("previous.failed") / n0) / F.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    return ranked.select("app_version", "attempts", "failed", (F.col("failed") / n1).alias("failed_share"),
                         F.col("previous.app_version").alias("previous_version"),
                         F.when((failed > 0) & (failed < n1 + n0), z).alias("z_score"))


# ---- the same job restated in DuckDB SQL, for the tests ---------------------

RELEASE_FAILURE_CHECK_SQL = with_layers("""
SELECT app_version, n AS attempts, f AS failed, f / n AS failed_share, pv AS previous_version,
       CASE WHEN f + pf > 0 AND f + pf < n + pn
            THEN (f / n - pf / pn) / sqrt((f + pf) / (n + pn) * (1 - (f + pf) / (n + pn)) * (1 / n + 1 / pn)) END AS z_score
FROM (SELECT *, lag(app_version) OVER w AS pv, lag(n) OVER w AS pn, lag(f) OVER w AS pf FROM releases
      WINDOW w AS (ORDER BY [CAST(x AS HUGEINT) FOR x IN string_split(app_version, '.')], app_version))
UNION ALL
SELECT app_version, n, f, f / n, NULL, NULL FROM versions WHERE NOT regexp_full_match(app_version, '[0-9]+[.][0-9]+[.][0-9]+')""", """
versions AS (
  SELECT app_version, count(*) AS n, count(*) FILTER (status = 'failed') AS f
  FROM (SELECT DISTINCT app_version, event_id, event_timestamp, lower(processing_status) AS status FROM landed_a)
  WHERE app_version IS NOT NULL AND status IN ('completed', 'failed') GROUP BY 1
),
releases AS (SELECT * FROM versions WHERE regexp_full_match(app_version, '[0-9]+[.][0-9]+[.][0-9]+'))""")
