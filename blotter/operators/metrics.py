"""Classifier quality measures computed as distributed aggregates.

The ROC AUC here is exact (ties count one half), yet never ranks all rows in
one task: scored rows are first counted per distinct score, the distinct
scores are cut into buckets at approximate quantiles, and each score's count
of lower-scored negatives is the running sum inside its bucket plus the
total of all lower buckets (a table of one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cut_points(df: DataFrame, col: str, parts: int) -> list[float]:
    """The ``parts - 1`` approximate quantiles cutting ``col`` into ``parts`` ranges.

    A bounded list (one value per range), read once and carried into the
    plan as a literal.
    """
    if parts <= 1:
        return []
    quantiles = [i / parts for i in range(1, parts)]
    cuts = df.select(F.percentile_approx(F.col(col).cast("double"), quantiles, 10_000)).first()[0]
    return sorted(set(cuts or []))


def _rank_among(value: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` lie below ``value`` (0 when there are none)."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c < value))


def roc_auc(scored: DataFrame, label: str, score: str, buckets: int = 0) -> DataFrame:
    """One row, ``auc``: the chance a random positive outscores a random negative.

    ``label`` holds 1 or 0 (other values and NULL scores are ignored).
    ``buckets`` is the number of score ranges summed in parallel; 0 takes
    the session's shuffle partition count. NULL when either class is absent.
    """
    spark = scored.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_score = (
        scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col(score).cast("double").alias("s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) == 0).alias("neg"),
        )
    )
    rows = by_score.withColumn("bucket", _rank_among(F.col("s"), _cut_points(by_score, "s", n)))
    lower_in_bucket = Window.partitionBy("bucket").orderBy("s").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = rows.withColumn("neg_before", F.coalesce(F.sum("neg").over(lower_in_bucket), F.lit(0)))
    # One row per bucket: a global window here orders at most ``n`` rows.
    offsets = (
        rows.groupBy("bucket")
        .agg(F.sum("neg").alias("bucket_neg"))
        .withColumn(
            "offset",
            F.coalesce(
                F.sum("bucket_neg").over(
                    Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("bucket", "offset")
    )
    joined = local.join(F.broadcast(offsets), "bucket")
    below = F.col("offset") + F.col("neg_before")
    wins = F.col("pos").cast("double") * below + 0.5 * F.col("pos") * F.col("neg")
    totals = joined.agg(
        F.sum(wins).alias("wins"),
        F.sum("pos").cast("double").alias("p"),
        F.sum("neg").cast("double").alias("q"),
    )
    return totals.select(
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("wins") / (F.col("p") * F.col("q")))
        .alias("auc")
    )


def log_loss(label: str, probability: str, eps: float = 1e-15):
    """Mean negative log-likelihood of 0/1 ``label`` under ``probability`` (an aggregate)."""
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    return F.avg(-(y * F.log(p) + (1.0 - y) * F.log(1.0 - p)))


def calibration_by_quantile(
    scored: DataFrame, label: str, probability: str, groups: int = 10
) -> DataFrame:
    """Rows cut into ``groups`` by approximate quantiles of ``probability``.

    Per group: rows, the mean and range of the predicted probability, and the
    observed rate of ``label``. Groups are numbered from 1 (lowest).
    """
    cuts = _cut_points(scored.where(F.col(probability).isNotNull()), probability, groups)
    group = _rank_among(F.col(probability), cuts) + 1
    return (
        scored.where(F.col(probability).isNotNull())
        .groupBy(group.alias("group"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(probability).alias("mean_probability"),
            F.min(probability).alias("min_probability"),
            F.max(probability).alias("max_probability"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
    )
