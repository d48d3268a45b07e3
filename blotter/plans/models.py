"""Learned reports: arrest and firearm classifiers, and a monthly forecast per area.

The classifiers are Spark ML pipelines: categorical fields are indexed and
one-hot encoded, then a logistic regression is fitted with distributed
gradient steps (each step is one pass with a partial aggregate per task),
so training never gathers incidents in one place. Scoring is a narrow map
over the scored rows.

The forecast fits, per patrol area, a straight-line trend plus one level per
calendar month, all from grouped sums; the monthly table is tiny next to the
incidents, and the fit needs no driver loop. The backtest refits the same
model without each area's last twelve months and scores it on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm, part_of_day
from blotter.operators.metrics import calibration_by_quantile, log_loss, roc_auc
from blotter.schemas import ARREST_STATUSES


def _categorical_pipeline(
    categorical: list[str], numeric: list[str], label: str, reg: float
) -> Pipeline:
    """Index and one-hot encode ``categorical``, add ``numeric``, fit a logistic regression."""
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
            LogisticRegression(
                featuresCol="features", labelCol=label, regParam=reg, maxIter=50,
                probabilityCol="prob", rawPredictionCol="raw", predictionCol="pred",
            ),
        ]
    )


def _as_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("<none>")).alias(c)


def arrest_features(incidents: DataFrame) -> DataFrame:
    """Model inputs for the arrest classifier, with the ``arrested`` label (1.0 or 0.0)."""
    age = F.col("vict_age")
    return incidents.select(
        "dr_no",
        _as_text("area"),
        _as_text("crm_cd"),
        _as_text("premis_cd"),
        part_of_day("time_occ").alias("part_of_day"),
        _as_text("vict_sex"),
        _as_text("vict_descent"),
        F.when(age > 0, age).otherwise(F.lit(0)).cast("double").alias("vict_age"),
        F.when(age > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("age_known"),
        F.coalesce(F.col("status").isin(*ARREST_STATUSES), F.lit(False))
        .cast("double")
        .alias("arrested"),
    )


def arrest_outcome_classifier(
    incidents: DataFrame, test_fraction: float = 0.2, seed: int = 42, reg: float = 0.01
) -> DataFrame:
    """Fit on a random share of reports and score the incidents of the held-out rest.

    The share is drawn by report number, so the versions of one report are
    never on both sides. Returns one row per held-out incident: ``dr_no``, the true ``arrested``
    label, ``arrest_probability`` and the 0/1 ``predicted`` label.
    """
    rows = arrest_features(incidents)
    held_out = F.pmod(F.xxhash64("dr_no", F.lit(seed)), F.lit(10_000)) < test_fraction * 10_000
    model = _categorical_pipeline(
        ["area", "crm_cd", "premis_cd", "part_of_day", "vict_sex", "vict_descent"],
        ["vict_age", "age_known"],
        "arrested",
        reg,
    ).fit(rows.where(~held_out))
    return model.transform(rows.where(held_out)).select(
        "dr_no",
        "arrested",
        vector_to_array("prob")[1].alias("arrest_probability"),
        F.col("pred").alias("predicted"),
    )


def firearm_features(incidents: DataFrame) -> DataFrame:
    """Model inputs for the firearm classifier; ``firearm`` is NULL where no weapon code is known."""
    hour = (F.coalesce(F.col("time_occ"), F.lit(0)) / 100).cast("int")
    return incidents.select(
        "dr_no",
        _as_text("crm_cd"),
        _as_text("premis_cd"),
        _as_text("area"),
        part_of_day("time_occ").alias("part_of_day"),
        hour.cast("string").alias("hour"),
        F.when(F.col("weapon_used_cd").isNotNull(), is_firearm("weapon_used_cd").cast("double"))
        .alias("firearm"),
    )


def firearm_involvement_classifier(
    incidents: DataFrame, seed: int = 42, reg: float = 0.01
) -> DataFrame:
    """Fit on incidents with a weapon code, score those without one.

    Returns one row per incident lacking a weapon code: ``dr_no``,
    ``firearm_probability`` and the 0/1 ``predicted`` label.
    """
    rows = firearm_features(incidents)
    known = rows.where(F.col("firearm").isNotNull())
    model = _categorical_pipeline(
        ["crm_cd", "premis_cd", "area", "part_of_day", "hour"], [], "firearm", reg
    ).fit(known)
    return model.transform(rows.where(F.col("firearm").isNull())).select(
        "dr_no",
        vector_to_array("prob")[1].alias("firearm_probability"),
        F.col("pred").alias("predicted"),
    )


def monthly_counts_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents per area and month of occurrence, with a month index ``t`` (months since year 0).

    An area's months run from its first incident to the last month that any
    area has on record; those without incidents count 0.
    """
    t = F.year("date_occ") * 12 + F.month("date_occ") - 1
    counts = (
        incidents.where(F.col("date_occ").isNotNull())
        .groupBy(F.col("area").alias("c_area"), t.alias("c_t"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last = counts.agg(F.max("c_t")).scalar()
    months = counts.groupBy(F.col("c_area").alias("area")).agg(F.min("c_t").alias("first")).select(
        "area", F.explode(F.sequence("first", last)).alias("t")
    )
    return months.join(counts, months["area"].eqNullSafe(counts["c_area"]) & (F.col("t") == F.col("c_t")), "left").select(
        "area",
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.col("t") % 12 + 1).alias("month"),
        F.coalesce("n", F.lit(0)).alias("incidents"),
        "t",
    )


def fit_monthly_trend(monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ``count(t) = b·t + s(calendar month)`` per area by least squares.

    ``monthly`` has one row per area and month (area, month, t, incidents). The slope is measured within each calendar month, so it
    is not confused with the seasons; under a year of history shows none. Returns the per-area table (f_area,
    last_t, b, level), where ``level`` is the area's intercept for calendar
    months it has never seen, and the per-area-and-month table (m_area,
    m_month, mt, my) from which each month's own level follows.
    """
    y = F.col("incidents").cast("double")
    t = F.col("t").cast("double")
    per_month = monthly.groupBy(F.col("area").alias("m_area"), F.col("month").alias("m_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(t).alias("mt"),
        F.avg(y).alias("my"),
        F.sum(t * t).alias("stt"),
        F.sum(t * y).alias("sty"),
    )
    per_area = per_month.groupBy(F.col("m_area").alias("f_area")).agg(
        F.sum(F.col("stt") - F.col("n") * F.col("mt") * F.col("mt")).alias("sxx"),
        F.sum(F.col("sty") - F.col("n") * F.col("mt") * F.col("my")).alias("sxy"),
        (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("ay"),
        (F.sum(F.col("n") * F.col("mt")) / F.sum("n")).alias("at"),
    )
    last = monthly.groupBy(F.col("area").alias("l_area")).agg(F.max("t").alias("last_t"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    trend = per_area.join(last, per_area["f_area"].eqNullSafe(last["l_area"])).select(
        "f_area", "last_t", slope.alias("b"), (F.col("ay") - slope * F.col("at")).alias("level")
    )
    return trend, per_month.select("m_area", "m_month", "mt", "my")


def predict_monthly(seasonal: DataFrame, months: DataFrame) -> DataFrame:
    """Add ``forecast`` to ``months`` (f_area, b, level, t, month, ...), clipped at 0."""
    out = months.join(
        seasonal,
        months["f_area"].eqNullSafe(seasonal["m_area"]) & (months["month"] == seasonal["m_month"]),
        "left",
    )
    season_level = F.coalesce(F.col("my") - F.col("b") * F.col("mt"), F.col("level"))
    value = F.col("b") * F.col("t") + season_level
    return out.withColumn("forecast", F.greatest(value, F.lit(0.0))).drop(
        "m_area", "m_month", "mt", "my"
    )


def _months_after(trend: DataFrame, first: Column, count: int) -> DataFrame:
    """``count`` month indexes per area from ``first`` on, with their calendar month."""
    steps = F.sequence(F.lit(0), F.lit(count - 1))
    return trend.select(
        "*", F.explode(F.transform(steps, lambda h: first + h)).alias("t")
    ).withColumn("month", (F.col("t") % 12 + 1).cast("int"))


def monthly_incident_forecast(incidents: DataFrame, horizon: int = 12) -> DataFrame:
    """Per area, forecast incidents for the ``horizon`` months after the last month on record.

    See ``fit_monthly_trend`` for the model. A calendar month the area has
    never seen gets the area's overall level. Forecasts below zero are
    clipped to 0. Columns: area, year, month, forecast.
    """
    trend, seasonal = fit_monthly_trend(monthly_counts_by_area(incidents))
    future = _months_after(trend, F.col("last_t") + 1, horizon)
    return predict_monthly(seasonal, future).select(
        F.col("f_area").alias("area"),
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        "month",
        "forecast",
    ).orderBy(F.col("area").asc_nulls_first(), "year", "month")


def monthly_forecast_backtest(incidents: DataFrame, holdout: int = 12) -> DataFrame:
    """Score the monthly forecast on the last ``holdout`` months on record.

    Per area, the model is fitted on every month before them and asked for
    those months; a month without incidents counts as 0. Areas with no
    month before the held-out window are left out. Columns: area, months,
    actual, forecast (totals over the window), mae, rmse, bias (mean
    forecast minus actual) and mape (mean absolute error over actual, on
    months with incidents).
    """
    monthly = monthly_counts_by_area(incidents)
    last = monthly.groupBy(F.col("area").alias("c_area")).agg(
        (F.max("t") - holdout).alias("cutoff")
    )
    with_cut = monthly.join(last, monthly["area"].eqNullSafe(last["c_area"]))
    train = with_cut.where(F.col("t") <= F.col("cutoff")).drop("c_area", "cutoff")
    held = with_cut.where(F.col("t") > F.col("cutoff")).select(
        F.col("area").alias("h_area"), F.col("t").alias("h_t"), "incidents"
    )
    trend, seasonal = fit_monthly_trend(train)
    window = _months_after(
        trend.join(last, trend["f_area"].eqNullSafe(last["c_area"])),
        F.col("cutoff") + 1,
        holdout,
    )
    scored = predict_monthly(seasonal, window)
    scored = scored.join(
        held, scored["f_area"].eqNullSafe(held["h_area"]) & (scored["t"] == held["h_t"]), "left"
    ).withColumn("actual", F.coalesce(F.col("incidents"), F.lit(0)).cast("double"))
    err = F.col("forecast") - F.col("actual")
    return (
        scored.groupBy(F.col("f_area").alias("area"))
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("actual").alias("actual"),
            F.sum("forecast").alias("forecast"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(err).alias("bias"),
            F.avg(F.when(F.col("actual") > 0, F.abs(err) / F.col("actual"))).alias("mape"),
        )
        .orderBy(F.col("area").asc_nulls_first())
    )


def arrest_classifier_quality(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Held-out quality of the arrest classifier, one row per probability decile.

    ``scored`` is the classifier's output (arrested, arrest_probability,
    predicted). Each row is one of ``groups`` probability ranges (cut at
    approximate quantiles): rows, mean/min/max predicted probability and
    the observed arrest rate, so calibration reads off side by side. The
    whole-set log_loss, auc and accuracy repeat on every row.
    """
    overall = scored.agg(
        log_loss("arrested", "arrest_probability").alias("log_loss"),
        F.avg((F.col("arrested") == F.col("predicted")).cast("double")).alias("accuracy"),
    )
    auc = roc_auc(scored, "arrested", "arrest_probability").scalar()
    by_group = calibration_by_quantile(scored, "arrested", "arrest_probability", groups)
    return by_group.select(
        F.col("group").alias("decile"),
        "rows",
        "mean_probability",
        "min_probability",
        "max_probability",
        F.col("observed_rate").alias("arrest_rate"),
        overall.select("log_loss").scalar().alias("log_loss"),
        auc.alias("auc"),
        overall.select("accuracy").scalar().alias("accuracy"),
    ).orderBy("decile")


def held_out_accuracy(scored: DataFrame, label: str, predicted: str = "predicted") -> DataFrame:
    """Share of scored rows whose predicted label equals the true one."""
    hit = (F.col(label) == F.col(predicted)).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("rows"))
