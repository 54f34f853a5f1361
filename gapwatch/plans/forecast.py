"""Which tables are likely to alert tomorrow, learned from each table's own alert history.

For every (table, day) on which a registered table was checked, the label is
whether it alerted (an unexcused finding) and the features describe only the
days before it:

* ``alerted_last_day``: it alerted on its previous checked day;
* ``recent_alert_days``: alert days among its previous ``window`` checked days;
* ``weekday_rate``: its alert rate so far on the same data weekday, bucketed.

The model is the smoothed alert frequency of each feature cell, fitted with
one ``groupBy`` over all (table, day) rows.  Scoring joins each table's
features as of its last checked day to the cell table; the cell table has at
most 2 * (window + 1) * (buckets + 1) rows whatever the data size, so it is
broadcast.  The overall rate and the last day are single scalars read once.
Windows are per table and ordered by day, so a window partition holds at
most one row per day of the span, however often the table is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch import schemas as S
from gapwatch.plans.core import evaluate
from gapwatch.sources.tables import read_check_log, read_registry

RECENT_WINDOW_DAYS = 7
RATE_BUCKETS = 5
# Laplace smoothing of each cell's frequency toward the overall alert rate.
PRIOR_WEIGHT = 2.0


def labelled_days(table_days: DataFrame, findings: DataFrame) -> DataFrame:
    """(tbl_name, check_day, alerted) for every day a registered table was checked."""
    alerts = findings.filter(F.col("schedule_result") == S.UNMATCH).select(
        "check_day", "tbl_name", F.lit(1).alias("alerted")
    )
    return (
        table_days.select("check_day", "tbl_name")
        .join(alerts, ["check_day", "tbl_name"], "left")
        .select("tbl_name", "check_day", F.coalesce("alerted", F.lit(0)).alias("alerted"))
    )


def weekday(day) -> F.Column:
    return F.dayofweek(F.date_sub(day, 1)) % 7


def rate_bucket(rate) -> F.Column:
    """An alert rate as one of a few steps; -1 where there is none yet."""
    return F.coalesce(F.least(F.floor(rate * RATE_BUCKETS), F.lit(RATE_BUCKETS - 1)), F.lit(-1)).cast("int")


def with_features(days: DataFrame, window: int = RECENT_WINDOW_DAYS, series: tuple[str, ...] = ("tbl_name",)) -> DataFrame:
    """Add the features of each row from the earlier days of its table (or other ``series``)."""
    by_table = Window.partitionBy(*series).orderBy("check_day")
    recent = by_table.rowsBetween(-window, -1)
    same_weekday = Window.partitionBy(*series, "weekday").orderBy("check_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last = F.lag("alerted", 1).over(by_table)
    rate = F.avg("alerted").over(same_weekday)
    return (
        days.withColumn("weekday", weekday(F.col("check_day")))
        .withColumn("alerted_last_day", F.coalesce(last, F.lit(0)))
        .withColumn("recent_alert_days", F.coalesce(F.sum("alerted").over(recent), F.lit(0)).cast("int"))
        .withColumn("weekday_rate", rate)
        .withColumn("rate_bucket", rate_bucket(F.col("weekday_rate")))
    )


CELL = ["alerted_last_day", "recent_alert_days", "rate_bucket"]


def base_rate(training: DataFrame) -> float:
    """The overall alert rate of the training rows (one scalar read on the driver)."""
    rate = training.agg(F.avg("alerted")).first()[0]
    return float(rate) if rate is not None else 0.0


def smoothed(base) -> F.Column:
    """Alert frequency of a cell (columns hits and n), drawn towards the overall rate."""
    return (F.col("hits") + F.lit(PRIOR_WEIGHT) * base) / (F.col("n") + F.lit(PRIOR_WEIGHT))


def fit(training: DataFrame, base: float) -> DataFrame:
    """Smoothed alert probability per feature cell (a small table, bounded by the feature grid)."""
    cells = training.groupBy(*CELL).agg(F.sum("alerted").alias("hits"), F.count(F.lit(1)).alias("n"))
    return cells.select(*CELL, smoothed(F.lit(base)).alias("alert_probability"))


def score(features: DataFrame, model: DataFrame, base: float) -> DataFrame:
    """Attach each row's cell probability (the overall rate for cells never seen in training)."""
    scored = features.join(F.broadcast(model), CELL, "left")
    return scored.withColumn("alert_probability", F.coalesce("alert_probability", F.lit(base)))


def failure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, the probability that it alerts on the day after the log ends."""
    ev = evaluate(spark, read_check_log(spark, folder), read_registry(spark, folder))
    return forecast(labelled_days(ev.table_days, ev.findings))


def forecast(days: DataFrame) -> DataFrame:
    """Score the day after the last of ``days`` (labelled_days) for every table.

    The forecast day enters as one more row per table and gets its features,
    its weekday among them, from the same code as the rows that are learned from.
    """
    days = days.persist()
    try:
        end = days.agg(F.max("check_day")).first()[0]
        ahead = days.select("tbl_name").distinct().select("tbl_name", F.date_add(F.lit(end), 1).alias("check_day"), F.lit(0).alias("alerted"))
        rows = with_features(days.unionByName(ahead))
        past = rows.filter(F.col("check_day") <= F.lit(end))
        base = base_rate(past)
        return score(rows.filter(F.col("check_day") > F.lit(end)), fit(past, base), base).select(
            "tbl_name",
            F.col("check_day").alias("forecast_day"),
            F.round("alert_probability", 6).alias("alert_probability"),
            "alerted_last_day",
            "recent_alert_days",
            F.round("weekday_rate", 6).alias("weekday_rate"),
        )
    finally:
        days.unpersist()


def holdout_scores(spark: SparkSession, checks: DataFrame, registry: DataFrame, holdout_days: int = 14) -> dict:
    """Brier score of the model and of the base rate on the last ``holdout_days`` days of the log.

    The model is fitted on the earlier days only; returns model_brier,
    base_brier and the number of held-out rows.
    """
    ev = evaluate(spark, checks, registry)
    feats = with_features(labelled_days(ev.table_days, ev.findings)).persist()
    try:
        cutoff = feats.agg(F.date_sub(F.max("check_day"), holdout_days)).first()[0]
        train = feats.filter(F.col("check_day") <= F.lit(cutoff))
        test = feats.filter(F.col("check_day") > F.lit(cutoff))
        base = base_rate(train)
        scored = score(test, fit(train, base), base)
        row = scored.agg(
            F.avg((F.col("alert_probability") - F.col("alerted")) ** 2).alias("model_brier"),
            F.avg((F.lit(base) - F.col("alerted")) ** 2).alias("base_brier"),
            F.count(F.lit(1)).alias("rows"),
        ).first()
        return row.asDict()
    finally:
        feats.unpersist()

