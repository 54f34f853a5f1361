"""How well the failure forecast did on each past day, had it been made then.

A forecast may only use what had landed by its day, and late checks change what
earlier days looked like.  So each table's history comes in versions: a new one
starts when something lands for a day before others that are known already.
Within a version days only follow one another, and a day's features stay as they
are.  What a version adds to the counts of the feature cells, and when it is
replaced, are dated changes; their running sums are the model of every day.
A table thus has one row for each day, and more only where late checks changed
its past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.operators import checks as C
from gapwatch.operators.arrivals import known_states
from gapwatch.plans import forecast as M
from gapwatch.sources.tables import read_check_log, read_optional
from gapwatch.workspace import shared_base

NEVER = dt.date(9999, 12, 31)
LIKELY = 0.5
#: The first day whose forecast can use a check.
KNOWN_FROM_SQL = "CASE WHEN loaded_at IS NULL THEN DATE'9999-12-31' ELSE date_add(greatest(check_day, to_date(loaded_at)), 1) END"


def labels_over_time(checks: DataFrame, registry: DataFrame | None) -> DataFrame:
    """(tbl_name, check_day, alerted) with the days known_from to known_until (exclusive) on which it looked so; ``final`` marks the last."""
    rows = C.all_days(checks).withColumn("known_from", F.expr(KNOWN_FROM_SQL))
    states = known_states(rows, registry, "known_from", C.task_count(checks)).withColumn("alerted", F.col("alerts").cast("int"))
    landed = Window.partitionBy("tbl_name", "check_day").orderBy("known_from")
    before = F.lag("alerted").over(landed)
    changed = states.withColumn("revises", before.isNotNull()).withColumn("same", F.coalesce(before == F.col("alerted"), F.lit(False))).filter("NOT same")
    after = F.lead("known_from").over(landed)
    return changed.select(
        "tbl_name", "check_day", "alerted", "revises", "known_from", F.coalesce(after, F.lit(NEVER)).alias("known_until"), after.isNull().alias("final")
    )


def histories(labels: DataFrame) -> DataFrame:
    """The versions of each table's history: ``labels`` with the version's first day and end, and ``since``, from when a row is in it."""
    table = Window.partitionBy("tbl_name")
    later = table.orderBy(F.unix_date("check_day")).rangeBetween(1, Window.unboundedFollowing)
    late = F.col("revises") | F.coalesce(F.col("known_from") > F.min("known_from").over(later), F.lit(False))
    starts = F.array_sort(F.collect_set(F.when(F.col("late"), F.col("known_from"))).over(table))
    spans = "arrays_zip(concat(array(DATE'0001-01-01'), starts), concat(starts, array(DATE'9999-12-31')))"
    return (
        labels.withColumn("late", late)
        .withColumn("starts", starts)
        .withColumn("span", F.explode(F.expr(spans)))
        .withColumn("version", F.col("span")["0"])
        .withColumn("version_end", F.col("span")["1"])
        .filter("known_from < version_end AND known_until > version")
        .select("tbl_name", "check_day", "alerted", "version", "version_end", F.greatest("version", "known_from").alias("since"))
    )


def each_day(rows: DataFrame, start: str, end: str, last) -> DataFrame:
    """Repeat rows for every ``day`` from ``start`` to before ``end``, and none after ``last``."""
    until = F.least(F.date_sub(end, 1), F.lit(last))
    return rows.filter(F.col(start) <= until).withColumn("day", F.explode(F.sequence(F.col(start), until)))


def models(features: DataFrame, last) -> DataFrame:
    """Alerts (hits) and rows (n) of each feature cell, as known on each day."""
    sums = [F.sum("alerted").alias("hits"), F.count(F.lit(1)).alias("n")]
    added = features.groupBy(*M.CELL, F.col("since").alias("from")).agg(*sums)
    replaced = features.groupBy(*M.CELL, F.col("version_end").alias("from")).agg(*sums).withColumns({"hits": -F.col("hits"), "n": -F.col("n")})
    changes = added.unionByName(replaced).groupBy(*M.CELL, "from").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))
    cell = Window.partitionBy(*M.CELL).orderBy("from")
    running = changes.select(
        *M.CELL, "from", F.sum("hits").over(cell).alias("hits"), F.sum("n").over(cell).alias("n"), F.coalesce(F.lead("from").over(cell), F.lit(NEVER)).alias("to")
    )
    return each_day(running.filter("n > 0"), "from", "to", last).select("day", *M.CELL, "hits", "n")


def accuracy(labels: DataFrame) -> DataFrame:
    """Per day with checks: tables checked, alerted, forecast to alert, and both, with precision and recall."""
    shared_base(labels.sparkSession)
    labels = labels.checkpoint()
    last = labels.agg(F.max("check_day")).first()[0]
    tasks = C.task_count(labels)
    in_version = Window.partitionBy("tbl_name", "version").orderBy("check_day")
    so_far = in_version.rowsBetween(Window.unboundedPreceding, 0)
    rates = [F.avg(F.when(F.col("weekday") == day, F.col("alerted"))).over(so_far) for day in range(7)]
    features = (
        M.with_features(histories(labels.repartition(tasks, "tbl_name")), series=("tbl_name", "version"))
        .withColumn("recent_after", F.sum("alerted").over(in_version.rowsBetween(1 - M.RECENT_WINDOW_DAYS, 0)).cast("int"))
        .withColumn("rates_after", F.array(*rates))
        .withColumn("until", F.coalesce(F.lead("since").over(in_version), F.col("version_end")))
        .checkpoint()
    )
    model = models(features, last)
    base = model.groupBy("day").agg((F.sum("hits") / F.sum("n")).alias("base"))
    # What there is for each day, and for each of its few cells, is small however many tables there are.
    # The forecast is for the day after the last one known, which may lie before the day itself.
    known = labels.select(F.col("known_from").alias("day"), "check_day").unionByName(labels.select(F.col("check_day").alias("day"), F.lit(None).cast("date").alias("check_day")))
    ahead = known.groupBy("day").agg(F.max("check_day").alias("end")).select("day", F.date_add(F.max("end").over(Window.orderBy("day")), 1).alias("ahead"))
    states = (
        each_day(features, "since", "until", last)
        .select("tbl_name", "day", F.col("alerted").alias("alerted_last_day"), F.col("recent_after").alias("recent_alert_days"), "rates_after")
        .join(F.broadcast(ahead), "day")
        .withColumn("rate_bucket", M.rate_bucket(F.get("rates_after", M.weekday(F.col("ahead")))))
        .join(F.broadcast(base), "day")
        .join(F.broadcast(model), ["day", *M.CELL], "left")
    )
    chance = F.round(F.coalesce(M.smoothed(F.col("base")), F.col("base")), 6)
    warned = states.select("tbl_name", F.col("day").alias("check_day"), (chance >= LIKELY).alias("warned")).repartition(tasks, "tbl_name", "check_day")
    judged = labels.filter("final").select("tbl_name", "check_day", (F.col("alerted") == 1).alias("alerted"))
    counts = judged.join(warned, ["tbl_name", "check_day"], "left").groupBy("check_day").agg(
        F.count(F.lit(1)).alias("checked_tables"),
        F.count_if("alerted").alias("alerted_tables"),
        F.count_if("warned").alias("warned_tables"),
        F.count_if(F.col("warned") & F.col("alerted")).alias("hits"),
    )
    return counts.withColumn("precision", F.try_divide("hits", "warned_tables")).withColumn("recall", F.try_divide("hits", "alerted_tables"))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far to trust the failure forecast: each past day's forecast against what happened."""
    return accuracy(labels_over_time(read_check_log(spark, folder), read_optional(spark, folder, "monitored_tables")))
