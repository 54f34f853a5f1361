"""Verdicts to ready-to-send messages: plain text from a verdict, HTML from a stored one.

Both variants alert only when a table list is non-empty, which covers the
"no checks ran" verdict (its list holds one sentinel sentence).  Names appear
in list order; in HTML, ``&``, ``<`` and ``>`` in names and message are escaped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch import schemas as S
from gapwatch.functions.text import first_date_in, html_escape


def _fill(template: str, text: Column) -> Column:
    head, tail = template.split("{day}")
    return F.concat(F.lit(head), text, F.lit(tail))


def text_alerts(verdicts: DataFrame, keep_reason: bool = False) -> DataFrame:
    """Zero or one plain-text alert per verdict row: reasons NO_CHECKS and ALERT alert.

    Columns: check_day, subject, body (and reason with ``keep_reason``).
    """
    d = F.date_format("check_day", "yyyy-MM-dd")
    nd, ed = F.col("no_data_tables"), F.col("error_data_tables")
    sections = F.concat_ws(
        "\n\n",
        F.when(F.size(nd) > 0, F.concat(F.lit(S.TEXT_NO_DATA_HEADER), F.array_join(nd, "\n"))),
        F.when(F.size(ed) > 0, F.concat(F.lit(S.TEXT_ERROR_DATA_HEADER), F.array_join(ed, "\n"))),
    )
    no_checks = F.col("reason") == S.NO_CHECKS
    subject = F.when(no_checks, _fill(S.TEXT_SUBJECT_NO_CHECKS, d)).otherwise(_fill(S.TEXT_SUBJECT_ALERT, d))
    body = F.when(no_checks, _fill(S.TEXT_BODY_NO_CHECKS, d)).otherwise(
        F.concat(_fill(S.TEXT_BODY_INTRO, d), F.lit("\n\n"), sections)
    )
    extra = ["reason"] if keep_reason else []
    return verdicts.filter(F.col("reason").isin(*S.ALERTING_REASONS)).select(
        "check_day", *extra, subject.alias("subject"), body.alias("body")
    )


def route_alerts(verdicts: DataFrame) -> DataFrame:
    """Verdicts that lead to a message: either list non-empty (NULL lists count as empty).

    The status is not consulted, so the "no checks ran" verdict (one
    sentinel item) is routed too.
    """
    nd = F.coalesce(F.size("no_data_tables"), F.lit(-1))
    ed = F.coalesce(F.size("error_data_tables"), F.lit(-1))
    return verdicts.filter((nd > 0) | (ed > 0))


def weekend_gate(alerts_with_reason: DataFrame) -> DataFrame:
    """Withhold "no checks ran" alerts on Saturdays and Sundays of the run day itself."""
    weekend = F.dayofweek("check_day").isin(1, 7)
    return alerts_with_reason.filter(~((F.col("reason") == S.NO_CHECKS) & weekend))


def is_sentinel(no_data_tables: Column) -> Column:
    """A "no checks ran" verdict: exactly one no-data item, holding the sentinel phrase."""
    return F.coalesce(
        (F.size(no_data_tables) == 1) & F.get(no_data_tables, 0).contains(S.NO_CHECKS_ITEM_PHRASE),
        F.lit(False),
    )


def html_alerts(stored: DataFrame, fallback_date: dt.date) -> DataFrame:
    """HTML alerts from stored verdicts (columns message, no_data_tables, error_data_tables).

    Missing lists count as empty and a missing message as ''.  The alert date
    is the first YYYY-MM-DD in the message, else ``fallback_date``.  Keeps the
    input's other columns and adds alert_date, subject and html.
    """
    empty = F.array().cast(T.ArrayType(T.StringType()))
    nd = F.coalesce(F.col("no_data_tables"), empty)
    ed = F.coalesce(F.col("error_data_tables"), empty)
    message = F.coalesce(F.col("message"), F.lit(""))
    date = F.coalesce(first_date_in(message), F.lit(fallback_date.isoformat()))
    sentinel = is_sentinel(nd)
    h1 = F.concat(F.lit("<h1>"), html_escape(message), F.lit("</h1>"))

    def items(a: Column) -> Column:
        return F.array_join(F.transform(a, lambda t: F.concat(F.lit("<li>"), html_escape(t), F.lit("</li>"))), "")

    body = F.concat(
        h1,
        F.when(F.size(nd) > 0, F.concat(F.lit(S.HTML_NO_DATA_HEADER), items(nd), F.lit("</ul>"))).otherwise(F.lit("")),
        F.when(F.size(ed) > 0, F.concat(F.lit(S.HTML_ERROR_DATA_HEADER), items(ed), F.lit("</ul>"))).otherwise(F.lit("")),
    )
    subject = F.when(sentinel, _fill(S.HTML_SUBJECT_NO_CHECKS, date)).otherwise(_fill(S.HTML_SUBJECT_ALERT, date))
    return (
        stored.filter((F.size(nd) > 0) | (F.size(ed) > 0))
        .withColumn("alert_date", date)
        .withColumn("subject", subject)
        .withColumn("html", F.when(sentinel, h1).otherwise(body))
    )
