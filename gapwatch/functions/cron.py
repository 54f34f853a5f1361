"""Expected-gap schedules: a five-field cron dialect evaluated as Column expressions.

A schedule says when *missing* data is normal, e.g. ``* * * * 0,1`` for
weekends.  The dialect differs from POSIX cron in ways that matter:

* fields are minute, hour, day of month, month and weekday, and all five are
  ANDed (POSIX ORs day of month with weekday);
* weekdays count Saturday=0, Sunday=1 ... Friday=6, and 7 is not an alias;
* a field is ``*`` as a whole, or a comma list of ASCII-digit integers and
  inclusive ``a-b`` ranges (leading zeros allowed);
* any other list item (names, steps, signs, ``*`` inside a list, empty items,
  two hyphens, reversed ranges) never matches but spoils nothing else;
* the text splits on runs of Unicode whitespace; anything but exactly five
  fields, and NULL or empty schedules, never match.

Everything here is a native Spark expression, so matching runs inside the
JVM over whole tables; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, the set that separates schedule fields: ASCII controls
# tab..carriage return, the file/group/record/unit separators, space, NEL,
# no-break space, ogham space, en quad..hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CHARS = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
FIELD_PATTERN = "[^" + WHITESPACE_CHARS + "]+"

# Value range of each field, in field order: minute, hour, day of month,
# month, weekday (Saturday=0).
FIELD_RANGES = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 6))

_NUMBER = "^[0-9]+$"
_RANGE = "^[0-9]+-[0-9]+$"
# Any bound longer than this many digits is larger than every field value.
_MAX_DIGITS = 9
_BIG = 10**_MAX_DIGITS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bounded_int_sql(x: str) -> str:
    """SQL: an ASCII-digit string as an int, saturating at 10**9 so huge bounds stay comparable."""
    s = f"regexp_replace({x}, '^0+(?=[0-9])', '')"
    return f"(CASE WHEN length({s}) > {_MAX_DIGITS} THEN {_BIG} ELSE TRY_CAST({s} AS INT) END)"


def _item_match_sql(item: str, value: str) -> str:
    lo = _bounded_int_sql(f"substring_index({item}, '-', 1)")
    hi = _bounded_int_sql(f"substring_index({item}, '-', -1)")
    return (
        f"coalesce(({item} RLIKE '{_NUMBER}' AND {_bounded_int_sql(item)} = {value}) OR "
        f"({item} RLIKE '{_RANGE}' AND {lo} <= {value} AND {value} <= {hi}), false)"
    )


def field_match_sql(field: str, value: str) -> str:
    """SQL: does one cron field accept an integer value?  NULL field gives NULL."""
    return f"({field} = '*' OR exists(split({field}, ',', -1), cron_item -> {_item_match_sql('cron_item', value)}))"


def fields_sql(schedule: str) -> str:
    """SQL: the schedule split on runs of Unicode whitespace."""
    return f"regexp_extract_all({schedule}, r'{FIELD_PATTERN}', 0)"


def weekday_sql(ts: str) -> str:
    return f"(dayofweek({ts}) % 7)"


def match_on_fields_sql(fields: str, ts: str) -> str:
    values = (f"minute({ts})", f"hour({ts})", f"dayofmonth({ts})", f"month({ts})", weekday_sql(ts))
    parts = [f"size({fields}) = 5"] + [field_match_sql(f"get({fields}, {i})", v) for i, v in enumerate(values)]
    return "coalesce(" + " AND ".join(f"({p})" for p in parts) + f" AND {ts} IS NOT NULL, false)"


def day_match_sql(schedule: str, day: str) -> str:
    """SQL: do the day-of-month, month and weekday fields accept a calendar day?"""
    fs = fields_sql(schedule)
    parts = [
        f"size({fs}) = 5",
        field_match_sql(f"get({fs}, 2)", f"dayofmonth({day})"),
        field_match_sql(f"get({fs}, 3)", f"month({day})"),
        field_match_sql(f"get({fs}, 4)", weekday_sql(day)),
    ]
    return "coalesce(" + " AND ".join(f"({p})" for p in parts) + ", false)"


def item_is_valid(item: Column) -> Column:
    """True for an ASCII-digit integer or an ``a-b`` range with a <= b."""

    def by_size(digits: Column) -> Column:
        """Orders numbers of any length: without leading zeros, a longer one is larger."""
        plain = F.regexp_replace(digits, "^0+(?=[0-9])", "")
        return F.struct(F.length(plain).alias("length"), plain.alias("digits"))

    low, high = F.substring_index(item, "-", 1), F.substring_index(item, "-", -1)
    return item.rlike(_NUMBER) | (item.rlike(_RANGE) & (by_size(low) <= by_size(high)))


def bounded_int(digits: Column) -> Column:
    """An ASCII-digit string as an int, saturating at 10**9 so huge bounds stay comparable."""
    stripped = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    return F.when(F.length(stripped) > _MAX_DIGITS, F.lit(_BIG)).otherwise(stripped.try_cast("int"))


def item_low(item: Column) -> Column:
    """Lower bound of a numeric item (the number itself for a single value)."""
    return bounded_int(F.substring_index(item, "-", 1))


def item_high(item: Column) -> Column:
    """Upper bound of a numeric item (the number itself for a single value)."""
    return bounded_int(F.substring_index(item, "-", -1))


def cron_fields(schedule: str) -> Column:
    """Split a schedule column (name or SQL expression) on runs of Unicode whitespace."""
    return F.expr(fields_sql(schedule))


def cron_field_match(field: str, value: str) -> Column:
    """Does one cron field (SQL expression) accept an integer value (SQL expression)?"""
    return F.expr(field_match_sql(field, value))


def schedule_weekday(ts: Column | str) -> Column:
    """Weekday in the schedule numbering: Saturday=0, Sunday=1 ... Friday=6."""
    return F.dayofweek(_col(ts)) % 7


def match_sql(schedule: str, ts: str) -> str:
    """SQL text of ``cron_match`` for use inside larger SQL expressions."""
    return match_on_fields_sql(fields_sql(schedule), ts)


def cron_match(schedule: str, ts: str) -> Column:
    """Does ``schedule`` excuse the moment ``ts``?  Never NULL: unknowns are False.

    Both arguments are column names or SQL expressions.  The rule is parsed
    from one SQL text, which keeps planning cheap however often it is used.
    """
    return F.expr(match_on_fields_sql(fields_sql(schedule), ts))


def with_cron_match(df, schedule: str, ts: str, out: str, result: str | None = None):
    """Add column ``out``: does column ``schedule`` excuse the moment ``ts`` (SQL)?

    The schedule is split once into a helper column and every field is
    matched against it, so the regular expression runs once per row.
    ``result`` optionally wraps the match in SQL, e.g.
    ``"CASE WHEN {m} THEN 'MATCH' ELSE 'UNMATCH' END"``.
    """
    helper = f"_{out}_fields"
    m = match_on_fields_sql(helper, ts)
    expr = result.format(m=m) if result else m
    return df.withColumn(helper, F.expr(fields_sql(schedule))).withColumn(out, F.expr(expr)).drop(helper)


def cron_match_sql(schedule: str, ts: str) -> str:
    """The same matching rule as DuckDB SQL text, for reference queries in tests.

    ``schedule`` and ``ts`` are SQL expressions.  Weekday numbering maps
    DuckDB's Sunday=0 to Saturday=0 with ``(dayofweek + 1) % 7``.
    """

    def bint(x: str) -> str:
        return (
            f"(CASE WHEN length(ltrim({x}, '0')) > {_MAX_DIGITS} THEN {_BIG} "
            f"ELSE TRY_CAST({x} AS BIGINT) END)"
        )

    def field(f: str, v: str) -> str:
        lo = bint("split_part(x, '-', 1)")
        hi = bint("split_part(x, '-', 2)")
        item = (
            f"(regexp_full_match(x, '[0-9]+') AND {bint('x')} = {v}) OR "
            f"(regexp_full_match(x, '[0-9]+-[0-9]+') AND {lo} <= {v} AND {v} <= {hi})"
        )
        return f"({f} = '*' OR len(list_filter(string_split({f}, ','), lambda x: {item})) > 0)"

    fs = f"regexp_extract_all({schedule}, '{FIELD_PATTERN}')"
    values = (
        f"minute({ts})",
        f"hour({ts})",
        f"dayofmonth({ts})",
        f"month({ts})",
        f"((dayofweek({ts}) + 1) % 7)",
    )
    parts = [f"len({fs}) = 5"] + [field(f"{fs}[{i + 1}]", v) for i, v in enumerate(values)]
    return "coalesce(" + " AND ".join(f"({p})" for p in parts) + f" AND {ts} IS NOT NULL, false)"
