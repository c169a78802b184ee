"""Expand RFC 5545 recurrence rules into the UTC days on which they occur.

Each rule is evaluated against every day since the series start, rather than iterated from one occurrence to the next.
A rule that never occurs, or occurs every second, therefore needs no more rows than any other.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from acreline.functions.recurrence import SERIES_START
from acreline.functions.text import ascii_upper

_WEEKDAYS = "MO TU WE TH FR SA SU"
_WEEKDAY = _WEEKDAYS.replace(" ", "|")
_UP_TO_53 = "[+-]?(0?[1-9]|[1-4][0-9]|5[0-3])"
_UP_TO_366 = "[+-]?(0{0,2}[1-9]|0?[1-9][0-9]|[12][0-9]{2}|3[0-5][0-9]|36[0-6])"

# Patterns for the values RFC 5545 allows in each scalar rule part, and in each item of a list-valued part.
_SCALAR_PART_PATTERNS = {
    "FREQ": "SECONDLY|MINUTELY|HOURLY|DAILY|WEEKLY|MONTHLY|YEARLY",
    "INTERVAL": "0*[1-9][0-9]{0,11}",
    "COUNT": "[0-9]{1,18}",
    "UNTIL": "[0-9]{8}(T([01][0-9]|2[0-3])[0-5][0-9]([0-5][0-9]|60)Z?)?",
    "WKST": _WEEKDAY,
}
_LIST_PART_PATTERNS = {
    "BYSECOND": "[0-5]?[0-9]|60",
    "BYMINUTE": "[0-5]?[0-9]",
    "BYHOUR": "[01]?[0-9]|2[0-3]",
    "BYDAY": f"({_UP_TO_53})?({_WEEKDAY})",
    "BYMONTHDAY": "[+-]?(0?[1-9]|[12][0-9]|3[01])",
    "BYYEARDAY": _UP_TO_366,
    "BYWEEKNO": _UP_TO_53,
    "BYMONTH": "0?[1-9]|1[0-2]",
    "BYSETPOS": _UP_TO_366,
}


def parse_rules(df: DataFrame, rule_col: str) -> DataFrame:
    """Parse each distinct value of ``rule_col`` into ``rule``, one column per rule part and an ``is_valid`` flag.

    Case, part order, surrounding whitespace and a leading 'RRULE:' are ignored.
    """
    patterns = _SCALAR_PART_PATTERNS | {
        name: f"({item})(,({item})(?![^,;]))*+"
        for name, item in _LIST_PART_PATTERNS.items()
    }
    grammar = "|".join(
        f"{name}=({pattern})(?![^;])" for name, pattern in patterns.items()
    )
    part_sql = {
        name: f"nullif(regexp_extract(text, ';{name}=([^;]*)'), '')"
        for name in patterns
    }
    int_array_exprs = [
        f"try_cast(split({part_sql[name]}, ',') AS array<int>) AS {name}"
        for name in _LIST_PART_PATTERNS
        if name != "BYDAY"
    ]
    return (
        df.selectExpr(f"{rule_col} AS rule")
        .distinct()
        .selectExpr(
            "rule",
            r"';' || regexp_replace(rule, r'(?iU)\A\s*(RRULE:)?|\s+\z', '') AS text",
        )
        .withColumn("text", ascii_upper("text"))
        .selectExpr(
            "rule",
            rf"text RLIKE r'\A(;({grammar}))++\z' AND text NOT RLIKE r'(;\w+=).*\1' AS is_well_formed",
            f"{part_sql['FREQ']} AS freq",
            f"coalesce(try_cast({part_sql['INTERVAL']} AS bigint), 1) AS every",
            f"try_cast({part_sql['COUNT']} AS bigint) AS count",
            f"{part_sql['UNTIL']} AS until",
            f"try_cast(regexp_replace({part_sql['UNTIL']}, '(....)(..)(..).*', '$1-$2-$3') AS date) AS last_date",
            f"instr('{_WEEKDAYS}', coalesce({part_sql['WKST']}, 'MO')) DIV 3 AS week_start",
            f"split(regexp_replace({part_sql['BYDAY']}, '[+]|(?<![0-9])0', ''), ',') AS byday",
            *int_array_exprs,
        )
        .selectExpr(
            "*",
            """is_well_formed AND freq IS NOT NULL
            AND (until IS NULL OR count IS NULL AND last_date IS NOT NULL)
            AND (byweekno IS NULL OR freq = 'YEARLY')
            AND (byyearday IS NULL OR freq NOT IN ('DAILY', 'WEEKLY', 'MONTHLY'))
            AND (bymonthday IS NULL OR freq <> 'WEEKLY')
            AND (concat_ws('', byday) NOT RLIKE '[0-9]' OR freq IN ('MONTHLY', 'YEARLY') AND byweekno IS NULL)
            AND (bysetpos IS NULL OR regexp_count(rule, '(?i)BY') > 1) AS is_valid""",
        )
    )


def expand_occurrences(
    df: DataFrame, rule_col: str, end_date: date, start: date = SERIES_START
) -> DataFrame:
    """Return each (rule, day) on which a valid rule occurs, from midnight of ``start`` through ``end_date``.

    The start counts as an occurrence only if it matches the rule.
    """
    # BYSETPOS is relative to whole periods, so expand the first and last years in full, padded by a week.
    padding = timedelta(weeks=1)
    date_bounds = f"DATE '{start.replace(month=1, day=1) - padding}', DATE '{end_date.replace(month=12, day=31) + padding}'"
    period_window = "PARTITION BY rule, period"
    matches_setpos = _matches_part_sql(
        "bysetpos", "n_before + i + 1", "n_before + i - n_in_period"
    )
    until_seconds = "unix_date(last_date) * 86400L + " + " + ".join(
        f"coalesce(try_cast(substr(until, {position}, 2) AS int), {default}) * {seconds}"
        for position, default, seconds in ((10, 23, 3600), (12, 59, 60), (14, 59, 1))
    )
    return (
        parse_rules(df, rule_col)
        .selectExpr(
            "*",
            "decode(freq, 'SECONDLY', 1, 'MINUTELY', 60, 'HOURLY', 3600, 86400) AS unit",
        )
        .selectExpr("*", f"explode(if(is_valid, sequence({date_bounds}), NULL)) AS day")
        .selectExpr(
            "*",
            f"{_period_index_sql(start)} AS period",
            "date_add(day, int(3 - pmod(weekday(day) - week_start, 7))) AS midweek",
        )
        .filter(_matches_day_sql(start))
        .selectExpr(
            "*", f"{_UNIT_STARTS_SQL} AS units", f"{_TIME_OFFSETS_SQL} AS moments"
        )
        .selectExpr(
            "*",
            f"(row_number() OVER ({period_window} ORDER BY day) - 1L) * size(moments) AS n_before",
            f"count(*) OVER ({period_window}) * size(moments) AS n_in_period",
        )
        .selectExpr(
            "rule",
            "day",
            "count",
            "until",
            "last_date",
            "size(units) AS n_units",
            "array_min(units) AS first_unit",
            f"filter(moments, (t, i) -> {matches_setpos}) AS kept",
        )
        .filter(
            f"day BETWEEN DATE '{start}' AND DATE '{end_date}' AND n_units > 0 AND size(kept) > 0"
        )
        .selectExpr(
            "*",
            "sum(n_units * size(kept)) OVER (PARTITION BY rule ORDER BY day) - n_units * size(kept) AS n_earlier",
        )
        .filter("count IS NULL OR n_earlier < count")
        .filter(
            f"until IS NULL OR unix_date(day) * 86400L + first_unit + array_min(kept) <= {until_seconds}"
        )
        .select("rule", "day")
    )


def _matches_part_sql(part: str, *values: str) -> str:
    """Build a SQL predicate: the list part is absent or contains one of ``values``. Negatives count from the end."""
    return f"({part} IS NULL OR arrays_overlap({part}, array({', '.join(values)})))"


def _period_index_sql(start: date) -> str:
    """Build SQL for the index of a day's period (year, month, week or day), relative to the period of ``start``."""
    return f"""CASE freq
        WHEN 'YEARLY' THEN year(day) - {start.year}
        WHEN 'MONTHLY' THEN (year(day) - {start.year}) * 12 + month(day) - {start.month}
        WHEN 'WEEKLY' THEN floor((datediff(day, DATE '{start}') + pmod({start.weekday()} - week_start, 7)) / 7)
        ELSE datediff(day, DATE '{start}') END"""


def _matches_day_sql(start: date) -> str:
    """Build a SQL predicate: the day matches all day-level rule parts. A rule with none derives them from ``start``."""

    def days_left_in_year(day: str) -> str:
        return f"datediff(make_date(year({day}), 12, 31), {day})"

    weekday = f"substr('{_WEEKDAYS}', 3 * weekday(day) + 1, 2)"
    days_left_in_month = "datediff(last_day(day), day)"
    is_month_relative = "freq = 'MONTHLY' OR bymonth IS NOT NULL"
    nth_weekday = f"((if({is_month_relative}, dayofmonth(day), dayofyear(day)) + 6) DIV 7) || {weekday}"
    nth_last_weekday = f"(-1 - if({is_month_relative}, {days_left_in_month}, {days_left_in_year('day')}) DIV 7) || {weekday}"
    matches_start = f"""CASE freq
        WHEN 'YEARLY' THEN dayofmonth(day) = {start.day} AND (bymonth IS NOT NULL OR month(day) = {start.month})
        WHEN 'MONTHLY' THEN dayofmonth(day) = {start.day}
        WHEN 'WEEKLY' THEN weekday(day) = {start.weekday()} ELSE true END"""
    conditions = [
        "(unit < 86400 OR pmod(period, every) = 0)",
        _matches_part_sql("bymonth", "month(day)"),
        _matches_part_sql(
            "byweekno",
            "(dayofyear(midweek) + 6) DIV 7",
            f"-1 - {days_left_in_year('midweek')} DIV 7",
        ),
        _matches_part_sql(
            "byyearday", "dayofyear(day)", f"-1 - {days_left_in_year('day')}"
        ),
        _matches_part_sql(
            "bymonthday", "dayofmonth(day)", f"-1 - {days_left_in_month}"
        ),
        _matches_part_sql("byday", weekday, nth_weekday, nth_last_weekday),
        f"(byday IS NOT NULL OR coalesce(byweekno, byyearday, bymonthday) IS NOT NULL OR {matches_start})",
    ]
    return " AND ".join(conditions)


# Start of each matching hour, minute or second, in seconds since midnight. Daily and coarser rules have one unit a day.
_UNIT_STARTS_SQL = f"""if(unit = 86400, array(0), filter(sequence(0, 86399, unit), t ->
    pmod((period * 86400 + t) DIV unit, every) = 0 AND {_matches_part_sql("byhour", "t DIV 3600")}
    AND (unit > 60 OR {_matches_part_sql("byminute", "t DIV 60 % 60")}) AND (unit > 1 OR {_matches_part_sql("bysecond", "t % 60")})))"""

# Offset of each occurrence from the start of its unit, in seconds.
_TIME_OFFSETS_SQL = """array_sort(array_distinct(flatten(transform(coalesce(if(unit > 3600, byhour, NULL), array(0)), h ->
    flatten(transform(coalesce(if(unit > 60, byminute, NULL), array(0)), m ->
        transform(coalesce(if(unit > 1, bysecond, NULL), array(0)), s -> h * 3600 + m * 60 + s)))))))"""
