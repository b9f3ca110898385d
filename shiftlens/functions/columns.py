"""Column helpers shared by the operators.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlens.schema import MEASURE_ALIASES

# Text forms accepted for numbers in edits and uploads: optional minus, digits,
# optional '.digits'.  Integer columns accept only '.0' as a fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+(\.0)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: str | Column) -> Column:
    """BIGINT sum that skips nulls and gives 0 when nothing is summed."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("bigint")


def sum0_double(c: str | Column) -> Column:
    return F.coalesce(F.sum(col(c)).cast("double"), F.lit(0.0))


def measure_sums(names: Iterable[str]) -> list[Column]:
    """Aggregations for the named measures (``actual``, ``planned``, ...), null-safe.

    Integer measures stay BIGINT and kilogram measures DOUBLE.
    """
    out = []
    for name in names:
        source = MEASURE_ALIASES[name]
        if name in ("raw", "waste"):
            out.append(sum0_double(source).alias(name))
        else:
            out.append(sum0(source).alias(name))
    return out


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """``n / d`` as DOUBLE, or 0.0 when ``d`` is 0.  Never raises under ANSI mode."""
    n, d = col(numerator), col(denominator)
    return F.when(d == 0, F.lit(0.0)).otherwise(n.cast("double") / d.cast("double"))


def ratio_or_null(numerator: str | Column, denominator: str | Column) -> Column:
    """``n / d`` as DOUBLE, or null when ``d`` is 0 (used for shares)."""
    n, d = col(numerator), col(denominator)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(n.cast("double") / d.cast("double"))


def kpi_ratios(actual="actual", planned="planned", raw="raw", waste="waste",
               run="run", downtime="downtime") -> list[Column]:
    """efficiency, yield_rate and utilization over summed measures (ratios of sums)."""
    return [
        safe_div(actual, planned).alias("efficiency"),
        safe_div(col(raw) - col(waste), raw).alias("yield_rate"),
        safe_div(run, col(run) + col(downtime)).alias("utilization"),
    ]


def day_of(c: str | Column = "Date") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(c))


def week_end(day: str | Column) -> Column:
    """The Sunday on or after ``day``: weeks run Monday to Sunday, labelled by the Sunday."""
    return F.next_day(F.date_sub(col(day), 1), "Sun")


def day_start_literal(day) -> Column:
    """A folded TIMESTAMP_NTZ literal for midnight of ``day`` (a ``datetime.date``).

    Compared with a bare timestamp column it reaches the Parquet scan as a
    pushed filter.
    """
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def with_group_key(df, by):
    """``(df, keys)``: with no grouping keys, group by a constant column ``_all`` so
    joins between per-group results keep an equi-key."""
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def month_start(day: str | Column) -> Column:
    return F.trunc(col(day), "month")


def fmt_grouped(x: str | Column, decimals: int) -> Column:
    """Fixed decimals with comma thousands separators, rounding half to even."""
    return F.format_number(col(x), decimals)


def fmt_plain(x: str | Column, decimals: int) -> Column:
    """Fixed decimals without thousands separators."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", col(x), F.lit(pattern))


def fmt_percent(x: str | Column, decimals: int = 2) -> Column:
    """A ratio as a percentage: times 100, fixed decimals, '%', no separators."""
    return F.concat(fmt_plain(col(x) * 100, decimals), F.lit("%"))


def round_half_even(x: str | Column, places: int = 2) -> Column:
    """Round by scaling, rounding to the nearest integer with ties to even, and unscaling."""
    scale = float(10 ** places)
    return F.rint(col(x) * scale) / scale


def double_text(x: str | Column) -> Column:
    """A DOUBLE as shortest round-trip text with at least one fractional digit.

    Spark prints magnitudes outside [1e-3, 1e7) in scientific notation
    (``1.0E7``); those are expanded to plain digits (``10000000.0``).
    """
    c = col(x)
    s = c.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = F.startswith(mantissa, F.lit("-"))
    unsigned = F.regexp_replace(mantissa, "^-", "")
    digits_raw = F.regexp_replace(unsigned, r"\.", "")
    digits = F.regexp_replace(digits_raw, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n_digits = F.length(digits)
    int_len = exponent + 1
    big = F.when(
        n_digits <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - n_digits), F.lit(".0")),
    ).otherwise(
        F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."),
                 F.substr(digits, int_len + 1))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    expanded = F.when(exponent >= 0, big).otherwise(small)
    expanded = F.when(negative, F.concat(F.lit("-"), expanded)).otherwise(expanded)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c) | (F.abs(c) == float("inf")), s)
            .when(F.contains(s, F.lit("E")), expanded)
            .otherwise(s))


def typed_text(c: str | Column, data_type: str) -> Column:
    """Any typed cell as text: integers as digits, doubles via ``double_text``,
    timestamps ``yyyy-MM-dd HH:mm:ss``, strings unchanged."""
    if data_type == "double":
        return double_text(c)
    if data_type in ("timestamp", "timestamp_ntz"):
        return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")
    return col(c).cast("string")


def is_number_text(text: str | Column, data_type: str) -> Column:
    """True when ``text`` has the plain number form of the column type."""
    pattern = INTEGER_PATTERN if data_type == "bigint" else DECIMAL_PATTERN
    return col(text).rlike(pattern)


def parse_number_text(text: str | Column, data_type: str) -> Column:
    """Parse plain number text; null when it does not have the form or overflows."""
    t = col(text)
    if data_type == "bigint":
        return F.when(t.rlike(INTEGER_PATTERN),
                      F.regexp_replace(t, r"\.0$", "").try_cast("bigint"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, treating null as equal only to null."""
    return ~col(a).eqNullSafe(col(b))


# Chat intent vocabulary: prompts mentioning the assistant's abilities, then
# prompts asking about production data; anything else is casual conversation.
CAPABILITY_PHRASES = ("capabilities", "what can you do", "functionalities", "what are you")
DATA_KEYWORDS = ("summary", "kpi", "waste", "downtime", "product", "efficiency", "suggest",
                 "data", "analyze")


def _contains_any(text: Column, words: Iterable[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(text, F.lit(w))
    return cond


def classify_intent(content: str | Column,
                    capability_phrases: Iterable[str] = CAPABILITY_PHRASES,
                    data_keywords: Iterable[str] = DATA_KEYWORDS) -> Column:
    """'capabilities', 'data' or 'casual' by lower-cased substring match, first match wins."""
    c = col(content)
    lowered = F.lower(c)
    return (F.when(c.isNull(), F.lit("casual"))
            .when(_contains_any(lowered, capability_phrases), F.lit("capabilities"))
            .when(_contains_any(lowered, data_keywords), F.lit("data"))
            .otherwise(F.lit("casual")))
