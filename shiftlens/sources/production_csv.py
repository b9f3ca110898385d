"""Loading production CSV files: each by its own header, typed, with dense row ids.

Every field is text first.  The missing-value tokens become null, quoted or
not, and only then are values cast, so ``None`` never becomes a downtime reason
and ``150.0`` loads into an integer column.  Row ids come from the numbers of
the records in their files, so no row is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.schema import MISSING_TOKENS, SHIFT_OUTPUT_SCHEMA
from shiftlens.sources.csv_records import csv_records
from shiftlens.sources.tables import stored

PRODUCTION_TYPES = {f.name: f.dataType.simpleString() for f in SHIFT_OUTPUT_SCHEMA}
FIELD_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
KINDS = {"timestamp_ntz": "date", "bigint": "whole number", "double": "number"}
BYTE_ORDER_MARK = "﻿"


def _fields(text: Column, n: int) -> Column:
    """The first ``n`` fields of a record as text; missing ones are null."""
    parsed = F.from_csv(F.regexp_replace(text, "\r$", ""), ", ".join(f"f{i} string" for i in range(n)), FIELD_OPTIONS)
    return F.array(*(parsed[f"f{i}"] for i in range(n)))


def _headers(files: DataFrame) -> DataFrame:
    """Per file, the column names in its header, the first record, and the number of rows in earlier files."""
    first = files.select("file", F.ltrim(F.col("first"), F.lit(BYTE_ORDER_MARK)).alias("header"), F.coalesce(
        F.sum(F.col("records") - 1).over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    first = stored(first, "csv_headers")
    # No header has more fields than commas and one.
    most = first.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","))))).first()[0]
    fields = first.withColumn("names", _fields(F.col("header"), (most or 0) + 1))
    # Narrower headers end in nulls; a column without a name keeps its place.
    last = F.array_max(F.transform("names", lambda name, i: F.when(name.isNotNull(), i + 1)))
    return fields.withColumn("names", F.slice("names", 1, F.coalesce(last, F.lit(0))))


def _typed(value: Column, name: str, date_format: str | None) -> Column:
    """The text ``value`` in the type of column ``name``; null if it cannot be read."""
    dtype = PRODUCTION_TYPES.get(name, "string")
    if dtype == "timestamp_ntz":
        return (F.try_to_timestamp(value, F.lit(date_format)) if date_format else value.try_cast(dtype)).cast(dtype)
    if dtype == "bigint":
        number = value.try_cast("double")
        parsed = F.coalesce(value.try_cast("bigint"), F.when(number == F.floor(number), number.cast("bigint")))
        # Text like 150.7 casts to a whole number, but is none.
        return F.when(number == F.floor(number), parsed)
    return value.try_cast("double") if dtype == "double" else value


def _checked(names: list[str]) -> Column:
    """The typed cells t0, t1, ... of a row as one struct; fails if one is null but its text (c0, c1, ...) is not."""
    unread, value = F, F
    for i, name in enumerate(names):
        kind = KINDS.get(PRODUCTION_TYPES.get(name))
        if kind:
            bad = F.col(f"t{i}").isNull() & F.col(f"c{i}").isNotNull()
            unread, value = unread.when(bad, f"{kind} in column {name}"), value.when(bad, F.col(f"c{i}"))
    own = F.struct(*(F.col(f"t{i}").alias(name) for i, name in enumerate(names)))
    if unread is F:
        return own
    # One message for the whole row: one per column makes code that Java does not compile.
    failure = F.raise_error(F.concat(F.lit("unreadable "), unread, F.lit(" of "), F.col("file"), F.lit(": "), value))
    return F.when(unread.isNull(), own).otherwise(failure)


def load_production(spark: SparkSession, path: str, tokens=MISSING_TOKENS, lenient: bool = False,
                    date_format: str | None = None) -> DataFrame:
    """Read the production CSV files at ``path`` into one typed table with ``Row_ID``.

    Row ids are dense from 0: files by path, then in file order.  Columns are
    matched by each file's own header; one that a file lacks is null there, and
    columns unknown to the production table pass through as text.  An
    unreadable date or number fails the job and names the file; with
    ``lenient``, such cells become null.  Records with more fields than their
    header fail either way.
    """
    records, files = csv_records(spark, path)
    headers = stored(_headers(files), "csv_names")
    found = {r["name"] for r in headers.select(F.explode("names").alias("name"))
             .where("name is not null").distinct().collect()}
    names = [n for n in PRODUCTION_TYPES if n in found] + sorted(found - set(PRODUCTION_TYPES))
    widest = headers.agg(F.max(F.size("names"))).first()[0] or 0

    places = headers.select("file", "earlier", F.size("names").alias("width"), F.array(
        *(F.array_position("names", F.lit(n)).cast("int") - 1 for n in names)).cast("array<int>").alias("places"))
    rows = records.where("record > 0").join(F.broadcast(places), "file").select(
        "file", (F.col("earlier") + F.col("record") - 1).alias("_row"), "width", "places",
        _fields(F.col("text"), widest + 1).alias("fields"))
    # The largest field beyond the header is null only if all of them are.
    surplus = F.array_max(F.slice("fields", F.col("width") + 1, widest + 1)).isNotNull()
    checked = F.when(surplus, F.raise_error(F.concat(F.lit("more fields than in the header of "), F.col("file")))
                     .cast("array<string>")).otherwise(F.col("fields"))
    rows = rows.withColumn("fields", F.transform(checked, lambda f: F.when(~f.isin(*tokens), f)))
    cells = rows.select("file", "_row", *(F.get("fields", F.get("places", F.lit(i))).alias(f"c{i}") for i in range(len(names))))
    typed = cells.select("*", *(_typed(F.col(f"c{i}"), n, date_format).alias(f"t{i}") for i, n in enumerate(names)))
    if lenient or not names:
        return typed.select(F.col("_row").alias("Row_ID"), *(F.col(f"t{i}").alias(n) for i, n in enumerate(names)))
    return typed.select(F.col("_row").alias("Row_ID"), _checked(names).alias("own")).select("Row_ID", "own.*")
