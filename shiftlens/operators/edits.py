"""Cell edits: validation, batch-ordered application, audit records, and record diffs.

An edit targets one cell ``(entry_id, column_name)`` with a new value as text
(null clears the cell).  Edits are validated against the table, then applied
batch by batch in ``batch_id`` order; within a batch the accepted edits touch
distinct cells, so the final value of a cell is its accepted edit with the
greatest ``batch_id``.  The value a batch replaces is the previous accepted
edit of the same cell, or the original value, so each audit record pairs an
accepted edit with its predecessor in a window over the cell instead of
replaying the table once per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import parse_number_text, typed_text
from shiftlens.operators.indexing import with_row_index
from shiftlens.schema import (
    ACTUAL, DOWNTIME, EDITABLE_COLUMNS, LOCKED_COLUMNS, PLANNED, RAW, RUN, SHIFT_OUTPUT_COLUMNS, WASTE,
)

TYPED_FIELD = {"bigint": "_long", "double": "_dbl", "string": "_str"}


def changed_cells(pairs: DataFrame, keys: Sequence[Column | str], columns: Sequence[str], old: str,
                   new: str) -> DataFrame:
    """Rows (*keys, column_name, old_value, new_value) for the cells of ``pairs`` that differ.

    Each column is there twice, with the prefixes ``old`` and ``new``.  Cells
    keep their types until the equal ones are gone; only the others become text.
    """
    types = {c: pairs.schema[old + c].dataType.simpleString() for c in columns}
    kinds = {c: t if t in ("bigint", "double", "timestamp_ntz", "timestamp") else "string" for c, t in types.items()}
    used = sorted(set(kinds.values()))

    def value(prefix: str, c: str) -> Column:
        return F.struct(*((F.col(prefix + c) if k == kinds[c] else F.lit(None)).cast(k).alias(k) for k in used))

    def text(side: str) -> Column:
        return F.coalesce(*(typed_text(F.col(f"{side}.{k}"), k) for k in used))

    cells = F.array(*(F.when(~F.col(old + c).eqNullSafe(F.col(new + c)), F.struct(
        F.lit(c).alias("column_name"), value(old, c).alias("_old"), value(new, c).alias("_new"))) for c in columns))
    changed = pairs.select(*keys, F.inline(F.array_compact(cells)))
    return changed.select(*changed.columns[:-2], text("_old").alias("old_value"), text("_new").alias("new_value"))


def distinct_records(table: DataFrame) -> DataFrame:
    """The table with one row per entry_id (repeats of an entry_id are identical)."""
    return table.dropDuplicates(["entry_id"])


def _columns_of(data_type: str) -> list[str]:
    return [c for c, t in EDITABLE_COLUMNS.items() if t == data_type]


def _form_ok(column_name: Column, value: Column) -> Column:
    """True when ``value`` reads as the type of the named editable column
    (plain number text that fits the type; any text for text columns)."""
    return (F.when(column_name.isin(_columns_of("bigint")),
                   parse_number_text(value, "bigint").isNotNull())
            .when(column_name.isin(_columns_of("double")),
                  parse_number_text(value, "double").isNotNull())
            .otherwise(F.lit(True)))


def classify_edits(edits: DataFrame, table: DataFrame) -> DataFrame:
    """Every edit with ``cause``: null when accepted, else the first failed rule among
    unknown_column, locked, unknown_row, bad_value, conflict."""
    # Existence of the edited records only: semi-join the table's ids with the
    # (much smaller) set of edited ids before de-duplicating.
    edited = edits.select("entry_id").distinct()
    known = (table.select("entry_id").join(edited, "entry_id", "left_semi").distinct()
             .withColumnRenamed("entry_id", "_known_id"))
    cell = ["batch_id", "entry_id", "column_name"]
    # Edits per cell and batch, counted with a (map-side combined) aggregation.
    per_cell = edits.groupBy(*cell).agg(F.count(F.lit(1)).alias("_cell_edits"))
    joined = (edits.join(per_cell, cell, "left")
              .join(known, F.col("entry_id") == F.col("_known_id"), "left"))
    conflict = F.col("_cell_edits") > 1
    cause = (F.when(~F.col("column_name").isin(*SHIFT_OUTPUT_COLUMNS), F.lit("unknown_column"))
             .when(F.col("column_name").isin(*LOCKED_COLUMNS), F.lit("locked"))
             .when(F.col("_known_id").isNull(), F.lit("unknown_row"))
             .when(F.col("new_value").isNotNull()
                   & ~_form_ok(F.col("column_name"), F.col("new_value")), F.lit("bad_value"))
             .when(conflict, F.lit("conflict")))
    return joined.withColumn("cause", cause).drop("_known_id", "_cell_edits")


def rejected_edits(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("cause").isNotNull()).select(
        "edit_id", "batch_id", "entry_id", "column_name", "cause")


def typed_edits(classified: DataFrame) -> DataFrame:
    """Accepted edits with the new value parsed into ``_long``, ``_dbl`` or ``_str``."""
    acc = classified.where(F.col("cause").isNull())
    ints, dbls = _columns_of("bigint"), _columns_of("double")
    v, name = F.col("new_value"), F.col("column_name")
    return acc.select(
        "edit_id", "batch_id", "entry_id", "column_name", "new_value", "edited_by", "edited_at",
        F.when(name.isin(ints), parse_number_text(v, "bigint")).alias("_long"),
        F.when(name.isin(dbls), parse_number_text(v, "double")).alias("_dbl"),
        F.when(~name.isin(*ints, *dbls), v).alias("_str"),
    )


def apply_edits(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """The table after all accepted edits, one row per entry_id, every column.

    The last accepted edit of each cell is found per cell, pivoted to one row
    per edited record and left-joined onto the table; the struct it carries
    keeps "set to null" apart from "not edited".
    """
    last = accepted.groupBy("entry_id", "column_name").agg(
        F.max_by(F.struct("_long", "_dbl", "_str"), "batch_id").alias("_last"))
    wide = last.groupBy("entry_id").pivot("column_name", list(EDITABLE_COLUMNS)) \
        .agg(F.first("_last"))
    wide = wide.select("entry_id", *[F.col(c).alias(f"_edit_{c}") for c in EDITABLE_COLUMNS])
    base = distinct_records(table)
    joined = base.join(wide, "entry_id", "left")
    out = []
    for c in base.columns:
        if c in EDITABLE_COLUMNS:
            field = TYPED_FIELD[EDITABLE_COLUMNS[c]]
            edit = F.col(f"_edit_{c}")
            out.append(F.when(edit.isNotNull(), edit[field]).otherwise(F.col(c))
                       .cast(base.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def apply_row_changes(table: DataFrame, inserted: DataFrame | None = None,
                      deleted_ids: DataFrame | None = None, key: str = "entry_id") -> DataFrame:
    """Remove deleted records and add inserted ones, which take ids above the current maximum.

    ``inserted`` carries the table's columns except ``key``; its rows get dense
    new ids in their given order of the remaining columns.  ``deleted_ids``
    holds the ``key`` values to remove (an anti-join, so any number of them).
    """
    out = table
    if deleted_ids is not None:
        out = out.join(deleted_ids.select(key).distinct(), key, "left_anti")
    if inserted is not None:
        top = table.agg(F.max(key)).first()[0]
        start = 0 if top is None else top + 1
        others = [c for c in table.columns if c != key]
        numbered = with_row_index(inserted.select(*others), others, key, start=start)
        out = out.unionByName(numbered.select(*table.columns))
    return out


def _original_cell(column_name: Column, data_type: str, present: Sequence[str]) -> Column:
    """The original value of the named cell, for columns of ``data_type`` in ``present``."""
    expr = F.lit(None)
    for c in [c for c in _columns_of(data_type) if c in present]:
        expr = F.when(column_name == c, F.col(c)).otherwise(expr)
    return expr


def audit_changes(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """One audit record per accepted edit that changes its cell's current value.

    ``old_value``/``new_value`` are the typed values as text (integers as
    digits, doubles shortest round-trip with a fractional digit), null when null.
    """
    present = [c for c in EDITABLE_COLUMNS if c in table.columns]
    # Only the edited records are needed: semi-join on their ids before de-duplicating.
    edited_ids = accepted.select("entry_id").distinct()
    originals = (table.select("entry_id", *present)
                 .join(edited_ids, "entry_id", "left_semi")
                 .dropDuplicates(["entry_id"])
                 .withColumnRenamed("entry_id", "_eid"))
    with_orig = accepted.join(originals, F.col("entry_id") == F.col("_eid"), "left")
    name = F.col("column_name")
    with_orig = with_orig.select(
        "edit_id", "batch_id", "entry_id", "column_name", "edited_by", "edited_at",
        "_long", "_dbl", "_str",
        _original_cell(name, "bigint", present).cast("bigint").alias("_o_long"),
        _original_cell(name, "double", present).cast("double").alias("_o_dbl"),
        _original_cell(name, "string", present).cast("string").alias("_o_str"))
    same_cell = Window.partitionBy("entry_id", "column_name").orderBy("batch_id")
    staged = with_orig.withColumn("_prev", F.lag(F.struct("_long", "_dbl", "_str")).over(same_cell))

    def old(field: str) -> Column:
        return F.when(F.col("_prev").isNotNull(), F.col(f"_prev.{field}")).otherwise(F.col(f"_o{field}"))

    staged = staged.select("*", old("_long").alias("_p_long"), old("_dbl").alias("_p_dbl"),
                           old("_str").alias("_p_str"))
    ints, dbls = _columns_of("bigint"), _columns_of("double")
    changed = (F.when(name.isin(ints), ~F.col("_long").eqNullSafe(F.col("_p_long")))
               .when(name.isin(dbls), ~F.col("_dbl").eqNullSafe(F.col("_p_dbl")))
               .otherwise(~F.col("_str").eqNullSafe(F.col("_p_str"))))

    def as_text(prefix: str) -> Column:
        return (F.when(name.isin(ints), typed_text(F.col(f"{prefix}_long"), "bigint"))
                .when(name.isin(dbls), typed_text(F.col(f"{prefix}_dbl"), "double"))
                .otherwise(F.col(f"{prefix}_str")))

    return staged.where(changed).select(
        "batch_id", "edit_id", F.col("edited_by").alias("user"), F.col("edited_at").alias("timestamp"),
        F.col("entry_id").alias("row_id"), "column_name",
        as_text("_p").alias("old_value"), as_text("").alias("new_value"))


def diff_cells(old: DataFrame, new: DataFrame, key: str = "Row_ID",
               columns: Sequence[str] | None = None,
               include_row_changes: bool = False) -> DataFrame:
    """Cell-level differences between two snapshots of a table keyed by ``key``.

    One row ``(row_id, column_name, old_value, new_value)`` per compared cell
    whose values differ null-safely (typed comparison; values as text).  By
    default only rows present in both snapshots are compared; with
    ``include_row_changes`` added and removed rows produce a row per non-null
    cell, with the missing side null.
    """
    compared = [c for c in (columns or old.columns) if c != key]
    left = old.select(F.col(key).alias("_k"), *[F.col(c).alias(f"o_{c}") for c in compared])
    right = new.select(F.col(key).alias("_k2"), *[F.col(c).alias(f"n_{c}") for c in compared])
    how = "full" if include_row_changes else "inner"
    pairs = left.join(right, F.col("_k") == F.col("_k2"), how)
    return changed_cells(pairs, [F.coalesce("_k", "_k2").alias("row_id")], compared, "o_", "n_")


# Columns compared between successive deliveries of one shift record.
COMPARED_COLUMNS = ("Date", "Product_ID", "Product_Name", "Bag_Size_g", "Supervisor_ID",
                    "Machine_Operator_ID", PLANNED, ACTUAL, RAW, WASTE, RUN, DOWNTIME,
                    "Downtime_Reason", "Remarks")
RECORD_KEY = ("plant_id", "Line_ID", "prod_day", "Shift")


def correction_diffs(table: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """Cell differences between consecutive versions of each shift record.

    A record is keyed by plant, line, production day and shift; its versions
    are its distinct entry_ids ordered by loaded_at, then entry_id.
    """
    records = (distinct_records(table)
               .where(F.col("plant_id").isNotNull() & F.col("Line_ID").isNotNull()
                      & F.col("Date").isNotNull() & F.col("Shift").isNotNull())
               .withColumn("prod_day", F.to_date("Date")))
    versions = Window.partitionBy(*RECORD_KEY).orderBy("loaded_at", "entry_id")
    pairs = (records.select(*RECORD_KEY, F.col("entry_id").alias("old_entry_id"),
                            *(F.col(c).alias(f"o_{c}") for c in columns),
                            F.lead(F.struct("entry_id", *columns)).over(versions).alias("_next"))
             .where("_next is not null")
             .select("*", F.col("_next.entry_id").alias("new_entry_id"),
                     *(F.col(f"_next.{c}").alias(f"n_{c}") for c in columns)))
    return changed_cells(pairs, [*RECORD_KEY, "old_entry_id", "new_entry_id"], columns, "o_", "n_")


# ---- Reference SQL (DuckDB) -------------------------------------------------

_LOCKED_SQL = ", ".join(f"'{c}'" for c in LOCKED_COLUMNS)
_ALL_SQL = ", ".join(f"'{c}'" for c in SHIFT_OUTPUT_COLUMNS)
_INT_SQL = ", ".join(f"'{c}'" for c in _columns_of("bigint"))
_DBL_SQL = ", ".join(f"'{c}'" for c in _columns_of("double"))

CLASSIFIED_EDITS_SQL = f"""
SELECT e.*, CASE
  WHEN e.column_name NOT IN ({_ALL_SQL}) THEN 'unknown_column'
  WHEN e.column_name IN ({_LOCKED_SQL}) THEN 'locked'
  WHEN e.entry_id NOT IN (SELECT entry_id FROM shift_output) THEN 'unknown_row'
  WHEN e.new_value IS NOT NULL AND e.column_name IN ({_INT_SQL})
       AND NOT regexp_full_match(e.new_value, '-?[0-9]+(\\.0)?') THEN 'bad_value'
  WHEN e.new_value IS NOT NULL AND e.column_name IN ({_DBL_SQL})
       AND NOT regexp_full_match(e.new_value, '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_value'
  WHEN count(*) OVER (PARTITION BY e.batch_id, e.entry_id, e.column_name) > 1 THEN 'conflict'
  END AS cause
FROM cell_edits e
"""

VALIDATE_EDITS_SQL = f"""
SELECT edit_id, batch_id, entry_id, column_name, cause FROM ({CLASSIFIED_EDITS_SQL}) WHERE cause IS NOT NULL
"""


def _snapshot_sql() -> str:
    last = f"""SELECT DISTINCT ON (entry_id, column_name) entry_id, column_name, new_value
               FROM ({CLASSIFIED_EDITS_SQL}) WHERE cause IS NULL
               ORDER BY entry_id, column_name, batch_id DESC"""
    selects, joins = [], []
    for i, c in enumerate(SHIFT_OUTPUT_COLUMNS):
        if c in EDITABLE_COLUMNS:
            t = EDITABLE_COLUMNS[c]
            if t == "bigint":
                val = f"CAST(regexp_replace(j{i}.new_value, '\\.0$', '') AS BIGINT)"
            elif t == "double":
                val = f"CAST(j{i}.new_value AS DOUBLE)"
            else:
                val = f"j{i}.new_value"
            selects.append(f"CASE WHEN j{i}.entry_id IS NOT NULL THEN {val} ELSE t.{c} END AS {c}")
            joins.append(f"LEFT JOIN l j{i} ON j{i}.entry_id = t.entry_id AND j{i}.column_name = '{c}'")
        else:
            selects.append(f"t.{c}")
    return (f"WITH t AS (SELECT DISTINCT ON (entry_id) * FROM shift_output), l AS ({last})\n"
            f"SELECT {', '.join(selects)}\nFROM t {' '.join(joins)}")


EDITED_SNAPSHOT_SQL = _snapshot_sql()


def _apply_sql() -> str:
    orig_num = " ".join(f"WHEN a.column_name = '{c}' THEN CAST(t.{c} AS DOUBLE)"
                        for c in [*_columns_of("bigint"), *_columns_of("double")])
    orig_str = " ".join(f"WHEN a.column_name = '{c}' THEN t.{c}" for c in _columns_of("string"))
    return f"""
WITH t AS (SELECT DISTINCT ON (entry_id) * FROM shift_output),
a AS (SELECT *, CASE WHEN column_name IN ({_INT_SQL}) THEN CAST(regexp_replace(new_value, '\\.0$', '') AS DOUBLE)
                     WHEN column_name IN ({_DBL_SQL}) THEN CAST(new_value AS DOUBLE) END AS num,
             CASE WHEN column_name NOT IN ({_INT_SQL}, {_DBL_SQL}) THEN new_value END AS str
      FROM ({CLASSIFIED_EDITS_SQL}) WHERE cause IS NULL),
o AS (SELECT a.*, CASE {orig_num} END AS o_num, CASE {orig_str} END AS o_str,
             row_number() OVER (PARTITION BY a.entry_id, a.column_name ORDER BY a.batch_id) AS k,
             lag(num) OVER (PARTITION BY a.entry_id, a.column_name ORDER BY a.batch_id) AS l_num,
             lag(str) OVER (PARTITION BY a.entry_id, a.column_name ORDER BY a.batch_id) AS l_str
      FROM a JOIN t ON a.entry_id = t.entry_id),
p AS (SELECT *, CASE WHEN k > 1 THEN l_num ELSE o_num END AS p_num,
                CASE WHEN k > 1 THEN l_str ELSE o_str END AS p_str FROM o)
SELECT batch_id, edit_id, edited_by AS "user", edited_at AS "timestamp", entry_id AS row_id, column_name,
  CASE WHEN column_name IN ({_INT_SQL}) THEN CAST(CAST(p_num AS BIGINT) AS VARCHAR)
       WHEN column_name IN ({_DBL_SQL}) THEN CAST(p_num AS VARCHAR) ELSE p_str END AS old_value,
  CASE WHEN column_name IN ({_INT_SQL}) THEN CAST(CAST(num AS BIGINT) AS VARCHAR)
       WHEN column_name IN ({_DBL_SQL}) THEN CAST(num AS VARCHAR) ELSE str END AS new_value
FROM p
WHERE CASE WHEN column_name IN ({_INT_SQL}, {_DBL_SQL}) THEN num IS DISTINCT FROM p_num
           ELSE str IS DISTINCT FROM p_str END
"""


APPLY_EDIT_BATCHES_SQL = _apply_sql()


def _diff_sql() -> str:
    def txt(prefix: str, c: str) -> str:
        if c == "Date":
            return f"strftime({prefix}.{c}, '%Y-%m-%d %H:%M:%S')"
        return f"CAST({prefix}.{c} AS VARCHAR)"

    parts = [
        f"SELECT v.plant_id, v.Line_ID, v.prod_day, v.Shift, v.entry_id AS old_entry_id, "
        f"w.entry_id AS new_entry_id, '{c}' AS column_name, {txt('v', c)} AS old_value, "
        f"{txt('w', c)} AS new_value FROM v JOIN v w ON w.plant_id = v.plant_id AND w.Line_ID = v.Line_ID "
        f"AND w.prod_day = v.prod_day AND w.Shift = v.Shift AND w.k = v.k + 1 "
        f"WHERE v.{c} IS DISTINCT FROM w.{c}"
        for c in COMPARED_COLUMNS
    ]
    return ("WITH r AS (SELECT DISTINCT ON (entry_id) *, CAST(Date AS DATE) AS prod_day FROM shift_output "
            "WHERE plant_id IS NOT NULL AND Line_ID IS NOT NULL AND Date IS NOT NULL AND Shift IS NOT NULL),\n"
            "v AS (SELECT *, row_number() OVER (PARTITION BY plant_id, Line_ID, prod_day, Shift "
            "ORDER BY loaded_at, entry_id) AS k FROM r)\n" + "\nUNION ALL\n".join(parts))


CORRECTION_DIFFS_SQL = _diff_sql()
