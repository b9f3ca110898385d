"""Reviews of the append-only audit log of cell changes.

A record appended twice (equal in all six columns) counts once except in the
full history.  Values are compared as logged text: '150' and '150.0' differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.indexing import with_row_index

AUDIT_COLUMNS = ("user", "timestamp", "row_id", "column_name", "old_value", "new_value")


def audit_history(audit: DataFrame) -> DataFrame:
    """Every record, newest first, ranked from 1, with the record count on each row.

    Order: timestamp descending, then row_id, column_name, user, old_value and
    new_value ascending with nulls first.  The ranking is a distributed sort
    plus per-range offsets, not a single-task window.
    """
    order = [F.desc("timestamp"), F.asc("row_id"), F.asc("column_name"),
             F.asc_nulls_first("user"), F.asc_nulls_first("old_value"),
             F.asc_nulls_first("new_value")]
    ranked = with_row_index(audit.select(*AUDIT_COLUMNS), order, "rank", start=1,
                            total_name="total")
    return ranked.select("rank", *AUDIT_COLUMNS, "total")


AUDIT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, row_id, column_name, "user" NULLS FIRST,
                          old_value NULLS FIRST, new_value NULLS FIRST) AS rank,
       "user", "timestamp", row_id, column_name, old_value, new_value,
       count(*) OVER () AS total
FROM audit_log
"""


def audit_user_activity(audit: DataFrame) -> DataFrame:
    """Per user and day: distinct records, distinct cells and distinct rows changed."""
    distinct = audit.select(*AUDIT_COLUMNS).distinct().withColumn("day", F.to_date("timestamp"))
    return distinct.groupBy("user", "day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("row_id", "column_name").alias("cells"),
        F.count_distinct("row_id").alias("records"),
    )


AUDIT_USER_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM audit_log)
SELECT "user", CAST("timestamp" AS DATE) AS day, count(*) AS changes,
       count(DISTINCT (row_id, column_name)) AS cells, count(DISTINCT row_id) AS records
FROM d GROUP BY 1, 2
"""


def audit_cell_history(audit: DataFrame, as_of: str = "2024-06-30 23:59:59") -> DataFrame:
    """Per edited cell, as of ``as_of``: change count, last change time and the value then.

    When several records share the last time with different values the value
    is null and ``ambiguous`` is true.  Two aggregations: per (cell, time),
    then per cell, each combining partial results before the shuffle.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    distinct = audit.select(*AUDIT_COLUMNS).where(F.col("timestamp") <= cutoff).distinct()
    per_time = distinct.groupBy("row_id", "column_name", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct("new_value")
         + F.max(F.col("new_value").isNull().cast("int"))).alias("values"),
        F.min("new_value").alias("value"),
    )
    per_cell = per_time.groupBy("row_id", "column_name").agg(
        F.sum("n").cast("bigint").alias("changes"),
        F.max(F.struct("timestamp", "values", "value")).alias("last"),
    )
    ambiguous = F.col("last.values") > 1
    return per_cell.select(
        "row_id", "column_name", "changes", F.col("last.timestamp").alias("last_at"),
        F.when(ambiguous, F.lit(None).cast("string")).otherwise(F.col("last.value")).alias("value"),
        ambiguous.alias("ambiguous"))


AUDIT_CELL_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM audit_log WHERE "timestamp" <= TIMESTAMP '2024-06-30 23:59:59'),
c AS (SELECT row_id, column_name, count(*) AS changes, max("timestamp") AS last_at FROM d GROUP BY 1, 2),
l AS (SELECT c.row_id, c.column_name, c.changes, c.last_at,
             count(DISTINCT coalesce(d.new_value, chr(0) || 'null')) AS nv, min(d.new_value) AS v
      FROM c JOIN d ON c.row_id = d.row_id AND c.column_name = d.column_name AND d."timestamp" = c.last_at
      GROUP BY 1, 2, 3, 4)
SELECT row_id, column_name, changes, last_at, CASE WHEN nv > 1 THEN NULL ELSE v END AS value, nv > 1 AS ambiguous
FROM l
"""
