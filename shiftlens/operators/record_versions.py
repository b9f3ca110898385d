"""Versions of shift records: the curated table, states as of a time, and what changed between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.columns import week_end
from shiftlens.operators.edits import COMPARED_COLUMNS, RECORD_KEY, changed_cells
from shiftlens.operators.quality import distinct_records, form_key_udf, newest_deliveries
from shiftlens.schema import ACTUAL, MISSING_TOKENS, SHIFT_OUTPUT_COLUMNS
from shiftlens.sources.tables import stored


def one_spelling(rows: DataFrame, column: str) -> DataFrame:
    """Write equal labels of a column alike, in their commonest spelling.

    Labels are equal if they differ only in Unicode form, upper and lower case,
    and spaces around or repeated within them.  Of equally common spellings the
    first in ascending order is taken.  Only the distinct labels leave the JVM.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("label")).agg(F.count("*").alias("n"))
    # The helper trims all white space; only spaces are to go, so others are guarded.
    plain = F.concat(F.lit("|"), F.regexp_replace(F.trim("label"), " +", " "), F.lit("|"))
    keyed = counts.withColumn("same", form_key_udf()(plain))
    common = keyed.groupBy("same").agg(F.min(F.struct(-F.col("n"), F.col("label"))).alias("first"))
    spelling = stored(keyed.join(common, "same").select("label", F.col("first.label").alias("spelling")), "spellings")
    return rows.join(spelling, F.col(column) == F.col("label"), "left").withColumn(column, F.col("spelling")).select(rows.columns)


def curated_records(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every shift record once, in its newest version, with consistent labels.

    Shifts and downtime reasons take one spelling each, missing-value tokens
    among the reasons become null, and products take their catalog name.
    Records without a Date or Shift are all kept.  Curating the result again
    changes nothing.
    """
    reason = F.when(~F.col("Downtime_Reason").isin(*MISSING_TOKENS), F.col("Downtime_Reason"))
    records = stored(distinct_records(rows).withColumn("Downtime_Reason", reason), "distinct_records")
    labelled = one_spelling(one_spelling(records, "Shift"), "Downtime_Reason")
    names = catalog.select(F.col("Product_ID").alias("known_id"), F.col("Product_Name").alias("known_name"))
    named = labelled.join(names, F.col("Product_ID") == F.col("known_id"), "left").withColumn(
        "Product_Name", F.coalesce("known_name", "Product_Name"))
    return newest_deliveries(named.select(*SHIFT_OUTPUT_COLUMNS))


def snapshot(rows: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """The production table as it stood: of every record the newest version that arrived ``before`` a time.

    A record is a plant, line, production day and shift; rows that lack one of them are left out.
    """
    known = rows.where(F.lit(True) if before is None else F.col("loaded_at") < F.lit(before.isoformat(" ")).cast("timestamp_ntz"))
    keyed = known.withColumn("prod_day", F.to_date("Date")).dropna(subset=list(RECORD_KEY))
    newest = keyed.groupBy(*RECORD_KEY).agg(
        F.max_by(F.struct(*COMPARED_COLUMNS), F.struct("loaded_at", "entry_id")).alias("own"))
    return newest.select(*RECORD_KEY, "own.*")


def _checksums(state: DataFrame, side: str) -> DataFrame:
    """Per plant and month of production, the number of records and a checksum of them all."""
    return state.groupBy("plant_id", F.trunc("prod_day", "month").alias("month")).agg(
        F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*state.columns)).alias("sum")).alias(side))


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records added to a snapshot and cells changed in it since an older one.

    Both are compared by checksums first, per plant and month; only records of
    months that differ are joined.  Returns plant_id, Line_ID, prod_day, Shift,
    change ('added' or 'changed'), column_name, old_value and new_value, the
    last three null for added records.
    """
    months = _checksums(new, "new").join(_checksums(old, "old"), ["plant_id", "month"], "left")
    differ = stored(months.where(~F.col("new").eqNullSafe(F.col("old"))).select("plant_id", "month"), "changed_months")

    def within(state: DataFrame) -> DataFrame:
        return state.withColumn("month", F.trunc("prod_day", "month")).join(differ, ["plant_id", "month"], "left_semi").drop("month")

    before = within(old).select(*RECORD_KEY, F.struct(*COMPARED_COLUMNS).alias("old"))
    pairs = within(new).join(before, list(RECORD_KEY), "left")
    added = pairs.where("old is null").select(
        *RECORD_KEY, F.lit("added").alias("change"), *(F.lit(None).cast("string").alias(c) for c in
                                                       ("column_name", "old_value", "new_value")))
    both = pairs.where("old is not null").select(*RECORD_KEY, *(F.col(f"old.{c}").alias(f"o_{c}") for c in COMPARED_COLUMNS),
                                                 *(F.col(c).alias(f"n_{c}") for c in COMPARED_COLUMNS))
    cells = changed_cells(both, [*RECORD_KEY, F.lit("changed").alias("change")], COMPARED_COLUMNS, "o_", "n_")
    return added.unionByName(cells)


def weekly_restatements(rows: DataFrame, due_after_days: int = 2) -> DataFrame:
    """Per plant and week, how output changed after the week's report was due.

    ``reported`` is what was known so many days after the week's Sunday;
    ``restated`` is what is known now.  The difference is split into records
    that had not arrived (late) and records that changed (corrected).
    """
    def version(of: Column) -> Column:
        return F.max(F.when(of, F.struct("loaded_at", "entry_id", F.coalesce(F.col(ACTUAL), F.lit(0)).alias("output"))))

    dated = rows.where("Date is not null").withColumn("day", F.to_date("Date")).withColumn("week_end", week_end("day"))
    due = F.date_add("week_end", due_after_days).cast("timestamp_ntz")
    alone = F.when(F.col("Shift").isNull(), F.col("entry_id")).alias("alone")
    records = dated.groupBy("plant_id", "week_end", "Line_ID", "day", "Shift", alone).agg(
        version(F.col("loaded_at") < due)["output"].alias("reported"), version(F.lit(True))["output"].alias("restated"))
    late, change = F.col("reported").isNull(), F.col("restated") - F.col("reported")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return records.groupBy("plant_id", "week_end").agg(
        total(F.col("reported")).alias("reported"), total(F.when(late, F.col("restated"))).alias("late"),
        total(change).alias("corrected"), total(F.col("restated")).alias("restated"),
        F.count_if(late).alias("late_records"), F.count_if(change != 0).alias("corrected_records"))


# ---- Reference SQL (DuckDB) -------------------------------------------------

_TOKENS_SQL = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
_LABEL_SQL = "lower(regexp_replace(trim(nfc_normalize({0})), ' +', ' ', 'g'))"


def _spelling_sql(column: str) -> str:
    return f"""SELECT a.v, b.v AS spelling FROM (SELECT DISTINCT {column} AS v FROM e WHERE {column} IS NOT NULL) a
  JOIN (SELECT DISTINCT ON (k) k, v FROM (SELECT {_LABEL_SQL.format(column)} AS k, {column} AS v, count(*) AS n
        FROM e WHERE {column} IS NOT NULL GROUP BY 1, 2) ORDER BY k, n DESC, v) b ON b.k = {_LABEL_SQL.format('a.v')}"""


CURATED_SHIFT_RECORDS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (entry_id) * REPLACE (
             CASE WHEN Downtime_Reason NOT IN ({_TOKENS_SQL}) THEN Downtime_Reason END AS Downtime_Reason) FROM shift_output),
s AS ({_spelling_sql('Shift')}), r AS ({_spelling_sql('Downtime_Reason')}),
u AS (SELECT e.* REPLACE (s.spelling AS Shift, r.spelling AS Downtime_Reason, coalesce(c.Product_Name, e.Product_Name) AS Product_Name)
      FROM e LEFT JOIN s ON s.v = e.Shift LEFT JOIN r ON r.v = e.Downtime_Reason
      LEFT JOIN product_catalog c ON c.Product_ID = e.Product_ID)
SELECT * FROM u QUALIFY Date IS NULL OR Shift IS NULL OR row_number() OVER (
  PARTITION BY plant_id, Line_ID, CAST(Date AS DATE), Shift ORDER BY loaded_at DESC, entry_id DESC) = 1
"""


def _diff_sql(before: str) -> str:
    def text(side: str, c: str) -> str:
        return f"strftime({side}.Date, '%Y-%m-%d %H:%M:%S')" if c == "Date" else f"CAST({side}.{c} AS VARCHAR)"

    keys = ", ".join(f"n.{k}" for k in RECORD_KEY)
    same = " AND ".join(f"o.{k} = n.{k}" for k in RECORD_KEY)
    newest = """SELECT DISTINCT ON (plant_id, Line_ID, prod_day, Shift) * FROM r WHERE {0}
                ORDER BY plant_id, Line_ID, prod_day, Shift, loaded_at DESC, entry_id DESC"""
    return f"""
WITH r AS (SELECT *, CAST(Date AS DATE) AS prod_day FROM shift_output WHERE plant_id IS NOT NULL AND Line_ID IS NOT NULL
             AND Date IS NOT NULL AND Shift IS NOT NULL),
n AS ({newest.format('true')}), o AS ({newest.format(f"loaded_at < TIMESTAMP '{before}'")})
SELECT {keys}, 'added' AS change, NULL::VARCHAR AS column_name, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM n ANTI JOIN o ON {same}
""" + "".join(f"UNION ALL SELECT {keys}, 'changed', '{c}', {text('o', c)}, {text('n', c)} FROM n JOIN o ON {same} "
              f"WHERE n.{c} IS DISTINCT FROM o.{c}\n" for c in COMPARED_COLUMNS)


SNAPSHOT_DIFF_SQL = _diff_sql("2024-07-01 00:00:00")

WEEKLY_RESTATEMENTS_SQL = """
WITH d AS (SELECT *, CAST(Date AS DATE) AS day, CAST(date_trunc('week', CAST(Date AS DATE)) AS DATE) + 6 AS week_end,
                  CASE WHEN Shift IS NULL THEN entry_id END AS alone, coalesce(Actual_Production_Units, 0) AS output
           FROM shift_output WHERE Date IS NOT NULL),
n AS (SELECT DISTINCT ON (plant_id, Line_ID, day, Shift, alone) * FROM d
      ORDER BY plant_id, Line_ID, day, Shift, alone, loaded_at DESC, entry_id DESC),
o AS (SELECT DISTINCT ON (plant_id, Line_ID, day, Shift, alone) * FROM d WHERE loaded_at < CAST(week_end + 2 AS TIMESTAMP)
      ORDER BY plant_id, Line_ID, day, Shift, alone, loaded_at DESC, entry_id DESC),
j AS (SELECT n.plant_id, n.week_end, n.output AS now, o.output AS then_known
      FROM n LEFT JOIN o ON n.plant_id = o.plant_id AND n.Line_ID = o.Line_ID AND n.day = o.day
        AND n.Shift IS NOT DISTINCT FROM o.Shift AND n.alone IS NOT DISTINCT FROM o.alone)
SELECT plant_id, week_end, coalesce(sum(then_known), 0)::BIGINT AS reported,
       coalesce(sum(now) FILTER (WHERE then_known IS NULL), 0)::BIGINT AS late,
       coalesce(sum(now - then_known), 0)::BIGINT AS corrected, sum(now)::BIGINT AS restated,
       count(*) FILTER (WHERE then_known IS NULL) AS late_records, count(*) FILTER (WHERE now <> then_known) AS corrected_records
FROM j GROUP BY 1, 2
"""
