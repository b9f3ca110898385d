"""Record checks: physical plausibility, catalog consistency and arrival delays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.schema import ACTUAL, DOWNTIME, PLANNED, RAW, RUN, WASTE

NON_NEGATIVE_COLUMNS = ("Bag_Size_g", PLANNED, ACTUAL, RAW, WASTE, RUN, DOWNTIME)
MINUTES_PER_DAY = 1440


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row per entry_id (repeats of an entry_id are identical copies)."""
    return rows.dropDuplicates(["entry_id"])


def newest_deliveries(rows: DataFrame) -> DataFrame:
    """Each shift record once, in its newest delivery.

    Deliveries with the same plant, line, calendar date and Shift are versions
    of one record; without a Date or Shift a delivery is a record of its own.
    """
    alone = F.when(F.col("Date").isNull() | F.col("Shift").isNull(), F.col("entry_id"))
    versions = Window.partitionBy("plant_id", "Line_ID", F.to_date("Date"), "Shift", alone).orderBy(
        F.desc("loaded_at"), F.desc("entry_id"))
    return rows.withColumn("_version", F.row_number().over(versions)).where("_version = 1").drop("_version")


def record_checks(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each record with ``checks``: the array of failed check names (empty when clean).

    Checks: null_date, null_shift, negative_value, waste_above_raw,
    time_over_day, unknown_product.
    """
    known = catalog.select(F.col("Product_ID").alias("_catalog_id")).distinct()
    records = distinct_records(rows).join(
        known, F.col("Product_ID") == F.col("_catalog_id"), "left")
    negative = F.lit(False)
    for c in NON_NEGATIVE_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    checks = [
        ("null_date", F.col("Date").isNull()),
        ("null_shift", F.col("Shift").isNull()),
        ("negative_value", negative),
        ("waste_above_raw", F.coalesce(F.col(WASTE) > F.col(RAW), F.lit(False))),
        ("time_over_day", F.coalesce((F.col(RUN) + F.col(DOWNTIME)) > MINUTES_PER_DAY, F.lit(False))),
        ("unknown_product", F.col("_catalog_id").isNull()),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return records.withColumn("checks", failed).drop("_catalog_id")


def failed_checks(checked: DataFrame) -> DataFrame:
    """One row per record and failed check."""
    return checked.select("entry_id", "plant_id", F.explode("checks").alias("check"))


VALIDATE_SHIFT_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (entry_id) * FROM shift_output),
c AS (
  SELECT entry_id, plant_id, 'null_date' AS "check" FROM r WHERE Date IS NULL
  UNION ALL SELECT entry_id, plant_id, 'null_shift' FROM r WHERE Shift IS NULL
  UNION ALL SELECT entry_id, plant_id, 'negative_value' FROM r
    WHERE Bag_Size_g < 0 OR Planned_Production_Units < 0 OR Actual_Production_Units < 0
       OR Raw_Material_Used_kg < 0 OR Waste_Weight_kg < 0 OR Total_Time_Run_Minutes < 0 OR Downtime_Minutes < 0
  UNION ALL SELECT entry_id, plant_id, 'waste_above_raw' FROM r WHERE Waste_Weight_kg > Raw_Material_Used_kg
  UNION ALL SELECT entry_id, plant_id, 'time_over_day' FROM r WHERE Total_Time_Run_Minutes + Downtime_Minutes > 1440
  UNION ALL SELECT entry_id, plant_id, 'unknown_product' FROM r
    WHERE Product_ID IS NULL OR Product_ID NOT IN (SELECT Product_ID FROM product_catalog))
SELECT * FROM c
"""


def form_key_udf():
    """Arrow-batched UDF: Unicode NFC, trimmed of white space at both ends, lower-cased.

    The function is built inside this call so it is shipped to the Python
    workers by value (standard library and pandas only) and the workers need
    not import this package.
    """
    normalize = unicodedata.normalize

    def form_key(text: pd.Series) -> pd.Series:
        return text.map(lambda s: None if s is None else normalize("NFC", s).strip().lower())

    return F.pandas_udf(form_key, T.StringType())


def catalog_mismatches(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed product names that differ from the catalog name of their product id.

    Rows are first reduced to one row per (Product_ID, typed name) with their
    counts, so the Unicode normalisation helper runs only on those few
    distinct pairs.
    """
    names = catalog.select("Product_ID", F.col("Product_Name").alias("catalog_name"))
    pairs = (rows.where(F.col("Product_Name").isNotNull())
             .groupBy("Product_ID", "Product_Name")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("plant_id").alias("plants")))
    joined = pairs.join(names, "Product_ID").where(
        F.col("Product_Name") != F.col("catalog_name"))
    form_key = form_key_udf()
    form_only = form_key(F.col("Product_Name")) == form_key(F.col("catalog_name"))
    return joined.select("Product_ID", "Product_Name", "catalog_name", "rows", "plants",
                         form_only.alias("form_only"))


CATALOG_MISMATCHES_SQL = """
SELECT s.Product_ID, s.Product_Name, c.Product_Name AS catalog_name, count(*) AS rows,
       count(DISTINCT s.plant_id) AS plants,
       lower(regexp_replace(nfc_normalize(s.Product_Name), '^\\s+|\\s+$', '', 'g'))
         = lower(regexp_replace(nfc_normalize(c.Product_Name), '^\\s+|\\s+$', '', 'g')) AS form_only
FROM shift_output s JOIN product_catalog c ON s.Product_ID = c.Product_ID
WHERE s.Product_Name IS NOT NULL AND s.Product_Name <> c.Product_Name
GROUP BY 1, 2, 3
"""


def late_arrivals(rows: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Rows and the largest delay (hours) per arrival bucket: within a day, a week, or later.

    The delay runs from midnight of the production day to ``loaded_at``, in
    zone-less microseconds.
    """
    dated = rows.where(F.col("Date").isNotNull())
    midnight = F.to_date("Date").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", midnight, F.col("loaded_at"))
    day_us = 24 * 3600 * 1_000_000
    bucket = (F.when(delay < day_us, F.lit("within_1_day"))
              .when(delay < 7 * day_us, F.lit("within_7_days"))
              .otherwise(F.lit("later")))
    return (dated.select(*by, bucket.alias("bucket"), delay.alias("_delay"))
            .groupBy(*by, "bucket")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


LATE_ARRIVALS_SQL = """
WITH d AS (SELECT plant_id, epoch_us(loaded_at) - epoch_us(CAST(CAST(Date AS DATE) AS TIMESTAMP)) AS us
           FROM shift_output WHERE Date IS NOT NULL)
SELECT plant_id, CASE WHEN us < 86400000000 THEN 'within_1_day' WHEN us < 7 * 86400000000 THEN 'within_7_days'
                      ELSE 'later' END AS bucket,
       count(*) AS rows, max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1, 2
"""
