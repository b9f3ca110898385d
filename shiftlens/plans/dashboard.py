"""Per-plant dashboard and KPI jobs over the ``shift_output`` table.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame with
one row per plant (or per plant and day, product, ...).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.operators import filters, kpis, narrative, rankings, rollups, trends
from shiftlens.session import job_folder
from shiftlens.sources import csv_export
from shiftlens.sources.tables import shift_output


def production_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over all of a plant's records with efficiency, yield and utilization."""
    return kpis.production_kpis(shift_output(spark, tables_dir))


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six formatted dashboard card strings per plant."""
    return kpis.kpi_cards(kpis.production_kpis(shift_output(spark, tables_dir)))


def data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: first/last record time, days covered, rows and distinct dimensions."""
    return kpis.data_coverage(shift_output(spark, tables_dir))


def daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: average output and downtime per day with data."""
    return kpis.daily_averages(shift_output(spark, tables_dir))


def descriptive_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and measure: mean, sample std, min and max rounded to 2 places."""
    return kpis.descriptive_stats(shift_output(spark, tables_dir))


def monthly_plant_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and calendar month: totals with efficiency, yield and utilization."""
    return kpis.monthly_kpis(shift_output(spark, tables_dir))


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and day with data: output and downtime, for the production chart."""
    return rollups.daily_series(shift_output(spark, tables_dir))


def product_shift_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: output by product name and shift, observed pairs only."""
    return rollups.product_shift_output(shift_output(spark, tables_dir))


def downtime_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: downtime by reason and each reason's share of reasoned downtime."""
    return rollups.downtime_by_reason(shift_output(spark, tables_dir))


def best_worst_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: the highest- and lowest-output product names."""
    return rankings.best_worst_product(shift_output(spark, tables_dir))


def primary_downtime_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: the downtime reason with the most minutes."""
    return rankings.primary_downtime_reason(shift_output(spark, tables_dir))


def weekly_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: output per Sunday-ending week, empty weeks inside the span as zeros."""
    return trends.weekly_output(shift_output(spark, tables_dir))


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: change in output between the last two weeks, with its wording."""
    return trends.weekly_trend(shift_output(spark, tables_dir))


def production_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: up to three insight sentences joined by ' | '."""
    return narrative.production_insights(shift_output(spark, tables_dir))


def rolling_7day_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and day with data: output and efficiency over the trailing seven days."""
    return trends.rolling_7day_output(shift_output(spark, tables_dir))


def operator_weekly_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant, operator and week: shifts, output, plan and efficiency."""
    return rollups.operator_weekly_efficiency(shift_output(spark, tables_dir))


def line_utilization_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant, line and week: run and downtime minutes with utilization."""
    return rollups.line_utilization_weekly(shift_output(spark, tables_dir))


def plant_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All plants ranked by overall efficiency with their share of group output."""
    return rankings.plant_league_table(shift_output(spark, tables_dir))


def dashboard_outputs(rows: DataFrame, by: tuple[str, ...] = ("plant_id",)) -> dict[str, DataFrame]:
    """The default dashboard of every group, over each group's last seven days of data.

    ``rows`` should already be restricted to the window (see ``run_dashboard``).
    """
    window_by = (*by, "window_start", "window_end")
    return {
        "kpis": kpis.production_kpis(rows, window_by),
        "daily_series": rollups.daily_series(rows, by),
        "product_shift_output": rollups.product_shift_output(rows, by),
        "downtime_by_reason": rollups.downtime_by_reason(rows, by),
        "insights": narrative.production_insights(rows, by),
    }


def run_dashboard(spark: SparkSession, rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Compute and write every plant's default dashboard; returns the written table paths.

    The window rows are written once and read back, so the five outputs share
    one scan of the source and a lost executor recomputes from the written table.
    """
    window_path = f"{out_dir}/window_rows"
    filters.in_default_window(rows).write.parquet(window_path)
    windowed = spark.read.parquet(window_path)
    paths = {"window_rows": window_path}
    for name, frame in dashboard_outputs(windowed).items():
        path = f"{out_dir}/{name}"
        frame.write.parquet(path)
        paths[name] = path
    return paths


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: totals and KPIs over the last seven days of its data.

    Also writes the window's daily series, product-by-shift output, downtime by
    reason and insight sentences next to the KPI table.
    """
    out_dir = job_folder(spark, "dashboard")
    paths = run_dashboard(spark, shift_output(spark, tables_dir), out_dir)
    return spark.read.parquet(paths["kpis"])


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: selectable shift, product, operator and reason values in its default window."""
    return filters.filter_options(shift_output(spark, tables_dir))


# The fixed dashboard selection behind ``filtered_rows``: one week of March 2024,
# the Morning and Night shifts, and rows with no reason, Jam or Cleaning.
FIXED_SELECTION = filters.Selection(
    start=dt.date(2024, 3, 4), end=dt.date(2024, 3, 10),
    shifts=("Morning", "Night"), reasons=(None, "Jam", "Cleaning"),
)


def filtered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows matching a fixed dashboard selection, without the internal id."""
    return filters.filtered_rows(shift_output(spark, tables_dir), FIXED_SELECTION)


def dataset_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Row count, column count and the first ``n`` records by entry_id.

    The first rows come from a distributed top-n (``TakeOrderedAndProject``);
    the row count is one aggregate.
    """
    rows = shift_output(spark, tables_dir)
    total_rows = rows.count()
    first = rows.orderBy("entry_id").limit(n)
    position = F.row_number().over(Window.orderBy("entry_id")).cast("bigint")
    return first.select(
        position.alias("position"), *rows.columns,
        F.lit(total_rows).cast("bigint").alias("total_rows"),
        F.lit(len(rows.columns)).cast("bigint").alias("total_columns"))


DATASET_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY entry_id) AS position, *,
       (SELECT count(*) FROM shift_output) AS total_rows, 19::BIGINT AS total_columns
FROM (SELECT * FROM shift_output ORDER BY entry_id LIMIT 5)
"""


# The export read back equals the table without its internal id.
EXPORT_CSV_SQL = "SELECT * EXCLUDE (entry_id) FROM shift_output"


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the whole table as one UTF-8 CSV ordered by entry_id; return the file read back."""
    rows = shift_output(spark, tables_dir)
    path = f"{job_folder(spark, 'export')}/shift_output_csv"
    csv_export.export_csv(rows, path)
    schema = T.StructType([f for f in rows.schema.fields if f.name != "entry_id"])
    return csv_export.read_export(spark, path, schema)
