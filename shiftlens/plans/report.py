"""Per-plant report section jobs: rollups, rankings, statistics and recommendations.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame over
all of each plant's records.  ``plant_report`` assembles the sections into one
long report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.operators import narrative, rankings, report, rollups, trends
from shiftlens.session import job_folder
from shiftlens.sources.tables import shift_output


def daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and day: five sums with efficiency and material yield."""
    return rollups.daily_performance(shift_output(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and product name: sums, efficiency, waste rate and output share."""
    return rollups.product_performance(shift_output(spark, tables_dir))


def shift_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and shift: sums, efficiency, waste rate and downtime per unit."""
    return rollups.shift_performance(shift_output(spark, tables_dir))


def operator_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and machine operator: output, plan, downtime and efficiency."""
    return rollups.operator_performance(shift_output(spark, tables_dir))


def plant_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One long table of per-plant totals overall and by each dimension value."""
    return rollups.plant_rollups(shift_output(spark, tables_dir))


def top_downtime_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: the five reasons with the most downtime minutes."""
    return rankings.top_downtime_reasons(shift_output(spark, tables_dir))


def recent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: the last ten days with data, oldest first."""
    return rankings.recent_days(shift_output(spark, tables_dir))


def peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: the six highest-output days with text bars."""
    return rankings.peak_days(shift_output(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: the eight highest-output products with efficiency and share."""
    return rankings.top_products(shift_output(spark, tables_dir))


def top_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: the six highest-output operators with efficiency and downtime."""
    return rankings.top_operators(shift_output(spark, tables_dir))


def top_waste_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: the six products with the highest waste rate."""
    return rankings.top_waste_products(shift_output(spark, tables_dir))


def downtime_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: reasons by downtime with cumulative share and the vital few marked."""
    return rankings.downtime_pareto(shift_output(spark, tables_dir))


def shift_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: whether the worst shift's downtime per unit is far above the mean."""
    return trends.shift_variability(shift_output(spark, tables_dir))


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: recommended actions from four threshold rules and a fallback."""
    return narrative.recommendations(shift_output(spark, tables_dir))


REPORT_INPUT_COLUMNS = (
    "plant_id", "Date", "Shift", "Product_Name", "Machine_Operator_ID", "Planned_Production_Units",
    "Actual_Production_Units", "Raw_Material_Used_kg", "Waste_Weight_kg", "Total_Time_Run_Minutes",
    "Downtime_Minutes", "Downtime_Reason",
)


def run_plant_report(spark: SparkSession, rows: DataFrame, out_dir: str,
                     period: str = "month") -> str:
    """Write the report table for every plant and period, partitioned by plant.

    The columns the sections need are projected and written once; the shared
    rollup is computed from them in one pass and written too, and every
    section but the statistics reads that small table.
    """
    slim_path = f"{out_dir}/report_input"
    report.with_period(rows.select(*REPORT_INPUT_COLUMNS), period) \
        .write.parquet(slim_path)
    slim = spark.read.parquet(slim_path)
    shared_path = f"{out_dir}/shared_rollup"
    report.shared_rollup(slim).write.parquet(shared_path)
    out_path = f"{out_dir}/plant_report"
    report.report_sections(slim, shared=spark.read.parquet(shared_path)) \
        .write.partitionBy("plant_id").parquet(out_path)
    return out_path


def plant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven-section report for every plant and month, as one long table."""
    path = run_plant_report(spark, shift_output(spark, tables_dir), job_folder(spark, "plant_report"))
    return spark.read.parquet(path).select("plant_id", "period", *report.REPORT_COLUMNS)
