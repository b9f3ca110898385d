"""Planning jobs: forward-looking views built from the production history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.operators import forecast
from shiftlens.sources.tables import shift_output


def output_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and line: output forecasts for the next four weeks with an 80% band."""
    return forecast.output_forecast(shift_output(spark, tables_dir))
