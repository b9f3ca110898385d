"""Column names, types and fixed value lists of the production data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Measures, by role in the KPI formulas.
ACTUAL = "Actual_Production_Units"
PLANNED = "Planned_Production_Units"
RAW = "Raw_Material_Used_kg"
WASTE = "Waste_Weight_kg"
RUN = "Total_Time_Run_Minutes"
DOWNTIME = "Downtime_Minutes"

# Short output names for summed measures, used by every rollup.
MEASURE_ALIASES = {
    "actual": ACTUAL,
    "planned": PLANNED,
    "raw": RAW,
    "waste": WASTE,
    "downtime": DOWNTIME,
    "run": RUN,
}

INTEGER_MEASURES = (PLANNED, ACTUAL, RUN, DOWNTIME)
DOUBLE_MEASURES = (RAW, WASTE)

# Columns of the shift_output table, in table order.
SHIFT_OUTPUT_COLUMNS = (
    "entry_id", "plant_id", "Line_ID", "Date", "Shift", "Product_ID", "Product_Name",
    "Bag_Size_g", "Supervisor_ID", "Machine_Operator_ID", PLANNED, ACTUAL, RAW, WASTE,
    RUN, DOWNTIME, "Downtime_Reason", "Remarks", "loaded_at",
)

SHIFT_OUTPUT_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("plant_id", T.StringType()),
    T.StructField("Line_ID", T.StringType()),
    T.StructField("Date", T.TimestampNTZType()),
    T.StructField("Shift", T.StringType()),
    T.StructField("Product_ID", T.StringType()),
    T.StructField("Product_Name", T.StringType()),
    T.StructField("Bag_Size_g", T.LongType()),
    T.StructField("Supervisor_ID", T.StringType()),
    T.StructField("Machine_Operator_ID", T.StringType()),
    T.StructField(PLANNED, T.LongType()),
    T.StructField(ACTUAL, T.LongType()),
    T.StructField(RAW, T.DoubleType()),
    T.StructField(WASTE, T.DoubleType()),
    T.StructField(RUN, T.LongType()),
    T.StructField(DOWNTIME, T.LongType()),
    T.StructField("Downtime_Reason", T.StringType()),
    T.StructField("Remarks", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Columns an uploaded production CSV may carry, in canonical order, with types.
UPLOAD_COLUMNS = (
    ("Date", "timestamp"),
    ("Shift", "string"),
    ("Product_ID", "string"),
    ("Product_Name", "string"),
    ("Bag_Size_g", "bigint"),
    ("Supervisor_ID", "string"),
    ("Machine_Operator_ID", "string"),
    (PLANNED, "bigint"),
    (ACTUAL, "bigint"),
    (RAW, "double"),
    (WASTE, "double"),
    (RUN, "bigint"),
    (DOWNTIME, "bigint"),
    ("Downtime_Reason", "string"),
)

# Identifier columns that an edit may never change.
LOCKED_COLUMNS = (
    "entry_id", "plant_id", "Line_ID", "Date", "Shift", "Product_ID",
    "Supervisor_ID", "Machine_Operator_ID", "loaded_at",
)

# Columns that admins may edit, with their types.
EDITABLE_COLUMNS = {
    "Product_Name": "string",
    "Bag_Size_g": "bigint",
    PLANNED: "bigint",
    ACTUAL: "bigint",
    RAW: "double",
    WASTE: "double",
    RUN: "bigint",
    DOWNTIME: "bigint",
    "Downtime_Reason": "string",
    "Remarks": "string",
}

# Text tokens that stand for a missing value in uploaded CSV files.
MISSING_TOKENS = ("", "None", "N/A", "NA", "NULL", "null", "NaN", "nan", "n/a", "#N/A")

# The four dashboard filter dimensions, in display order.
FILTER_DIMENSIONS = ("Shift", "Product_Name", "Machine_Operator_ID", "Downtime_Reason")

AUDIT_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
])
