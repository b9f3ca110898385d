"""shiftlens: production analytics for snack-food plants, built on Spark DataFrames.

The package turns shift-level production records into KPIs, rollups, rankings,
trends, written insights, recommendations and report tables; validates and
applies cell edits with an audit trail; ingests uploaded CSV lines; and prepares
analyst chat logs for batch model calls.  Every operator is a composable
``DataFrame -> DataFrame`` transformation made of Spark's built-in expressions,
grouped by ``plant_id`` (or any other key) so one job covers every plant.

Layout:
  functions/  column helpers (safe division, formatting, calendar buckets, parsing)
  operators/  analyses over DataFrames (filters, KPIs, rollups, rankings, ...)
  sources/    table readers, CSV upload parsing, CSV export, audit store
  streaming/  Structured Streaming jobs (upserts, daily KPIs, edits, uploads, chat)
  plans/      end-to-end jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
