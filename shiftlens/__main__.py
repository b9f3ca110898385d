"""Command-line runner: ``python -m shiftlens run <job> --tables <folder> [--out <path>]``.

``python -m shiftlens list`` prints the available jobs.  A job reads the
Parquet tables in ``--tables`` and either writes its result as Parquet to
``--out`` or prints the first ``--show`` rows.  ``python -m shiftlens load
<csv files> --out <path>`` turns production CSV files into a typed table.
"""

from __future__ import annotations

import argparse
import sys

from shiftlens.plans import (
    activity, dashboard, edits, ingest, planning, quality, records, report, requests, streams,
)
from shiftlens.session import build_session
from shiftlens.sources.production_csv import load_production

JOBS = {
    # Dashboard and KPIs
    "dashboard_kpis": dashboard.dashboard_kpis,
    "production_kpis": dashboard.production_kpis,
    "kpi_cards": dashboard.kpi_cards,
    "data_coverage": dashboard.data_coverage,
    "daily_averages": dashboard.daily_averages,
    "descriptive_stats": dashboard.descriptive_stats,
    "monthly_plant_kpis": dashboard.monthly_plant_kpis,
    "daily_series": dashboard.daily_series,
    "product_shift_output": dashboard.product_shift_output,
    "downtime_by_reason": dashboard.downtime_by_reason,
    "best_worst_product": dashboard.best_worst_product,
    "primary_downtime_reason": dashboard.primary_downtime_reason,
    "weekly_output": dashboard.weekly_output,
    "weekly_trend": dashboard.weekly_trend,
    "production_insights": dashboard.production_insights,
    "rolling_7day_output": dashboard.rolling_7day_output,
    "operator_weekly_efficiency": dashboard.operator_weekly_efficiency,
    "plant_league_table": dashboard.plant_league_table,
    "line_utilization_weekly": dashboard.line_utilization_weekly,
    "filter_options": dashboard.filter_options,
    "filtered_rows": dashboard.filtered_rows,
    "dataset_preview": dashboard.dataset_preview,
    "export_csv": dashboard.export_csv,
    # Report sections
    "plant_report": report.plant_report,
    "daily_performance": report.daily_performance,
    "product_performance": report.product_performance,
    "shift_performance": report.shift_performance,
    "operator_performance": report.operator_performance,
    "plant_rollups": report.plant_rollups,
    "top_downtime_reasons": report.top_downtime_reasons,
    "recent_days": report.recent_days,
    "peak_days": report.peak_days,
    "top_products": report.top_products,
    "top_operators": report.top_operators,
    "top_waste_products": report.top_waste_products,
    "downtime_pareto": report.downtime_pareto,
    "shift_variability": report.shift_variability,
    "recommendations": report.recommendations,
    # Record versions, lines and causes
    "curated_shift_records": records.curated_shift_records,
    "snapshot_diff": records.snapshot_diff,
    "weekly_restatements": records.weekly_restatements,
    "changeover_downtime": records.changeover_downtime,
    "missing_shifts": records.missing_shifts,
    "operator_adjusted_performance": records.operator_adjusted_performance,
    "output_change_drivers": records.output_change_drivers,
    # Saved requests
    "request_rows": requests.request_rows,
    "scheduled_reports": requests.scheduled_reports,
    "request_insights": requests.request_insights,
    "request_validation": requests.request_validation,
    "request_reports": requests.request_reports,
    # Edits and audit
    "validate_edits": edits.validate_edits,
    "apply_edit_batches": edits.apply_edit_batches,
    "edited_snapshot": edits.edited_snapshot,
    "correction_diffs": edits.correction_diffs,
    "audit_history": activity.audit_history,
    "audit_user_activity": activity.audit_user_activity,
    "audit_cell_history": activity.audit_cell_history,
    # Chat logs
    "conversation_stats": activity.conversation_stats,
    "chat_prompt_batch": activity.chat_prompt_batch,
    "unanswered_questions": activity.unanswered_questions,
    # Uploads and quality
    "ingest_uploads": ingest.ingest_uploads,
    "upload_file_summary": ingest.upload_file_summary,
    "validate_shift_records": quality.validate_shift_records,
    "catalog_mismatches": quality.catalog_mismatches,
    "late_arrivals": quality.late_arrivals,
    "approx_distinct_operators": quality.approx_distinct_operators,
    "approx_output_quantiles": quality.approx_output_quantiles,
    "output_anomalies": quality.output_anomalies,
    "output_forecast": planning.output_forecast,
    # Streaming (processes what is available, then stops; a rerun with the same --state goes on there)
    "stream_shift_upsert": streams.stream_shift_upsert,
    "stream_daily_kpis": streams.stream_daily_kpis,
    "stream_weekly_output": streams.stream_weekly_output,
    "stream_intent_counts": streams.stream_intent_counts,
    "stream_edit_audit": streams.stream_edit_audit,
    "stream_upload_ingest": streams.stream_upload_ingest,
}

# Jobs that keep their progress in a folder and go on from it.
RESUMABLE = {"apply_edit_batches", "edited_snapshot", *(job for job in JOBS if job.startswith("stream_"))}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shiftlens", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    run.add_argument("--state", help="folder in which a streaming or edit job keeps its progress")
    load = sub.add_parser("load", help="read production CSV files, each by its own header")
    load.add_argument("csv", help="a file, folder or pattern")
    load.add_argument("--lenient", action="store_true", help="make unreadable cells null instead of failing")
    for command in (run, load):
        command.add_argument("--out", help="write the result here as Parquet")
        command.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
        command.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
        command.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    if args.command == "run" and args.state and args.job not in RESUMABLE:
        parser.error(f"{args.job} keeps no progress; --state is for {', '.join(sorted(RESUMABLE))}")

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "load":
        result = load_production(spark, args.csv, lenient=args.lenient)
    else:
        result = JOBS[args.job](spark, args.tables, *([args.state] if args.state else []))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
