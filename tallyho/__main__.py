"""Run one job from the command line.

    python -m tallyho <job> <data_dir> [--master local[8]] [--show 20] [--out folder]

``<job>`` is a job name (``python -m tallyho --list`` lists them) and
``<data_dir>`` the folder holding the source tables. The job's published rows
are shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from tallyho.plans import artifacts, keyed, messages, sources, trips
from tallyho.session import build_session
from tallyho.streaming import archive as stream_archive
from tallyho.streaming import audit as stream_audit
from tallyho.streaming import ingest
from tallyho.streaming import rollups as stream_rollups

JOBS = {
    fn.__name__: fn for fn in (
        trips.pickup_hour_totals_job, trips.dropoff_hour_totals_job, trips.passengers_by_hour_view,
        trips.pickup_dropoff_hour_totals, trips.negative_amount_audit, trips.taxi_table_refresh_job,
        trips.trip_schema_conformance_check, trips.zone_hour_totals, trips.trip_quality_audit, trips.trips_under_way_by_hour,
        messages.message_latency_job, messages.parameterized_threshold_audit, messages.latency_by_origin,
        messages.hourly_latency_profile, messages.approx_latency_quantiles_by_origin,
        messages.approx_distinct_origins_per_hour, messages.writer_latency_trend,
        messages.model_build_test_report,
        artifacts.latest_run_per_target, artifacts.run_node_results, artifacts.latest_prod_failed_nodes,
        artifacts.archive_json_validity_audit, artifacts.archive_metadata_consistency_audit,
        artifacts.archive_retention, artifacts.archive_run_documents_job, artifacts.restore_latest_prod_state_job,
        artifacts.archive_then_restore_state, artifacts.modified_nodes_vs_prod, artifacts.rebuild_selection,
        artifacts.deferred_reference_plan, artifacts.prod_node_health, sources.source_column_profile,
        keyed.create_keyed_table, keyed.clear_keyed_table, keyed.seed_message_table_job,
        keyed.message_change_upsert_job, keyed.post_upsert_latency_audit, keyed.batch_upsert_history,
        keyed.message_version_history_job, keyed.batch_rollback_job,
        ingest.message_stream_ingest_job, stream_rollups.stream_pickup_hour_totals,
        stream_rollups.stream_latency_by_origin, stream_audit.stream_message_latency_audit,
        stream_archive.stream_archive_runs, stream_archive.streamed_state_restore_job,
    )
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyho", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the rows as Parquet here instead")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = build_session(args.master, app_name=f"tallyho {args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
