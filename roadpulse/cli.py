"""Command-line entry point: ``python -m roadpulse <command> ...`` (or spark-submit).

Commands:

- ``stream``: run the summary job from a Kafka topic or a folder of message
  files into the two revision logs (``--once`` stops when caught up).
- ``ingest``: decode messages into a typed readings table and a quarantine.
- ``backfill``: load 5-minute and hourly summaries of stored readings for a
  window-aligned range into the logs, stamped with batch id -1.
- ``compact``: merge a 5-minute (or, with ``--hourly``, hourly) revision log
  into a compacted table.
- ``dashboard``: write one dashboard refresh (KPI row, slices, heat map,
  trend series, details) as Parquet under an output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.drop("day") if "day" in df.columns else df


def _messages(spark: SparkSession, args) -> DataFrame:
    from roadpulse.sources import topic
    if args.servers:
        return topic.read_topic(spark, args.servers, args.topic, args.starting_offsets)
    return topic.read_message_folder(spark, args.folder, max_files_per_trigger=args.max_files_per_trigger)


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.interval}


def cmd_stream(spark: SparkSession, args) -> None:
    from roadpulse.streaming import summary_stream
    if args.readings:
        queries = summary_stream.start_shared_pipeline(spark, _messages(spark, args), args.readings,
                                                       args.realtime_log, args.hourly_log, args.checkpoint,
                                                       _trigger(args), args.max_files_per_trigger)
    else:
        queries = summary_stream.start_pipeline(_messages(spark, args), args.realtime_log, args.hourly_log,
                                                args.checkpoint, _trigger(args))
    summary_stream.await_all(queries)


def cmd_ingest(spark: SparkSession, args) -> None:
    from roadpulse.streaming import ingest_stream, summary_stream
    q = ingest_stream.start_ingest(_messages(spark, args), args.readings, args.quarantine, args.checkpoint,
                                   _trigger(args))
    summary_stream.await_all([q])


def cmd_backfill(spark: SparkSession, args) -> None:
    from roadpulse.operators import backfill
    from roadpulse.sources.summary_log import append_summary
    backfill.check_aligned(args.start, args.end, "1 hour" if args.hourly_log else "5 minutes")
    wanted = [(args.realtime_log, backfill.backfill_realtime_rows),
              (args.hourly_log, backfill.backfill_hourly_rows)]
    readings = spark.read.parquet(args.readings)
    for log, rows in wanted:
        if log:
            append_summary(rows(readings, args.start, args.end), log)


def cmd_compact(spark: SparkSession, args) -> None:
    from roadpulse.operators.revisions import current_revision_hourly, current_revision_realtime
    from roadpulse.sources.summary_log import merge_current_revisions
    reduce = current_revision_hourly if args.hourly else current_revision_realtime
    merge_current_revisions(spark, _read_log(spark, args.log), args.table, args.staging, reduce)


def cmd_dashboard(spark: SparkSession, args) -> None:
    from roadpulse.plans.dashboard_jobs import refresh, write_refresh
    views = refresh(_read_log(spark, args.realtime_log), _read_log(spark, args.hourly_log), args.as_of,
                    args.expected_locations)
    write_refresh(views, args.out)


def _source_args(p: argparse.ArgumentParser) -> None:
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--servers", help="Kafka bootstrap servers")
    src.add_argument("--folder", help="folder of message files with a payload column")
    p.add_argument("--topic", default="road-readings")
    p.add_argument("--starting-offsets", default="earliest")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="stop when the available input is consumed")
    p.add_argument("--interval", default="10 seconds", help="trigger interval when running continuously")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="roadpulse", description="Road-sensor analytics jobs on Spark.")
    sub = top.add_subparsers(dest="command", required=True)

    p = sub.add_parser("stream", help="streaming summaries into the revision logs")
    _source_args(p)
    p.add_argument("--realtime-log")
    p.add_argument("--hourly-log")
    p.add_argument("--readings", help="decode once into this traffic readings table and summarise from it")

    p = sub.add_parser("ingest", help="messages into readings and quarantine tables")
    _source_args(p)
    p.add_argument("--readings", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("backfill", help="summaries of stored readings into the logs")
    p.add_argument("--readings", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p.add_argument("--realtime-log")
    p.add_argument("--hourly-log")

    p = sub.add_parser("compact", help="merge a revision log into a compacted table")
    p.add_argument("--log", required=True)
    p.add_argument("--hourly", action="store_true", help="the log is hourly (rank by batch id, then average)")
    p.add_argument("--table", required=True)
    p.add_argument("--staging", required=True)

    p = sub.add_parser("dashboard", help="write one dashboard refresh")
    p.add_argument("--realtime-log", required=True)
    p.add_argument("--hourly-log", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--expected-locations", type=int, default=3)
    p.add_argument("--out", required=True)
    return top


COMMANDS = {"stream": cmd_stream, "ingest": cmd_ingest, "backfill": cmd_backfill,
            "compact": cmd_compact, "dashboard": cmd_dashboard}


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    from roadpulse.session import build_session
    spark = build_session(f"roadpulse-{args.command}")
    COMMANDS[args.command](spark, args)


if __name__ == "__main__":
    main()
