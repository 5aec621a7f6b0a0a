"""Command line: run a batch job over landed tables, or start the streaming job.

    python -m sensorlake run windowed_metrics --tables /data/telemetry --out /out/windowed_metrics
    python -m sensorlake stream --kafka broker:9092 --root hdfs:///telemetry
    python -m sensorlake stream --folder /landing/messages --root /telemetry --once
    python -m sensorlake stream --kafka broker:9092 --root hdfs:///telemetry --database-url jdbc:postgresql://db/telemetry --database-user writer
"""

from __future__ import annotations

import argparse
import os
import sys

from .plans import batch, connectors
from .session import build_session
from .sources.jdbc import JdbcTarget


def find_job(name: str):
    """A batch job by name from the job modules."""
    for module in (connectors, batch):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorlake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the landed Parquet tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="overwrite")
    stream = sub.add_parser("stream", help="start the telemetry streaming job")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the broker")
    source.add_argument("--folder", help="folder of landed message files")
    stream.add_argument("--root", required=True, help="folder for tables and checkpoints")
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--separate", action="store_true", help="three metric queries instead of one fused query")
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    stream.add_argument("--database-url", help="JDBC address of a database to keep the tables in, instead of files under --root")
    stream.add_argument("--database-user")
    stream.add_argument("--database-password", default=os.environ.get("DATABASE_PASSWORD"), help="default: the variable DATABASE_PASSWORD")
    stream.add_argument("--database-driver", help="class name of the JDBC driver")
    stream.add_argument("--float-as-text", action="store_true", help="for databases that cannot store NaN")
    args = parser.parse_args(argv)

    spark = build_session("sensorlake")
    if args.command == "run":
        df = find_job(args.job)(spark, args.tables)
        df.write.format(args.format).mode(args.mode).save(args.out)
        return 0

    from .sources.topics import KafkaTopics, folder_stream, kafka_stream
    from .streaming import job as J

    if args.kafka:
        messages = kafka_stream(spark, KafkaTopics(args.kafka, starting_offsets=args.starting_offsets))
    else:
        messages = folder_stream(spark, args.folder)
    layout = J.JobLayout(args.root)
    trigger = J.Trigger.available_now() if args.once else None
    database = None
    if args.database_url:
        database = JdbcTarget(args.database_url, args.database_user, args.database_password, args.database_driver, float_as_text=args.float_as_text)
    queries = J.start_telemetry_job(
        messages, layout, fused=not args.separate, archive_trigger=trigger, metrics_trigger=trigger, database=database
    )
    if args.once:
        J.wait_all(queries)
    else:
        J.run_until_any_stops(spark, queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
