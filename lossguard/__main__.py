"""Run one job from the command line and write its result as parquet.

    python -m lossguard loss_alerts /data/monitor /data/out/loss_alerts
    python -m lossguard scheduled_monitor_runs /data/monitor /data/out/log-0102 --target /data/runs --kafka broker:9092
    python -m lossguard monitor /data/monitor /data/stream --kafka broker:9092
    python -m lossguard --list

The output folder must not exist yet, but for ``monitor``, which runs the
streaming monitor until it is stopped and resumes from its folder. Jobs that
write tables of their own (streams, histories, quarantines) write them under
``spark.checkpoint.dir``, or under ``--target`` if they keep them between calls.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lossguard.plans import monitor, reports, streams
from lossguard.sources.streams import kafka_check_stream
from lossguard.sources.tables import MonitorTables
from lossguard.sources.writers import KafkaMessageSink
from lossguard.streaming.monitor import LossMonitorStream


def jobs() -> dict:
    """Every job of ``lossguard.plans`` by name (a function of a session and a tables folder)."""
    found = {}
    for module in (monitor, reports, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def run_monitor(spark, tables: str, work_dir: str, servers: str, strict: bool = False) -> None:
    """Run the streaming monitor from and to Kafka until it is stopped."""
    job = LossMonitorStream(MonitorTables(spark, tables), work_dir, KafkaMessageSink(servers), "monitor", strict=strict)
    job.start(kafka_check_stream(spark, servers), processingTime=f"{job.batch_seconds} seconds").awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lossguard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--target", help="folder of lasting tables, for jobs that keep them")
    parser.add_argument("--kafka", metavar="SERVERS", help="publish alerts to these brokers")
    parser.add_argument("--strict", action="store_true", help="fail on the first invalid message")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in available and args.job != "monitor":
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.job == "monitor" and not args.kafka:
        parser.error("the monitor needs --kafka")
    options = {"target": args.target, "sink": args.kafka and KafkaMessageSink(args.kafka), "strict": args.strict or None}
    options = {name: value for name, value in options.items() if value is not None}
    if args.job != "monitor" and (unknown := options.keys() - inspect.signature(available[args.job]).parameters.keys()):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lossguard-{args.job}").getOrCreate()
    if args.job == "monitor":
        run_monitor(spark, args.tables, args.output, args.kafka, args.strict)
        return 0
    available[args.job](spark, args.tables, **options).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
