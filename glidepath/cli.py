"""Spark jobs for aircraft position reports. Each job prints a JSON report, and exits with 1 if a data test fails."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from glidepath.catalog import QUERIES
from glidepath.plans.deployment import Deployment, RunReport
from glidepath.plans.refile import describe_compacted_lake, compact_lake
from glidepath.plans.retention import RETENTION_DAYS, judge_objects, list_objects
from glidepath.quality.checks import DataQualityError
from glidepath.quality.report import check_models
from glidepath.session import start_session
from glidepath.settings import DEFAULTS, Settings
from glidepath.sources.inbox import InboxFormat
from glidepath.sources.lake import Lake
from glidepath.sources.logs import FolderLog, KafkaLog
from glidepath.storage.folders import Folder
from glidepath.storage.tables import PartitionedTable
from glidepath.streaming.flights import HoldingStream, LostContactStream
from glidepath.streaming.health import FeedHealthStream
from glidepath.streaming.horizon import HourlyStream, StagingStream
from glidepath.streaming.live_map import ActiveCountStream, PositionStream
from glidepath.streaming.results import ResultRefreshStream

STREAMS = {
    "results": ResultRefreshStream,
    "staging": StagingStream,
    "hourly": HourlyStream,
    "positions": PositionStream,
    "active-counts": ActiveCountStream,
    "holds": HoldingStream,
    "lost-contact": LostContactStream,
    "health": FeedHealthStream,
}


def _create_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    root = Folder(spark, args.root)
    if args.kafka_servers:
        log = KafkaLog(spark, args.kafka_servers, args.topic, args.batch_size)
    else:
        log = FolderLog(root / "log", args.batch_size)
    return Deployment(
        root,
        Settings.from_toml(args.settings) if args.settings else DEFAULTS,
        log,
        args.inbox_format,
    )


def _increment(spark: SparkSession, args: Namespace) -> RunReport:
    """ingest new poll responses through the log, the lake and the raw table into the published models"""
    return _create_deployment(spark, args).run_increment(args.as_of)


def _load(spark: SparkSession, args: Namespace) -> RunReport:
    """overwrite a date range of the raw table with data from the lake"""
    return RunReport(loads=_create_deployment(spark, args).load(args.first, args.last))


def _build(spark: SparkSession, args: Namespace) -> RunReport:
    """rebuild, test and publish all models from the raw table"""
    return RunReport(checks=_create_deployment(spark, args).build(args.as_of))


def _backfill(spark: SparkSession, args: Namespace) -> RunReport:
    """load a date range, then rebuild the models"""
    return _create_deployment(spark, args).backfill(args.first, args.last, args.as_of)


def _check(spark: SparkSession, args: Namespace) -> RunReport:
    """run all data tests on the raw table and its models without publishing"""
    deployment = _create_deployment(spark, args)
    return RunReport(
        checks=check_models(deployment.raw.read(), args.as_of, deployment.settings)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """stream updates from the message log into a table under ROOT/streams"""
    deployment = _create_deployment(spark, args)
    job = STREAMS[args.job](deployment.root / "streams" / args.job, deployment.settings)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(deployment.log.stream(), **trigger).awaitTermination()


def _refile(spark: SparkSession, args: Namespace) -> DataFrame:
    """compact the lake into a new one, writing each row to its correct hourly partition"""
    target = Lake(Folder(spark, args.target))
    compact_lake(
        _create_deployment(spark, args).lake.scan(),
        target,
        PartitionedTable(target.bucket / "quarantine", "folder_date"),
    )
    return describe_compacted_lake(target)


def _expired(spark: SparkSession, args: Namespace) -> DataFrame:
    """list lake files that are past the retention period, without deleting them"""
    objects_df = list_objects(_create_deployment(spark, args).lake.bucket)
    return judge_objects(objects_df, args.as_of, args.keep_days).where("expired")


def _runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """show what each step of the latest incremental runs wrote, and where"""
    return _create_deployment(spark, args).ledger.read().orderBy("run", ascending=False)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run Spark SQL on the raw table, staging and the published result tables"""
    _create_deployment(spark, args).create_views(args.as_of)
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run one of the named queries on a capture"""
    return QUERIES[args.name](spark, args.capture)


def _build_parser() -> ArgumentParser:
    now = datetime.now(UTC)
    deployment_parser = ArgumentParser(add_help=False)
    deployment_parser.add_argument("root", help="the folder of the deployment")
    deployment_parser.add_argument(
        "--settings",
        type=Path,
        help="a TOML file with the airport's position and thresholds",
    )
    deployment_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=now,
        help="the clock (default: now)",
    )
    deployment_parser.add_argument(
        "--inbox-format", choices=get_args(InboxFormat), default="parquet"
    )
    deployment_parser.add_argument(
        "--kafka-servers",
        help="use a topic on these brokers as the log, instead of ROOT/log",
    )
    deployment_parser.add_argument("--topic", default="aircraft-states")
    deployment_parser.add_argument(
        "--batch-size",
        type=int,
        help="the most Kafka messages, or log files, in one batch",
    )

    date_range_parser = ArgumentParser(add_help=False)
    date_range_parser.add_argument(
        "--first",
        type=date.fromisoformat,
        default=now.date(),
        help="a UTC date (default: today)",
    )
    date_range_parser.add_argument(
        "--last",
        type=date.fromisoformat,
        default=now.date(),
        help="a UTC date (default: today)",
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder, instead of showing the first",
    )

    parser = ArgumentParser(prog="glidepath", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("increment", _increment, deployment_parser)
    add_command("load", _load, deployment_parser, date_range_parser)
    add_command("build", _build, deployment_parser)
    add_command("backfill", _backfill, deployment_parser, date_range_parser)
    add_command("check", _check, deployment_parser)
    stream_parser = add_command("stream", _stream, deployment_parser)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: drain and stop)",
    )
    add_command("refile", _refile, deployment_parser, output_parser).add_argument(
        "target", help="the bucket or folder of the new lake"
    )
    add_command("expired", _expired, deployment_parser, output_parser).add_argument(
        "--keep-days", type=int, default=RETENTION_DAYS
    )
    add_command("runs", _runs, deployment_parser, output_parser)
    add_command("sql", _sql, deployment_parser, output_parser).add_argument("statement")
    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "capture", help="the folder with the capture's five tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("glidepath").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(
        options={"spark.sql.session.timeZone": "UTC"}
    )
    try:
        result = args.run(spark, args)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        result = RunReport(checks=error.results)

    if isinstance(result, RunReport):
        print(json.dumps(asdict(result), default=str))
        return 0 if all(check.passed for check in result.checks) else 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
    return 0
