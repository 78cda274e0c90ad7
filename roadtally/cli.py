"""Traffic analytics for road-sensor streams."""

import argparse
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from roadtally.functions.clock import SECOND
from roadtally.operators.codec import encode
from roadtally.operators.panels import card_texts
from roadtally.operators.readings import TRAFFIC_SENSOR_TYPE
from roadtally.plans import catalog
from roadtally.plans.dashboard.jobs import dashboard_refresh
from roadtally.plans.streams.running import run_summary_streams
from roadtally.session import MissingSettingError, build_session
from roadtally.sources.files import write_parquet
from roadtally.sources.stores import (
    JdbcStore,
    ParquetStore,
    Store,
    StoreUnavailableError,
)
from roadtally.sources.tables import read_readings
from roadtally.sources.topics import FolderTopic, KafkaTopic, Topic
from roadtally.streaming.group import get_checkpoint_dir

_START_POSITIONS = ("latest", "earliest")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (AnalysisException, MissingSettingError, StoreUnavailableError) as error:
        raise SystemExit(f"roadtally: {error}") from error


def _run_stream(arguments: argparse.Namespace) -> None:
    """Keep the 5-minute and the hourly summary table up to date from a topic."""
    if arguments.keep_layout and not arguments.jdbc:
        raise SystemExit("roadtally: --keep-layout needs --jdbc")
    spark = _create_session(arguments)
    run_summary_streams(
        spark,
        _topic(arguments),
        _store(spark, arguments, arguments.out_dir),
        get_checkpoint_dir(arguments.out_dir),
        sensor_type=arguments.sensor_type,
        start=arguments.start,
        follow=not arguments.once,
        every=arguments.every * SECOND,
        record_progress=arguments.record_progress,
        keep_layout=arguments.keep_layout,
    )


def _export_dashboard(arguments: argparse.Namespace) -> None:
    """Write the data of every dashboard panel, and print the headline figures."""
    spark = _create_session(arguments)
    store = _store(spark, arguments, arguments.summaries or arguments.data_dir)
    while True:
        as_of = arguments.as_of()
        kpis = dashboard_refresh(
            spark,
            arguments.data_dir,
            out_dir=arguments.out_dir,
            as_of=as_of,
            store=store,
        )
        card_texts(kpis).show(truncate=False)
        if arguments.every is None:
            return
        time.sleep(arguments.every)


def _publish_readings(arguments: argparse.Namespace) -> None:
    """Publish the reading archive to a topic, as the sensors' JSON messages."""
    _topic(arguments).publish(
        encode(read_readings(_create_session(arguments), arguments.data_dir))
    )


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job, and print the start of its result or save all of it."""
    job = catalog.all_jobs()[arguments.job]
    parsed = {
        name: getattr(arguments, name) for name in ("out_dir", "since", "start")
    } | {"topic": _topic(arguments)}
    options = {name: value for name, value in parsed.items() if value is not None}
    if arguments.every is not None:
        options.update(follow=True, every=arguments.every * SECOND)
    if unsupported := sorted(options.keys() - catalog.options_of(job)):
        raise SystemExit(
            f"roadtally: {arguments.job} has no option {' or '.join(unsupported)}"
        )
    result = job(_create_session(arguments), arguments.data_dir, **options)
    if arguments.save:
        write_parquet(result, arguments.save)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` takes."""
    lines = []
    for area in catalog.AREAS:
        lines.append(area)
        lines += [
            f"  {name:30} {job.__doc__.splitlines()[0]}"
            for name, job in catalog.jobs_of(area).items()
        ]
    print("\n".join(lines))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    stream = add_command("stream", _run_stream)
    stream.add_argument(
        "out_dir",
        help="folder for the checkpoints and, without --jdbc, the summary tables",
    )
    stream.add_argument(
        "--jdbc",
        action="store_true",
        help="write to the database at spark.roadtally.jdbc.url",
    )
    stream.add_argument(
        "--keep-layout",
        action="store_true",
        help="add no batch_id column to the database's tables",
    )
    stream.add_argument(
        "--start",
        choices=_START_POSITIONS,
        default="latest",
        help="where a first start begins",
    )
    stream.add_argument(
        "--once", action="store_true", help="stop when the backlog is done"
    )
    stream.add_argument(
        "--every",
        type=float,
        default=30,
        metavar="SECONDS",
        help="time between micro-batches (30)",
    )
    stream.add_argument(
        "--sensor-type",
        default=TRAFFIC_SENSOR_TYPE,
        help="the readings to summarise (default: %(default)s)",
    )
    stream.add_argument(
        "--record-progress",
        action="store_true",
        help="log the metrics of every micro-batch",
    )
    _add_kafka_arguments(stream, required=True)

    dashboard = add_command("dashboard", _export_dashboard)
    dashboard.add_argument("data_dir", help="folder of the input tables")
    dashboard.add_argument("out_dir", help="folder for the panels")
    dashboard.add_argument(
        "--as-of",
        type=_parse_clock,
        default="now",
        help="now (default), newest or an ISO-8601 time",
    )
    dashboard.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="refresh again and again with this pause",
    )
    summary_group = dashboard.add_mutually_exclusive_group()
    summary_group.add_argument(
        "--summaries", metavar="FOLDER", help="read the summary tables from this folder"
    )
    summary_group.add_argument(
        "--jdbc", action="store_true", help="read them from spark.roadtally.jdbc.url"
    )

    publish = add_command("publish", _publish_readings)
    publish.add_argument("data_dir", help="folder of the input tables")
    _add_kafka_arguments(publish, required=True)

    run = add_command("run", _run_job)
    run.add_argument(
        "job", choices=catalog.all_jobs(), metavar="job", help="see the list command"
    )
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "--save", metavar="PATH", help="a new folder for the result as Parquet"
    )
    run.add_argument(
        "--out-dir",
        help="folder for the tables and checkpoints of a job that keeps any",
    )
    run.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="the first UTC day for an upkeep job",
    )
    run.add_argument(
        "--start", choices=_START_POSITIONS, help="where a stream's first start begins"
    )
    run.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep a stream running at this pace",
    )
    _add_kafka_arguments(run, required=False)

    for command_parser in (stream, dashboard, publish, run):
        _add_key_value_argument(command_parser, "--conf", "a Spark setting")
    add_command("list", _list_jobs)
    return parser


def _add_kafka_arguments(parser: argparse.ArgumentParser, *, required: bool) -> None:
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--folder", help="a folder of Parquet files that serves as the topic"
    )
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--topic",
        default="traffic-topic",
        help="the Kafka topic (default: %(default)s)",
    )
    _add_key_value_argument(
        parser, "--kafka-option", "an option of the Kafka connector"
    )


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _parse_clock(text: str) -> Callable[[], datetime | None]:
    """Parse --as-of into a callable that returns the reference time for a refresh, or None for the latest window."""
    if text == "now":
        return lambda: datetime.now(UTC)
    try:
        as_of = None if text == "newest" else datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            "expected now, newest or an ISO-8601 time"
        ) from error
    return lambda: as_of


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(arguments.conf))


def _store(spark: SparkSession, arguments: argparse.Namespace, base_dir: str) -> Store:
    return (
        JdbcStore.from_settings(spark)
        if arguments.jdbc
        else ParquetStore(spark, base_dir)
    )


def _topic(arguments: argparse.Namespace) -> Topic | None:
    if arguments.brokers:
        return KafkaTopic(
            arguments.brokers, arguments.topic, dict(arguments.kafka_option)
        )
    return FolderTopic(arguments.folder) if arguments.folder else None
