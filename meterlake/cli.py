"""Command-line interface for loading, updating, governing and querying a lakehouse."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterlake import queries
from meterlake.errors import MeterlakeError
from meterlake.operators.history import get_version_history
from meterlake.operators.profiling import preview
from meterlake.periods import HISTORY_START
from meterlake.plans import controls
from meterlake.plans.bronze import reconcile_ingestion
from meterlake.plans.catalog import publish_catalog
from meterlake.plans.customer_history import restate_facts
from meterlake.plans.erasure import erase_subjects, verify_erasure
from meterlake.plans.incremental import replay_quarantine
from meterlake.plans.leftovers import RETENTION_DAYS, list_leftover_files
from meterlake.plans.loads import run_full_load, run_increment
from meterlake.plans.subject_access import export_subject_data, summarise_export
from meterlake.session import get_session
from meterlake.sources import tables
from meterlake.sources.deliveries import scan_csv_inferred
from meterlake.sources.lakehouse import Lakehouse
from meterlake.streaming.from_files import STREAMS

DEFAULT_SHOW_ROWS = 100

CONTROL_TOTALS = {
    "bronze": controls.bronze_fingerprints,
    "silver": partial(controls.layer_totals, layer="silver"),
    "gold": partial(controls.layer_totals, layer="gold"),
    "ingested": controls.ingested_deliveries,
    "validated": controls.validated_deliveries,
}


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the bronze, silver and gold layers from source files, or resume an interrupted load."""
    run_full_load(
        spark,
        args.source,
        args.lake,
        stop_after=args.stop_after,
        history_start=args.history_start,
    )
    list_tables(spark, args)


def increment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge deliveries that were added or corrected since the last load."""
    for path in run_increment(spark, args.source, args.lake):
        print(f"Loaded {path}")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files arriving in a source folder."""
    STREAMS[args.name](
        Lakehouse(spark, args.lake), args.source, args.interval
    ).awaitTermination()


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay quarantined readings whose meters are now registered, and restate facts after backdated changes."""
    lake = Lakehouse(spark, args.lake)
    print(
        f"Orphans whose meter is now known: {replay_quarantine(lake, lake.read(tables.METERS)).count()}"
    )
    print(f"Facts moved to another customer version: {restate_facts(lake).count()}")


def totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the control totals for a layer or a stream's output."""
    _show(CONTROL_TOTALS[args.of](Lakehouse(spark, args.lake)))


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recount source rows and show them alongside the suppressed and ingested counts."""
    _show(reconcile_ingestion(Lakehouse(spark, args.lake), args.source))


def list_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the stored tables with their row counts."""
    lake = Lakehouse(spark, args.lake)
    stored_tables = lake.layer_tables()
    if not stored_tables:
        raise MeterlakeError(f"{args.lake} holds no tables.")
    _show(controls.count_table_rows(lake), len(stored_tables))


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the given accounts from every table. Defaults to the accounts in the ingested erasure requests."""
    lake = Lakehouse(spark, args.lake)
    _show(
        erase_subjects(lake, _read_erasure_requests(lake, args.account)).orderBy(
            "layer", "table_name"
        )
    )


def export_subjects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the data for the given accounts. Defaults to the accounts in the ingested erasure requests."""
    lake = Lakehouse(spark, args.lake)
    requests_df = _read_erasure_requests(lake, args.account)
    path = f"{args.folder}/subjects"
    export_subject_data(lake, requests_df, path)
    _show(
        summarise_export(spark, path, requests_df).orderBy("account_id", "table_name")
    )


def _read_erasure_requests(lake: Lakehouse, account_ids: list[str] | None) -> DataFrame:
    if account_ids:
        return lake.spark.sql(
            "SELECT explode(?) AS account_id, current_timestamp() AS requested_at",
            [account_ids],
        )
    return lake.read(tables.ERASURE_REQUESTS)


def leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    """List orphan files from interrupted jobs that are past the retention period, one path per line."""
    expired_df = list_leftover_files(
        Lakehouse(spark, args.lake), args.retention_days
    ).filter("is_expired")
    for row in expired_df.toLocalIterator():
        print(row.file_path)


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scan the files for erased data subjects, and fail if any table still contains one."""
    report_df = verify_erasure(Lakehouse(spark, args.lake), args.source)
    _show(report_df.orderBy("layer", "table_name"))
    if not report_df.filter("layer != 'raw' AND NOT is_clear").isEmpty():
        raise MeterlakeError(
            f"Erased subjects remain; their files are listed in {tables.ERASURE_FINDINGS}."
        )


def register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the tables in the session's catalog, with the masking and regional views."""
    publish_catalog(Lakehouse(spark, args.lake), args.prefix)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show an account's version history, oldest first."""
    _show(
        get_version_history(
            Lakehouse(spark, args.lake).read(tables.DIM_CUSTOMER), args.account
        )
    )


def peek(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the inferred schema and five rows of a CSV file or folder."""
    df = scan_csv_inferred(spark, args.path)
    df.printSchema()
    _show(preview(df))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a lakehouse or on a folder of raw Parquet feeds."""
    query_fn = queries.get_query_registry()[args.name]
    result_df = query_fn(spark, args.data, **parse_query_options(query_fn, args.set))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df, args.rows)


def parse_query_options(
    query_fn: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE settings into query keyword arguments, converting each to the type of its default.

    The fields of a dataclass option, such as the billing terms, are set directly by field name.
    """
    parameters = inspect.signature(query_fn).parameters.values()
    options = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    field_to_option = {
        field.name: name
        for name, default in options.items()
        if dataclasses.is_dataclass(default)
        for field in dataclasses.fields(default)
    }
    valid_names = sorted({*options, *field_to_option} - {*field_to_option.values()})
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in valid_names:
            raise MeterlakeError(
                f"{query_fn.__name__} has no option {name!r}; it has: {', '.join(valid_names) or 'none'}."
            )
        if name in field_to_option:
            parent = options[field_to_option[name]]
            options[field_to_option[name]] = dataclasses.replace(
                parent, **{name: _parse_option_value(getattr(parent, name), text)}
            )
        else:
            options[name] = _parse_option_value(options[name], text)
    return options


def _parse_option_value(default: object, text: str) -> object:
    parsers = {
        date: date.fromisoformat,
        tuple: lambda value: tuple(value.split(",")),
        type(None): str,
    }
    try:
        return parsers.get(type(default), type(default))(text)
    except ValueError as error:
        raise MeterlakeError(f"{text!r} is not a value like {default}.") from error


def _show(df: DataFrame, limit: int = DEFAULT_SHOW_ROWS) -> None:
    df.show(limit, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default, that of the environment"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    load_parser = add_command("load", load, "source", "lake")
    load_parser.add_argument("--stop-after", choices=tables.LAYERS, default="gold")
    load_parser.add_argument(
        "--history-start", type=date.fromisoformat, default=HISTORY_START
    )
    add_command("increment", increment, "source", "lake")

    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("source")
    stream_parser.add_argument("lake")
    stream_parser.add_argument(
        "--interval",
        help="keep running, such as '5 minutes'; by default, catch up and stop",
    )

    add_command("catch-up", catch_up, "lake")
    add_command("tables", list_tables, "lake")
    add_command("totals", totals, "lake").add_argument("of", choices=CONTROL_TOTALS)
    add_command("reconcile", reconcile, "source", "lake")
    add_command("erase", erase, "lake").add_argument("--account", action="append")
    add_command("export-subjects", export_subjects, "lake", "folder").add_argument(
        "--account", action="append"
    )
    add_command("leftovers", leftovers, "lake").add_argument(
        "--retention-days", type=int, default=RETENTION_DAYS
    )
    add_command("verify-erasure", verify, "lake").add_argument(
        "--source", help="also search these deliveries"
    )
    add_command("register", register, "lake").add_argument("--prefix", default="")
    add_command("history", history, "lake", "account")
    add_command("peek", peek, "path")

    subparsers.add_parser("queries", help="List the queries.")
    query_parser = add_command("query", query)
    query_parser.add_argument(
        "name", choices=queries.get_query_registry(), metavar="name"
    )
    query_parser.add_argument("data")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the query",
    )
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    query_parser.add_argument(
        "--rows", type=int, default=DEFAULT_SHOW_ROWS, help="how many rows to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in queries.get_query_registry().items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    spark_conf = {
        name: value
        for name, _, value in (setting.partition("=") for setting in args.conf)
    }
    try:
        args.run(get_session(args.master, spark_conf), args)
    except (MeterlakeError, FileNotFoundError, AnalysisException) as error:
        print(f"meterlake: {error}", file=sys.stderr)
        return 1
    return 0
