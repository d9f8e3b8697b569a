"""Build, query and export a warehouse of marketplace sales."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from ast import literal_eval
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartstrata.plans.bronze import LoadResult, build_bronze, export_paths
from cartstrata.plans.gold import build_gold, export_mart
from cartstrata.plans.layer_sql import sql_over_layers
from cartstrata.plans.refresh import refresh, resume
from cartstrata.plans.silver import build_silver
from cartstrata.session import build_session
from cartstrata.sources.database import Database
from cartstrata.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartstrata").setLevel(logging.INFO)
    args.action(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartstrata", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, help_text in {
        "refresh": "rebuild bronze, silver and gold from a folder of exports",
        "bronze": "land a folder of exports",
        "silver": "rebuild silver from stored bronze",
        "gold": "rebuild the mart from stored silver",
        "resume": "finish a refresh that was interrupted",
    }.items():
        subparser = subparsers.add_parser(name, help=help_text)
        if name in ("refresh", "bronze"):
            subparser.add_argument("source")
            _add_key_value_option(
                subparser,
                "--file",
                "TABLE=NAME",
                "an export that is not called TABLE.csv",
            )
        subparser.add_argument("warehouse")
        subparser.set_defaults(action=_handle_build)

    run_parser = subparsers.add_parser(
        "run", help="run a report, check, model or other job"
    )
    run_parser.add_argument(
        "job",
        type=_resolve_job,
        help="for example reports.customers.top_spenders_by_state",
    )
    _add_key_value_option(run_parser, "--set", "NAME=VALUE", "a parameter of the job")
    run_parser.set_defaults(action=_handle_run)

    sql_parser = subparsers.add_parser(
        "sql", help="run SQL on bronze.*, silver.* and gold.*"
    )
    sql_parser.add_argument("text")
    sql_parser.set_defaults(action=_handle_sql)

    export_parser = subparsers.add_parser(
        "export", help="load the mart into a relational database"
    )
    export_parser.add_argument("url", help="JDBC URL")
    _add_key_value_option(
        export_parser, "--property", "NAME=VALUE", "a connection property"
    )
    export_parser.set_defaults(action=_handle_export)

    for subparser in (run_parser, sql_parser, export_parser):
        subparser.add_argument(
            "location", help="a warehouse, or a folder of Parquet exports"
        )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _handle_build(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    ingest_commands = {"refresh": refresh, "bronze": build_bronze}
    rebuild_commands = {"silver": build_silver, "gold": build_gold, "resume": resume}
    if args.command in ingest_commands:
        sources = export_paths(args.source, dict(args.file))
        _print_loads(ingest_commands[args.command](warehouse, sources))
    else:
        _print_loads(rebuild_commands[args.command](warehouse))


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    job_params = {name: _parse_parameter_value(value) for name, value in args.set}
    _write_or_show(args.job(spark, args.location, **job_params), args.output)


def _handle_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(sql_over_layers(spark, args.location, args.text), args.output)


def _handle_export(spark: SparkSession, args: argparse.Namespace) -> None:
    row_count = export_mart(
        Database(spark, args.url, dict(args.property)), args.location
    )
    print(f"exported {row_count} rows")


def _resolve_job(name: str) -> Callable[..., DataFrame]:
    try:
        return pkgutil.resolve_name(f"cartstrata.{name}")
    except AttributeError as error:
        raise argparse.ArgumentTypeError(f"there is no job called {name}") from error


def _parse_parameter_value(text: str) -> object:
    """Parse a Python literal or ISO date, falling back to the original string."""
    for parse in (literal_eval, date.fromisoformat):
        with suppress(ValueError, SyntaxError):
            return parse(text)
    return text


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_loads(loads: Iterable[LoadResult]) -> None:
    for load in loads:
        print(
            f"{load.layer}.{load.table_name}: {load.status}, {load.rows_written} rows"
        )
