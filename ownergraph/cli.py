"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ownergraph.jobs import JOBS, REPORTS
from ownergraph.plans.export import export_graph
from ownergraph.plans.refresh import refresh
from ownergraph.plans.warehouse import IntegrityError, Warehouse
from ownergraph.rules import COMPATIBLE, CORRECTED
from ownergraph.session import get_session
from ownergraph.sources.inputs import InputError, Inputs
from ownergraph.sources.landing import AddressLanding
from ownergraph.sources.scratch import scratch_scope
from ownergraph.sources.tables import Table

MAX_AUDIT_LINES = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _parser().parse_args(argv)
    if arguments.command is None:
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ownergraph").setLevel(logging.INFO)
    try:
        with scratch_scope():
            arguments.command(
                SparkSession.getActiveSession() or get_session(), arguments
            )
    except (InputError, IntegrityError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ownergraph")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' knows.").set_defaults(
        command=None
    )

    def add_command(
        name: str, handler: Callable, input_help: str = "folder of the input tables"
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(command=handler)
        return subparser

    rebuild = add_command("rebuild", _rebuild)
    rebuild.add_argument(
        "--corrected", action="store_true", help="use the corrected rules"
    )
    rebuild.add_argument(
        "--strict", action="store_true", help="fail on faulty keys or labels"
    )
    rebuild.add_argument(
        "--run-id", help="names the run; give it again to resume after a stop"
    )
    rebuild.add_argument(
        "--addresses-only", action="store_true", help="stop after the addresses"
    )

    add_command("refresh", _refresh)
    add_command("run", _run).add_argument(
        "job", choices=JOBS, metavar="job", help="see 'list'"
    )

    report = add_command("report", _report)
    export = add_command("export", _export)
    report.add_argument("report", choices=REPORTS)
    for subparser in (report, export):
        subparser.add_argument(
            "--warehouse", required=True, help="output folder of a rebuild"
        )

    land = add_command("land", _land, input_help="folder of CSV files")
    land.add_argument(
        "--crlf", action="store_true", help="records end in CR LF, not in LF"
    )
    return parser


def _rebuild(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the address and edge tables and show their row counts per source."""
    audit = Warehouse(spark, arguments.output).rebuild(
        Inputs(spark, arguments.input),
        CORRECTED if arguments.corrected else COMPATIBLE,
        run_id=arguments.run_id,
        strict=arguments.strict,
        addresses_only=arguments.addresses_only,
    )
    audit.orderBy("table_name", "source").show(MAX_AUDIT_LINES, truncate=False)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update the warehouse in the output folder, keeping the ids of unchanged rows."""
    changes = refresh(
        Warehouse(spark, arguments.output), Inputs(spark, arguments.input)
    )
    changes.orderBy("table_name", "source").show(MAX_AUDIT_LINES, truncate=False)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job on the input tables. Any tables it persists are written to the output folder."""
    job = JOBS[arguments.job]
    if "output_dir" in inspect.signature(job).parameters:
        _write_result(job(spark, arguments.input, arguments.output), arguments.output)
    else:
        _write_result(job(spark, arguments.input), arguments.output)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a report on a stored warehouse without rebuilding it."""
    graph = Warehouse(spark, arguments.warehouse).graph(Inputs(spark, arguments.input))
    _write_result(REPORTS[arguments.report](graph), arguments.output)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write a stored warehouse as a vertex table and an edge table for graph tools."""
    graph = Warehouse(spark, arguments.warehouse).graph(Inputs(spark, arguments.input))
    for table in export_graph(graph, arguments.output):
        print(*table.locations())


def _land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a CSV export of ownership addresses into a typed table and a quarantine table."""
    landing = AddressLanding(spark, arguments.output)
    landing.load(arguments.input, "\r\n" if arguments.crlf else "\n")
    landing.outcome().groupBy("status").count().show()


def _write_result(df: DataFrame, output_dir: str) -> None:
    result_table = Table(df.sparkSession, f"{output_dir}/result")
    result_table.replace(df)
    print(*result_table.locations())
