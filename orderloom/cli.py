"""Build, refresh and query the order warehouse."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from orderloom.jobs import batch_jobs
from orderloom.plans.comparison import compare_builds
from orderloom.plans.incremental_orders import IncrementalOrders
from orderloom.plans.period_refresh import refresh_periods
from orderloom.plans.storage import MARTS, BuildOptions, StoredMarts
from orderloom.plans.views import GENERATIONS, Views
from orderloom.plans.warehouse import Warehouse
from orderloom.session import build_session
from orderloom.sources.legacy_extract import load_extract
from orderloom.sources.order_documents import load_documents
from orderloom.sources.raw import RawTables, SourceError
from orderloom.sources.scratch import write_table
from orderloom.streaming.members import MemberAttributes
from orderloom.streaming.payments import (
    HourlyPayments,
    OrderPayments,
    PaymentSessions,
    RefundMatching,
)
from orderloom.streaming.sales import CategorySales, LegacyRefundRollup

_STREAM_JOBS = {
    job.name: job
    for job in (
        OrderPayments,
        HourlyPayments,
        RefundMatching,
        PaymentSessions,
        LegacyRefundRollup,
        CategorySales,
        MemberAttributes,
    )
}


def _build(args: Namespace) -> None:
    """Write the marts and print their control totals."""
    options = {
        field.name: getattr(args, field.name)
        for field in fields(BuildOptions)
        if field.name != "source_dir"
    }
    warehouse = Warehouse(
        build_session(), args.source, args.target, args.generation, **options
    )
    warehouse.build(args.marts, resume=args.resume)
    if args.register:
        warehouse.register(args.marts)
    warehouse.control_totals(args.marts).show(len(MARTS), truncate=False)


def _sql(args: Namespace) -> None:
    """Run a SQL statement against the marts and views of a built warehouse."""
    spark = build_session()
    StoredMarts(spark, args.warehouse, args.generation).open()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _diff(args: Namespace) -> None:
    """Compare two built warehouses, and write the rows that differ to <target>/<mart>."""
    old, new = (
        StoredMarts(build_session(), path, args.generation)
        for path in (args.old, args.new)
    )
    compare_builds(old, new, args.target, args.marts).show(len(MARTS), truncate=False)


def _list_obsolete(args: Namespace) -> None:
    """Print the paths of superseded and partially written marts, which are safe to delete when no build is running."""
    for path in StoredMarts(
        build_session(), args.warehouse, args.generation
    ).obsolete_folders():
        print(path)


def _list_jobs(_: Namespace) -> None:
    """Print the batch jobs that `run` accepts."""
    for name, job in batch_jobs().items():
        print(f"{name:32} {job.__doc__.splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run one batch job and write its result to <target>/<job>, alongside any other tables or models it produces."""
    job = batch_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in ("target", "warehouse")
        if name in job_params
    }
    write_table(
        job(build_session(), args.source, **options), f"{args.target}/{args.job}"
    ).show()


def _load_extract(args: Namespace) -> None:
    """Load CSV files of legacy orders."""
    result = load_extract(build_session(), args.source, args.target)
    print(
        f"{result.legacy_orders.count()} accepted, {result.quarantine.count()} quarantined"
    )


def _load_documents(args: Namespace) -> None:
    """Load JSON Lines files of storefront orders."""
    result = load_documents(build_session(), args.source, args.target)
    print(f"{result.orders.count()} accepted, {result.quarantine.count()} quarantined")


def _refresh_orders(args: Namespace) -> None:
    """Merge newly arrived rows into the orders table at <target>."""
    spark = build_session()
    orders = IncrementalOrders(spark, args.target, args.ignore_null_references)
    changed = orders.apply(RawTables(spark, args.source), args.until)
    if args.compact:
        orders.compact()
    print(f"{'applied' if changed else 'already applied'} until {orders.applied_until}")


def _refresh_refunds(args: Namespace) -> None:
    """Overwrite the changed bonus period partitions of the refunds table at <target>."""
    replaced = refresh_periods(
        Views.read(build_session(), args.source).refunds, args.target
    )
    print(
        f"replaced periods: {', '.join(sorted(str(period or 'unknown') for period in replaced)) or 'none'}"
    )


def _stream(args: Namespace) -> None:
    """Run a streaming job that updates a table from new files in <source>/<raw table>."""
    spark = build_session()
    job_class = _STREAM_JOBS[args.job]
    static_tables = (
        [RawTables(spark, args.source)["catalog_skus"]]
        if job_class is CategorySales
        else []
    )
    job_class(spark, args.target, *static_tables).start(
        args.source, args.interval, args.max_files
    ).awaitTermination()


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    path_options = ArgumentParser(add_help=False)
    path_options.add_argument("--source", required=True, help="folder to read")
    path_options.add_argument("--target", required=True, help="folder to write")
    null_reference_options = ArgumentParser(add_help=False)
    null_reference_options.add_argument(
        "--ignore-null-references",
        action="store_true",
        help="keep legacy orders even if a storefront note was erased",
    )
    generation_options = ArgumentParser(add_help=False)
    generation_options.add_argument(
        "--generation", choices=GENERATIONS, default="current"
    )
    mart_options = ArgumentParser(add_help=False, parents=[generation_options])
    mart_options.add_argument(
        "--marts",
        nargs="+",
        choices=MARTS,
        default=list(MARTS),
        metavar="MART",
        help="default: all",
    )
    warehouse_options = ArgumentParser(add_help=False, parents=[generation_options])
    warehouse_options.add_argument(
        "--warehouse", required=True, help="target of a build"
    )

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    build = add_command(
        "build", _build, path_options, null_reference_options, mart_options
    )
    build.add_argument(
        "--flat-sources",
        action="store_true",
        help="the storefront's lists come as child tables",
    )
    build.add_argument(
        "--loaded-orders",
        help="target of load-documents, to read in place of store_orders",
    )
    build.add_argument("--resume", action="store_true", help="continue a stopped build")
    build.add_argument(
        "--by-period",
        action="store_true",
        help="divide orders and refunds by bonus period",
    )
    build.add_argument(
        "--synced-before", help="only rows that arrived before this ISO date or time"
    )
    build.add_argument(
        "--register",
        action="store_true",
        help="also offer the marts in Spark's catalog",
    )
    sql = add_command("sql", _sql, warehouse_options)
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20, help="the most rows to print")
    diff = add_command("diff", _diff, mart_options)
    diff.add_argument("old", help="target of the earlier build")
    diff.add_argument("new", help="target of the later build")
    diff.add_argument("--target", required=True, help="folder to write")
    add_command("obsolete", _list_obsolete, warehouse_options)
    add_command("jobs", _list_jobs)
    run = add_command("run", _run, path_options)
    run.add_argument("job", choices=batch_jobs(), metavar="job")
    run.add_argument(
        "--warehouse", help="target of a build, whose marts a report then reads"
    )
    add_command("load-extract", _load_extract, path_options)
    add_command("load-documents", _load_documents, path_options)
    refresh = add_command(
        "refresh-orders", _refresh_orders, path_options, null_reference_options
    )
    refresh.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="only rows that arrived before this time",
    )
    refresh.add_argument(
        "--compact",
        action="store_true",
        help="then merge all batches into one snapshot",
    )
    add_command("refresh-refunds", _refresh_refunds, path_options)
    stream = add_command("stream", _stream, path_options)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; by default, catch up and stop"
    )
    stream.add_argument("--max-files", type=int, help="the most files per batch")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    try:
        args.action(args)
    except SourceError as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    return 0
