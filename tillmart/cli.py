"""Command-line interface: ``python -m tillmart COMMAND``. Each command only maps its arguments to one job call."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.clock import date_key, month_key
from tillmart.plans.catalog import REPORTS
from tillmart.plans.models.call_answer import fit_call_answer, score_call_answer
from tillmart.plans.models.return_risk import fit_return_risk, score_return_risk
from tillmart.plans.returns_fact.corrections import apply_header_changes
from tillmart.plans.returns_fact.load import (
    LOAD_MODES,
    load_returns,
    load_returns_into_database,
    stage_returns,
)
from tillmart.plans.returns_fact.retraction import (
    retract_documents,
    get_retraction_table,
)
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.plans.returns_fact.table import FactTable
from tillmart.plans.returns_fact.upkeep import backfill, repair_client_keys
from tillmart.plans.sales.ingest import (
    RANKINGS,
    append_sales,
    ingest_products,
    ingest_sales,
    rank_products_from_files,
)
from tillmart.plans.transfers.export import export_query, snapshot_calls
from tillmart.plans.warehouse.clients import merge_duplicate_clients
from tillmart.plans.warehouse.refresh import refresh_warehouse
from tillmart.plans.warehouse.store import Warehouse
from tillmart.session import build_session
from tillmart.sinks import Table, publish
from tillmart.sources import (
    CatalogSchema,
    Database,
    DbfFiles,
    Source,
    StoredTable,
    by_system,
)
from tillmart.streaming.calls import (
    start_call_episodes_stream,
    start_hourly_calls_stream,
)
from tillmart.streaming.clients import start_latest_clients_stream
from tillmart.streaming.returns import (
    start_return_totals_stream,
    start_returns_fact_stream,
)
from tillmart.streaming.runner import read_parquet_stream
from tillmart.streaming.sales import (
    start_top_products_stream,
    start_deduplicated_sales_stream,
)

Handler = Callable[[SparkSession, Namespace], None]
Arguments = dict[str, dict]

_TARGET_ARGS = {"--target": dict(required=True, help="folder of the table to write")}
_WAREHOUSE_ARGS = {
    "--target": dict(required=True, help="folder that holds the warehouse's tables")
}
_SOURCE_ARGS = {
    "--tables": dict(
        metavar="FOLDER", help="folder with one <table>.parquet per input table"
    ),
    "--catalog": dict(
        metavar="SCHEMA", help="schema of Spark's catalog that holds the input tables"
    ),
    "--operational": dict(
        metavar="DATABASE",
        help="read the operational tables from this configured database",
    ),
    "--warehouse": dict(
        metavar="DATABASE",
        help="read the warehouse tables from this configured database",
    ),
    "--sales-dbf": dict(metavar="PATH", help="read the sales from these dBase files"),
    "--products-dbf": dict(
        metavar="PATH", help="read the till products from these dBase files"
    ),
    "--stored": dict(
        action="append",
        default=[],
        metavar="TABLE=FOLDER",
        help="read a table from a job's target",
    ),
}
_DATE_ARG_OPTIONS = dict(type=date.fromisoformat, metavar="YYYY-MM-DD")
_LOAD_RULE_ARGS = {
    "--as-of": dict(_DATE_ARG_OPTIONS, help="last day of the window (default: today)"),
    "--months": dict(type=int, help="length of the window (default: 6)"),
    "--document-type": dict(
        metavar="GUID", help="type of the documents that are returns"
    ),
    "--first-company-store": dict(
        metavar="GUID", help="store that belongs to company 1"
    ),
    "--exact-keys": dict(
        action="store_true",
        help="match business keys letter for letter, and null with null",
    ),
    "--fill-blank": dict(
        action="store_true", help="store a space in place of null text"
    ),
}
_MODEL_ARGS = {
    "name": dict(choices=["return-risk", "call-answer"]),
    "--model": dict(required=True, metavar="FOLDER"),
}
_INGEST_JOBS = {
    "sales": ingest_sales,
    "new-sales": append_sales,
    "products": ingest_products,
}

_COMMANDS: dict[str, tuple[Handler, Arguments]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillmart", description="Jobs of a retail data mart.")
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    args.handler(build_session(args.master, _parse_key_value_pairs(args.conf)), args)


def _command(name: str, arguments: Arguments) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_command(
    "load-returns",
    {
        **_SOURCE_ARGS,
        **_TARGET_ARGS,
        **_LOAD_RULE_ARGS,
        "--mode": dict(
            choices=LOAD_MODES,
            default="append",
            help="what happens to stored rows (default: append)",
        ),
        "--load-id": dict(help="a name under which this load happens only once"),
    },
)
def _load_returns(spark: SparkSession, args: Namespace) -> None:
    """Load the returns of a window into a fact table."""
    load_returns(
        _build_source(spark, args),
        FactTable(spark, args.target),
        _build_load_rules(args),
        args.mode,
        args.load_id,
    )


@_command(
    "load-warehouse",
    {
        "--operational": dict(default="operational", metavar="DATABASE"),
        "--warehouse": dict(default="warehouse", metavar="DATABASE"),
        "--table": dict(default="fact_devolucion"),
        **_LOAD_RULE_ARGS,
    },
)
def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the returns of a window from the operational database into the warehouse database."""
    load_returns_into_database(
        spark, _build_load_rules(args), args.operational, args.warehouse, args.table
    )


@_command("stage-returns", _SOURCE_ARGS | _TARGET_ARGS | _LOAD_RULE_ARGS)
def _stage_returns(spark: SparkSession, args: Namespace) -> None:
    """Write the valued return lines of a window to a staging table."""
    stage_returns(
        spark, _build_source(spark, args), args.target, _build_load_rules(args)
    )


@_command(
    "backfill",
    _SOURCE_ARGS
    | _TARGET_ARGS
    | _LOAD_RULE_ARGS
    | {"--passes": dict(type=int, default=2)},
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the whole history into a fact table, skipping finished months."""
    backfill(
        _build_source(spark, args),
        FactTable(spark, args.target),
        _build_load_rules(args),
        args.passes,
    )


@_command("clean-reruns", _TARGET_ARGS)
def _clean_reruns(spark: SparkSession, args: Namespace) -> None:
    """Take the rows of superseded loads out of a fact table."""
    FactTable(spark, args.target).drop_superseded_loads()


@_command("repair-clients", _SOURCE_ARGS | _TARGET_ARGS)
def _repair_clients(spark: SparkSession, args: Namespace) -> None:
    """Fill in the client keys that a fact table lacks."""
    repair_client_keys(_build_source(spark, args), FactTable(spark, args.target))


@_command(
    "retract",
    _SOURCE_ARGS
    | _TARGET_ARGS
    | _LOAD_RULE_ARGS
    | {"--retractions": dict(required=True, metavar="FOLDER")},
)
def _retract(spark: SparkSession, args: Namespace) -> None:
    """Move the documents that were deleted or retyped in the source from a fact table to a retraction table."""
    fact_table = FactTable(spark, args.target)
    retraction_table = get_retraction_table(spark, args.retractions)
    retract_documents(
        _build_source(spark, args),
        fact_table,
        retraction_table,
        _build_load_rules(args).document_type,
    )


@_command(
    "apply-changes",
    {
        **_SOURCE_ARGS,
        **_TARGET_ARGS,
        **_LOAD_RULE_ARGS,
        "--changes": dict(
            required=True,
            metavar="FOLDER",
            help="target of the report document_change_capture",
        ),
        "--since": dict(
            _DATE_ARG_OPTIONS,
            help="first day that the fact covers (default: it holds the whole history)",
        ),
    },
)
def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Reload into a fact table the returns whose headers were added, edited or deleted."""
    fact_table = FactTable(spark, args.target)
    changes_df = Table(spark, args.changes).read()
    apply_header_changes(
        _build_source(spark, args),
        fact_table,
        changes_df,
        _build_load_rules(args),
        args.since,
    )


@_command("refresh", _SOURCE_ARGS | _WAREHOUSE_ARGS | _LOAD_RULE_ARGS)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Update a stored warehouse's clients and products, and load a window's returns against them."""
    refresh_warehouse(
        _build_source(spark, args),
        Warehouse(spark, args.target),
        _build_load_rules(args),
    )


@_command("merge-clients", _WAREHOUSE_ARGS)
def _merge_clients(spark: SparkSession, args: Namespace) -> None:
    """Merge the clients that a stored warehouse holds several times, and repair its facts."""
    merge_duplicate_clients(Warehouse(spark, args.target))


@_command(
    "report",
    {
        "name": dict(
            choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
        ),
        **_SOURCE_ARGS,
        **_TARGET_ARGS,
        **_LOAD_RULE_ARGS,
        "--set": dict(
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a date or numbers that the job takes",
        ),
        "--fact": dict(
            metavar="FOLDER",
            help="stored fact table to reconcile, in place of the rows of a load",
        ),
    },
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report, a check or a dimension update by name."""
    job = REPORTS[args.name]
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    options = {
        name: _parse_param_value(defaults.get(name), text)
        for name, text in _parse_key_value_pairs(args.set).items()
    }
    if "rules" in defaults:
        options["rules"] = _build_load_rules(args)
    if "as_of" in defaults and args.as_of:
        options["as_of"] = args.as_of
    if args.fact:
        options["fact"] = FactTable(spark, args.fact)
    if "target" in defaults:
        job(spark, _build_source(spark, args), target=args.target, **options)
    else:
        publish(
            job(spark, _build_source(spark, args), **options), args.target, args.name
        )


@_command(
    "ingest",
    {"what": dict(choices=_INGEST_JOBS), "files": dict(metavar="PATH")} | _TARGET_ARGS,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Replace the sales or product table with the records of dBase files, or add new sales to it."""
    _INGEST_JOBS[args.what](spark, args.files, args.target)


@_command(
    "rank-products",
    {
        "--sales-dbf": dict(required=True, metavar="PATH"),
        "--products-dbf": dict(required=True, metavar="PATH"),
        "--reports": dict(nargs="+", choices=RANKINGS, default=list(RANKINGS)),
        **_TARGET_ARGS,
    },
)
def _rank_products(spark: SparkSession, args: Namespace) -> None:
    """Write the chart tables of the product rankings from dBase files."""
    rank_products_from_files(
        spark, args.sales_dbf, args.products_dbf, args.reports, args.target
    )


@_command(
    "export",
    {"database": {}, "select": {}, "--split-by": dict(metavar="COLUMN")} | _TARGET_ARGS,
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Store the result of a SELECT on a configured database."""
    export_query(spark, args.database, args.select, args.target, args.split_by)


@_command(
    "snapshot-calls",
    {"--warehouse": dict(default="warehouse", metavar="DATABASE")} | _TARGET_ARGS,
)
def _snapshot_calls(spark: SparkSession, args: Namespace) -> None:
    """Copy the calls that are new in the warehouse database."""
    snapshot_calls(spark, args.target, args.warehouse)


@_command(
    "fit",
    _MODEL_ARGS
    | _SOURCE_ARGS
    | {
        "--before": dict(
            _DATE_ARG_OPTIONS, required=True, help="learn from what precedes this day"
        )
    },
)
def _fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model and save it."""
    fit = fit_return_risk if args.name == "return-risk" else fit_call_answer
    fit(spark, _build_source(spark, args), args.model, args.before)


@_command(
    "score",
    _MODEL_ARGS
    | _SOURCE_ARGS
    | _TARGET_ARGS
    | dict.fromkeys(["--start", "--end"], dict(_DATE_ARG_OPTIONS, required=True)),
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the invoices or calls from one day up to another with a saved model."""
    score = score_return_risk if args.name == "return-risk" else score_call_answer
    score(
        spark, _build_source(spark, args), args.model, args.target, args.start, args.end
    )


@_command(
    "stream",
    {
        "name": dict(
            choices=[
                "returns",
                "return-totals",
                "hourly-calls",
                "episodes",
                "clients",
                "sales",
                "board",
            ]
        ),
        "--inbox": dict(
            required=True,
            metavar="FOLDER",
            help="files arrive in its subfolder named after their table",
        ),
        "--every": dict(
            metavar="INTERVAL",
            help="keep running, such as '1 minute' (default: stop when drained)",
        ),
        "--files-per-batch": dict(type=int, default=1000),
        "--by-month": dict(
            action="store_true",
            help="partition sales, board and episodes by month, not by day",
        ),
        **_SOURCE_ARGS,
        **_TARGET_ARGS,
        **_LOAD_RULE_ARGS,
    },
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current while files arrive."""

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(
            spark, f"{args.inbox}/{table}", table, args.files_per_batch
        )

    source = _build_source(spark, args)
    target = args.target
    trigger_interval = args.every
    lines_table = "vista_documento_detalle"
    calls_table = "fact_atencion_telefonica"
    partition_key = month_key if args.by_month else date_key
    streams = {
        "returns": lambda: start_returns_fact_stream(
            read_stream(lines_table),
            source,
            target,
            _build_load_rules(args),
            trigger_interval,
        ),
        "return-totals": lambda: start_return_totals_stream(
            read_stream("vista_documento"),
            read_stream(lines_table),
            target,
            trigger_interval,
        ),
        "hourly-calls": lambda: start_hourly_calls_stream(
            read_stream(calls_table), target, trigger_interval
        ),
        "episodes": lambda: start_call_episodes_stream(
            read_stream(calls_table), target, trigger_interval, partition_key
        ),
        "clients": lambda: start_latest_clients_stream(
            read_stream("cuenta"), target, trigger_interval
        ),
        "sales": lambda: start_deduplicated_sales_stream(
            read_stream("venta01"),
            target,
            f"{target}/quarantine",
            trigger_interval,
            partition_key,
        ),
        "board": lambda: start_top_products_stream(
            read_stream("venta01"), source, target, trigger_interval, partition_key
        ),
    }
    streams[args.name]().awaitTermination()


@_command("compact", _TARGET_ARGS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table that many small appends have scattered over files."""
    Table(spark, args.target).compact()


@_command(
    "show", {"table": dict(metavar="FOLDER"), "--rows": dict(type=int, default=20)}
)
def _show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table."""
    Table(spark, args.table).read().show(args.rows, truncate=False)


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    default_source = CatalogSchema(args.catalog) if args.catalog else args.tables
    databases = (
        Database.named(spark, name) if name else default_source
        for name in (args.operational, args.warehouse)
    )
    dbf_paths = {"venta01": args.sales_dbf, "producto": args.products_dbf}
    table_sources = by_system(*databases, default_source) | {
        table: DbfFiles(path) for table, path in dbf_paths.items() if path
    }
    return table_sources | {
        table: StoredTable(path)
        for table, path in _parse_key_value_pairs(args.stored).items()
    }


def _build_load_rules(args: Namespace) -> LoadRules:
    rule_args = {
        name: getattr(args, name) for name in inspect.signature(LoadRules).parameters
    }
    return LoadRules(
        **{name: value for name, value in rule_args.items() if value is not None}
    )


def _parse_key_value_pairs(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _parse_param_value(default: object, text: str) -> object:
    """Parse ``text`` into the type of the parameter's default value."""
    if isinstance(default, tuple):
        return tuple(_parse_param_value(default[0], part) for part in text.split(","))
    return {date: date.fromisoformat, int: int, float: float}.get(type(default), str)(
        text
    )
