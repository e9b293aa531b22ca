"""Command-line interface for scheduling jobs: ``python -m studyframe <command> --data <folder> ...``."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from studyframe.entities import ENTITIES, RECORDS, entity_named
from studyframe.functions.timestamps import within_days
from studyframe.jobs import file_exports, table_exports
from studyframe.jobs.extraction import Warehouse
from studyframe.jobs.ingest import load_entities
from studyframe.jobs.merge import CurrentRecords
from studyframe.jobs.publishing import publish_tables
from studyframe.jobs.submission import BatchSubmitter
from studyframe.operators.catalog import Catalog
from studyframe.operators.filters import Filter
from studyframe.operators.wide import Selection
from studyframe.plans import discover_plans
from studyframe.session import build_session
from studyframe.sinks.databases import CatalogDatabase, JdbcDatabase
from studyframe.sinks.files import write_parquet
from studyframe.sinks.senders import Outbox
from studyframe.sources.tables import StudyTables
from studyframe.streaming.activity import count_revisions
from studyframe.streaming.records import append_raw_history, update_current_records
from studyframe.streaming.requests import route_requests, watch_jobs

_STREAMS = {
    "raw-history": lambda tables, args: append_raw_history(
        tables.stream("api_pages"), args.to
    ),
    "current-records": lambda tables, args: update_current_records(
        tables.stream("form_records"), args.to
    ),
    "requests": lambda tables, args: route_requests(
        tables.stream("write_requests"), _build_catalog(tables), args.to
    ),
    "job-outcomes": lambda tables, args: watch_jobs(
        tables.stream("job_polls"), args.to
    ),
    "activity": lambda tables, args: count_revisions(
        tables.stream("record_revisions"), args.to, state_stores=args.state_stores
    ),
}


def _build_catalog(tables: StudyTables) -> Catalog:
    return Catalog.from_definitions(tables.variables())


def _build_selection(args: Namespace) -> Selection:
    return Selection(
        variable_names=args.variables, form_keys=args.forms, visit_id=args.visit
    )


def _filter(text: str) -> Filter:
    """Parse a JSON filter. Comparisons are written as ``{"site_id": {">": 3}}``."""

    def parse_condition(value: object) -> object:
        if not isinstance(value, dict):
            return value
        (comparison,) = value.items()
        return comparison

    return {name: parse_condition(value) for name, value in json.loads(text).items()}


def _run_query(tables: StudyTables, args: Namespace) -> DataFrame:
    """Run a ready-made query and write its result as Parquet."""
    return write_parquet(
        discover_plans()[args.plan](tables.spark, tables.folder), args.to
    )


def _ingest(tables: StudyTables, args: Namespace) -> None:
    """Load landed pages into typed tables."""
    load_entities(tables.pages(), map(entity_named, args.entities), args.to)


def _publish(tables: StudyTables, args: Namespace) -> DataFrame:
    """Turn landed pages into a data folder of current study tables, and list the incomplete pulls."""
    return publish_tables(
        tables.pages(), args.to, strict_integers=args.strict_integers
    ).incomplete_pulls


def _export(tables: StudyTables, args: Namespace) -> None:
    """Export the current records as files."""
    layout, file_format = args.kind.split("-")
    selection = _build_selection(args)
    records = tables.entity(RECORDS, selection.record_filter)
    if layout == "wide":
        file_exports.export_wide(
            records,
            tables.variables(),
            args.to,
            file_format,
            selection,
            labels=args.labels,
            typed=args.typed,
        )
    elif args.variables or args.labels or args.typed:
        raise SystemExit("--variables, --labels and --typed apply to wide exports only")
    elif layout == "flat":
        file_exports.export_flat_csv(records, args.to)
    else:
        file_exports.export_raw_records(records, args.to, file_format)


def _export_sql(tables: StudyTables, args: Namespace) -> None:
    """Export the current records to SQL tables, in a folder or behind a JDBC URL."""
    is_jdbc = args.to.startswith("jdbc:")
    database = (
        JdbcDatabase(tables.spark, args.to)
        if is_jdbc
        else CatalogDatabase(tables.spark, args.schema, args.to)
    )
    table_exports.export_sql(
        tables.entity(RECORDS, _build_selection(args).record_filter),
        tables.variables(),
        database,
        args.layout,
        args.table,
        _build_selection(args),
        if_exists=args.if_exists,
        labels=args.labels,
        max_columns=args.max_columns,
    )


def _export_snapshot(tables: StudyTables, args: Namespace) -> None:
    """Publish a filtered JSON snapshot of one entity."""
    file_exports.export_snapshot(tables, args.to, args.entity, args.filter, args.format)


def _run_daily_extraction(tables: StudyTables, args: Namespace) -> DataFrame:
    """Run or resume the daily extraction into a warehouse folder."""
    warehouse = Warehouse(tables.spark, args.to)
    if not warehouse.control.exists() and tables.has("forms_control"):
        warehouse.control.replace(tables.control())
    return warehouse.run_day(tables.pages(), args.date)


def _merge(tables: StudyTables, args: Namespace) -> DataFrame:
    """Merge the landed change listings into a stored table of current records."""
    records = CurrentRecords(tables.spark, f"{args.to}/records")
    if not records.exists() and tables.has("form_records"):
        records.start_from(tables.raw("form_records"))
    pages = tables.pages().where(within_days("fetched_at", args.since, None))
    return (
        records.merge_change_listings(pages, f"{args.to}/changes")
        .table.groupBy("action")
        .count()
    )


def _submit(tables: StudyTables, args: Namespace) -> DataFrame:
    """Send the valid batches of write requests to an outbox and update their ledger."""
    submitter = BatchSubmitter(
        tables.spark, args.to, Outbox(tables.spark, f"{args.to}/outbox")
    )
    return (
        submitter.submit_and_await(
            tables.requests(), _build_catalog(tables), tables.polls()
        )
        .groupBy("outcome")
        .count()
    )


def _run_stream(tables: StudyTables, args: Namespace) -> None:
    """Let a streaming job catch up with the files that have arrived."""
    _STREAMS[args.job](tables, args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studyframe")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    entity_names = [entity.name for entity in ENTITIES]

    def add_command(
        name: str, handler: Callable, *, per_study: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder of the raw tables")
        subparser.add_argument("--to", required=True, help="where the output goes")
        subparser.set_defaults(handler=handler, study=None)
        if per_study:
            subparser.add_argument("--study", help="work on this study only")
        return subparser

    add_command("run", _run_query).add_argument(
        "plan", choices=discover_plans(), metavar="PLAN"
    )
    ingest_parser = add_command("ingest", _ingest, per_study=True)
    ingest_parser.add_argument(
        "--entities", nargs="+", choices=entity_names, default=entity_names
    )
    publish_parser = add_command("publish", _publish, per_study=True)
    publish_parser.add_argument(
        "--strict-integers",
        action="store_true",
        help="fail on an integer that does not parse",
    )
    file_parser = add_command("export", _export, per_study=True)
    wide_kinds = [f"wide-{name}" for name in file_exports.WIDE_FORMATS]
    file_parser.add_argument(
        "kind", choices=[*wide_kinds, "flat-csv", "raw-csv", "raw-json"]
    )
    file_parser.add_argument(
        "--typed", action="store_true", help="give columns their dictionary types"
    )
    sql_parser = add_command("export-sql", _export_sql, per_study=True)
    sql_parser.add_argument("layout", choices=table_exports.LAYOUTS)
    sql_parser.add_argument(
        "--schema", default="studyframe", help="name of the catalog database"
    )
    sql_parser.add_argument("--table", default="records")
    sql_parser.add_argument(
        "--if-exists", choices=["replace", "append", "fail"], default="replace"
    )
    sql_parser.add_argument(
        "--max-columns",
        type=int,
        default=table_exports.MAX_COLUMNS,
        help="split wider tables",
    )
    for export_parser in (file_parser, sql_parser):
        export_parser.add_argument(
            "--labels",
            action="store_true",
            help="head columns with labels instead of names",
        )
        export_parser.add_argument("--forms", nargs="+", metavar="FORM_KEY")
        export_parser.add_argument("--variables", nargs="+", metavar="NAME")
        export_parser.add_argument("--visit", type=int, metavar="VISIT_ID")
    snapshot_parser = add_command("snapshot", _export_snapshot, per_study=True)
    snapshot_parser.add_argument("--entity", choices=entity_names, default="records")
    snapshot_parser.add_argument(
        "--filter",
        type=_filter,
        help='JSON, such as {"deleted": false, "site_id": {">": 3}}',
    )
    snapshot_parser.add_argument(
        "--format", choices=file_exports.JSON_FORMATS, default="json"
    )
    add_command("daily", _run_daily_extraction).add_argument(
        "--date", type=date.fromisoformat, required=True
    )
    add_command("merge", _merge).add_argument(
        "--since", type=date.fromisoformat, help="skip pages landed before this day"
    )
    add_command("submit", _submit)
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--state-stores", type=int, help="number of state stores of the activity stream"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its summary, if it returns one."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name:30}{plan.__doc__}")
        return
    summary = args.handler(StudyTables(build_session(), args.data, args.study), args)
    if summary is not None:
        summary.show()
