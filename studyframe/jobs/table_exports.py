"""Export records to SQL tables: one wide table, one table per form, or one long table.

``records`` holds one row per current record. Each export returns DataFrames that read the written tables.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Mapping
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame

from studyframe.functions.quoting import identifier, literal
from studyframe.operators import wide
from studyframe.operators.filters import filter_table
from studyframe.operators.frames import collect_schema_rows, with_columns
from studyframe.operators.payloads import build_long_table
from studyframe.operators.wide import SELECT_ALL, Selection
from studyframe.session import side_by_side
from studyframe.sinks.databases import Database
from studyframe.sinks.files import write_parquet
from studyframe.workspace import materialize, scratch_folder

LAYOUTS = ("per_form", "single", "long")
MAX_COLUMNS = 2000

SLICE_KEY = ["study_key", "recordId"]


class TableExistsError(FileExistsError):
    """Raised when a target table already exists and ``if_exists`` is ``fail``."""


def _split_wide_table(
    table: str, df: DataFrame, max_columns: int
) -> dict[str, DataFrame]:
    """Split ``df`` into ``<table>_partN`` tables if it exceeds ``max_columns``, repeating the key columns in each."""
    columns_per_part = max_columns - len(SLICE_KEY)
    if columns_per_part < 1:
        raise ValueError(
            f"max_columns must leave room beside the key columns {SLICE_KEY}"
        )
    if len(df.columns) <= max_columns:
        return {table: df}
    value_columns = [identifier(name) for name in df.columns[len(SLICE_KEY) :]]
    return {
        f"{table}_part{number}": df.selectExpr(
            *SLICE_KEY, *value_columns[start : start + columns_per_part]
        )
        for number, start in enumerate(
            range(0, len(value_columns), columns_per_part), start=1
        )
    }


def _drop_stale_tables(
    database: Database, table: str, written: Collection[str]
) -> None:
    """Drop the unsplit table or extra parts left by a previous export with a different column count."""
    first_unused = 1 if table in written else len(written) + 1
    stale_tables = list(
        takewhile(
            database.exists, (f"{table}_part{number}" for number in count(first_unused))
        )
    )
    if table not in written and database.exists(table):
        stale_tables.append(table)
    for stale_table in stale_tables:
        database.retire(stale_table)


def _write_tables(
    database: Database,
    tables: Mapping[str, DataFrame],
    if_exists: str,
    max_columns: int,
) -> dict[str, dict[str, DataFrame]]:
    """Write each table or its parts. In ``fail`` mode, nothing is written if any table exists, split or unsplit."""
    parts_by_table = {
        table: _split_wide_table(table, df, max_columns) for table, df in tables.items()
    }
    parts = {
        name: df
        for table_parts in parts_by_table.values()
        for name, df in table_parts.items()
    }
    if if_exists == "fail":
        names = {*tables, *parts, *(f"{table}_part1" for table in tables)}
        if existing := sorted(filter(database.exists, names)):
            raise TableExistsError(f"these tables exist already: {', '.join(existing)}")
    writes = [
        partial(database.write, df, name, if_exists) for name, df in parts.items()
    ]
    written = (
        dict(zip(parts, side_by_side(next(iter(parts.values())).sparkSession, writes)))
        if parts
        else {}
    )
    if if_exists == "replace":
        for table, table_parts in parts_by_table.items():
            _drop_stale_tables(database, table, table_parts)
    return {
        table: {name: written[name] for name in table_parts}
        for table, table_parts in parts_by_table.items()
    }


def export_single_table(
    records: DataFrame,
    variables: DataFrame,
    database: Database,
    table: str = "records",
    selection: Selection = SELECT_ALL,
    *,
    if_exists: str = "replace",
    labels: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> dict[str, DataFrame]:
    """Write the wide table as ``table``.

    If it exceeds ``max_columns``, it is split into ``<table>_part1``, ``<table>_part2`` and so
    on. Each part includes the study key and record id as join keys.
    """
    selected_variables = selection.of_variables(variables)
    columns = wide.get_dictionary_columns(
        selected_variables, labels=labels, names=selection.variable_names
    )
    cells = wide.extract_study_cells(selection.of_records(records), selected_variables)
    if len(wide.RECORD_COLUMNS) + len(columns) > max_columns:
        cells = materialize(cells, "wide-cells")
    return _write_tables(
        database, {table: wide.spread(cells, columns)}, if_exists, max_columns
    )[table]


def form_table_name(form_key: str) -> str:
    """Return a portable table name for a form key. Sanitized names get a checksum suffix to avoid collisions."""
    if re.fullmatch(r"[A-Z][A-Z0-9_]*", form_key) and not re.search(
        r"_PART\d+$", form_key
    ):
        return form_key.lower()
    sanitized = re.sub(r"[^a-z0-9]+", "_", form_key.lower())
    prefix = "" if sanitized[:1].isalpha() else "form_"
    return f"{prefix}{sanitized}_{zlib.crc32(form_key.encode()):08x}"


def export_form_tables(
    records: DataFrame,
    variables: DataFrame,
    database: Database,
    selection: Selection = SELECT_ALL,
    *,
    if_exists: str = "replace",
    labels: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> dict[str, dict[str, DataFrame]]:
    """Write one table per form key, shared by all studies. The result is keyed by form key, then table name.

    Tables exceeding ``max_columns`` are split as in ``export_single_table``. Payloads are parsed once and
    staged partitioned by form, so that each table scans only its own partition.
    """
    selected_variables = selection.of_variables(variables)
    cells = with_columns(
        wide.form_cells(selection.of_records(records), selected_variables),
        form_folder="crc32(form_key)",
    )
    # Rebalancing avoids many small files for rare forms while still splitting large partitions.
    staging_dir = scratch_folder(records.sparkSession, "form-cells")
    staged = write_parquet(
        cells.hint("rebalance", "form_folder"),
        staging_dir,
        partition_by=["form_folder"],
    )
    staged_forms = collect_schema_rows(staged.select("form_key").distinct(), "forms")
    columns = {form_key: [] for (form_key,) in staged_forms} | wide.get_columns_by_form(
        selected_variables, labels=labels
    )

    def pivot_form(form_key: str) -> DataFrame:
        form_df = staged.where(
            f"form_folder = crc32({literal(form_key)}) AND form_key = {literal(form_key)}"
        )
        return wide.spread(form_df.drop("form_folder", "form_key"), columns[form_key])

    written = _write_tables(
        database,
        {form_table_name(key): pivot_form(key) for key in columns},
        if_exists,
        max_columns,
    )
    return dict(zip(columns, written.values(), strict=True))


def export_long_table(
    records: DataFrame,
    database: Database,
    table: str = "record_values",
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Write one row per payload value. The table is always overwritten, even if the result is empty."""
    filters = (
        None
        if selection.variable_names is None
        else {"variable_name": list(selection.variable_names)}
    )
    return database.write(
        filter_table(build_long_table(selection.of_records(records)), filters),
        table,
        "replace",
    )


def export_sql(
    records: DataFrame,
    variables: DataFrame,
    database: Database,
    layout: str = "per_form",
    table: str = "records",
    selection: Selection = SELECT_ALL,
    *,
    if_exists: str = "replace",
    labels: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> dict[str, DataFrame]:
    """Export in one of the ``LAYOUTS``. The result is keyed by table name.

    ``labels`` and ``max_columns`` apply to the two wide layouts.
    """
    options = {"if_exists": if_exists, "labels": labels, "max_columns": max_columns}
    if layout == "per_form":
        tables_by_form = export_form_tables(
            records, variables, database, selection, **options
        )
        return {
            name: df
            for tables in tables_by_form.values()
            for name, df in tables.items()
        }
    if layout == "single":
        return export_single_table(
            records, variables, database, table, selection, **options
        )
    if layout == "long":
        if if_exists != "replace":
            raise ValueError("the long layout always replaces its table")
        return {table: export_long_table(records, database, table, selection)}
    raise ValueError(f"unknown layout {layout!r}; choose from {LAYOUTS}")
