"""Export records and entities as files. Each export overwrites its destination.

``records`` must be current records, one row per record. Each function returns a DataFrame that reads its output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from studyframe.entities import entity_named
from studyframe.functions import json_text
from studyframe.operators.filters import Filter
from studyframe.operators.frames import with_columns
from studyframe.operators.payloads import flatten_payload
from studyframe.operators.serialize import to_service_format, with_iso_timestamps
from studyframe.operators.wide import (
    SELECT_ALL,
    Selection,
    pivot_all_cells,
    build_wide_table,
)
from studyframe.sinks.files import write_csv, write_json, write_lines, write_parquet
from studyframe.sources.tables import StudyTables
from studyframe.workspace import materialize

JSON_FORMATS = {"json": write_json, "json.gz": partial(write_json, gzipped=True)}
WIDE_FORMATS = {"parquet": write_parquet, "csv": write_csv, **JSON_FORMATS}
RAW_FORMATS = ("json", "csv")
PAYLOAD_PREFIX = "record_data."


def export_wide(
    records: DataFrame,
    variables: DataFrame,
    destination: str,
    file_format: str = "parquet",
    selection: Selection = SELECT_ALL,
    *,
    labels: bool = False,
    typed: bool = False,
) -> DataFrame:
    """Write the wide table as Parquet, CSV or JSON lines, with variable names or ``labels`` as column names.

    ``selection`` can restrict it to one study or visit, or to a subset of forms and variables. With
    ``typed``, columns use their dictionary types instead of strings. For large exports, prefer
    ``json.gz`` to ``json``: each line repeats every variable name, even when the value is missing.
    """
    if file_format not in WIDE_FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {list(WIDE_FORMATS)}"
        )
    table = build_wide_table(records, variables, selection, labels=labels, typed=typed)
    return WIDE_FORMATS[file_format](table, destination)


def export_flat_csv(records: DataFrame, destination: str) -> DataFrame:
    """Write CSV with all record fields and a column for every payload path found in any record.

    A path that collides with a record field name is prefixed with ``PAYLOAD_PREFIX`` in the CSV header.
    """
    serialized = with_columns(
        with_iso_timestamps(records),
        keywords="to_json(keywords, map('ignoreNullFields', 'false'))",
    )
    flattened = materialize(flatten_payload(serialized), "flat-records")
    table = pivot_all_cells(flattened, "payload paths")
    headers = table.columns
    existing_names = set(table.columns)
    for i in range(len(flattened.columns) - 1, len(headers)):
        if headers[i] in flattened.columns[:-1]:
            while headers[i] in existing_names:
                headers[i] = PAYLOAD_PREFIX + headers[i]
    return write_csv(table.toDF(*headers), destination).toDF(*table.columns)


def export_raw_records(
    records: DataFrame, destination: str, file_format: str
) -> DataFrame:
    """Write unflattened records as JSON lines or CSV, using the service's camelCase field names.

    Payloads keep their original keys and formatting. In CSV, the keywords and the payload are JSON strings.
    """
    if file_format not in RAW_FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose from {RAW_FORMATS}")
    # In valid JSON, unescaped line breaks only occur between tokens, so replacing them with spaces is safe.
    single_line_payload = rf"replace(replace({json_text.object_or_empty('record_data')}, '\n', ' '), '\r', ' ')"
    df = to_service_format(with_columns(records, record_data=single_line_payload))
    keep_nulls = "map('ignoreNullFields', 'false')"
    if file_format == "csv":
        written = write_csv(
            with_columns(df, keywords=f"to_json(keywords, {keep_nulls})"), destination
        )
        keyword_type = df.schema["keywords"].dataType.simpleString()
        return with_columns(
            written, keywords=f"from_json(keywords, '{keyword_type}')"
        ).fillna("")
    metadata_columns = ", ".join(name for name in df.columns if name != "recordData")
    line = json_text.with_member(
        f"to_json(struct({metadata_columns}), {keep_nulls})", "recordData", "recordData"
    )
    write_lines(df.selectExpr(f"{line} AS value"), destination)
    return (
        records.sparkSession.read.schema(df.schema)
        .options(**json_text.UNLIMITED_JSON_OPTIONS)
        .json(destination)
    )


def export_snapshot(
    tables: StudyTables,
    destination: str,
    entity: str = "records",
    spec: Filter | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Export an entity's current rows that match the filter, as plain or gzipped JSON lines."""
    if file_format not in JSON_FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {list(JSON_FORMATS)}"
        )
    return JSON_FORMATS[file_format](
        with_iso_timestamps(tables.entity(entity_named(entity), spec)), destination
    )
