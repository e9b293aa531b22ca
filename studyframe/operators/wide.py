"""Wide tables: one row per record and one column per dictionary variable.

The columns are read from the dictionary at run time and populated from each record's own payload,
so there is no pivot aggregation and values are never shuffled separately from their record.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, from_json, inline, to_json
from pyspark.sql.types import DataType, StringType, StructField, StructType

from studyframe.functions import json_text, timestamps
from studyframe.functions.quoting import is_in, literals
from studyframe.functions.variable_types import STORAGE_TYPES, storage_kind
from studyframe.operators.filters import Filter, scope_to_study, filter_table
from studyframe.operators.frames import (
    aggregate,
    collect_schema_rows,
    with_column_once,
    lookup_join,
)
from studyframe.operators.versions import FORM_KEY

logger = logging.getLogger(__name__)

# The leading columns of every wide table, mapped to their SQL expressions.
RECORD_COLUMNS = {
    "study_key": "study_key",
    "recordId": "record_id",
    "subjectKey": "coalesce(subject_key, '')",
    "visitId": "coalesce(visit_id, 0)",
    "formId": "form_id",
    "recordStatus": "coalesce(record_status, '')",
    "dateCreated": timestamps.to_iso("date_created"),
}


class WideColumn(NamedTuple):
    """A variable's name in the payloads, and its header and type in the table."""

    name: str
    header: str
    data_type: DataType = StringType()


@dataclass(frozen=True)
class Selection:
    """The subset of data to include in a wide table. Forms select rows and columns, variables only columns."""

    variable_names: Sequence[str] | None = None
    form_keys: Sequence[str] | None = None
    form_ids: Sequence[int] | None = None
    visit_id: int | str | None = None
    study_key: str | None = None

    def __post_init__(self) -> None:
        if (
            self.visit_id is not None
            and not str(self.visit_id).strip().removeprefix("-").isdecimal()
        ):
            raise ValueError(f"visit_id must be an integer, not {self.visit_id!r}")

    def _filter(self, **extra_filters: Sequence | None) -> Filter:
        filters = {
            "form_key": self.form_keys,
            "form_id": self.form_ids,
            **extra_filters,
        }
        return scope_to_study(
            {
                name: list(values)
                for name, values in filters.items()
                if values is not None
            },
            self.study_key,
        )

    @property
    def record_filter(self) -> Filter:
        """The filter for the selected records. ``StudyTables.entity`` pushes it down to the scan."""
        return self._filter(
            visit_id=None if self.visit_id is None else [int(self.visit_id)]
        )

    def of_records(self, records: DataFrame) -> DataFrame:
        """Return the selected records."""
        return filter_table(records, self.record_filter)

    def of_variables(self, variables: DataFrame) -> DataFrame:
        """Return the selected variable definitions."""
        return filter_table(variables, self._filter(variable_name=self.variable_names))


SELECT_ALL = Selection()


def _deduplicate_columns(columns: Iterable[WideColumn]) -> list[WideColumn]:
    """Drop columns whose header is a case-insensitive duplicate of an earlier one, as most sinks reject those."""
    columns_by_header: dict[str, WideColumn | None] = dict.fromkeys(
        header.lower() for header in RECORD_COLUMNS
    )
    for column in columns:
        if columns_by_header.setdefault(column.header.lower(), column) != column:
            logger.warning(
                "Variable %r gets no column: the header %r is taken",
                column.name,
                column.header,
            )
    return [column for column in columns_by_header.values() if column]


def _collect_variables(
    variables: DataFrame, group_cols: list[str], labels: bool
) -> list[Row]:
    keys = [*group_cols, "variable_name"]
    label_sql = "max_by(label, struct(ord, variable_id))" if labels else "''"
    summary = aggregate(variables, keys, first_listed="min(ord)", label=label_sql)
    return collect_schema_rows(
        summary.select("first_listed", *keys, "label"), "variables"
    )


def get_dictionary_columns(
    variables: DataFrame, *, labels: bool = False, names: Sequence[str] | None = None
) -> list[WideColumn]:
    """Return the columns for ``names``, or by default for every declared variable in order of first appearance.

    With ``labels``, a header is the label of the variable's last definition, unless that is empty.
    """
    rows = _collect_variables(variables, [], labels) if names is None or labels else []
    label_map = {row.variable_name: row.label for row in rows}
    return _deduplicate_columns(
        WideColumn(name, label_map.get(name) or name)
        for name in (label_map if names is None else names)
    )


def get_columns_by_form(
    variables: DataFrame, *, labels: bool = False
) -> dict[str, list[WideColumn]]:
    """Return each form key's columns in order of first appearance, with headers as in ``get_dictionary_columns``."""
    columns_by_form = defaultdict(list)
    for row in _collect_variables(variables, ["form_key"], labels):
        columns_by_form[row.form_key].append(
            WideColumn(row.variable_name, row.label or row.variable_name)
        )
    return {
        form_key: _deduplicate_columns(columns)
        for form_key, columns in columns_by_form.items()
    }


def _extract_declared_cells(
    records: DataFrame,
    variables: DataFrame,
    join_keys: list[str],
    how: str,
    cell: str = json_text.text("token"),
) -> DataFrame:
    # The size of each collected set is bounded by the table's column count.
    declared_names = aggregate(
        variables, join_keys, declared="collect_set(variable_name)"
    )
    tokens_sql = f"map_filter({json_text.checked_members('record_data')}, (name, token) -> array_contains(declared, name))"
    cells_sql = f"transform_values({tokens_sql}, (name, token) -> {cell})"
    return with_column_once(
        lookup_join(records, declared_names, join_keys, how), "cells", cells_sql
    ).selectExpr(
        *(f"{sql} AS {header}" for header, sql in RECORD_COLUMNS.items()),
        *join_keys[1:],
        "cells",
    )


def extract_study_cells(records: DataFrame, variables: DataFrame) -> DataFrame:
    """Return the ``RECORD_COLUMNS`` and a ``cells`` map with the text of each value the record's study declares.

    Studies without variables produce no rows.
    """
    return _extract_declared_cells(records, variables, ["study_key"], "inner")


def form_cells(records: DataFrame, variables: DataFrame) -> DataFrame:
    """Like ``extract_study_cells``, but add ``form_key`` and keep only values declared on the record's own form.

    Records of forms without variables are retained, with no cells.
    """
    return _extract_declared_cells(records, variables, FORM_KEY, "left")


def spread(df: DataFrame, columns: Sequence[WideColumn]) -> DataFrame:
    """Replace the ``cells`` map with one column per entry of ``columns``.

    Spark's JSON reader puts each cell in its column with one hash lookup. A map lookup per column
    would scan the map every time, and generate a method too long for the JVM to compile.
    """
    id_cols = [name for name in df.columns if name != "cells"]
    if not columns:
        return df.drop("cells")
    schema = StructType(
        [StructField(column.name, column.data_type) for column in columns]
    )
    unused_name = max(schema.names, key=len) + "_"
    options = {
        "columnNameOfCorruptRecord": unused_name,
        **json_text.UNLIMITED_JSON_OPTIONS,
    }
    expanded_cells = inline(array(from_json(to_json("cells"), schema, options)))
    return df.select(*id_cols, expanded_cells).toDF(
        *id_cols, *(column.header for column in columns)
    )


def pivot_all_cells(df: DataFrame, description: str) -> DataFrame:
    """Apply ``spread`` with a column for every distinct key in ``cells``, sorted by name."""
    names = collect_schema_rows(
        df.selectExpr("explode(map_keys(cells)) AS name").distinct(), description
    )
    return spread(df, [WideColumn(name, name) for (name,) in names])


def _resolve_common_kinds(variables: DataFrame) -> dict[str, str]:
    """Map each variable name to the narrowest storage kind compatible with all of its definitions."""
    summary = aggregate(
        variables,
        ["variable_name"],
        kinds=f"collect_set({storage_kind('lower(variable_type)')})",
    )
    common_kinds = summary.selectExpr(
        "variable_name",
        """CASE WHEN size(kinds) = 1 THEN kinds[0]
                WHEN sort_array(kinds) = array('integer', 'number') THEN 'number' ELSE 'text' END AS kind""",
    )
    return dict(collect_schema_rows(common_kinds, "variables"))


def _typed_cell_sql(kinds: Mapping[str, str]) -> str:
    """Build SQL to read a cell as a variant of its storage kind, so only the cells present in a record are converted."""
    branches = (
        f"WHEN {is_in('name', (name for name in kinds if kinds[name] == kind))}"
        f" THEN CAST({storage_type.read('token')} AS VARIANT)"
        for kind, storage_type in STORAGE_TYPES.items()
    )
    return f"CASE {' '.join(branches)} END"


def build_wide_table(
    records: DataFrame,
    variables: DataFrame,
    selection: Selection = SELECT_ALL,
    *,
    labels: bool = False,
    typed: bool = False,
) -> DataFrame:
    """Build a table with one row per record: the ``RECORD_COLUMNS``, then one column per variable.

    Columns hold each value's text, which is lossless. With ``typed`` they have their dictionary
    type instead, and values that do not match it become null.
    """
    selected_variables = selection.of_variables(variables)
    selected_records = selection.of_records(records)
    columns = get_dictionary_columns(
        selected_variables, labels=labels, names=selection.variable_names
    )
    if not typed:
        return spread(
            extract_study_cells(selected_records, selected_variables), columns
        )
    kinds = _resolve_common_kinds(selected_variables)
    cells = _extract_declared_cells(
        selected_records,
        selected_variables,
        ["study_key"],
        "inner",
        cell=_typed_cell_sql(kinds),
    )
    return spread(
        cells,
        [
            c._replace(data_type=STORAGE_TYPES[kinds.get(c.name, "text")].data_type)
            for c in columns
        ],
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its one-based position, name, type, and total and non-null row counts."""
    aliases = [f"_{index}" for index in range(len(df.columns))]
    non_null_counts = ", ".join(f"count({alias})" for alias in aliases)
    return (
        aggregate(
            df.toDF(*aliases),
            [],
            row_count="count(*)",
            filled=f"array({non_null_counts})",
        )
        .selectExpr("row_count", "posexplode(filled) AS (at, filled_count)")
        .selectExpr(
            "bigint(at + 1) AS column_no",
            f"array({literals(df.columns)})[at] AS column_name",
            f"array({literals(dtype for _, dtype in df.dtypes)})[at] AS column_type",
            "row_count",
            "filled_count",
        )
    )


def unpivot_cells(
    df: DataFrame, leading: int, *, keep_empty_rows: bool = False
) -> DataFrame:
    """Reverse ``spread``: return one row per non-null cell after the first ``leading`` columns.

    Rows contain the leading columns, the one-based position ``column_no``, ``column_name`` and ``value``.
    With ``keep_empty_rows``, a row without cells produces one row with ``column_no`` 0.
    """
    id_cols = df.columns[:leading]
    value_cols = df.columns[leading:]
    aliases = [f"_{index}" for index in range(len(value_cols))]
    values_sql = f"CAST(array({', '.join(aliases)}) AS ARRAY<STRING>)"
    is_empty_row = (
        f"coalesce({', '.join([*aliases, 'NULL'])}) IS NULL"
        if keep_empty_rows
        else "FALSE"
    )
    return (
        df.toDF(*id_cols, *aliases)
        .selectExpr(*id_cols, f"{is_empty_row} AS no_cells", f"{values_sql} AS cells")
        .selectExpr(
            *id_cols,
            "no_cells",
            "posexplode(IF(no_cells, array(NULL), cells)) AS (at, value)",
        )
        .where("no_cells OR value IS NOT NULL")
        .selectExpr(
            *id_cols,
            f"bigint(IF(no_cells, 0, at + {leading + 1})) AS column_no",
            f"string(IF(no_cells, NULL, get(array({literals(value_cols)}), at))) AS column_name",
            "value",
        )
    )
