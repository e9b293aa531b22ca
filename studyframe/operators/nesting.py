"""Build nested documents: a casebook per subject and a design tree per study."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from studyframe.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    lookup_join,
)
from studyframe.operators.sequences import id_slice, with_offset
from studyframe.operators.versions import SUBJECT_KEY, deduplicate_subjects

_FORM_ID = ["study_key", "form_id"]


def _sortable_row_struct(table: DataFrame, id_column: str) -> str:
    """Build a struct expression of all columns except ``SUBJECT_KEY``, with the id first for sorting."""
    other_columns = [
        f"`{name}`" for name in table.columns if name not in (id_column, *SUBJECT_KEY)
    ]
    return f"struct({', '.join([id_column, *other_columns])})"


def subject_bundles(
    subjects: DataFrame,
    visits: DataFrame,
    records: DataFrame,
    queries: DataFrame,
    part_size: int | None = None,
) -> DataFrame:
    """Return one row per subject key in any input, with ``details``, ``visits``, ``records`` and ``queries``.

    Arrays are sorted by id and never null; ``details`` is null for unregistered subjects. Set ``part_size``
    to split large casebooks into rows of at most that many entries, numbered by ``part``. Details come
    first, then visits, records and queries, each in id order.
    """
    sources = {
        "details": (deduplicate_subjects(subjects), "subject_id"),
        "visit": (visits, "visit_id"),
        "record": (records, "record_id"),
        "query": (queries, "annotation_id"),
    }
    entries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            table.selectExpr(
                *SUBJECT_KEY,
                f"{source_index} AS kind",
                f"{id_column} AS entry_id",
                f"{_sortable_row_struct(table, id_column)} AS {name}",
            )
            for source_index, (name, (table, id_column)) in enumerate(sources.items())
        ),
    ).where("subject_key IS NOT NULL")
    if part_size is not None:
        slices = ["kind", id_slice("entry_id")]
        indexed_entries = with_offset(
            entries,
            "place",
            keys=SUBJECT_KEY,
            order=["kind", "entry_id"],
            slices=slices,
        )
        entries = with_columns(indexed_entries, part=f"place DIV {part_size:d}")
    return aggregate(
        entries,
        SUBJECT_KEY if part_size is None else [*SUBJECT_KEY, "part"],
        details="first(details, TRUE)",
        visits="sort_array(collect_list(visit))",
        records="sort_array(collect_list(record))",
        queries="sort_array(collect_list(query))",
    )


def _collect_nested_rows(
    df: DataFrame, parent_keys: Sequence[str], sort_columns: Sequence[str], name: str
) -> DataFrame:
    fields = [
        *sort_columns,
        *(
            column
            for column in df.columns
            if column not in (*parent_keys, *sort_columns)
        ),
    ]
    return aggregate(
        df,
        parent_keys,
        **{name: f"sort_array(collect_list(struct({', '.join(fields)})))"},
    )


def study_trees(
    intervals: DataFrame,
    form_control: DataFrame,
    variables: DataFrame,
    part_size: int | None = None,
) -> DataFrame:
    """Return one row per study with nested, ordered ``intervals``, ``forms`` and ``variables``.

    Form metadata comes from each form's last control row; references to unknown forms are dropped.
    Each interval has a zero-based ``position`` within its study. Set ``part_size`` to split a study
    into rows of at most that many intervals, numbered by ``part``.
    """
    forms = first_per_key(form_control, _FORM_ID, "ord DESC").select(
        *_FORM_ID, "form_key", "form_name", "form_type", "revision", "disabled"
    )
    form_variables = _collect_nested_rows(
        variables.drop("form_key", "form_name"),
        _FORM_ID,
        ["ord", "variable_id"],
        "variables",
    )
    nested_forms = with_columns(
        forms.join(form_variables, _FORM_ID, "left"),
        variables="coalesce(variables, array())",
    )
    form_refs = intervals.selectExpr(
        "study_key", "interval_id", "posexplode(forms.form_id) AS (listed_at, form_id)"
    )
    interval_forms = lookup_join(form_refs, nested_forms, _FORM_ID, "inner").drop(
        "study_key"
    )
    indexed_intervals = with_offset(
        intervals.drop("forms"),
        "position",
        keys=["study_key"],
        order=["ord", "interval_id"],
        slices=[id_slice("ord")],
    )
    nested_intervals = with_columns(
        indexed_intervals.join(
            _collect_nested_rows(
                interval_forms, ["interval_id"], ["listed_at"], "forms"
            ),
            "interval_id",
            "left",
        ),
        forms="coalesce(forms, array())",
    )
    if part_size is None:
        return _collect_nested_rows(
            nested_intervals, ["study_key"], ["position"], "intervals"
        )
    return _collect_nested_rows(
        with_columns(nested_intervals, part=f"position DIV {part_size:d}"),
        ["study_key", "part"],
        ["position"],
        "intervals",
    )
