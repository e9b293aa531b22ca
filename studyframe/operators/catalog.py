"""Catalog of current variable definitions, structured for validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from studyframe.functions.variable_types import canonical_type
from studyframe.operators.frames import aggregate
from studyframe.operators.versions import FORM_KEY, VARIABLE_KEY

_LISTING_ORDER = "struct(ord, variable_id)"


@dataclass(frozen=True)
class Catalog:
    """Holds ``variables`` (one row per form and variable name) and ``form_keys`` (a form ID to key lookup)."""

    variables: DataFrame
    form_keys: DataFrame

    @classmethod
    def from_definitions(cls, definitions: DataFrame) -> Catalog:
        """Build the catalog from the last listed definition of each variable, even if it is marked deleted."""
        latest_definitions = aggregate(
            definitions,
            VARIABLE_KEY,
            last=f"max_by(struct(form_id, variable_id, variable_type, label, required), {_LISTING_ORDER})",
            definitions="count(*)",
        ).selectExpr(
            *VARIABLE_KEY,
            "last.form_id",
            "last.variable_id",
            "last.variable_type",
            f"{canonical_type('last.variable_type')} AS canonical_type",
            "last.label",
            "last.required IS TRUE AS required",
            "definitions",
        )
        form_keys = aggregate(
            definitions,
            ["study_key", "form_id"],
            form_key=f"max_by(form_key, {_LISTING_ORDER})",
        )
        return cls(latest_definitions, form_keys)

    def forms(self) -> DataFrame:
        """Return one row per form with ``types`` (name to lowercase type) and ``required`` (variable names).

        Row size grows with the form's variable count. Joining it to a record lets all of the record's
        values be validated in place, without exploding, shuffling and regrouping them.
        """
        return aggregate(
            self.variables,
            FORM_KEY,
            types="map_from_entries(collect_list(struct(variable_name, lower(variable_type))))",
            required="sort_array(collect_list(IF(required, variable_name, NULL)))",
        )
