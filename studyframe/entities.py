"""Entity definitions and field schemas for the data-capture service."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto
from typing import Union


class FieldKind(Enum):
    """Logical type used to parse a JSON field. Only optional kinds can be null in a loaded table."""

    TEXT = auto()
    OPTIONAL_TEXT = auto()
    INTEGER = auto()
    FLAG = auto()
    TIME = auto()
    OPTIONAL_TIME = auto()
    PAYLOAD = auto()


TEXT, OPTIONAL_TEXT, INTEGER, FLAG, TIME, OPTIONAL_TIME, PAYLOAD = FieldKind

# Maps field names to kinds. A nested mapping declares an array of structs.
Fields = Mapping[str, Union[FieldKind, "Fields"]]

_SQL_TYPES = {
    TEXT: "STRING",
    OPTIONAL_TEXT: "STRING",
    INTEGER: "BIGINT",
    FLAG: "BOOLEAN",
    TIME: "TIMESTAMP_NTZ",
    OPTIONAL_TIME: "TIMESTAMP_NTZ",
    PAYLOAD: "STRING",
}


def to_ddl(fields: Fields) -> str:
    """Return the Spark DDL schema string for the given fields."""
    return ", ".join(
        f"`{name}` "
        + (
            _SQL_TYPES[kind]
            if isinstance(kind, FieldKind)
            else f"ARRAY<STRUCT<{to_ddl(kind)}>>"
        )
        for name, kind in fields.items()
    )


@dataclass(frozen=True)
class Entity:
    """A resource type exposed by one of the service's paginated endpoints.

    ``key_field`` is the business key used for lookups, if it differs from the id.
    """

    name: str
    endpoint: str
    id_field: str
    fields: Fields
    page_size: int = 100
    key_field: str | None = None

    @property
    def version_field(self) -> str:
        """The timestamp field used to order versions. Immutable entities only have a creation timestamp."""
        return "date_modified" if "date_modified" in self.fields else "date_created"


_TIMESTAMP_FIELDS = {"date_created": TIME, "date_modified": TIME}
_SUBJECT_FIELDS = {"subject_id": INTEGER, "subject_key": TEXT, "subject_oid": TEXT}
_FORM_FIELDS = {"form_id": INTEGER, "form_key": TEXT, "form_name": TEXT}
_KEYWORD_FIELDS = {
    "keyword_name": TEXT,
    "keyword_key": TEXT,
    "keyword_id": INTEGER,
    "date_added": TIME,
}

STUDIES = Entity(
    name="studies",
    endpoint="studies",
    id_field="study_id",
    key_field="study_key",
    fields={
        "study_id": INTEGER,
        "study_key": TEXT,
        "sponsor_key": TEXT,
        "study_name": TEXT,
        "study_description": TEXT,
        "study_type": TEXT,
        **_TIMESTAMP_FIELDS,
    },
)

SITES = Entity(
    name="sites",
    endpoint="sites",
    id_field="site_id",
    fields={
        "site_id": INTEGER,
        "study_key": TEXT,
        "site_name": TEXT,
        "site_enrollment_status": TEXT,
        **_TIMESTAMP_FIELDS,
    },
)

SUBJECTS = Entity(
    name="subjects",
    endpoint="subjects",
    id_field="subject_id",
    key_field="subject_key",
    fields={
        **_SUBJECT_FIELDS,
        "study_key": TEXT,
        "subject_status": TEXT,
        "site_id": INTEGER,
        "site_name": TEXT,
        "deleted": FLAG,
        "enrollment_start_date": TIME,
        **_TIMESTAMP_FIELDS,
        "keywords": _KEYWORD_FIELDS,
    },
)

INTERVALS = Entity(
    name="intervals",
    endpoint="intervals",
    id_field="interval_id",
    page_size=500,
    fields={
        "interval_id": INTEGER,
        "study_key": TEXT,
        "interval_name": TEXT,
        "interval_description": TEXT,
        "interval_sequence": INTEGER,
        "interval_group_id": INTEGER,
        "interval_group_name": TEXT,
        "disabled": FLAG,
        **_TIMESTAMP_FIELDS,
        "timeline": TEXT,
        "defined_using_interval": TEXT,
        "window_calculation_form": TEXT,
        "window_calculation_date": TEXT,
        "actual_date_form": TEXT,
        "actual_date": TEXT,
        "due_date_will_be_in": INTEGER,
        "negative_slack": INTEGER,
        "positive_slack": INTEGER,
        "epro_grace_period": INTEGER,
        "forms": _FORM_FIELDS,
    },
)

FORMS = Entity(
    name="forms",
    endpoint="forms",
    id_field="form_id",
    page_size=500,
    fields={
        **_FORM_FIELDS,
        "study_key": TEXT,
        "form_type": TEXT,
        "revision": INTEGER,
        "embedded_log": FLAG,
        "enforce_ownership": FLAG,
        "user_agreement": FLAG,
        "subject_record_report": FLAG,
        "unscheduled_visit": FLAG,
        "other_forms": FLAG,
        "epro_form": FLAG,
        "allow_copy": FLAG,
        "disabled": FLAG,
        **_TIMESTAMP_FIELDS,
    },
)

VARIABLES = Entity(
    name="variables",
    endpoint="variables",
    id_field="variable_id",
    page_size=500,
    fields={
        "variable_id": INTEGER,
        "study_key": TEXT,
        **_FORM_FIELDS,
        "variable_name": TEXT,
        "variable_type": TEXT,
        "label": TEXT,
        "variable_oid": OPTIONAL_TEXT,
        "sequence": INTEGER,
        "revision": INTEGER,
        "disabled": FLAG,
        "deleted": FLAG,
        "blinded": FLAG,
        **_TIMESTAMP_FIELDS,
    },
)

VISITS = Entity(
    name="visits",
    endpoint="visits",
    id_field="visit_id",
    fields={
        "visit_id": INTEGER,
        "study_key": TEXT,
        "interval_id": INTEGER,
        "interval_name": TEXT,
        "subject_id": INTEGER,
        "subject_key": TEXT,
        "start_date": OPTIONAL_TIME,
        "end_date": OPTIONAL_TIME,
        "due_date": OPTIONAL_TIME,
        "visit_date": OPTIONAL_TIME,
        "visit_date_form": TEXT,
        "visit_date_question": TEXT,
        "deleted": FLAG,
        **_TIMESTAMP_FIELDS,
    },
)

RECORDS = Entity(
    name="records",
    endpoint="records",
    id_field="record_id",
    fields={
        "record_id": INTEGER,
        "study_key": TEXT,
        "form_id": INTEGER,
        "form_key": TEXT,
        "site_id": INTEGER,
        **_SUBJECT_FIELDS,
        "interval_id": INTEGER,
        "visit_id": INTEGER,
        "parent_record_id": INTEGER,
        "record_oid": TEXT,
        "record_type": TEXT,
        "record_status": TEXT,
        "deleted": FLAG,
        **_TIMESTAMP_FIELDS,
        "keywords": _KEYWORD_FIELDS,
        "record_data": PAYLOAD,
    },
)

RECORD_REVISIONS = Entity(
    name="record_revisions",
    endpoint="recordRevisions",
    id_field="record_revision_id",
    fields={
        "record_revision_id": INTEGER,
        "study_key": TEXT,
        "record_id": INTEGER,
        "record_oid": TEXT,
        "record_revision": INTEGER,
        "data_revision": INTEGER,
        "record_status": TEXT,
        **_SUBJECT_FIELDS,
        "site_id": INTEGER,
        "form_key": TEXT,
        "interval_id": INTEGER,
        "role": TEXT,
        "user": TEXT,
        "reason_for_change": TEXT,
        "deleted": FLAG,
        "date_created": TIME,
    },
)

QUERIES = Entity(
    name="queries",
    endpoint="queries",
    id_field="annotation_id",
    fields={
        "annotation_id": INTEGER,
        "study_key": TEXT,
        **_SUBJECT_FIELDS,
        "annotation_type": TEXT,
        "type": OPTIONAL_TEXT,
        "description": TEXT,
        "record_id": INTEGER,
        "variable": TEXT,
        **_TIMESTAMP_FIELDS,
        "query_comments": {
            "sequence": INTEGER,
            "annotation_status": TEXT,
            "user": TEXT,
            "comment": TEXT,
            "closed": FLAG,
            "date": TIME,
        },
    },
)

CODINGS = Entity(
    name="codings",
    endpoint="codings",
    id_field="coding_id",
    fields={
        "coding_id": INTEGER,
        "study_key": TEXT,
        "site_id": INTEGER,
        "site_name": TEXT,
        "subject_id": INTEGER,
        "subject_key": TEXT,
        **_FORM_FIELDS,
        "revision": INTEGER,
        "record_id": INTEGER,
        "variable": TEXT,
        "value": TEXT,
        "code": TEXT,
        "coded_by": TEXT,
        "reason": TEXT,
        "dictionary_name": TEXT,
        "dictionary_version": TEXT,
        "date_coded": TIME,
    },
)

USERS = Entity(
    name="users",
    endpoint="users",
    id_field="user_id",
    fields={
        "user_id": TEXT,
        "study_key": TEXT,
        "login": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "user_active_in_study": FLAG,
        "roles": {
            "role_id": TEXT,
            "community_id": INTEGER,
            "name": TEXT,
            "description": TEXT,
            "level": INTEGER,
            "type": TEXT,
            "inactive": FLAG,
            **_TIMESTAMP_FIELDS,
        },
    },
)

STUDY_DESIGN = (STUDIES, SITES, FORMS, INTERVALS, VARIABLES)
ENTITIES = (
    *STUDY_DESIGN,
    SUBJECTS,
    VISITS,
    RECORDS,
    RECORD_REVISIONS,
    QUERIES,
    CODINGS,
    USERS,
)


def entity_named(name: str) -> Entity:
    """Look up an entity by name, raising ``ValueError`` if it is unknown."""
    for entity in ENTITIES:
        if entity.name == name:
            return entity
    raise ValueError(
        f"unknown entity {name!r}; choose from {sorted(e.name for e in ENTITIES)}"
    )
