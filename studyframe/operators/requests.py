"""Serialize write requests to JSON, batch them into messages and plan upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studyframe.functions import json_text
from studyframe.functions.naming import camel_case
from studyframe.functions.quoting import is_in
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.operators.sequences import id_slice, with_offset
from studyframe.operators.versions import BATCH_KEY, SUBJECT_KEY

REQUEST_KINDS = ("register", "scheduled", "new")
MESSAGE_KEY = [*BATCH_KEY, "part"]

# Messages are split into chunks of this many requests so that no single row has to hold a whole batch.
_REQUESTS_PER_CHUNK = 5_000

# Identifier columns for each entity, in order of precedence.
_FORM_ID_COLUMNS = ("form_key", "form_id")
_SUBJECT_ID_COLUMNS = ("subject_key", "subject_id", "subject_oid")
_SITE_ID_COLUMNS = ("site_name", "site_id")
_INTERVAL_ID_COLUMNS = ("interval_name", "interval_id")


def _is_non_empty(column: str) -> str:
    return f"string({column}) <> ''"


def _first_identifier_json(columns: Sequence[str]) -> str:
    """Build SQL that serializes the first non-empty identifier as a JSON member, such as ``"siteId":7``."""
    when_clauses = (
        f"WHEN {_is_non_empty(name)} THEN to_json(named_struct('{camel_case(name)}', {name}))"
        for name in columns
    )
    return f"btrim(CASE {' '.join(when_clauses)} END, '{{}}')"


def with_body(
    requests: DataFrame, *, name_registered_subject: bool = False
) -> DataFrame:
    """Add ``body``, the JSON request body that the service expects, with the payload embedded verbatim.

    Registration requests include a subject identifier only if ``name_registered_subject`` is set.
    """
    kinds_with_subject = (
        REQUEST_KINDS if name_registered_subject else ("scheduled", "new")
    )
    members = [
        _first_identifier_json(_FORM_ID_COLUMNS),
        f"""concat('"data":', {json_text.object_or_empty('record_data')})""",
        f"IF({is_in('kind', kinds_with_subject)}, {_first_identifier_json(_SUBJECT_ID_COLUMNS)}, NULL)",
        f"IF(kind = 'register', {_first_identifier_json(_SITE_ID_COLUMNS)}, NULL)",
        f"IF(kind = 'scheduled', {_first_identifier_json(_INTERVAL_ID_COLUMNS)}, NULL)",
    ]
    return with_columns(
        requests, body=f"concat('{{', concat_ws(',', {', '.join(members)}), '}}')"
    )


def filter_known_kinds(requests: DataFrame) -> DataFrame:
    """Filter ``requests`` to registrations, scheduled updates and new records."""
    return requests.where(is_in("kind", REQUEST_KINDS))


def with_position(requests: DataFrame) -> DataFrame:
    """Add each request's zero-based ``position`` within its batch, in arrival order."""
    return with_offset(
        requests,
        "position",
        keys=BATCH_KEY,
        order=["request_id"],
        slices=[id_slice("request_id")],
    )


def build_message_chunks(requests: DataFrame) -> DataFrame:
    """Build the message for each ``part`` of a batch, split into rows numbered by ``chunk``.

    ``requests`` must have ``position`` and ``body`` columns. Each chunk's ``body`` is a JSON array of
    request bodies; concatenating the arrays in ``chunk`` order gives the full message. Every chunk
    includes the batch's first non-empty ``email_notify`` value.
    """
    notification_settings = aggregate(
        requests.where(_is_non_empty("email_notify")),
        BATCH_KEY,
        email_notify="min_by(email_notify, position)",
    )
    chunks = aggregate(
        with_columns(requests, chunk=f"position DIV {_REQUESTS_PER_CHUNK}"),
        [*MESSAGE_KEY, "chunk"],
        request_count="count(*)",
        body="concat('[', array_join(sort_array(collect_list(struct(position, body))).body, ','), ']')",
    )
    return lookup_join(chunks, notification_settings, BATCH_KEY)


def _prefix_identifiers(columns: Sequence[str]) -> str:
    """Prefix each identifier with its column name so that a single equi-join covers all identifier types."""
    return ", ".join(
        f"IF({_is_non_empty(name)}, concat('{name}=', {name}), NULL)"
        for name in columns
    )


def _build_alias_lookup(
    table: DataFrame,
    group_keys: Sequence[str],
    id_columns: Sequence[str],
    alias_column: str,
    **aggregations: str,
) -> DataFrame:
    aliases = table.selectExpr(
        "*", f"explode(array({_prefix_identifiers(id_columns)})) AS {alias_column}"
    )
    return aggregate(aliases, [*group_keys, alias_column], **aggregations)


def plan_upserts(
    requests: DataFrame, subjects: DataFrame, intervals: DataFrame, records: DataFrame
) -> DataFrame:
    """Determine whether each scheduled request would ``update`` a current record or ``create`` one.

    The action is ``unresolved`` if the subject or interval is not found, or no form identifier is given.
    """
    scheduled_requests = requests.where("kind = 'scheduled'").selectExpr(
        "request_id",
        "study_key",
        f"coalesce({_prefix_identifiers(_SUBJECT_ID_COLUMNS)}) AS subject_tag",
        f"coalesce({_prefix_identifiers(_INTERVAL_ID_COLUMNS)}) AS interval_tag",
        f"coalesce({_prefix_identifiers(_FORM_ID_COLUMNS)}) AS form_tag",
    )
    study_key = ["study_key"]
    subject_interval_key = [*SUBJECT_KEY, "interval_id"]
    lookups = [
        _build_alias_lookup(
            subjects,
            study_key,
            _SUBJECT_ID_COLUMNS,
            "subject_tag",
            subject_key="min_by(subject_key, struct(ord, subject_id))",
        ),
        _build_alias_lookup(
            intervals,
            study_key,
            _INTERVAL_ID_COLUMNS,
            "interval_tag",
            interval_id="min(struct(ord, interval_id)).interval_id",
        ),
        _build_alias_lookup(
            records,
            subject_interval_key,
            _FORM_ID_COLUMNS,
            "form_tag",
            target_record_id="max(struct(date_modified, record_id)).record_id",
        ),
    ]
    for lookup in lookups:
        scheduled_requests = lookup_join(
            scheduled_requests, lookup, lookup.columns[:-1]
        )
    return scheduled_requests.selectExpr(
        "request_id",
        *subject_interval_key,
        """CASE WHEN subject_key IS NULL OR interval_id IS NULL OR form_tag IS NULL THEN 'unresolved'
                WHEN target_record_id IS NULL THEN 'create' ELSE 'update' END AS action""",
        "target_record_id",
    )
