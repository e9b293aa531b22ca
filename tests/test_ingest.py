"""Tests for ingesting landed pages: type coercion, quarantine, strict mode and reruns."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from studyframe import entities
from studyframe.functions.coercion import EMPTY_TIMESTAMP
from studyframe.jobs.ingest import (
    RejectedItemError,
    load_entities,
    load_entity,
    quarantine_rejects,
)
from studyframe.operators.normalize import get_latest_entity_rows, normalize
from studyframe.sources.pages import parse_envelopes, explode_page_items
from tests.support import (
    START_TIME,
    page,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)


def normalize_values(spark, entity, source_key, column, values):
    pages = table(
        spark,
        "api_pages",
        page(entity.endpoint, *({source_key: value} for value in values), {}),
    )
    return [
        value
        for _, value in collect_sorted_rows(
            normalize(explode_page_items(pages), entity.fields), "item_pos", column
        )
    ]


def test_integer_coercion(spark):
    inputs = [
        7,
        " 12 ",
        "3.7",
        3.7,
        -3.7,
        "",
        True,
        False,
        None,
        [1],
        2**63 - 1,
        10**30,
        1e3,
    ]
    expected = [7, 12, 0, 3, -3, 0, 1, 0, 0, 0, 2**63 - 1, 0, 1000, 0]
    assert (
        normalize_values(spark, entities.RECORDS, "siteId", "site_id", inputs)
        == expected
    )


def test_boolean_coercion(spark):
    truthy = [True, " YES ", "\tt", "1", 2, -0.5]
    falsy = [False, "2", "on", "", 0, 0.0, None, ["true"]]
    expected = [True] * len(truthy) + [False] * (len(falsy) + 1)
    assert (
        normalize_values(spark, entities.RECORDS, "deleted", "deleted", truthy + falsy)
        == expected
    )


def test_string_coercion(spark):
    inputs = [" a\n", True, "true", 2.5, {"x": 1}, None]
    expected = [" a\n", "True", "true", "2.5", '{"x": 1}', "", ""]
    assert (
        normalize_values(spark, entities.RECORDS, "formKey", "form_key", inputs)
        == expected
    )
    assert normalize_values(
        spark, entities.VARIABLES, "variableOid", "variable_oid", ["", None]
    ) == ["", None, None]


def test_timestamp_coercion(spark):
    cases = {
        "2024-01-01": datetime(2024, 1, 1),
        "2024-01-01 10:00:00": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00Z": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00.1+02:00": datetime(2024, 1, 1, 8, 0, 0, 100_000),
        "2024-01-01T23:30:00-0130": datetime(2024, 1, 2, 1),
        86_400.5: datetime(1970, 1, 2, 0, 0, 0, 500_000),
        **dict.fromkeys(["", None, 0], EMPTY_TIMESTAMP),
        **dict.fromkeys(
            ["2024", "10:00:00", "2023-02-29", "2024-01-01T25:00:00", "86400", True],
            None,
        ),
    }
    assert normalize_values(
        spark, entities.RECORDS, "dateCreated", "date_created", cases
    ) == [*cases.values(), START_TIME]


def test_extreme_epoch_values_are_accepted_as_timestamps(spark):
    epoch_seconds = [1719705600000, -70_000_000_000, 1e18, -1e300]
    assert (
        normalize_values(
            spark, entities.RECORDS, "dateCreated", "rejection", epoch_seconds
        )
        == [None] * 5
    )
    years = normalize_values(
        spark, entities.RECORDS, "dateCreated", "year(date_created)", epoch_seconds
    )
    assert years == [56465, -249, 294247, -290308, START_TIME.year]


def test_timestamp_escape_sequences_are_decoded(spark):
    body = r'{"data":[{"dateCreated":"2024-01-01T10:00:00\u002B02:00"}]}'
    pages = table(spark, "api_pages", page("sites", body=body))
    assert collect_sorted_values(
        normalize(explode_page_items(pages), entities.SITES.fields), "date_created"
    ) == [datetime(2024, 1, 1, 8)]


def test_page_with_deeply_nested_value_preserves_raw_payloads(spark, tmp_path):
    payloads = [
        '{"z":72.0,"a":0.00050}',
        '{"w":1e2,"x":' + "[" * 200 + "1.0" + "]" * 200 + "}",
    ]
    body = (
        '{"data":['
        + ",".join(f'{{"recordData":{payload}}}' for payload in payloads)
        + "]}"
    )
    result = load_entity(
        table(spark, "api_pages", page("records", body=body)),
        entities.RECORDS,
        str(tmp_path),
    )
    assert collect_sorted_rows(result.table, "item_pos", "record_data") == list(
        enumerate(payloads)
    )


def test_invalid_integers_use_default_or_raise_in_strict_mode(spark, tmp_path):
    def load_site_ids(*ids, **options):
        pages = table(
            spark, "api_pages", page("sites", {}, *({"siteId": value} for value in ids))
        )
        return collect_sorted_values(
            load_entity(pages, entities.SITES, str(tmp_path), **options).table,
            "site_id",
        )

    assert load_site_ids("abc", False, "7", integer_default=-1) == [-1, -1, 0, 7]
    assert load_site_ids(None, "", " 7", strict=True) == [0, 0, 0, 7]
    with pytest.raises(RejectedItemError, match="bad_integer.*siteId"):
        load_site_ids("abc", strict=True)


def test_optional_dates_allow_empty_values_and_reject_invalid_values(spark):
    inputs = ["", None, 0, "soon"]
    assert (
        normalize_values(spark, entities.VISITS, "dueDate", "due_date", inputs)
        == [None] * 5
    )
    assert normalize_values(
        spark, entities.VISITS, "dueDate", "rejection.field", inputs
    ) == [None] * 3 + ["dueDate", None]


def test_camel_case_key_takes_precedence_even_when_null(spark):
    pages = table(
        spark,
        "api_pages",
        page("sites", {"siteName": None, "site_name": "x"}, {"site_name": "y"}),
    )
    assert collect_sorted_values(
        normalize(explode_page_items(pages), entities.SITES.fields), "site_name"
    ) == ["", "y"]


@pytest.fixture
def mixed_pages(spark):
    valid_item = '{"recordId":1,"studyKey":"other","extra":1,"keywords":{"keywordKey":"k"},"recordData":{"w":72.50,"n":null}}'
    return table(
        spark,
        "api_pages",
        page(
            "records",
            body=f' {{"data":[{valid_item},"withheld",{{"recordId":2,"keywords":[{{"dateAdded":"soon"}}]}}]}}',
        ),
        # Simulated API failures.
        page("records", body="<html>Bad gateway</html>", http_status=502),
        page("records", body='{"data":[{"recordId":3}'),
        page("records", body=None, http_status=None),
    )


def test_load_preserves_payloads_and_quarantines_invalid_input(
    spark, mixed_pages, tmp_path
):
    result = load_entity(mixed_pages, entities.RECORDS, str(tmp_path))
    assert (
        set(entities.RECORDS.fields) <= set(result.table.columns)
        and "extra" not in result.table.columns
    )
    assert collect_sorted_rows(
        result.table, "record_id", "study_key", "keywords.keyword_key", "record_data"
    ) == [(1, "S", ["k"], '{"w":72.50,"n":null}')]
    assert collect_sorted_rows(
        result.quarantine,
        "page_id",
        "item_pos",
        "reason",
        "field",
        "left(raw_text, 10)",
    ) == [
        (1, 1, "not_object", None, '"withheld"'),
        (1, 2, "bad_timestamp", "keywords.dateAdded", '{"recordId'),
        (2, None, "http_error", None, "<html>Bad "),
        (3, None, "malformed", None, '{"data":[{'),
        (4, None, "http_error", None, None),
    ]


def test_rerun_overwrites_table_and_quarantine(spark, mixed_pages, tmp_path):
    load_entity(mixed_pages, entities.RECORDS, str(tmp_path))
    rerun_result = load_entity(
        table(spark, "api_pages", page("records", {"recordId": 9})),
        entities.RECORDS,
        str(tmp_path),
    )
    assert collect_sorted_values(rerun_result.table, "record_id") == [9]
    assert rerun_result.quarantine.isEmpty()


def test_strict_mode_raises_and_preserves_previous_load(spark, mixed_pages, tmp_path):
    valid_pages = table(spark, "api_pages", page("records", {"recordId": 9}))
    previous_result = load_entity(
        valid_pages, entities.RECORDS, str(tmp_path / "records"), strict=True
    )
    with pytest.raises(RejectedItemError):
        load_entity(
            mixed_pages, entities.RECORDS, str(tmp_path / "records"), strict=True
        )
    with pytest.raises(RejectedItemError, match="page_id"):
        quarantine_rejects(mixed_pages, str(tmp_path / "rejects"), strict=True)
    assert collect_sorted_values(previous_result.table, "record_id") == [9]


def test_quarantine_reports_first_invalid_field_and_ignores_payloads(spark, tmp_path):
    invalid_item = {
        "roles": [{"date_modified": "x"}],
        "visit_date": "x",
        "dateCoded": "x",
    }
    pages = table(
        spark,
        "api_pages",
        page("visits", invalid_item, {"recordData": {"dateCreated": "x"}}),
    )
    assert collect_sorted_rows(
        quarantine_rejects(pages, str(tmp_path)), "field", "raw_text"
    ) == [("visitDate", json.dumps(invalid_item))]


def test_inactive_users_are_excluded_by_default(spark, tmp_path):
    # Synthetic users.
    users = [
        {"firstName": "", "lastName": "Lee", "userActiveInStudy": "y"},
        {"firstName": "Ada", "lastName": "Roe"},
    ]
    pages = table(spark, "api_pages", page("users", *users))
    assert collect_sorted_values(
        load_entity(pages, entities.USERS, str(tmp_path)).table, "name"
    ) == ["Lee"]
    all_users = load_entity(
        pages, entities.USERS, str(tmp_path), include_inactive_users=True
    )
    assert collect_sorted_values(all_users.table, "name") == ["Ada Roe", "Lee"]


def test_each_entity_loads_into_separate_table(spark, tmp_path):
    pages = table(
        spark,
        "api_pages",
        page("sites", {"siteId": 4}),
        page("forms", {"formId": 5}, {"formId": 6}),
    )
    results = load_entities(
        pages, [entities.SITES, entities.FORMS, entities.STUDIES], str(tmp_path)
    )
    assert {name: result.table.count() for name, result in results.items()} == {
        "sites": 1,
        "forms": 2,
        "studies": 0,
    }


def test_deduplication_keeps_latest_row_per_id(spark):
    site_pages = [
        page("sites", {"siteId": 4, "siteName": name}) for name in ("Old", "New")
    ]
    assert collect_sorted_values(
        get_latest_entity_rows(table(spark, "api_pages", *site_pages), entities.SITES),
        "site_name",
    ) == ["New"]


def test_error_response_envelope_is_parsed(spark):
    body = {
        "metadata": {"status": "ERROR", "error": {"code": "E429"}},
        "data": {"not": "a list"},
    }
    pages = table(
        spark,
        "api_pages",
        page("sites", body=body, http_status=429),
        page("sites", body="[]"),
    )
    assert collect_sorted_rows(
        parse_envelopes(pages),
        "outcome",
        "error_code",
        "error_message",
        "total_pages",
        "item_count",
    ) == [
        ("http_error", "E429", "", 0, 0),
        ("malformed", None, None, None, None),
    ]
