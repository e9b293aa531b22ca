"""Tests for filter specs, cohort selection and lookups."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from studyframe.entities import STUDIES, SUBJECTS
from studyframe.operators import data_queries, selection
from studyframe.operators.audit_log import audit_trail
from studyframe.operators.filters import filter_table, matching_payload
from studyframe.operators.normalize import get_first_listed_studies
from studyframe.operators.selection import NotFoundError
from studyframe.operators.versions import current_records, live_records
from tests.support import at, page, collect_sorted_rows, table, collect_sorted_values


@pytest.fixture(scope="module")
def subjects(spark):
    return table(
        spark,
        "study_subjects",
        {
            "subject_key": "01",
            "subject_status": "Active",
            "site_name": "O'Hare",
            "site_id": 1,
        },
        {
            "subject_key": "02",
            "subject_status": "Withdrawn",
            "site_name": "East",
            "site_id": 2,
        },
        {
            "subject_key": "03",
            "site_id": 3,
            "study_key": "T",
            "date_created": at(hours=2),
        },
    )


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        (None, [1, 2, 3]),
        ({"siteName": "O'Hare"}, [1]),
        ({"site_id": (">", 1), "studyKey": ["S", "X"]}, [2]),
        ({"site_id": ("<=", 2)}, [1, 2]),
        ({"subject_status": ("!=", "Active")}, [2]),
        ({"subject_status": None}, [3]),
        ({"subject_status": ("!=", None)}, [1, 2]),
        ({"subject_status": ["Active", None]}, [1, 3]),
        ({"subject_status": []}, []),
        (
            {
                "date_created": datetime(
                    2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2))
                )
            },
            [3],
        ),
    ],
)
def test_column_filters(subjects, spec, expected):
    assert collect_sorted_values(filter_table(subjects, spec), "subject_id") == expected


@pytest.mark.parametrize(
    "spec", [{"site_id": ("=~", 1)}, {"colour": "red"}, {"site_id": ("<", None)}]
)
def test_invalid_filters_raise_value_error(subjects, spec):
    with pytest.raises(ValueError):
        filter_table(subjects, spec)


def test_study_key_precedence_is_explicit_then_filter_then_default(subjects):
    def get_study_keys(spec, **scope):
        return set(
            collect_sorted_values(filter_table(subjects, spec, **scope), "study_key")
        )

    assert get_study_keys(None, default_study="S") == {"S"}
    assert get_study_keys({"studyKey": "T"}, default_study="S") == {"T"}
    assert get_study_keys({"studyKey": "T"}, study_key="S", default_study="T") == {"S"}


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        ({"größe": (">=", 2)}, [1, 2]),
        ({"größe": "2"}, [3]),
        ({"größe": False}, [4]),
        ({"größe": [0, "2"]}, [3, 5]),
        ({"größe": ("!=", 2)}, [5]),
        ({"größe": None}, [6, 7, 8]),
    ],
)
def test_payload_filters_do_not_coerce_types(spark, spec, expected):
    payloads = [{"größe": value} for value in (2, 2.0, "2", False, 0, None)] + [
        {"x": {"größe": 2}},
        '{"größe":2',
    ]
    records = table(
        spark, "form_records", *({"record_data": payload} for payload in payloads)
    )
    assert (
        collect_sorted_values(matching_payload(records, spec), "record_id") == expected
    )


def test_filters_do_not_fall_back_to_superseded_versions(spark):
    versions = table(
        spark,
        "form_records",
        {"record_id": 1, "record_status": "open", "record_data": "old"},
        {
            "record_id": 1,
            "record_status": "locked",
            "date_modified": at(days=1),
            "deleted": True,
        },
        *[{"record_id": 2, "record_status": "open", "record_data": "kept"}] * 2,
    )
    assert collect_sorted_rows(
        current_records(versions, "record_status = 'open'"), "record_id", "record_data"
    ) == [(2, "kept")]
    assert collect_sorted_values(live_records(versions), "record_id") == [2]


def test_cohort_filters(spark, subjects):
    visits = table(
        spark,
        "subject_visits",
        *({"subject_key": key, "interval_name": "V"} for key in ("01", "02")),
    )
    join_keys = [("01", 1), ("01", 2), ("02", 2), ("unknown", None)]
    records = table(
        spark,
        "form_records",
        *({"subject_key": key, "visit_id": visit_id} for key, visit_id in join_keys),
    )

    def get_cohort_record_ids(**filters):
        return collect_sorted_values(
            selection.cohort_records(records, subjects, visits, **filters), "record_id"
        )

    active_filter = {"subject_status": "Active"}
    interval_filter = {"interval_name": "V"}
    assert get_cohort_record_ids(subject_filter={}) == [1, 2, 3, 4]
    assert get_cohort_record_ids(subject_filter=active_filter) == [1, 2]
    assert get_cohort_record_ids(visit_filter=interval_filter) == [1, 2, 3]
    assert get_cohort_record_ids(
        subject_filter=active_filter, visit_filter=interval_filter
    ) == [1]
    assert get_cohort_record_ids(subject_filter={"subject_status": "Nobody"}) == []


def test_audit_trail_date_range_and_filter_overrides(spark):
    timestamps = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 2, 23, 59, 59, 999_999),
        datetime(2024, 1, 3),
    ]
    revisions = table(
        spark,
        "record_revisions",
        *({"date_created": ts, "form_key": "AE"} for ts in timestamps),
    )

    def get_revision_ids(*date_range, **filters):
        return collect_sorted_values(
            audit_trail(revisions.union(revisions), *date_range, **filters),
            "record_revision_id",
        )

    assert get_revision_ids() == [1, 2, 3]
    assert get_revision_ids(date(2024, 1, 2)) == [2, 3]
    assert get_revision_ids(None, date(2024, 1, 2)) == [1, 2]
    assert get_revision_ids(base_filter={"formKey": "LAB"}) == []
    assert get_revision_ids(base_filter={"formKey": "LAB"}, form_key="AE") == [1, 2, 3]


def test_extra_query_filters_only_narrow_results(spark, subjects):
    comments = [{"sequence": 1, "closed": False}]
    queries = table(
        spark,
        "data_queries",
        *({"subject_key": key, "query_comments": comments} for key in ("01", "02")),
    )
    assert collect_sorted_values(
        data_queries.get_site_queries(queries, subjects, "East"), "annotation_id"
    ) == [2]
    assert data_queries.get_site_queries(
        queries, subjects, "East", {"subject_key": "01"}
    ).isEmpty()
    assert collect_sorted_values(
        data_queries.open_queries(queries, {"subjectKey": "01"}), "annotation_id"
    ) == [1]


def test_subject_and_study_lookups_return_first_match_by_key(spark):
    subjects = table(
        spark, "study_subjects", {"subject_key": "other"}, {"ord": 9}, {"ord": 8}
    )
    assert selection.get_by_id(subjects, SUBJECTS, "S", "01").subject_id == 3
    with pytest.raises(NotFoundError):
        selection.get_by_id(subjects, SUBJECTS, "S", 1)
    studies = get_first_listed_studies(
        table(spark, "api_pages", page("studies", {"studyKey": "T", "studyId": 4}))
    )
    assert selection.get_by_id(studies, STUDIES, "T", "T").study_id == 4
    with pytest.raises(NotFoundError, match="'study_key': '4'"):
        selection.get_by_id(studies, STUDIES, "T", 4)


def test_single_row_lookups_raise_descriptive_errors(spark, subjects):
    assert (
        selection.get_one(subjects, {"study_key": "S"}, order=["ord"]).subject_key
        == "01"
    )
    assert selection.get_by_id(subjects, SUBJECTS, "T", "03").subject_id == 3
    with pytest.raises(NotFoundError, match="'study_key': 'S', 'subject_key': '03'"):
        selection.get_by_id(subjects, SUBJECTS, "S", "03")

    pages = table(
        spark,
        "api_pages",
        page("sites", {"siteName": "East", "siteEnrollmentStatus": "closed"}),
    )
    write_targets = selection.find_write_targets(
        pages, subjects, table(spark, "study_intervals")
    )
    assert selection.get_write_target(write_targets, "S", "subject_key") == "01"
    with pytest.raises(NotFoundError, match="no usable site_name"):
        selection.get_write_target(write_targets, "S", "site_name")
