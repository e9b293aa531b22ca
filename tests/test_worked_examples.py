"""Test the built-in queries on small datasets against hand-calculated expected results."""

from __future__ import annotations

import io
import zipfile
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from studyframe.plans import discover_plans
from studyframe.sources.dictionary_files import FILE_NAMES
from tests.support import START_DATE, at, page, collect_sorted_rows, table

COMPLETE = {"record_status": "Record Complete"}
MODIFIED_NEXT_DAY = {"date_modified": at(days=1)}
TODAY = datetime(2025, 6, 30)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables as Parquet and runs a named query on them."""

    def run_query(query_name: str, **tables: list[dict]):
        for table_name, rows in tables.items():
            pq.write_table(
                table(spark, table_name, *rows).toArrow(),
                tmp_path / f"{table_name}.parquet",
            )
        return discover_plans()[query_name](spark, str(tmp_path))

    return run_query


def make_query_comments(*states: tuple) -> dict:
    return {
        "query_comments": [
            {"sequence": sequence, "closed": closed} for sequence, closed in states
        ]
    }


def make_coding(
    record_id: int, value: str, code: str | None, coding_id: int = 1, **fields: str
) -> dict:
    # Terms and codes in these tests are synthetic.
    defaults = {"variable": "event_term", "dictionaryName": "D"}
    return {
        "codingId": coding_id,
        "recordId": record_id,
        "value": value,
        "code": code,
        **defaults,
        **fields,
    }


def test_cohort_wide_dataset(run):
    vitals = {"form_key": "VITALS", "visit_id": 1, **COMPLETE}
    payload = {
        "seen_on": "2024-02-29",
        "weight_kg": 72,
        "pulse": 61.5,
        "temp_c": 3.7e1,
        "bp": {"sys": 120, "dia": "80"},
    }
    result = run(
        "cohort_wide_dataset",
        form_records=[
            vitals | {"record_data": payload},
            vitals
            | {
                "record_data": {
                    "seen_on": "2023-02-29",
                    "weight_kg": "72",
                    "Pulse": 60,
                    "bp": 120,
                }
            },
            vitals | {"record_data": '{"pulse": 60', "visit_id": 2},
            vitals | {"visit_id": 3},
            vitals | {"subject_key": "padded"},
            vitals | {"subject_key": "twice"},
            vitals | {"study_key": "T"},
            *(
                vitals | {"record_id": 8} | change
                for change in ({}, {"deleted": True, **MODIFIED_NEXT_DAY})
            ),
            *(
                vitals | {"record_id": 9} | change
                for change in ({}, {"record_status": "Reopened", **MODIFIED_NEXT_DAY})
            ),
        ],
        study_subjects=[
            {"subject_status": "ACTIVE", "site_name": "North"},
            {"subject_key": "padded", "subject_status": "Active "},
            {"subject_key": "twice", "subject_status": "Withdrawn"},
            {"subject_key": "twice", "subject_status": "Active"},
            {"study_key": "T", "subject_status": "Active"},
        ],
        subject_visits=[
            *({"interval_name": name} for name in ("Screening", "Baseline", "Month 1")),
            {"visit_id": 1, "interval_name": "Screening"},
        ],
    )
    assert collect_sorted_rows(result) == [
        (
            1,
            "S",
            "01",
            "North",
            "Screening",
            date(2024, 2, 29),
            72.0,
            61.5,
            37.0,
            120.0,
            None,
        ),
        (2, "S", "01", "North", "Screening", *[None] * 6),
        (3, "S", "01", "North", "Baseline", *[None] * 6),
    ]


def test_records_preview(run):
    records = [{"record_id": record_id} for record_id in (70, 10, 60, 20, 50, 30, 20)]
    records += [
        {"record_id": 10, "deleted": True, "record_status": "gone", **MODIFIED_NEXT_DAY}
    ]
    result = run(
        "records_preview", form_records=[*records, {"record_id": 5, "study_key": "T"}]
    )
    assert collect_sorted_rows(
        result, "study_key", "position", "record_id", "record_status", "total_records"
    ) == [
        ("S", 1, 10, "gone", 6),
        *(
            ("S", position, record_id, None, 6)
            for position, record_id in ((2, 20), (3, 30), (4, 50), (5, 60))
        ),
        ("T", 1, 5, None, 1),
    ]


def test_lookup_by_keys(run):
    keys = [
        ("S", "01"),
        ("S", "01"),
        ("S", "1"),
        ("S", ""),
        ("S", None),
        ("s", "01"),
        ("7", "01"),
    ]
    studies = [
        {"studyKey": "S", "studyId": 3, "dateCreated": "soon"},
        {"studyKey": 7, "studyId": 7},
    ]
    studies += [
        {"study_key": "S", "studyId": 4, "studyName": "First"},
        {"studyKey": "S", "studyId": 5},
    ]
    result = run(
        "lookup_by_keys",
        write_requests=[
            {"study_key": study, "subject_key": subject} for study, subject in keys
        ],
        study_subjects=[
            {"ord": 9},
            {"ord": 8, "deleted": True, "site_name": "North"},
            {"study_key": "7"},
        ],
        api_pages=[page("studies", *studies, study_key="")],
    )
    assert collect_sorted_rows(result) == [
        ("7", "01", True, 3, None, None, False, None, None),
        ("S", "01", True, 2, None, "North", True, 4, "First"),
        ("S", "1", False, None, None, None, True, 4, "First"),
        ("s", "01", False, None, None, None, False, None, None),
    ]


def test_form_summary(run):
    forms = [
        (1, True, "Log"),
        (1, False, "Log"),
        (2, False, "log"),
        (3, None, "Log"),
        (4, False, None),
    ]
    rows = [
        {"form_id": form_id, "disabled": disabled, "form_type": form_type}
        for form_id, disabled, form_type in forms
    ]
    assert collect_sorted_rows(
        run("form_summary", forms_control=rows), "measure", "form_type", "form_count"
    ) == [
        ("all", "", 4),
        ("disabled", "", 0),
        ("enabled", "", 3),
        ("enabled_by_type", "Log", 1),
        ("enabled_by_type", "log", 1),
    ]


def test_form_definition_history(run):
    snapshots = [(0, None), (3, 9), (3, None), (4, 2), (6, None)]
    rows = [
        {"load_date": START_DATE + timedelta(days=day), "revision": revision}
        for day, revision in snapshots
    ]
    result = run("form_definition_history", forms_control=rows)
    assert collect_sorted_rows(
        result, "day(valid_from)", "day(valid_to)", "revision", "snapshot_count"
    ) == [
        (1, 5, None, 2),
        (5, 7, 2, 1),
        (7, None, None, 1),
    ]


def test_reconcile_extraction_counts(run):
    runs = [
        (1, 1, "SUCCESS", 9),
        (1, 1, "SUCCESS", 3),
        (1, 0, "SUCCESS", 1),
        (1, 2, "FAILED", 1),
    ]
    runs += [(2, 0, "SUCCESS", 1), (3, 0, "SUCCESS", 2), (5, 0, "SUCCESS", None)]
    result = run(
        "reconcile_extraction_counts",
        forms_control=[
            {
                "form_id": form_id,
                "load_date": START_DATE + timedelta(days=day),
                "extraction_status": status,
                "record_count": count,
            }
            for form_id, day, status, count in runs
        ],
        form_records=[
            {},
            {},
            {"record_id": 2, "deleted": True, **MODIFIED_NEXT_DAY},
            {"form_id": 2},
            {"form_id": 4},
        ],
    )
    assert collect_sorted_rows(
        result,
        "form_id",
        "day(load_date)",
        "reported_count",
        "held_count",
        "difference",
    ) == [
        (1, 2, 3, 1, -2),
        (3, 1, 2, 0, -2),
        (4, None, None, 1, 1),
    ]


def test_plan_record_upserts(run):
    requests = [
        {},
        {"subject_key": "", "subject_id": 1, "form_key": None, "interval_name": "V"},
        {"form_key": "OTHER"},
        {"subject_key": "nobody", "subject_id": 1},
        {"form_key": "", "form_id": None},
        {"interval_name": "v"},
        {"kind": "new"},
    ]
    result = run(
        "plan_record_upserts",
        write_requests=[{"kind": "scheduled"} | request for request in requests],
        study_subjects=[{}],
        study_intervals=[{"interval_name": "V"}, {"interval_name": "V"}],
        form_records=[
            MODIFIED_NEXT_DAY,
            MODIFIED_NEXT_DAY,
            {},
            {"deleted": True, "date_modified": at(days=2)},
        ],
    )
    assert collect_sorted_rows(result) == [
        (1, "S", "01", 1, "update", 2),
        (2, "S", "01", 1, "update", 2),
        (3, "S", "01", 1, "create", None),
        (4, "S", None, 1, "unresolved", None),
        (5, "S", "01", 1, "unresolved", None),
        (6, "S", "01", None, "unresolved", None),
    ]


def test_open_query_aging(run):
    ages = (-1, 30, 31, 90, 91, 365, 366)
    queries = [
        {
            "date_created": TODAY - timedelta(days=age, hours=-23),
            **make_query_comments((1, None)),
        }
        for age in ages
    ]
    queries += [queries[0] | {"annotation_id": 1}, queries[1] | {"subject_key": None}]
    queries += [make_query_comments((1, True), (1, False)), {}]
    result = run(
        "open_query_aging",
        data_queries=queries,
        study_subjects=[{"site_id": 4}, {"site_id": 5}],
    )
    assert collect_sorted_rows(result) == [
        ("S", 0, "0-30", 1, 0, 30),
        ("S", 4, "0-30", 2, 1, 30),
        ("S", 4, "31-90", 2, 1, 90),
        ("S", 4, "366+", 1, 1, 366),
        ("S", 4, "91-365", 2, 1, 365),
    ]


def test_typed_record_values(run):
    variable_types = [
        ("n", "text"),
        ("n", "INT"),
        ("x", "float"),
        ("b", "checkbox"),
        ("d", "date"),
        ("t", "radio"),
    ]
    valid_payload = '{"n":72.0,"x":1e-2,"b":false,"d":"2024-02-29","t":[1.50],"N":1}'
    result = run(
        "typed_record_values",
        form_variables=[
            {"variable_name": name, "variable_type": var_type}
            for name, var_type in variable_types
        ],
        form_records=[
            {"record_data": valid_payload},
            {"record_data": {"n": 7.5, "x": "1", "b": 0, "d": "29.2.", "t": None}},
        ],
    )
    assert collect_sorted_rows(result.drop("study_key", "form_key")) == [
        (1, "b", None, False, None, None, True),
        (1, "d", None, None, date(2024, 2, 29), None, True),
        (1, "n", 72.0, None, None, None, True),
        (1, "t", None, None, None, "[1.50]", True),
        (1, "x", 0.01, None, None, None, True),
        *((2, name, None, None, None, None, False) for name in "bdnx"),
    ]


def test_change_from_baseline(run):
    visits = [
        ("Baseline", at()),
        ("Baseline", at(days=1)),
        ("V2", at(hours=47)),
        ("V3", at(days=1)),
        ("V4", None),
    ]
    values = [
        (1, 1),
        (2, 10),
        (2, 20),
        (3, 25.5),
        (3, "30"),
        (3, True),
        (4, 40),
        (5, 50),
    ]
    result = run(
        "change_from_baseline",
        subject_visits=[
            {"interval_name": name, "visit_date": visit_date}
            for name, visit_date in visits
        ],
        form_records=[
            {"visit_id": visit_id, "record_data": {"kg": value}}
            for visit_id, value in values
        ]
        + [
            {"visit_id": 3, "form_key": "G", "record_data": {"kg": 1}},
            {"visit_id": 3, "record_data": {"KG": 1}},
        ],
    )
    assert collect_sorted_rows(result) == [
        (4, "kg", "S", "01", "F", "V2", 1, 25.5, 20.0, 5.5)
    ]


def test_coding_worklist(run):
    terms = ["Ache", "ache", "Rash", "  ", 7]
    records = [
        {"form_key": "AE", "record_data": {"event_term": term}} for term in terms
    ]
    records += [
        {"form_key": form_key, "record_data": {"drug_name": "Zorbex"}}
        for form_key in ("MEDS", "AE")
    ]
    codings = [
        make_coding(1, "Ache", "A", 2),
        make_coding(1, "Old", "O"),
        make_coding(2, "Ache", "A"),
        make_coding(3, "Rash", None),
    ]
    codings += [make_coding(6, "Zorbex", "Z")]
    result = run(
        "coding_worklist", form_records=records, api_pages=[page("codings", *codings)]
    )
    assert collect_sorted_rows(result) == [
        (2, "S", "event_term", "ache", "stale", "Ache", "A"),
        (3, "S", "event_term", "Rash", "uncoded", None, None),
        (6, "S", "drug_name", "Zorbex", "uncoded", None, None),
    ]


def test_coding_conflicts(run):
    codings = [
        make_coding(1, " Head  Ache", "b"),
        make_coding(2, "head ache", "replaced"),
        make_coding(2, "head ache", "b"),
    ]
    codings += [
        make_coding(3, "rash", "R"),
        make_coding(4, "rash", "S", dictionaryName="E"),
        make_coding(5, " ", "X"),
        make_coding(6, "", "Y"),
    ]
    other_study_codings = [
        make_coding(1, "HEAD ACHE", "B"),
        make_coding(2, "head ache ", "B"),
        make_coding(3, "head ache", "c"),
    ]
    result = run(
        "coding_conflicts",
        api_pages=[
            page("codings", *codings),
            page("codings", *other_study_codings, study_key="T"),
        ],
    )
    assert collect_sorted_rows(result) == [("D", "head ache", 5, 3, 2, "B", 3)]


def test_coded_event_incidence(run):
    events = [
        ("01", True),
        ("01", "true"),
        ("02", None),
        ("02", True),
        ("stranger", True),
    ]
    codings = [make_coding(record_id, "ache", "A") for record_id in (1, 2, 3, 5)] + [
        make_coding(4, "x", "X", variable="drug_name")
    ]
    result = run(
        "coded_event_incidence",
        form_records=[
            {"form_key": "AE", "subject_key": key, "record_data": {"serious": flag}}
            for key, flag in events
        ],
        api_pages=[page("codings", *codings)],
        study_subjects=[{"subject_key": key} for key in ("01", "01", "02", "03", "04")],
    )
    assert collect_sorted_rows(result) == [
        ("S", "", 1, 1, 1, 0.25),
        ("S", "A", 3, 1, 2, 0.5),
    ]


def test_audit_stored_records(run):
    payloads = [
        {"n": True, "d": None},
        '{"n":1.0,"d":"x"}',
        {"n": "1", "N": 1},
        "[1]",
        {"n": None},
    ]
    result = run(
        "audit_stored_records",
        form_variables=[
            {"variable_name": "n", "variable_type": "Number", "required": True},
            {"variable_name": "d", "variable_type": "date"},
        ],
        form_records=[{"record_data": payload} for payload in payloads]
        + [{"form_key": "G", "record_data": {"x": 1}}, {"deleted": True}],
    )
    assert collect_sorted_rows(result) == [
        ("S", "F", "N", "unknown_variable", 1, 3),
        ("S", "F", "d", "unknown_type", 1, 2),
        ("S", "F", "n", "missing_required", 1, 4),
        ("S", "F", "n", "wrong_type", 2, 2),
        ("S", "G", "", "unknown_form", 1, 6),
    ]


def test_run_edit_checks(run):
    rules = [
        "kg > 100",
        "kg > 100",
        "kg <= -0.5",
        "kg != 100",
        "kg>100",
        "cm > 1",
        "kg > 1e2",
    ]
    rules_csv = "Rule,Variable Name,Form Key\n" + "".join(
        f"{rule},kg,F\n" for rule in rules
    )
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name in FILE_NAMES:
            archive.writestr(name, rules_csv)
    uploads = [(1, name, b"Rule\nolder\n") for name in FILE_NAMES]
    uploads += [
        (2, "all.zip", zip_buffer.getvalue()),
        (3, "BUSINESS_LOGIC.csv", b"Rule\nalone\n"),
    ]
    result = run(
        "run_edit_checks",
        dictionary_files=[
            {"upload_id": upload_id, "file_name": name, "content": content}
            for upload_id, name, content in uploads
        ],
        form_records=[
            {"record_data": f'{{"kg":{value}}}'}
            for value in ("1e2", "100.5", '"200"', "true", "300")
        ]
        + [
            {"record_data": {"kg": 400}, "deleted": True},
            {"record_data": {"kg": 400}, "form_key": "G"},
        ],
    )
    assert collect_sorted_rows(
        result,
        "rule_no",
        "usable",
        "checked_count",
        "triggered_count",
        "first_record_id",
    ) == [
        (1, True, 3, 2, 2),
        (2, True, 3, 2, 2),
        (3, True, 3, 0, None),
        (4, True, 3, 2, 2),
        *((rule_no, False, 0, 0, None) for rule_no in (5, 6, 7)),
    ]


def test_variable_completeness(run):
    payloads = [{"v": value} for value in (None, "", "  ", "\t", 0, False, [])] + [
        {"V": 1}
    ]
    result = run(
        "variable_completeness",
        form_variables=[
            {"variable_name": "v"},
            {"variable_name": "v"},
            {"variable_name": "v", "form_key": "G"},
        ],
        form_records=[{"record_data": payload} for payload in payloads]
        + [{"deleted": True}],
    )
    assert collect_sorted_rows(result) == [
        ("S", "F", "v", 8, 1, 1, 2, 4, 0.5),
        ("S", "G", "v", 0, 0, 0, 0, 0, None),
    ]


def test_missing_forms(run):
    forms = {
        "forms": [{"form_key": key} for key in ("DONE", "OPEN", "GONE", "GONE", None)]
    }
    attended_visit = {"visit_date": at()}
    records = [
        ("DONE", COMPLETE),
        ("DONE", {}),
        ("OPEN", {}),
        ("OPEN", {}),
        ("GONE", COMPLETE | {"deleted": True}),
    ]
    result = run(
        "missing_forms",
        study_intervals=[forms, forms | {"disabled": True}],
        subject_visits=[
            attended_visit,
            {},
            attended_visit | {"deleted": True},
            attended_visit | {"interval_id": 2},
            attended_visit | {"visit_id": 1},
        ],
        form_records=[
            {"visit_id": 1, "form_key": key, **fields} for key, fields in records
        ],
    )
    assert collect_sorted_rows(
        result, "visit_id", "form_key", "record_count", "problem"
    ) == [
        (1, "GONE", 0, "missing"),
        (1, "OPEN", 2, "not_complete"),
    ]


def test_orphan_references(run):
    result = run(
        "orphan_references",
        study_subjects=[{"deleted": True}],
        subject_visits=[{}, {"study_key": "T"}],
        form_records=[
            {"visit_id": 1, "parent_record_id": 0, "subject_key": ""},
            {"visit_id": 2, "parent_record_id": 9, "subject_key": "1"},
            {"record_id": 1, "visit_id": 77, "date_modified": at(days=-1)},
        ],
        data_queries=[
            {"record_id": 8, "subject_key": None},
            {"annotation_id": 1, "record_id": 8, "subject_key": None},
        ],
        record_revisions=[{"record_id": 2}, {"record_id": 2, "study_key": "T"}],
    )
    assert collect_sorted_rows(result) == [
        ("query", 1, "record_id", "S", "8"),
        ("record", 2, "parent_record_id", "S", "9"),
        ("record", 2, "subject_key", "S", "1"),
        ("record", 2, "visit_id", "S", "2"),
        ("revision", 2, "record_id", "T", "2"),
        ("visit", 2, "subject_key", "T", "01"),
    ]


def test_revision_log_gaps(run):
    revisions = [
        (1, 2, 5),
        (1, 2, 4),
        (1, 5, 4),
        (2, 1, 0),
        (2, 2, 0),
        (3, 2, 0),
        (3, 1, 1),
    ]
    rows = [
        {
            "record_id": record_id,
            "record_revision": revision,
            "date_created": at(days=day),
        }
        for record_id, revision, day in revisions
    ]
    result = run(
        "revision_log_gaps",
        record_revisions=[*rows, rows[3] | {"record_revision_id": 4}],
    )
    assert collect_sorted_rows(result) == [
        ("S", 1, 3, 5, 3, 1, 1),
        ("S", 3, 2, 2, 0, 0, 1),
    ]


def test_visit_window_compliance(run):
    window = {
        "start_date": at(days=10),
        "end_date": at(days=20),
        "due_date": at(days=15),
    }
    visits = [
        window | {"visit_date": visit_date}
        for visit_date in (at(days=8), at(days=10, hours=-8), at(days=20, hours=15))
    ]
    visits += [
        window | {"visit_date": at(days=21), "due_date": None},
        window,
        window | {"end_date": TODAY},
    ]
    visits += [
        window | {"start_date": None, "visit_date": at(days=16)},
        window | {"deleted": True},
    ]
    result = run("visit_window_compliance", subject_visits=visits)
    assert collect_sorted_rows(
        result, "visit_id", "status", "days_outside", "days_from_due"
    ) == [
        (1, "early", -2, -7),
        (2, "in_window", 0, -5),
        (3, "in_window", 0, 5),
        (4, "late", 1, None),
        (5, "missed", None, None),
        (6, "upcoming", None, None),
        (7, "no_window", None, 1),
    ]


def test_site_scorecard(run):
    open_query = make_query_comments((2, False), (1, True))
    closed_query = make_query_comments((None, True), (0, False))
    result = run(
        "site_scorecard",
        study_subjects=[
            {"subject_key": key, "site_id": site_id}
            for key, site_id in zip("abcad", (1, 2, 3, 4, 1))
        ],
        form_records=[
            {"subject_key": "a", **COMPLETE},
            {"subject_key": "b", "deleted": True},
        ]
        + [{"subject_key": "d"}] * 3,
        data_queries=[
            {"subject_key": key, **query}
            for key, query in zip(
                "aaabz", (open_query, closed_query, {}, open_query, open_query)
            )
        ],
    )
    assert collect_sorted_rows(result) == [
        ("S", 1, 2, 4, 3, 1, 0.25, 75.0, 1),
        ("S", 2, 1, 0, 1, 1, None, None, 1),
        ("S", 3, 1, 0, 0, 0, None, None, 3),
    ]
