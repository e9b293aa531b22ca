"""Tests for write request validation, submission and status tracking."""

from __future__ import annotations

import json

import pytest

from studyframe.jobs.submission import BatchSubmitter
from studyframe.jobs.validation import (
    refresh_catalog,
    validate_and_write_requests,
    load_catalog,
)
from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import with_columns
from studyframe.operators.job_status import job_outcomes
from studyframe.operators.requests import with_body
from studyframe.operators.validation import check_requests
from studyframe.sinks.senders import DirectSender, Outbox
from tests.support import (
    at,
    create_df,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def catalog(spark):
    type_names = ("number", "float", "bool", "text", "date")
    typed_variables = [
        {"variable_name": name, "variable_type": name.upper()} for name in type_names
    ]
    required_variable = {
        "variable_name": "consent",
        "required": True,
        "form_key": "STRICT",
        "form_id": 2,
    }
    return Catalog.from_definitions(
        table(spark, "form_variables", *typed_variables, required_variable)
    )


def rules(spark, catalog, *requests):
    validated_df = check_requests(table(spark, "write_requests", *requests), catalog)
    return [
        violated_rules
        for _, violated_rules in collect_sorted_rows(
            validated_df, "request_id", "violations.rule"
        )
    ]


@pytest.mark.parametrize(
    ("name", "passing", "rule"),
    [
        ("number", ["1", "1" + "0" * 30, "true", "null"], "wrong_type"),
        ("float", ["1", "1" + "0" * 30, "1.0", "1e3", "true", "null"], "wrong_type"),
        ("bool", ["true", "null"], "wrong_type"),
        ("text", ['"1"', "null"], "wrong_type"),
        ("date", ["null"], "unknown_type"),
    ],
)
def test_validates_values_against_variable_type(spark, catalog, name, passing, rule):
    json_values = [
        "1",
        "1" + "0" * 30,
        "1.0",
        "1e3",
        "true",
        "null",
        '"1"',
        "[1]",
        "{}",
    ]
    violated_rules = rules(
        spark,
        catalog,
        *({"record_data": f'{{"{name}":{value}}}'} for value in json_values),
    )
    assert violated_rules == [
        [] if value in passing else [rule] for value in json_values
    ]


def test_validates_forms_and_variables_and_reports_violations_in_order(spark, catalog):
    assert rules(
        spark,
        catalog,
        {"form_key": "", "form_id": 2, "record_data": {"Consent": "yes"}},
        {"form_key": "STRICT", "record_data": {"consent": None}},
        {"form_key": None, "form_id": 99, "record_data": {"x": 1}},
        {"record_data": {"bool": 1, "x": 1}},
    ) == [
        ["unknown_variable", "missing_required"],
        [],
        ["unknown_form"],
        ["unknown_variable", "wrong_type"],
    ]


def test_deeply_nested_field_does_not_mask_violations(spark, catalog):
    payload = '{"number":72.0,"x":' + "[" * 200 + "]" * 200 + "}"
    assert rules(spark, catalog, {"record_data": payload}) == [
        ["unknown_variable", "wrong_type"]
    ]


def test_large_payload_is_validated_and_serialized_without_truncation(spark, catalog):
    payload_expr = """concat('{"number":1.5,"text":"', repeat('x', 21000000 * int(request_id)), '"}')"""
    request_df = with_columns(
        table(spark, "write_requests", {}).repartition(1), record_data=payload_expr
    )
    validated_df = with_body(check_requests(request_df, catalog)).selectExpr(
        "violations.rule", "length(body) > 21000000"
    )
    assert [tuple(row) for row in validated_df.collect()] == [(["wrong_type"], True)]


def test_validation_writes_valid_requests_and_quarantines_violations(
    spark, catalog, tmp_path
):
    requests_df = table(
        spark,
        "write_requests",
        {"record_data": {"number": 1}},
        {"record_data": {"number": "1"}},
    )
    result = validate_and_write_requests(requests_df, catalog, str(tmp_path))
    assert collect_sorted_rows(result.table) == collect_sorted_rows(
        requests_df.where("request_id = 1")
    )
    assert collect_sorted_values(result.quarantine, "message") == [
        "Variable 'number' must be of type number"
    ]


def test_refresh_replaces_stored_catalog(spark, tmp_path):
    for name in ("old", "new"):
        refresh_catalog(
            table(spark, "form_variables", {"variable_name": name, "form_key": name}),
            str(tmp_path),
        )
    stored_catalog = load_catalog(spark, str(tmp_path))
    assert (
        collect_sorted_values(stored_catalog.variables, "variable_name")
        == collect_sorted_values(stored_catalog.form_keys, "form_key")
        == ["new"]
    )


def test_builds_json_body_for_each_request_kind(spark):
    requests_df = table(
        spark,
        "write_requests",
        {
            "kind": "register",
            "site_name": 'Süd "{1}"',
            "record_data": '{"b":72.0, "a":null}',
        },
        {
            "kind": "scheduled",
            "form_key": "",
            "subject_key": "",
            "subject_oid": "o",
            "record_data": "[1]",
        },
        {
            "kind": "new",
            "form_key": None,
            "form_id": None,
            "subject_key": None,
            "subject_id": 0,
        },
    )
    assert [
        body
        for _, body in collect_sorted_rows(with_body(requests_df), "request_id", "body")
    ] == [
        r'{"formKey":"F","data":{"b":72.0, "a":null},"siteName":"Süd \"{1}\""}',
        '{"formId":1,"data":{},"subjectOid":"o","intervalId":1}',
        '{"data":{},"subjectId":0}',
    ]


@pytest.fixture(scope="module")
def batches(spark):
    valid_batch = [
        {"request_id": n * 10_000, "record_data": {"number": n}, "email_notify": "true"}
        for n in (5, 1, 4, 2, 3)
    ]
    invalid_batch = [
        {"batch_id": "BAD", "record_data": {"number": value}} for value in (1, 1.5)
    ]
    return table(spark, "write_requests", *valid_batch, *invalid_batch)


def test_sends_only_fully_valid_batches_in_request_order(
    spark, catalog, batches, tmp_path
):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    submitter = BatchSubmitter(spark, str(tmp_path), outbox, message_size=2)
    report_df = submitter.submit_records(batches, catalog)
    assert collect_sorted_rows(
        report_df, "batch_id", "status", "sent_count", "bad_request_id", "fault"
    ) == [
        ("B", "submitted", 5, None, None),
        ("BAD", "rejected", 0, 7, "bad_value"),
    ]
    sent_messages = collect_sorted_rows(
        outbox.messages(), "part", "email_notify", "body"
    )
    assert [
        [request["data"]["number"] for request in json.loads(body)]
        for *_, body in sent_messages
    ] == [[1, 2], [3, 4], [5]]
    assert {notify for _, notify, _ in sent_messages} == {"true"}
    assert collect_sorted_rows(
        submitter.rejected(), "request_id", "size(violations)"
    ) == [(6, 0), (7, 1)]


def test_rejected_batches_are_retained_until_sent(spark, catalog, tmp_path):
    submitter = BatchSubmitter(
        spark, str(tmp_path), Outbox(spark, str(tmp_path / "outbox"))
    )

    def submit(**values_by_batch):
        requests = (
            {"batch_id": batch_id, "record_data": {"number": value}}
            for batch_id, value in values_by_batch.items()
        )
        submitter.submit_records(table(spark, "write_requests", *requests), catalog)
        return collect_sorted_values(submitter.rejected(), "batch_id")

    assert submit(corrected="x", forgotten="x") == ["corrected", "forgotten"]
    assert submit(corrected=1) == ["forgotten"]


def test_restart_sends_only_messages_without_receipts(
    spark, catalog, batches, tmp_path
):
    log_path = tmp_path / "posted.log"

    def run_submission(failing_part):
        def post(message):
            if message["part"] == failing_part:
                raise ConnectionResetError
            with log_path.open("a") as log_file:
                log_file.write(str(message["part"]))
            return f"id-{message['part']}"

        submitter = BatchSubmitter(
            spark, str(tmp_path), DirectSender(post, connections=2), message_size=2
        )
        report_df = submitter.submit_records(batches, catalog)
        return collect_sorted_rows(
            report_df.where("batch_id = 'B'"), "status", "sent_count", "send_error"
        )

    assert run_submission(failing_part=1) == [("unsent", 2, "ConnectionResetError()")]
    assert (
        run_submission(failing_part=None)
        == run_submission(failing_part=None)
        == [("submitted", 5, None)]
    )
    assert log_path.read_text() == "012"


def test_requests_added_to_submitted_batch_are_sent_as_new_parts(
    spark, catalog, batches, tmp_path
):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    BatchSubmitter(spark, str(tmp_path), outbox).submit_records(
        batches.where("request_id <= 20000"), catalog
    )
    BatchSubmitter(spark, str(tmp_path), outbox, message_size=2).submit_records(
        batches, catalog
    )
    sent_messages = collect_sorted_rows(outbox.messages(), "part", "body")
    assert [
        [request["data"]["number"] for request in json.loads(body)]
        for _, body in sent_messages
    ] == [[1, 2], [3, 4], [5]]


def test_submission_resumes_by_request_id_after_sent_requests_are_archived(
    spark, catalog, batches, tmp_path
):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    for pending_ids in ("10000, 40000", "20000, 30000, 50000"):
        requests_df = batches.where(f"request_id IN ({pending_ids})")
        report_df = BatchSubmitter(spark, str(tmp_path), outbox).submit_records(
            requests_df, catalog
        )
    assert collect_sorted_rows(report_df, "status", "request_count", "sent_count") == [
        ("submitted", 3, 3)
    ]
    sent_messages = collect_sorted_rows(outbox.messages(), "part", "body")
    assert [
        [request["data"]["number"] for request in json.loads(body)]
        for _, body in sent_messages
    ] == [[1, 4], [2, 3, 5]]


def test_large_batch_is_sent_as_one_message_with_one_receipt(spark, catalog, tmp_path):
    numbered_df = with_columns(
        table(spark, "write_requests", {}), request_id="explode(sequence(1L, 12000L))"
    )
    requests_df = with_columns(
        numbered_df, record_data="to_json(named_struct('number', request_id))"
    )

    def post(message):
        return str(
            [request["data"]["number"] for request in json.loads(message["body"])]
            == list(range(1, 12_001))
        )

    senders = {
        None: Outbox(spark, str(tmp_path / "outbox")),
        "True": DirectSender(post, connections=2),
    }
    for expected_response, sender in senders.items():
        submitter = BatchSubmitter(
            spark, str(tmp_path / str(expected_response)), sender
        )
        assert collect_sorted_rows(
            submitter.submit_records(requests_df, catalog), "status", "sent_count"
        ) == [("submitted", 12_000)]
        assert collect_sorted_rows(
            submitter.receipts.read(), "request_count", "service_batch_id"
        ) == [(12_000, expected_response)]


def test_interrupted_run_resumes_without_resending_acknowledged_messages(
    spark, catalog, tmp_path
):
    log_path = tmp_path / "posted.log"
    batch_ids = "abcdef"
    requests_df = table(
        spark, "write_requests", *({"batch_id": batch_id} for batch_id in batch_ids)
    )

    def post(message):
        with log_path.open("a") as log_file:
            log_file.write(message["batch_id"])

    class InterruptedSender(DirectSender):
        def send(self, chunks):
            yield next(iter(super().send(chunks)))
            raise InterruptedError

    with pytest.raises(InterruptedError):
        BatchSubmitter(
            spark, str(tmp_path), InterruptedSender(post, 2, wave_size=3)
        ).submit_records(requests_df, catalog)
    assert 0 < len(log_path.read_text()) < len(batch_ids)
    report_df = BatchSubmitter(
        spark, str(tmp_path), DirectSender(post, 2)
    ).submit_records(requests_df, catalog)
    assert "".join(sorted(log_path.read_text())) == batch_ids and set(
        collect_sorted_values(report_df, "status")
    ) == {"submitted"}


def test_pending_batch_is_tracked_after_its_requests_are_removed(
    spark, catalog, batches, tmp_path
):
    submitter = BatchSubmitter(
        spark, str(tmp_path), Outbox(spark, str(tmp_path / "outbox"))
    )
    submitter.submit_and_await(batches, catalog, table(spark, "job_polls"))
    ledger_df = submitter.submit_and_await(
        batches.limit(0), catalog, table(spark, "job_polls", {"state": "FAILED"})
    )
    assert collect_sorted_rows(ledger_df, "batch_id", "request_count", "outcome") == [
        ("B", 5, "failed"),
        ("BAD", 2, "rejected"),
    ]


def test_ledger_updates_outcomes_without_resending(spark, catalog, batches, tmp_path):
    class CountingOutbox(Outbox):
        sent = 0

        def send(self, messages):
            self.sent += messages.count()
            return super().send(messages)

    outbox = CountingOutbox(spark, str(tmp_path / "outbox"))

    def run_submission(*polls):
        submitter = BatchSubmitter(spark, str(tmp_path), outbox)
        ledger_df = submitter.submit_and_await(
            batches, catalog, table(spark, "job_polls", *polls)
        )
        pending_batch_ids = collect_sorted_values(
            submitter.awaited_receipts(), "batch_id"
        )
        assert pending_batch_ids == collect_sorted_values(
            ledger_df.where("outcome = 'pending'"), "batch_id"
        )
        return collect_sorted_rows(ledger_df, "batch_id", "outcome", "result_url")

    rejected_row = ("BAD", "rejected", None)
    assert run_submission({"batch_id": "BAD", "state": "COMPLETED"}) == [
        ("B", "pending", None),
        rejected_row,
    ]
    assert (
        run_submission({"state": "COMPLETED", "result_url": "/r/1"})
        == run_submission()
        == [("B", "completed", "/r/1"), rejected_row]
    )
    assert outbox.sent == 1


def test_registration_reports_every_error_and_sends_valid_batches(spark, tmp_path):
    registrations = [
        ("B", "", None),
        ("B", "North", "01"),
        ("B", "north", "99"),
        ("CLEAN", "North", "01"),
    ]
    requests = [
        {
            "kind": "register",
            "batch_id": batch_id,
            "site_name": site,
            "subject_key": key,
        }
        for batch_id, site, key in registrations
    ]
    sites_df = create_df(
        spark,
        "study_key STRING, site_name STRING",
        ("S", "North"),
        ("S", "North"),
        ("T", "north"),
    )
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    submitter = BatchSubmitter(spark, str(tmp_path), outbox)
    report_df = submitter.register_subjects(
        table(spark, "write_requests", {"kind": "new"}, *requests),
        sites_df,
        table(spark, "study_subjects", {}),
    )
    expected_errors = [
        "Index 0: siteName is required",
        "Index 0: subjectKey is required",
        "Index 2: site 'north' not found",
        "Index 2: subject with subjectKey 99 not found",
    ]
    assert collect_sorted_rows(report_df, "batch_id", "error_count", "message") == [
        ("B", 4, "; ".join(expected_errors)),
        ("CLEAN", 0, None),
    ]
    assert collect_sorted_values(submitter.receipts.read(), "batch_id") == ["CLEAN"]
    assert collect_sorted_values(outbox.messages(), "body") == [
        '[{"formKey":"F","data":{},"subjectKey":"01","siteName":"North"}]'
    ]


def test_job_outcomes_at_timeout_boundary(spark):
    poll_histories = {
        "late end": [(0, "RUNNING"), (301, "completed")],
        "overdue": [(0, "RUNNING"), (300, "RUNNING"), (305, "COMPLETED")],
        "stopped": [(0, "CANCELLED"), (1, "FAILED")],
        "waiting": [(0, "COMPLETE"), (299.999999, " FAILED")],
    }
    rows = [
        {"batch_id": batch_id, "observed_at": at(seconds=second), "state": state}
        for batch_id, history in poll_histories.items()
        for second, state in history
    ]
    polls_df = table(spark, "job_polls", *rows)
    columns = "batch_id", "outcome", "polls_used", "is_failure"
    assert collect_sorted_rows(job_outcomes(polls_df.union(polls_df)), *columns) == [
        ("late end", "completed", 2, False),
        ("overdue", "timed_out", 2, True),
        ("stopped", "cancelled", 1, False),
        ("waiting", "pending", 2, False),
    ]
    assert collect_sorted_rows(
        job_outcomes(polls_df, 600, cancelled_is_failure=True), *columns
    )[1:3] == [
        ("overdue", "completed", 3, False),
        ("stopped", "cancelled", 1, True),
    ]
