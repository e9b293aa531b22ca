"""Tests for paginated listings read from landed pages and from a mock API."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from datetime import date

import pytest

from studyframe.entities import ENTITIES, RECORDS, SITES
from studyframe.jobs import sync
from studyframe.jobs.extraction import Warehouse
from studyframe.operators.job_status import get_latest_status
from studyframe.sources.http_api import HttpApi, build_filter_parameter
from studyframe.sources.listings import LandedPages, read_listings
from studyframe.sources.service import ServiceClient, LiveService
from studyframe.sources.tables import StudyTables
from tests.support import (
    create_df,
    page,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

RECEIPTS_SCHEMA = (
    "study_key STRING, batch_id STRING, part BIGINT, service_batch_id STRING"
)


def test_items_are_numbered_using_latest_successful_response_per_page(spark):
    source = LandedPages(
        table(
            spark,
            "api_pages",
            page("sites", "d", total=9, page_no=2),
            page("sites", "stale", total=1),
            page("sites", "a", "b", "b", total=3),
            page("sites", "failed", total=1, http_status=500),
            page("sites", page_no=1),
            page("sites", "past the end", page_no=3),
            page("sites", "no paging", pull_id=2),
            page("sites", "ignored", pull_id=2, page_no=1),
        )
    )
    expected = [
        (1, 0, '"a"'),
        (1, 1, '"b"'),
        (1, 2, '"b"'),
        (1, 3, '"d"'),
        (2, 0, '"no paging"'),
    ]
    assert (
        collect_sorted_rows(source.read_all().items(), "pull_id", "item_no", "item")
        == expected
    )
    filtered_listings = read_listings(source, source.pulls().where("pull_id = 2"))
    assert (
        collect_sorted_rows(filtered_listings.items(), "pull_id", "item_no", "item")
        == expected[-1:]
    )


def test_incomplete_pulls_return_no_items_and_report_missing_pages(spark):
    pages = [
        page("sites", 1, total=10**12),
        page("sites", 2, page_no=3),
        page("sites", 3, pull_id=2, page_no=1),
    ]
    listings = LandedPages(table(spark, "api_pages", *pages)).read_all()
    assert listings.items().isEmpty()
    assert collect_sorted_rows(
        listings.missing_pages(), "pull_id", "first_page", "last_page"
    ) == [
        (1, 1, 2),
        (1, 4, 10**12 - 1),
        (2, 0, 0),
    ]


def flaky_service(**filters):
    """Return a mock service with two studies.

    The sites endpoint has three pages, and page 1 fails twice before succeeding.
    Requests for study B's users always raise a connection error.
    """

    def transport(request):
        endpoint = request["endpoint"]
        page_no = request["page_no"]
        if (endpoint, request["study_key"]) == ("users", "B") or (
            page_no,
            request["attempt"],
        ) == (1, 0):
            raise ConnectionResetError
        if (page_no, request["attempt"]) == (1, 1):
            return 503, "busy"
        request_params = {
            "page": page_no,
            "size": request["page_size"],
            "filter": request["item_filter"],
        }
        items = (
            [request_params]
            if request["study_key"]
            else [{"studyKey": "A"}, {"studyKey": "B"}]
        )
        return 200, json.dumps(
            {
                "pagination": {"totalPages": 3 if endpoint == "sites" else 1},
                "data": items,
            }
        )

    return LiveService(
        ServiceClient(transport, backoff_seconds=0, connections=2), filters
    )


def test_sync_lands_every_entity_of_every_study_with_retries(spark, tmp_path):
    listings = sync.sync_service(
        spark, flaky_service(sites={"siteName": "X"}), str(tmp_path)
    )
    assert listings.pulls().count() == 2 * len(ENTITIES)
    assert collect_sorted_rows(listings.missing_pages(), "study_key", "endpoint") == [
        ("B", "users")
    ]

    landed_pages = (
        StudyTables(spark, str(tmp_path), "A")
        .raw("api_pages")
        .where("endpoint = 'sites'")
    )
    assert [
        status
        for _, status in collect_sorted_rows(
            landed_pages.where("page_no = 1"), "page_id", "http_status"
        )
    ] == [None, 503, 200]
    items = [
        json.loads(item)
        for _, item in collect_sorted_rows(
            LandedPages(landed_pages).read_all().items(), "item_no", "item"
        )
    ]
    assert items == [
        {"page": page_no, "size": 100, "filter": "siteName==X"} for page_no in range(3)
    ]


def test_subsequent_sync_appends_with_increasing_ids(spark, tmp_path):
    forms = create_df(spark, "study_key STRING, form_id BIGINT", ("A", 7))
    sync.land_listings(
        flaky_service(), sync.build_entity_listings(forms, [SITES]), str(tmp_path)
    )
    second_sync = sync.land_listings(
        flaky_service(), sync.build_form_listings(forms), str(tmp_path)
    )
    assert json.loads(second_sync.items().first().item)["filter"] == "formId==7"
    landed_pages = StudyTables(spark, str(tmp_path)).raw("api_pages")
    for column in ("page_id", "pull_id"):
        assert [
            endpoint
            for _, endpoint in collect_sorted_rows(landed_pages, column, "endpoint")
        ] == ["sites"] * 5 + ["records"]


def test_service_and_listing_filters_apply_to_every_page_request(spark, tmp_path):
    def transport(request):
        body = json.dumps(
            {
                "pagination": {"totalPages": 2},
                "data": [[request["item_filter"], request["payload_filter"]]],
            }
        )
        return 200, body if request["attempt"] else body[:-3]

    client = ServiceClient(transport, backoff_seconds=0, connections=2)
    service = LiveService(
        client, {"records": {"form_key": "AE"}}, payload_filter={"pain_score": (">", 5)}
    )
    listings = sync.build_entity_listings(
        create_df(spark, "study_key STRING", ("A",)), [RECORDS, SITES]
    )
    items = sync.land_listings(
        service, listings.selectExpr("*", "'siteId==1' AS item_filter"), str(tmp_path)
    ).items()
    assert [json.loads(item) for item in collect_sorted_values(items, "item")] == (
        [["formKey==AE;siteId==1", "pain_score>5"]] * 2 + [["siteId==1", ""]] * 2
    )


def test_list_entity_reads_directly_from_service(spark):
    sites = sync.list_entity(spark, flaky_service(), SITES, "A")
    assert collect_sorted_rows(
        sites, "item_no", "study_key", "site_id", "rejection"
    ) == [(n, "A", 0, None) for n in range(3)]


def test_resumed_live_extraction_pulls_only_unfinished_forms(spark, tmp_path):
    def run_extraction(failing_form_id):
        def transport(request):
            if request["endpoint"] == "forms":
                return 200, '{"data": [{"formId": 1}, {"formId": 2}]}'
            return (
                (400, "")
                if request["form_id"] == failing_form_id
                else (200, '{"data": [{}, {"deleted": true}]}')
            )

        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        service = LiveService(ServiceClient(transport, connections=1))
        summary = sync.extract_today(
            warehouse,
            service,
            str(tmp_path),
            create_df(spark, "study_key STRING", ("A",)),
        )
        return collect_sorted_rows(
            summary, "added_rows", "extracted_rows", "failed_rows", "staged_records"
        )

    assert run_extraction(failing_form_id=2) == [(2, 1, 1, 1)]
    assert run_extraction(failing_form_id=None) == [(0, 1, 0, 1)]
    record_pages = (
        StudyTables(spark, str(tmp_path)).pages().where("endpoint = 'records'")
    )
    assert collect_sorted_values(record_pages, "form_id") == [1, 2, 2]


def test_sync_raises_when_study_listing_is_incomplete(spark, tmp_path):
    unauthorized_service = LiveService(
        ServiceClient(lambda request: (401, "no"), connections=1)
    )
    with pytest.raises(sync.IncompleteListingError):
        sync.sync_service(spark, unauthorized_service, str(tmp_path))


def test_job_polls_are_landed_as_typed_rows(spark, tmp_path):
    responses = {
        "x": (200, ' {"jobId": "J", "state": "RUNNING", "progress": 40}'),
        "gone": (404, ""),
        "bad": (401, ""),
    }
    receipts = create_df(
        spark,
        RECEIPTS_SCHEMA,
        ("S", "sent", 0, "x"),
        ("S", "gone", 0, None),
        ("S", "bad", 0, None),
    )
    sync.poll_jobs(
        ServiceClient(
            lambda request: responses[request["service_batch_id"]], connections=1
        ),
        receipts,
        str(tmp_path),
    )
    polls = StudyTables(spark, str(tmp_path)).polls()
    assert collect_sorted_rows(polls, "batch_id", "job_id") == [
        ("gone", None),
        ("sent", "J"),
    ]
    assert collect_sorted_rows(
        get_latest_status(receipts, polls).where("found"), "state", "progress"
    ) == [("RUNNING", 40)]


def test_multipart_batch_completes_only_when_all_parts_complete(spark, tmp_path):
    def transport(request):
        state = request["service_batch_id"]
        return (
            (401, "")
            if state == "denied"
            else (200, json.dumps({"jobId": "J", "state": state}))
        )

    first_part_states = {"a": "FAILED", "b": "RUNNING", "c": "denied", "d": "COMPLETED"}
    parts = [
        ("S", batch_id, *part)
        for batch_id, state in first_part_states.items()
        for part in enumerate([state, "COMPLETED"])
    ]
    sync.poll_jobs(
        ServiceClient(transport, connections=2),
        create_df(spark, RECEIPTS_SCHEMA, *parts),
        str(tmp_path),
    )
    polls = StudyTables(spark, str(tmp_path)).polls()
    assert collect_sorted_rows(polls, "batch_id", "state") == [
        ("a", "FAILED"),
        ("b", "RUNNING"),
        ("d", "COMPLETED"),
    ]


def test_build_filter_parameter():
    spec = {
        "site_name": ["A", 'North "B"'],
        "date_created": (">", date(2024, 1, 2)),
        "deleted": False,
    }
    assert (
        build_filter_parameter(spec)
        == r'siteName==A,siteName=="North \"B\"";dateCreated>2024-01-02;deleted==false'
    )
    with pytest.raises(ValueError):
        build_filter_parameter({"site_name": []})


def test_http_requests(monkeypatch):
    sent_requests = []

    class FakeResponse(io.BytesIO):
        status = 200

    def urlopen(request, timeout):
        sent_requests.append(request)
        if "/denied/" in request.full_url:
            raise urllib.error.HTTPError(
                request.full_url, 403, "Forbidden", {}, io.BytesIO(b"no")
            )
        return FakeResponse(b'{"batchId": "b-1"}')

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    # The URL and API key are dummy test values.
    api = HttpApi("https://edc.invalid/v1/", {"Authorization": "made-up-key"})
    page_request = {
        "study_key": "A/1",
        "endpoint": "sites",
        "page_no": 2,
        "page_size": 100,
    }
    page_request |= {"item_filter": "siteId==3", "payload_filter": ""}
    post_request = {"study_key": "A", "body": "[]", "email_notify": "true"}

    assert api.get_page(page_request)[0] == 200
    assert (
        sent_requests[-1].full_url
        == "https://edc.invalid/v1/studies/A%2F1/sites?page=2&size=100&filter=siteId%3D%3D3"
    )
    api.get_page(
        page_request
        | {"endpoint": "records", "item_filter": "", "payload_filter": "pain_score>5"}
    )
    assert sent_requests[-1].full_url.endswith(
        "/records?page=2&size=100&recordDataFilter=pain_score%3E5"
    )
    assert api.post_records(post_request) == "b-1"
    assert (
        sent_requests[-1].get_method(),
        sent_requests[-1].data,
        sent_requests[-1].get_header("X-email-notify"),
    ) == ("POST", b"[]", "true")
    assert api.get_job({"study_key": "denied", "service_batch_id": "b-1"}) == (
        403,
        "no",
    )
    with pytest.raises(OSError, match="403"):
        api.post_records({**post_request, "study_key": "denied"})
    assert "made-up-key" not in repr(api)
