"""HTTP client for the service: fetch listing pages, get job status and post records."""

from __future__ import annotations

import json
import re
import urllib.error
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from typing import Any
from urllib.parse import quote, urlencode

from studyframe.functions.naming import camel_case
from studyframe.session import pickle_module_by_value

pickle_module_by_value(__name__)
pickle_module_by_value(camel_case.__module__)

_JSON_HEADERS = {"Accept": "application/json", "Content-Type": "application/json"}


def _format_filter_term(name: str, condition: Any) -> str:
    operator, value = condition if isinstance(condition, tuple) else ("==", condition)
    text = value.isoformat() if isinstance(value, date) else value
    is_safe_unquoted = isinstance(text, str) and re.fullmatch(r"[A-Za-z0-9_.-]+", text)
    return f"{name}{operator}{text if is_safe_unquoted else json.dumps(text, ensure_ascii=False)}"


def build_filter_parameter(
    spec: Mapping[str, Any], *, exact_names: bool = False
) -> str:
    """Build a filter string in the service's syntax, where ";" means AND and "," means OR.

    Field names are converted to camelCase. Set ``exact_names`` for payload keys, which must not be converted.
    """
    format_name = str if exact_names else camel_case
    if [] in spec.values():
        raise ValueError(
            "the service has no filter that matches nothing; leave the listing out instead"
        )
    return ";".join(
        ",".join(
            _format_filter_term(format_name(name), term)
            for term in (terms if isinstance(terms, list) else [terms])
        )
        for name, terms in spec.items()
    )


@dataclass(frozen=True)
class HttpApi:
    """Client for the service at ``base_url``. ``headers`` hold the credentials and are not forwarded on redirects.

    ``parameters`` adds query parameters by endpoint, such as ``{"users": {"includeInactive": "true"}}``.
    """

    base_url: str
    headers: Mapping[str, str] = field(repr=False)
    timeout_seconds: float = 30
    parameters: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def get_page(self, request: dict[str, Any]) -> tuple[int, str]:
        """Fetch one page of a listing and return the HTTP status code and response body."""
        endpoint = request["endpoint"]
        study_key = request["study_key"]
        item_filter = request["item_filter"]
        path = [] if endpoint == "studies" else [study_key, endpoint]
        if endpoint == "studies" and study_key:
            item_filter = ";".join(
                filter(
                    None,
                    (item_filter, build_filter_parameter({"study_key": study_key})),
                )
            )
        filters = {"filter": item_filter, "recordDataFilter": request["payload_filter"]}
        query = {
            "page": request["page_no"],
            "size": request["page_size"],
            **self.parameters.get(endpoint, {}),
        }
        return self._exchange(
            path, query | {name: value for name, value in filters.items() if value}
        )

    def get_job(self, request: dict[str, Any]) -> tuple[int, str]:
        """Fetch a batch's job status and return the HTTP status code and response body."""
        return self._exchange(
            [request["study_key"], "jobs", request["service_batch_id"]]
        )

    def post_records(self, message: dict[str, Any]) -> str | None:
        """Post one write request message and return the service-assigned batch ID, if available."""
        headers = (
            {"x-email-notify": message["email_notify"]}
            if message["email_notify"]
            else {}
        )
        status, body = self._exchange(
            [message["study_key"], "records"], body=message["body"], headers=headers
        )
        if status >= 300:
            raise OSError(f"the service answered {status}: {body}")
        try:
            return json.loads(body)["batchId"]
        except (ValueError, LookupError, TypeError):
            # The service already accepted the batch, so raising here would cause a duplicate send.
            return None

    def _exchange(
        self,
        path: list[str],
        query: Mapping | None = None,
        body: str | None = None,
        headers: Mapping | None = None,
    ) -> tuple[int, str]:
        url = "/".join(
            [
                self.base_url.rstrip("/"),
                "studies",
                *(quote(segment, safe="") for segment in path),
            ]
        )
        request = urllib.request.Request(
            f"{url}?{urlencode(query)}" if query else url,
            data=None if body is None else body.encode(),
            headers={**_JSON_HEADERS, **(headers or {})},
        )
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode(errors="replace")
        except HTTPException as exc:
            raise ConnectionError(f"broken reply from {url}") from exc
