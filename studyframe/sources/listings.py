"""Read paginated listings as ordered collections from any page source.

A *pull* is one fetch of a listing. Page 0 provides the total page count. A pull is complete only
when every page has at least one readable response. Incomplete pulls are excluded to avoid partial listings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from studyframe.functions.quoting import literal
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    lookup_join,
)
from studyframe.operators.sequences import id_slice, with_neighbours, with_offset
from studyframe.sources.pages import PAGE_COLUMNS, parse_readable_pages
from studyframe.workspace import materialize

PULL_COLUMNS = ["pull_id", "study_key", "endpoint", "form_id"]

_PAGE_COPY_KEY = ["pull_id", "page_no", "page_id"]
_PAGE_WINDOW = {
    "keys": ["pull_id"],
    "order": ["page_no"],
    "slices": [id_slice("page_no")],
}


class PageSource(Protocol):
    """Interface for fetching pages from the live service or from previously landed responses."""

    def fetch(self, pulls: DataFrame) -> DataFrame:
        """Return the responses for ``pulls`` in the landed pages schema. Pages may be duplicated or missing.

        The result must be the same each time it is evaluated.
        """


@dataclass(frozen=True)
class LandedPages:
    """A page source backed by the table of landed responses."""

    pages: DataFrame

    def pulls(self) -> DataFrame:
        """Return the landed pulls with the timestamps of their first and last responses."""
        agg_exprs = {name: f"max({name})" for name in PULL_COLUMNS[1:]}
        return aggregate(
            self.pages,
            ["pull_id"],
            **agg_exprs,
            started_at="min(fetched_at)",
            ended_at="max(fetched_at)",
        )

    def fetch(self, pulls: DataFrame) -> DataFrame:
        """Return all landed responses for ``pulls``. IDs increase over time, so a range filter prunes old files."""
        min_id, max_id = aggregate(
            pulls, [], lowest="min(pull_id)", highest="max(pull_id)"
        ).first()
        pages_in_range = self.pages.where(
            f"pull_id >= {literal(min_id)} AND pull_id <= {literal(max_id)}"
        )
        return lookup_join(
            pages_in_range, pulls.select("pull_id"), ["pull_id"], "left_semi"
        )

    def read_all(self) -> Listings:
        """Read all landed pulls like ``read_listings``, but without the semi join that filters pages."""
        return Listings.of(self.pulls(), self.pages)


@dataclass(frozen=True)
class Listings:
    """The ``requested`` pulls and the ``readable`` pages that were received for them.

    Pages are deduplicated using page metadata only. The items are joined back in the final step.
    """

    requested: DataFrame
    readable: DataFrame

    @classmethod
    def of(cls, pulls: DataFrame, responses: DataFrame) -> Listings:
        """Parse and materialize the ``responses`` to ``pulls``, so each response is parsed only once."""
        return cls(pulls, materialize(parse_readable_pages(responses), "listing-pages"))

    @cached_property
    def _needed(self) -> DataFrame:
        """Metadata for the latest readable copy of each required page, without the items."""
        index = self.readable.select(*_PAGE_COPY_KEY, "page_count", "item_count")
        page_counts = aggregate(
            index.where("page_no = 0"),
            ["pull_id"],
            pages_needed="max_by(page_count, page_id)",
        )
        in_range = lookup_join(index, page_counts, ["pull_id"], "inner").where(
            "page_no >= 0 AND page_no < pages_needed"
        )
        return materialize(
            first_per_key(in_range, ["pull_id", "page_no"], "page_id DESC"),
            "page-index",
        )

    def _progress(self) -> DataFrame:
        return aggregate(
            self._needed,
            ["pull_id", "pages_needed"],
            pages_received="count(*)",
            items_received="sum(item_count)",
        )

    def _of_complete_pulls(self, pages: DataFrame) -> DataFrame:
        complete_pull_ids = (
            self._progress().where("pages_received = pages_needed").select("pull_id")
        )
        return lookup_join(pages, complete_pull_ids, ["pull_id"], "left_semi")

    def pulls(self) -> DataFrame:
        """Return the requested pulls with their page counts, item counts and a ``complete`` flag."""
        return with_columns(
            self.requested.join(self._progress(), "pull_id", "left"),
            complete="coalesce(pages_received = pages_needed, FALSE)",
            pages_needed="coalesce(pages_needed, 1)",
            pages_received="coalesce(pages_received, 0)",
            items_received="coalesce(items_received, 0)",
        )

    def received_pages(self) -> DataFrame:
        """Return the required pages received, deduplicated and with their ``items``, including incomplete pulls."""
        return self.readable.join(self._needed, _PAGE_COPY_KEY, "left_semi")

    def _numbered(self, page_offsets: DataFrame, index_col: str) -> DataFrame:
        return (
            self.readable.join(
                page_offsets.select(*_PAGE_COPY_KEY, "first_item"), _PAGE_COPY_KEY
            )
            .selectExpr(
                *PAGE_COLUMNS, "first_item", "posexplode(items) AS (item_pos, item)"
            )
            .selectExpr(
                *PAGE_COLUMNS,
                "bigint(item_pos) AS item_pos",
                f"first_item + item_pos AS {index_col}",
                "item",
            )
        )

    def items(self) -> DataFrame:
        """Return the items of complete pulls, with a 0-based ``item_no`` within each pull."""
        page_offsets = with_offset(
            self._needed, "first_item", weight="item_count", **_PAGE_WINDOW
        )
        return self._numbered(self._of_complete_pulls(page_offsets), "item_no")

    def items_in_order(self) -> DataFrame:
        """Return the items of complete pulls, with ``ord`` increasing monotonically within and across pulls."""
        slices = [id_slice("pull_id"), f"struct(pull_id, {id_slice('page_no')})"]
        page_offsets = with_offset(
            self._needed,
            "first_item",
            weight="item_count",
            keys=[],
            order=["pull_id", "page_no"],
            slices=slices,
        )
        return self._numbered(
            materialize(self._of_complete_pulls(page_offsets), "page-order"), "ord"
        )

    def missing_pages(self) -> DataFrame:
        """Return the missing page ranges of incomplete pulls, from ``first_page`` to ``last_page`` inclusive.

        If page 0 is missing, the page count is unknown, so only that page is reported.
        """
        end_markers = self.pulls().selectExpr("pull_id", "pages_needed AS page_no")
        boundaries = self._needed.select("pull_id", "page_no").union(end_markers)
        gaps = (
            with_neighbours(boundaries, "page_no", **_PAGE_WINDOW)
            .selectExpr(
                "pull_id",
                "coalesce(previous + 1, 0) AS first_page",
                "page_no - 1 AS last_page",
            )
            .where("first_page <= last_page")
        )
        enriched_gaps = lookup_join(gaps, self.requested, ["pull_id"], "inner")
        return enriched_gaps.select(*PULL_COLUMNS, "first_page", "last_page")


def read_listings(source: PageSource, pulls: DataFrame) -> Listings:
    """Fetch and parse pages from ``source``. ``pulls`` has one row per pull, with the ``PULL_COLUMNS``."""
    return Listings.of(pulls, source.fetch(pulls))
