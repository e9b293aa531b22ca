"""Fetch listings and job statuses from the service and land them for downstream jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studyframe.entities import ENTITIES, FORMS, RECORDS, STUDIES, Entity, FieldKind
from studyframe.functions import coercion, json_text
from studyframe.functions.quoting import literal, literals
from studyframe.jobs.extraction import Warehouse
from studyframe.operators.frames import aggregate, with_columns, first_per_key
from studyframe.operators.normalize import normalize
from studyframe.operators.requests import MESSAGE_KEY
from studyframe.operators.versions import BATCH_KEY
from studyframe.sources.listings import Listings, PageSource, read_listings
from studyframe.sources.pages import with_fields
from studyframe.sources.service import ServiceClient
from studyframe.sources.tables import SCHEMAS, StudyTables
from studyframe.workspace import materialize, read_parquet_or_empty

_JOB_FIELDS = {
    **dict.fromkeys(
        ["job_id", "state", "progress", "result_url"], FieldKind.OPTIONAL_TEXT
    ),
    **dict.fromkeys(
        ["date_created", "date_started", "date_finished"], FieldKind.OPTIONAL_TIME
    ),
}
_STATUS_PRIORITY = """
    CASE WHEN item IS NOT NULL AND job_id IS NULL THEN 1
         WHEN lower(state) = 'failed' THEN 2
         WHEN lower(state) = 'cancelled' THEN 3
         WHEN item IS NOT NULL AND NOT lower(state) <=> 'completed' THEN 4
         WHEN item IS NULL THEN 5
         ELSE 6 END"""


class IncompleteListingError(RuntimeError):
    """Raised when an individually requested listing cannot be read in full."""


class LandingTable:
    """The append-only table ``<folder>/<name>.parquet``, whose first column is a monotonically increasing id."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._spark = spark
        self._path = f"{folder}/{name}.parquet"
        self._schema = StructType.fromDDL(SCHEMAS[name])

    def read(self) -> DataFrame:
        """Return all rows landed so far."""
        return read_parquet_or_empty(self._spark, self._path, self._schema)

    def numbered(self, df: DataFrame, id_column: str) -> DataFrame:
        """Assign unique ids greater than all landed ids to ``df``. Materialize the result before reusing it."""
        next_id = (
            aggregate(self.read(), [], free=f"coalesce(max({id_column}) + 1, 0)")
            .first()
            .free
        )
        return with_columns(
            df, **{id_column: f"{next_id} + monotonically_increasing_id()"}
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` with newly assigned ids."""
        self.numbered(df, self._schema.names[0]).select(
            *self._schema.names
        ).write.parquet(self._path, "append")


def build_entity_listings(
    studies: DataFrame, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Build one listing request per study and entity."""
    endpoints = f"explode(array({literals(entity.endpoint for entity in entities)})) AS endpoint"
    return (
        studies.select("study_key")
        .distinct()
        .selectExpr("study_key", endpoints, "bigint(NULL) AS form_id")
    )


def build_form_listings(forms: DataFrame) -> DataFrame:
    """Build one record listing request per form for the daily extraction."""
    return forms.selectExpr(
        "study_key", f"{literal(RECORDS.endpoint)} AS endpoint", "form_id"
    ).distinct()


def _fetch_full_listing(
    spark: SparkSession, source: PageSource, entity: Entity, study_key: str
) -> DataFrame:
    study = spark.range(1).selectExpr(f"{literal(study_key)} AS study_key")
    listing = read_listings(
        source, with_columns(build_entity_listings(study, [entity]), pull_id="0L")
    )
    if not listing.pulls().first().complete:
        raise IncompleteListingError(
            f"the list of {entity.name} could not be read to its end"
        )
    return listing.items()


def list_entity(
    spark: SparkSession, source: PageSource, entity: Entity, study_key: str
) -> DataFrame:
    """Fetch one study's typed ``entity`` rows directly from the service, without landing them.

    ``item_no`` is the listing order, and ``rejection`` marks the rows that a load would quarantine.
    """
    items = _fetch_full_listing(spark, source, entity, study_key)
    return normalize(items, entity.fields).select(
        "item_no", *entity.fields, "rejection"
    )


def discover_studies(spark: SparkSession, source: PageSource) -> DataFrame:
    """Return the keys of all studies that the service lists."""
    study_key = json_text.string(coercion.field_token("fields", "study_key"))
    studies = with_fields(_fetch_full_listing(spark, source, STUDIES, study_key=""))
    return (
        studies.selectExpr(f"{study_key} AS study_key")
        .where("study_key <> ''")
        .distinct()
    )


def _land(
    source: PageSource, listings: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    landing = LandingTable(listings.sparkSession, folder, "api_pages")
    pulls = materialize(landing.numbered(listings, "pull_id"), "pulls")
    responses = source.fetch(pulls)
    landing.append(responses)
    return pulls, responses


def land_listings(source: PageSource, listings: DataFrame, folder: str) -> Listings:
    """Fetch ``listings`` and append every response to the landed pages in the data ``folder``.

    Each listing becomes a new pull and may specify its own filters for ``LiveService``. A failed pull
    does not stop the others: the result reports which pulls are complete and which pages are missing.
    """
    return Listings.of(*_land(source, listings, folder))


def sync_service(
    spark: SparkSession,
    source: PageSource,
    folder: str,
    studies: DataFrame | None = None,
) -> Listings:
    """Land every entity for ``studies``, which defaults to all studies that the service lists."""
    target_studies = discover_studies(spark, source) if studies is None else studies
    return land_listings(source, build_entity_listings(target_studies), folder)


def extract_today(
    warehouse: Warehouse, source: PageSource, folder: str, studies: DataFrame
) -> DataFrame:
    """Run or resume today's load against the service, pulling only the forms that are still pending."""
    today = datetime.now(timezone.utc).date()
    tables = StudyTables(studies.sparkSession, folder)

    def pull_pages(listings: DataFrame) -> DataFrame:
        _land(source, listings, folder)
        return tables.pages()

    pages = pull_pages(build_entity_listings(studies, [FORMS]))
    return warehouse.run_day(
        pages,
        today,
        pull_forms=lambda pending: pull_pages(build_form_listings(pending)),
    )


def poll_jobs(client: ServiceClient, receipts: DataFrame, folder: str) -> None:
    """Poll each receipt's job status once and append one row per batch to ``job_polls`` in ``folder``.

    A job unknown to the service produces an empty poll. A failed call produces no row, because the
    job's status is undetermined. A batch that was sent in parts takes the worst status among its parts.
    """
    jobs = with_columns(
        receipts, service_batch_id="coalesce(service_batch_id, batch_id)"
    )
    responses = first_per_key(
        client.call(jobs, MESSAGE_KEY), MESSAGE_KEY, "attempt DESC"
    ).selectExpr(
        *MESSAGE_KEY,
        "fetched_at",
        f"""CASE WHEN http_status = 404 OR http_status = 200 AND trim(coalesce(body, '')) IN ('', 'null') THEN '{{}}'
                 WHEN http_status = 200 AND {json_text.is_valid_object('body')}
                 THEN substring(body, instr(body, '{{')) END AS item""",
    )
    batch_statuses = first_per_key(
        normalize(responses, _JOB_FIELDS), BATCH_KEY, f"{_STATUS_PRIORITY}, part DESC"
    )
    polls = batch_statuses.where("item IS NOT NULL").withColumnRenamed(
        "fetched_at", "observed_at"
    )
    LandingTable(receipts.sparkSession, folder, "job_polls").append(polls)
