"""Publish landed pages as the study tables that the cohort, export and validation jobs read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from studyframe.entities import (
    FORMS,
    RECORDS,
    SUBJECTS,
    VARIABLES,
    VISITS,
    Entity,
    entity_named,
)
from studyframe.functions.quoting import is_in
from studyframe.jobs.ingest import raise_if_rejected
from studyframe.jobs.table_exports import export_form_tables, export_sql
from studyframe.operators.control import FORM_ID
from studyframe.operators.filters import Filter, filter_table
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    lookup_join,
)
from studyframe.operators.normalize import normalize, reject_missing_ids
from studyframe.operators.selection import filter_to_cohort
from studyframe.session import side_by_side
from studyframe.sinks.databases import Database
from studyframe.sinks.files import write_parquet
from studyframe.sources.listings import LandedPages
from studyframe.sources.pages import filter_pages_by_entity
from studyframe.sources.tables import ENTITY_TABLES
from studyframe.workspace import materialize, scratch_folder

PUBLISHED_ENTITIES = tuple(map(entity_named, ENTITY_TABLES))

_LINEAGE_COLUMNS = ["endpoint", "pull_id", "page_id", "item_pos"]


@dataclass(frozen=True)
class PublishResult:
    """The published ``tables`` by entity name, the rejected items and the pages missing from incomplete pulls."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    incomplete_pulls: DataFrame


def _load_typed_versions(
    items: DataFrame, entity: Entity, **integer_rules: int | bool
) -> DataFrame:
    typed = normalize(
        filter_pages_by_entity(items, entity), entity.fields, **integer_rules
    )
    df = with_columns(
        reject_missing_ids(typed, entity.id_field, accept_true=True),
        item="IF(rejection IS NULL, NULL, item)",
    )
    return materialize(
        df.select(*entity.fields, "ord", *_LINEAGE_COLUMNS, "rejection", "item"),
        entity.name,
    )


def _get_latest_versions(versions: DataFrame, entity: Entity) -> DataFrame:
    key = ["study_key", entity.id_field]
    accepted = versions.where("rejection IS NULL")
    latest = first_per_key(accepted, key, f"{entity.version_field} DESC, ord DESC")
    latest_with_counts = latest.join(
        aggregate(accepted, key, version_count="count(*)"), key
    )
    df = latest_with_counts.select(*entity.fields, "ord", "page_id", "version_count")
    # The service does not report which variables are required.
    return with_columns(df, required="FALSE") if entity is VARIABLES else df


def _get_rejected_items(versions: DataFrame) -> DataFrame:
    return versions.where("rejection IS NOT NULL").selectExpr(
        "study_key", *_LINEAGE_COLUMNS, "rejection.*", "item AS raw_text"
    )


def publish_tables(
    pages: DataFrame,
    folder: str,
    entities: Sequence[Entity] = PUBLISHED_ENTITIES,
    *,
    integer_default: int = 0,
    strict_integers: bool = False,
) -> PublishResult:
    """Write the latest version of every item from complete pulls to the data ``folder``.

    Versions are deduplicated by latest timestamp, then by latest listing position, which is stored as ``ord``.
    Deleted items and items omitted from later pulls are retained. Items that fail type conversion or have no id
    go to ``folder/quarantine``, and ``folder/incomplete_pulls`` lists the missing pages. An unparseable integer
    becomes ``integer_default``; with ``strict_integers`` it raises before the previous output is overwritten.
    """
    spark = pages.sparkSession
    listings = LandedPages(
        pages.where(is_in("endpoint", (entity.endpoint for entity in entities)))
    ).read_all()
    rules = {"integer_default": integer_default, "strict_integers": strict_integers}
    items = listings.items_in_order()
    versions = side_by_side(
        spark,
        [partial(_load_typed_versions, items, entity, **rules) for entity in entities],
    )
    rejected = reduce(DataFrame.union, map(_get_rejected_items, versions))
    if strict_integers:
        raise_if_rejected(rejected.where("reason = 'bad_integer'"))
    outputs = {
        f"{ENTITY_TABLES[entity.name]}.parquet": _get_latest_versions(df, entity)
        for entity, df in zip(entities, versions, strict=True)
    }
    outputs |= {"quarantine": rejected, "incomplete_pulls": listings.missing_pages()}
    writes = [
        partial(write_parquet, df, f"{folder}/{name}") for name, df in outputs.items()
    ]
    *tables, quarantine, incomplete = side_by_side(spark, writes)
    return PublishResult(
        dict(zip((entity.name for entity in entities), tables, strict=True)),
        quarantine,
        incomplete,
    )


def export_landed_cohort(
    pages: DataFrame,
    database: Database,
    *,
    subject_filter: Filter | None = None,
    visit_filter: Filter | None = None,
    record_filter: Filter | None = None,
    layout: str = "per_form",
    table: str = "records",
    **options: str | bool | int,
) -> dict[str, dict[str, DataFrame]]:
    """Publish the required entities from ``pages`` and export the filtered cohort's records as SQL tables.

    Form keys for records and variables are looked up in the listed forms. Rows with an unknown form and
    unnamed variables are dropped. See ``export_sql`` for ``layout`` and ``options``. Return the written
    tables by name, grouped by form key for the ``per_form`` layout and under ``table`` otherwise.
    """
    entities = (
        [RECORDS, FORMS, VARIABLES]
        + [SUBJECTS] * bool(subject_filter)
        + [VISITS] * bool(visit_filter)
    )
    published = publish_tables(
        pages, scratch_folder(pages.sparkSession, "published"), entities
    ).tables
    form_keys = (
        published[FORMS.name].where("form_key <> ''").select(*FORM_ID, "form_key")
    )

    def join_form_keys(entity: Entity) -> DataFrame:
        return lookup_join(
            published[entity.name].drop("form_key"), form_keys, FORM_ID, "inner"
        )

    cohort = filter_to_cohort(
        filter_table(join_form_keys(RECORDS), record_filter),
        (
            filter_table(published[SUBJECTS.name], subject_filter)
            if subject_filter
            else None
        ),
        filter_table(published[VISITS.name], visit_filter) if visit_filter else None,
    )
    variables = join_form_keys(VARIABLES).where("variable_name <> ''")
    if layout == "per_form":
        return export_form_tables(cohort, variables, database, **options)
    return {table: export_sql(cohort, variables, database, layout, table, **options)}
