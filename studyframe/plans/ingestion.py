"""Ingest landed API pages and uploaded files into typed tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from studyframe import entities
from studyframe.functions import json_text
from studyframe.jobs.dictionaries import load_dictionaries
from studyframe.jobs.ingest import load_entities, load_entity, quarantine_rejects
from studyframe.jobs.publishing import PUBLISHED_ENTITIES, publish_tables
from studyframe.operators.frames import select_columns
from studyframe.operators.sequences import id_slice, with_offset
from studyframe.sinks.files import write_parquet
from studyframe.sources.dictionary_files import (
    group_loose_uploads,
    extract_zipped_uploads,
)
from studyframe.sources.listings import LandedPages, Listings
from studyframe.sources.pages import parse_envelopes
from studyframe.sources.tables import StudyTables
from studyframe.workspace import scratch_folder

logger = logging.getLogger(__name__)


def _read_landed_listings(spark: SparkSession, data_dir: str) -> Listings:
    return LandedPages(StudyTables(spark, data_dir).pages()).read_all()


def read_paged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of each complete listing in order, and write a missing-pages report for incomplete ones."""
    listings = _read_landed_listings(spark, data_dir)
    report_dir = scratch_folder(spark, "incomplete-listings")
    write_parquet(listings.missing_pages(), report_dir)
    logger.info("Incomplete pulls and their missing pages are listed in %s", report_dir)
    return select_columns(
        listings.items(),
        "pull_id item_no study_key endpoint page_id item",
        field_count=f"IF({json_text.is_object('item')}, {json_text.key_count('item')}, NULL)",
    )


def incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges that must be refetched before a listing can be used."""
    return _read_landed_listings(spark, data_dir).missing_pages()


def unwrap_response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the outcome, service error and pagination metadata from each landed response."""
    return parse_envelopes(StudyTables(spark, data_dir).pages())


def _load_entity_table(
    spark: SparkSession, data_dir: str, entity: entities.Entity
) -> DataFrame:
    return load_entity(
        StudyTables(spark, data_dir).pages(), entity, scratch_folder(spark, entity.name)
    ).table


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed records table and return each row with its keyword and value counts."""
    return select_columns(
        _load_entity_table(spark, data_dir, entities.RECORDS),
        """page_id item_pos study_key record_id record_oid form_id form_key site_id subject_key visit_id
           parent_record_id record_status deleted date_created date_modified""",
        keyword_count="bigint(size(keywords))",
        value_count=json_text.key_count("record_data"),
    )


def ingest_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed subjects table and return each row with its keyword keys."""
    return select_columns(
        _load_entity_table(spark, data_dir, entities.SUBJECTS),
        """page_id item_pos study_key subject_id subject_oid subject_key subject_status site_id site_name
           deleted enrollment_start_date date_created date_modified""",
        keyword_keys="array_join(keywords.keyword_key, ',')",
    )


def ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed visits table. Planned and actual dates are nullable."""
    return select_columns(
        _load_entity_table(spark, data_dir, entities.VISITS),
        """page_id item_pos study_key visit_id interval_id interval_name subject_id subject_key start_date
           end_date due_date visit_date visit_date_form visit_date_question deleted date_created date_modified""",
    )


def ingest_record_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed audit log."""
    return select_columns(
        _load_entity_table(
            spark, data_dir, entities.RECORD_REVISIONS
        ).withColumnRenamed("user", "user_login"),
        """page_id item_pos study_key record_revision_id record_id record_revision data_revision record_status
           subject_key site_id form_key role user_login reason_for_change deleted date_created""",
    )


def ingest_data_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data queries with their nested comment threads and return each query with a comment summary."""
    return select_columns(
        _load_entity_table(spark, data_dir, entities.QUERIES),
        """page_id item_pos study_key annotation_id annotation_type type description subject_key record_id
           variable date_created date_modified""",
        comment_count="bigint(size(query_comments))",
        closed_count="bigint(size(array_remove(query_comments.closed, FALSE)))",
        last_comment_at="array_max(query_comments.date)",
    )


def ingest_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed medical codings table."""
    return select_columns(
        _load_entity_table(spark, data_dir, entities.CODINGS),
        """page_id item_pos study_key coding_id site_id subject_key form_key record_id revision variable value
           code coded_by reason dictionary_name dictionary_version date_coded""",
    )


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each study's active users and return them with full names and role names."""
    return select_columns(
        _load_entity_table(spark, data_dir, entities.USERS),
        "page_id item_pos study_key user_id login first_name last_name name email",
        role_names="array_join(roles.name, ',')",
    )


def ingest_study_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load studies, sites, forms, intervals and variables, and union them under a common schema."""
    pages = StudyTables(spark, data_dir).pages()
    load_results = load_entities(
        pages, entities.STUDY_DESIGN, scratch_folder(spark, "study-design")
    )

    def select_common_columns(entity: entities.Entity) -> DataFrame:
        return load_results[entity.name].table.selectExpr(
            "page_id",
            "item_pos",
            f"'{entity.endpoint}' AS endpoint",
            "study_key",
            f"{entity.id_field} AS entity_id",
            f"{entity.id_field.removesuffix('_id')}_name AS entity_name",
            f"{'disabled' if 'disabled' in entity.fields else 'FALSE'} AS disabled",
            f"bigint({'size(forms)' if 'forms' in entity.fields else 0}) AS form_count",
            "date_created",
            "date_modified",
        )

    return reduce(DataFrame.union, map(select_common_columns, entities.STUDY_DESIGN))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed items that cannot be loaded, across all entities, and return them with reasons."""
    pages = StudyTables(spark, data_dir).pages()
    return quarantine_rejects(pages, scratch_folder(spark, "rejects")).drop("raw_text")


def publish_study_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current study tables from landed pages and return each entity's version and listing position."""
    tables = publish_tables(
        StudyTables(spark, data_dir).pages(), scratch_folder(spark, "published")
    ).tables

    def select_common_columns(entity: entities.Entity) -> DataFrame:
        return select_columns(
            tables[entity.name],
            "study_key ord page_id version_count",
            endpoint=f"'{entity.endpoint}'",
            entity_id=entity.id_field,
            version_time=entity.version_field,
        )

    combined_df = reduce(
        DataFrame.union, map(select_common_columns, PUBLISHED_ENTITIES)
    )
    indexed_df = with_offset(
        combined_df,
        "ahead",
        keys=["endpoint", "study_key"],
        order=["ord"],
        slices=[id_slice("ord")],
    )
    return indexed_df.selectExpr(
        "endpoint",
        "study_key",
        "entity_id",
        "ahead + 1 AS listing_no",
        "version_time",
        "page_id",
        "version_count",
    )


def _explode_dictionary_cells(uploads: DataFrame, *id_columns: str) -> DataFrame:
    dictionary_df = load_dictionaries(
        uploads, scratch_folder(uploads.sparkSession, "dictionaries")
    ).table
    return dictionary_df.selectExpr(
        *id_columns, "table_name", "row_no", "explode(cells) AS (column_name, value)"
    )


def load_dictionary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data dictionaries uploaded as four separate CSV files and return one row per cell."""
    uploads = group_loose_uploads(StudyTables(spark, data_dir).dictionary_files())
    return _explode_dictionary_cells(uploads, "study_key", "upload_id")


def load_dictionary_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data dictionaries uploaded as ZIP archives and return one row per cell."""
    uploads = extract_zipped_uploads(StudyTables(spark, data_dir).dictionary_files())
    return _explode_dictionary_cells(uploads, "file_id", "study_key")


def unusable_dictionary_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid dictionary uploads that must be resubmitted, identifying the offending files."""
    files = StudyTables(spark, data_dir).dictionary_files()
    return (
        group_loose_uploads(files)
        .union(extract_zipped_uploads(files))
        .where("problem IS NOT NULL")
        .drop("files")
    )
