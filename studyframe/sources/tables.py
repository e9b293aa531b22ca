"""Read the raw Parquet tables in a data folder using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studyframe import entities
from studyframe.entities import Entity, to_ddl
from studyframe.functions.quoting import literal
from studyframe.operators import versions
from studyframe.operators.filters import Filter, filter_table, build_predicate
from studyframe.operators.normalize import get_latest_entity_rows
from studyframe.workspace import list_folder

SCHEMAS = {
    "form_records": to_ddl(entities.RECORDS.fields),
    "study_subjects": f"{to_ddl(entities.SUBJECTS.fields)}, ord BIGINT",
    "subject_visits": to_ddl(entities.VISITS.fields),
    "study_intervals": f"{to_ddl(entities.INTERVALS.fields)}, ord BIGINT",
    "form_variables": f"{to_ddl(entities.VARIABLES.fields)}, required BOOLEAN, ord BIGINT",
    "record_revisions": to_ddl(entities.RECORD_REVISIONS.fields),
    "data_queries": to_ddl(entities.QUERIES.fields),
    "studies": f"{to_ddl(entities.STUDIES.fields)}, ord BIGINT",
    "study_sites": f"{to_ddl(entities.SITES.fields)}, ord BIGINT",
    "study_forms": f"{to_ddl(entities.FORMS.fields)}, ord BIGINT",
    "write_requests": """
        request_id BIGINT, study_key STRING, batch_id STRING, kind STRING, form_key STRING,
        form_id BIGINT, subject_key STRING, subject_id BIGINT, subject_oid STRING, site_name STRING,
        site_id BIGINT, interval_name STRING, interval_id BIGINT, record_data STRING,
        email_notify STRING, received_at TIMESTAMP_NTZ""",
    "job_polls": """
        poll_id BIGINT, study_key STRING, batch_id STRING, observed_at TIMESTAMP_NTZ, job_id STRING,
        state STRING, progress STRING, result_url STRING, date_created TIMESTAMP_NTZ,
        date_started TIMESTAMP_NTZ, date_finished TIMESTAMP_NTZ""",
    "forms_control": """
        ord BIGINT, study_key STRING, form_id BIGINT, load_date DATE, form_key STRING,
        form_name STRING, form_type STRING, revision BIGINT, disabled BOOLEAN,
        date_created TIMESTAMP_NTZ, date_modified TIMESTAMP_NTZ, record_count BIGINT,
        extraction_status STRING, last_extracted TIMESTAMP_NTZ, error_message STRING""",
    "dictionary_files": """
        file_id BIGINT, upload_id BIGINT, study_key STRING, file_name STRING,
        uploaded_at TIMESTAMP_NTZ, content BINARY""",
    "trial_records": """
        record_id BIGINT, study_key STRING, form_key STRING, site_id BIGINT, subject_key STRING,
        deleted BOOLEAN, visit_date TIMESTAMP_NTZ, date_created TIMESTAMP_NTZ,
        date_modified TIMESTAMP_NTZ, record_data STRING""",
    "api_pages": """
        page_id BIGINT, pull_id BIGINT, study_key STRING, endpoint STRING, form_id BIGINT,
        page_no BIGINT, http_status BIGINT, fetched_at TIMESTAMP_NTZ, body STRING""",
}

# Maps entity names to table names.
ENTITY_TABLES = {
    entities.STUDIES.name: "studies",
    entities.SITES.name: "study_sites",
    entities.FORMS.name: "study_forms",
    entities.INTERVALS.name: "study_intervals",
    entities.VARIABLES.name: "form_variables",
    entities.SUBJECTS.name: "study_subjects",
    entities.VISITS.name: "subject_visits",
    entities.RECORDS.name: "form_records",
    entities.RECORD_REVISIONS.name: "record_revisions",
    entities.QUERIES.name: "data_queries",
}


@dataclass(frozen=True)
class StudyTables:
    """Reader for the tables at ``<folder>/<name>.parquet``, optionally filtered by ``study_key``."""

    spark: SparkSession
    folder: str
    study_key: str | None = None

    def _scoped(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.study_key is None
            else df.where(f"study_key = {literal(self.study_key)}")
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return f"{name}.parquet" in list_folder(self.spark, self.folder)

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored, including old versions and duplicate rows."""
        return self._scoped(
            self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        )

    def stream(self, name: str, max_bytes_per_trigger: int = 256 * 2**30) -> DataFrame:
        """Read a table as a file stream with a bounded micro-batch size."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        # The braces make the path a glob, which can match either a single file or a folder.
        return self._scoped(reader.parquet(f"{self.folder}/{{{name}}}.parquet"))

    def records(self, where: str | None = None) -> DataFrame:
        """Return the latest version of each record, including deleted records."""
        return versions.current_records(self.raw("form_records"), where)

    def live_records(self, where: str | None = None) -> DataFrame:
        """Return the latest version of each record, unless that version is marked as deleted."""
        return versions.live_records(self.raw("form_records"), where)

    def subjects(self) -> DataFrame:
        """Return all subject registrations. A subject key can be registered more than once."""
        return self.raw("study_subjects")

    def visits(self) -> DataFrame:
        """Return visits, deduplicated by ``visit_id``."""
        return self.raw("subject_visits").dropDuplicates(["visit_id"])

    def intervals(self) -> DataFrame:
        """Return the planned visit definitions."""
        return self.raw("study_intervals")

    def variables(self) -> DataFrame:
        """Return all variable definitions, including superseded ones."""
        return self.raw("form_variables")

    def revisions(self) -> DataFrame:
        """Return audit-log entries, deduplicated by ``record_revision_id``."""
        return self.raw("record_revisions").dropDuplicates(["record_revision_id"])

    def queries(self) -> DataFrame:
        """Return data queries, deduplicated by ``annotation_id``."""
        return self.raw("data_queries").dropDuplicates(["annotation_id"])

    def requests(self) -> DataFrame:
        """Return the write requests waiting to be sent to the service."""
        return self.raw("write_requests")

    def polls(self) -> DataFrame:
        """Return the job status responses, including duplicates."""
        return self.raw("job_polls")

    def control(self) -> DataFrame:
        """Return the control table: the daily form list with its extraction status."""
        return self.raw("forms_control")

    def forms(self) -> DataFrame:
        """Return all form definitions with ``ord``, from ``study_forms`` if it exists, otherwise from the control table."""
        return self.raw("study_forms") if self.has("study_forms") else self.control()

    def dictionary_files(self) -> DataFrame:
        """Return the uploaded data-dictionary files."""
        return self.raw("dictionary_files")

    def pages(self) -> DataFrame:
        """Return the landed responses from the service's listing endpoints."""
        return self.raw("api_pages")

    def entity(self, entity: Entity, spec: Filter | None = None) -> DataFrame:
        """Return an entity's current rows that match ``spec``, falling back to landed pages if it has no table."""
        table_name = ENTITY_TABLES.get(entity.name)
        if table_name is None or not self.has(table_name):
            return filter_table(get_latest_entity_rows(self.pages(), entity), spec)
        raw_df = self.raw(table_name)
        if entity is entities.RECORDS:
            return self.records(build_predicate(raw_df, spec))
        filtered_df = filter_table(raw_df, spec)
        # Only tables without a listing order (``ord``) contain duplicate rows.
        return (
            filtered_df
            if "ord" in raw_df.columns
            else filtered_df.dropDuplicates([entity.id_field])
        )
