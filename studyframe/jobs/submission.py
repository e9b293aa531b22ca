"""Submit batches of write requests, accepting or rejecting each batch as a whole, and track their background jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.operators.job_status import TIMEOUT_SECONDS, job_outcomes
from studyframe.operators.requests import (
    MESSAGE_KEY,
    build_message_chunks,
    with_body,
    with_position,
)
from studyframe.operators.validation import (
    VIOLATIONS_TYPE,
    check_registrations,
    check_requests,
)
from studyframe.operators.versions import BATCH_KEY
from studyframe.session import side_by_side
from studyframe.sinks.keyed_table import KeyedTable
from studyframe.sinks.senders import RECEIPT_SCHEMA, Sender
from studyframe.sources.tables import SCHEMAS
from studyframe.workspace import materialize, create_empty_df

_CONTENTS_SCHEMA = "study_key STRING, batch_id STRING, part BIGINT, request_id BIGINT"
_RESPONSE_SCHEMA = f"{RECEIPT_SCHEMA}, error STRING"
_LEDGER_SCHEMA = """
    study_key STRING, batch_id STRING, request_count BIGINT, outcome STRING,
    decided_at TIMESTAMP_NTZ, result_url STRING"""
_REJECTED_SCHEMA = (
    f"{SCHEMAS['write_requests']}, violations {VIOLATIONS_TYPE}, first_part BIGINT"
)

_FIRST_VIOLATION = "IF(violations[0].rule IN ('wrong_type', 'unknown_type'), 'bad_value', violations[0].rule)"


class BatchSubmitter:
    """Submits batches through ``sender`` and persists the submission state in ``folder``.

    A batch is sent as one message, or split into parts of at most ``message_size`` requests if that is set.
    ``receipts`` has one row per delivered message, and a rerun skips exactly the request ids in those
    messages; new requests in a batch are sent as an additional part. ``ledger`` stores each batch's outcome.
    A batch's status is ``submitted``, ``rejected``, or ``unsent`` with a ``send_error``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sender: Sender,
        message_size: int | None = None,
    ) -> None:
        self.receipts = KeyedTable(
            spark, f"{folder}/receipts", RECEIPT_SCHEMA, MESSAGE_KEY
        )
        self.ledger = KeyedTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA, BATCH_KEY)
        self._contents = KeyedTable(
            spark, f"{folder}/contents", _CONTENTS_SCHEMA, MESSAGE_KEY
        )
        self._refused = KeyedTable(
            spark, f"{folder}/rejected", _REJECTED_SCHEMA, BATCH_KEY
        )
        self._sender = sender
        self._message_size = message_size

    def submit_records(self, requests: DataFrame, catalog: Catalog) -> DataFrame:
        """Submit the batches in which every request passes data dictionary validation.

        Return one row per batch with its ``status``, counts, and the first invalid request and its ``fault``.
        """
        return self._submit(
            requests,
            partial(check_requests, catalog=catalog),
            bad_request_id="min(request_id)",
            fault=f"min_by({_FIRST_VIOLATION}, request_id)",
        )

    def register_subjects(
        self, requests: DataFrame, sites: DataFrame, subjects: DataFrame
    ) -> DataFrame:
        """Submit the registration batches that reference only known sites and subjects, including the subject keys.

        Return one row per batch with its ``status``, counts, and a ``message`` listing all its errors.
        """
        batches = self._submit(
            requests.where("kind = 'register'"),
            partial(check_registrations, sites=sites, subjects=subjects),
            name_registered_subject=True,
            error_count="sum(size(violations))",
            message="array_join(flatten(sort_array(collect_list(struct(position, violations.message))).message), '; ')",
        )
        return batches.fillna(0, "error_count")

    def submit_and_await(
        self,
        requests: DataFrame,
        catalog: Catalog,
        polls: DataFrame,
        timeout_seconds: float = TIMEOUT_SECONDS,
    ) -> DataFrame:
        """Submit ``requests``, then update the ledger with each sent batch's job outcome from ``polls``.

        Rerun with newer polls to update pending batches; batches with a final outcome are left unchanged.
        Return the ledger.
        """
        batches = self.submit_records(requests, catalog).select(
            *BATCH_KEY, "request_count", "status"
        )
        prior_pending = (
            self.ledger.read()
            .where("outcome = 'pending'")
            .join(batches, BATCH_KEY, "left_anti")
        )
        prior_batches = prior_pending.selectExpr(
            *BATCH_KEY, "request_count", "'submitted' AS status"
        )
        open_batches = batches.join(self._decided(), BATCH_KEY, "left_anti").union(
            prior_batches
        )
        outcomes = with_columns(
            job_outcomes(polls, timeout_seconds), status="'submitted'"
        )
        entries = with_columns(
            open_batches.join(outcomes, [*BATCH_KEY, "status"], "left"),
            outcome="IF(status = 'submitted', coalesce(outcome, 'pending'), status)",
        )
        self.ledger.upsert(entries)
        return self.ledger.read()

    def awaited_receipts(self) -> DataFrame:
        """Return the receipts of batches that have no final outcome and still need polling."""
        return self.receipts.read().join(self._decided(), BATCH_KEY, "left_anti")

    def rejected(self) -> DataFrame:
        """Return the requests of all rejected batches that have not been sent since, with their ``violations``."""
        requests = lookup_join(self._refused.read(), self._sent_parts(), BATCH_KEY)
        return requests.where("coalesce(sent_parts, 0) <= first_part").drop(
            "sent_parts", "first_part"
        )

    def _decided(self) -> DataFrame:
        return self.ledger.read().where("decided_at IS NOT NULL")

    def _sent_parts(self) -> DataFrame:
        return aggregate(self.receipts.read(), BATCH_KEY, sent_parts="count(*)")

    def _unsent(self, requests: DataFrame) -> DataFrame:
        """Return the undelivered requests, with ``first_part`` set to their batch's next available part number."""
        if not self.receipts.exists():
            return with_columns(requests, first_part="0L")
        delivered = lookup_join(
            self._contents.read(), self.receipts.read(), MESSAGE_KEY, "left_semi"
        )
        unsent = requests.join(delivered, [*BATCH_KEY, "request_id"], "left_anti")
        return with_columns(
            lookup_join(unsent, self._sent_parts(), BATCH_KEY),
            first_part="coalesce(sent_parts, 0)",
        )

    def _send(self, requests: DataFrame) -> DataFrame:
        """Send requests that have a ``body``. Return the undelivered count and first error for each failed batch.

        Each message's request ids are persisted before it is sent, and its receipt as soon as its group
        of messages completes.
        """
        part_offset = (
            "0"
            if self._message_size is None
            else f"position DIV {self._message_size:d}"
        )
        requests_with_part = with_columns(requests, part=f"first_part + {part_offset}")
        self._contents.upsert(requests_with_part)
        error_dfs = [
            create_empty_df(requests.sparkSession, StructType.fromDDL(_RESPONSE_SCHEMA))
        ]
        for responses in self._sender.send(build_message_chunks(requests_with_part)):
            self.receipts.upsert(responses.where("error IS NULL"))
            error_dfs.append(responses.where("error IS NOT NULL"))
        failed = reduce(DataFrame.unionByName, error_dfs)
        return aggregate(
            failed,
            BATCH_KEY,
            undelivered="sum(request_count)",
            send_error="min_by(error, part)",
        )

    def _submit(
        self,
        requests: DataFrame,
        validate: Callable[[DataFrame], DataFrame],
        name_registered_subject: bool = False,
        **error_aggs: str,
    ) -> DataFrame:
        """Validate, send and summarize each batch. ``error_aggs`` are aggregates over its invalid requests."""
        checked = materialize(
            validate(with_position(self._unsent(requests))), "checked-requests"
        )
        errors = aggregate(
            checked.where("size(violations) > 0"),
            BATCH_KEY,
            bad_requests="count(*)",
            **error_aggs,
        )
        invalid_batches = materialize(errors, "faulty-batches")
        accepted = lookup_join(checked, invalid_batches, BATCH_KEY, "left_anti")
        send_failures, rejected = side_by_side(
            requests.sparkSession,
            [
                partial(
                    self._send,
                    with_body(
                        accepted, name_registered_subject=name_registered_subject
                    ),
                ),
                partial(
                    self._refused.upsert,
                    lookup_join(checked, invalid_batches, BATCH_KEY, "left_semi"),
                ),
            ],
        )
        increments, decrements = (
            df.selectExpr(*BATCH_KEY, f"{n} AS n")
            for df, n in ((requests, 1), (rejected, -1))
        )
        batches = aggregate(
            increments.union(decrements),
            BATCH_KEY,
            request_count="count_if(n > 0)",
            passed="sum(n)",
        )
        return with_columns(
            batches.join(invalid_batches, BATCH_KEY, "left").join(
                send_failures, BATCH_KEY, "left"
            ),
            sent_count="passed - coalesce(undelivered, 0)",
            status="CASE WHEN bad_requests > 0 THEN 'rejected' WHEN undelivered > 0 THEN 'unsent' ELSE 'submitted' END",
        ).drop("passed", "bad_requests", "undelivered")
