"""Read uploaded data dictionaries: four CSV files, uploaded individually or as one ZIP archive.

Spark's CSV reader cannot parse these files because they are stored in a table column, each with its own
header. They are extracted and parsed in Arrow batches, while selection and validation run in Spark SQL.
"""

from __future__ import annotations

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, MapType, StringType, StructType

from studyframe.functions.quoting import literal, literals
from studyframe.operators.frames import aggregate, with_columns, first_per_key
from studyframe.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The files that make up a dictionary.
FILE_NAMES = ("BUSINESS_LOGIC.csv", "CHOICES.csv", "FORMS.csv", "QUESTIONS.csv")

# Decompression and per-cell Python objects increase memory use, so tasks batch their output by size.
_BATCH_BYTES = 2**24
_CELL_BYTES = 128

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def _read_archive_files(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            member_names = set(archive.namelist())
            return [
                (name, archive.read(name))
                for name in FILE_NAMES
                if name in member_names
            ]
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def _batch_by_size(sized_rows: Iterator[tuple]) -> Iterator[tuple]:
    """Group ``(size, *values)`` rows into batches of about ``_BATCH_BYTES`` and yield each batch's columns."""
    buffer, buffer_size = [], 0
    for row_size, *row in sized_rows:
        buffer.append(row)
        buffer_size += row_size
        if buffer_size >= _BATCH_BYTES:
            yield tuple(zip(*buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield tuple(zip(*buffer))


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        archives = enumerate(
            _read_archive_files(content.as_py()) for content in batch["content"]
        )
        sized_rows = (
            (sum(len(content) for _, content in files or []), index, files)
            for index, files in archives
        )
        for source_indices, files in _batch_by_size(sized_rows):
            files_column = pa.array(files, pa.map_(pa.string(), pa.binary()))
            yield batch.drop_columns("content").take(
                list(source_indices)
            ).append_column("files", files_column)


def _parse_csv_cells(content: bytes) -> Iterator[list[tuple[str, str | None]]]:
    rows = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    column_indices = {header: i for i, header in enumerate(next(rows, []))}
    for row in rows:
        yield [
            (header, row[i] if i < len(row) else None)
            for header, i in column_indices.items()
        ]


def _parse_csv_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        sized_rows = (
            (
                sum(_CELL_BYTES + len(value or "") for _, value in cells),
                source_index,
                row_number,
                cells,
            )
            for source_index, content in enumerate(batch["content"])
            for row_number, cells in enumerate(
                _parse_csv_cells(content.as_py()), start=1
            )
        )
        for source_indices, row_numbers, cells in _batch_by_size(sized_rows):
            yield (
                batch.drop_columns("content")
                .take(list(source_indices))
                .append_column("row_no", pa.array(row_numbers, pa.int64()))
                .append_column(
                    "cells", pa.array(cells, pa.map_(pa.string(), pa.string()))
                )
            )


def _schema_without_content(files: DataFrame) -> StructType:
    return StructType([field for field in files.schema if field.name != "content"])


def parse_csv_rows(files: DataFrame) -> DataFrame:
    """Parse each file's UTF-8 ``content`` into data rows, replacing it with a 1-based ``row_no`` and ``cells``.

    ``cells`` maps the file's headers to untrimmed values, or to null where the row is too short.
    Blank lines and extra cells are skipped. For duplicate headers, the last column is used.
    """
    schema = (
        _schema_without_content(files)
        .add("row_no", LongType())
        .add("cells", MapType(StringType(), StringType()))
    )
    return files.mapInArrow(_parse_csv_batches, schema)


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files at ``folder/<study key>/<file name>`` into the uploads table schema.

    A study's non-ZIP files form a single upload. IDs are hashes derived from the paths.
    """
    return (
        spark.read.load(f"{folder}/*/*", "binaryFile")
        .selectExpr(
            "*",
            "split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/') AS steps",
        )
        .selectExpr(
            "xxhash64(path) AS file_id",
            "xxhash64(element_at(steps, -2)) AS upload_id",
            "element_at(steps, -2) AS study_key",
            "element_at(steps, -1) AS file_name",
            "content",
        )
    )


def _validate_uploads(uploads: DataFrame) -> DataFrame:
    checked_uploads = with_columns(
        uploads,
        absent=f"array_except(array({literals(FILE_NAMES)}), map_keys(files))",
        garbled="sort_array(map_keys(map_filter(files, (name, bytes) -> NOT is_valid_utf8(string(bytes)))))",
    )
    return checked_uploads.selectExpr(
        "study_key",
        "upload_id",
        "file_id",
        "files",
        """CASE WHEN files IS NULL THEN 'corrupt_archive'
                WHEN size(absent) > 0 THEN 'missing_files'
                WHEN size(garbled) > 0 THEN 'not_utf8' END AS problem""",
        "array_join(IF(size(absent) > 0, absent, garbled), ',') AS problem_files",
    )


def group_loose_uploads(files: DataFrame) -> DataFrame:
    """Group non-ZIP files into one row per upload, with ``files`` keyed by name and any validation ``problem``.

    Duplicate files resolve to the latest copy. ``file_id`` is the highest file ID in the upload.
    """
    latest_file_exprs = (
        f"{name}, max_by(IF(file_name = {name}, content, NULL), IF(file_name = {name}, file_id, NULL))"
        for name in map(literal, FILE_NAMES)
    )
    uploads = aggregate(
        files.where("NOT endswith(file_name, '.zip')"),
        ["study_key", "upload_id"],
        files=f"map_filter(map({', '.join(latest_file_exprs)}), (name, bytes) -> bytes IS NOT NULL)",
        file_id="max(file_id)",
    )
    return _validate_uploads(uploads)


def extract_zipped_uploads(files: DataFrame) -> DataFrame:
    """Return one row per ZIP archive, with the ``group_loose_uploads`` schema. Only top-level members are read."""
    archives = files.where("endswith(file_name, '.zip')").select(
        "study_key", "upload_id", "file_id", "content"
    )
    schema = _schema_without_content(archives).add(
        "files", MapType(StringType(), BinaryType())
    )
    return _validate_uploads(archives.mapInArrow(_unpack_archives, schema))


def parse_upload_rows(uploads: DataFrame) -> DataFrame:
    """Apply ``parse_csv_rows`` to all valid uploads, tagging each row with its ``table_name``."""
    files = uploads.where("problem IS NULL").selectExpr(
        "*", "explode(files) AS (file_name, content)"
    )
    table_name_expr = "lower(substring_index(file_name, '.', 1)) AS table_name"
    return parse_csv_rows(
        files.selectExpr(
            "study_key", "upload_id", "file_id", table_name_expr, "content"
        )
    )


def _select_csv_columns(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    column_exprs = (
        f"coalesce(cells[{literal(header)}], '') AS {name}"
        for name, header in headers.items()
    )
    return parse_csv_rows(files.select("study_key", "content")).selectExpr(
        "study_key", "row_no", *column_exprs
    )


def read_latest_file_rows(
    files: DataFrame, file_name: str, **headers: str
) -> DataFrame:
    """Read each study's latest individually uploaded ``file_name``, selecting the given headers as columns.

    Missing cells become empty strings. A file that is not valid UTF-8 produces no rows.
    """
    latest_files = first_per_key(
        files.where(f"file_name = {literal(file_name)}"), ["study_key"], "file_id DESC"
    )
    return _select_csv_columns(
        latest_files.where("is_valid_utf8(string(content))"), headers
    )


def read_latest_upload_rows(
    files: DataFrame, file_name: str, **headers: str
) -> DataFrame:
    """Like ``read_latest_file_rows``, but read from each study's latest complete, valid upload, zipped or not."""
    valid_uploads = (
        group_loose_uploads(files)
        .union(extract_zipped_uploads(files))
        .where("problem IS NULL")
    )
    contents = with_columns(valid_uploads, content=f"files[{literal(file_name)}]").drop(
        "files"
    )
    return _select_csv_columns(
        first_per_key(contents, ["study_key"], "upload_id DESC, file_id DESC"), headers
    )
