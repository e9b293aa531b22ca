"""Tests for data dictionary uploads, using hand-written cases and a pure-Python reference on the real tables."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq

from studyframe.jobs.dictionaries import dictionary_table, load_dictionaries
from studyframe.plans import analysis, ingestion, oversight
from studyframe.sources.dictionary_files import (
    FILE_NAMES,
    read_upload_files,
    group_loose_uploads,
    extract_zipped_uploads,
)
from tests.support import difference, collect_sorted_rows, table

HEADER_ONLY_FILES = dict.fromkeys(FILE_NAMES, b"A,B\n")


def build_archive(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_upload_rows(upload_id: int, members: dict[str, bytes]) -> list[dict]:
    return [
        {"upload_id": upload_id, "file_name": name, "content": content}
        for name, content in members.items()
    ]


def test_loose_files_are_parsed_with_their_own_headers(spark, tmp_path):
    irregular_csv = b'A,B,A\r\n1," x, ""y""\r\nz",3,surplus\r\n\r\nshort,\r\n'
    files = table(
        spark,
        "dictionary_files",
        *build_upload_rows(
            1,
            {
                **HEADER_ONLY_FILES,
                "FORMS.csv": b"A\nsuperseded\n",
                "notes.txt": b"\xff",
            },
        ),
        *build_upload_rows(1, {"FORMS.csv": irregular_csv}),
        *build_upload_rows(2, {"FORMS.csv": b"A\n1\n", "choices.csv": b""}),
        *build_upload_rows(3, {**HEADER_ONLY_FILES, "CHOICES.csv": b"A\n\xe9\n"}),
    )
    loaded = load_dictionaries(group_loose_uploads(files), str(tmp_path))
    assert {
        (row.table_name, row.row_no): row.cells for row in loaded.table.collect()
    } == {
        ("forms", 1): {"A": "3", "B": ' x, "y"\r\nz'},
        ("forms", 2): {"A": None, "B": ""},
    }
    assert collect_sorted_rows(
        loaded.quarantine, "upload_id", "problem", "problem_files"
    ) == [
        (2, "missing_files", "BUSINESS_LOGIC.csv,CHOICES.csv,QUESTIONS.csv"),
        (3, "not_utf8", "CHOICES.csv"),
    ]


def test_invalid_archives_are_quarantined_without_failing_the_load(spark, tmp_path):
    valid_zip = build_archive(
        {**HEADER_ONLY_FILES, "FORMS.csv": b"A\nvalue\n", "QUESTIONS.csv": b""}
    )
    # Deliberately corrupted copies: one truncated, one with a modified byte.
    contents = [
        valid_zip,
        valid_zip[:40],
        valid_zip.replace(b"value", b"vAlue"),
        build_archive({f"in/{n}": b"" for n in FILE_NAMES}),
    ]
    files = table(
        spark,
        "dictionary_files",
        *({"file_name": "d.zip", "content": content} for content in contents),
    )
    loaded = load_dictionaries(extract_zipped_uploads(files), str(tmp_path))
    assert collect_sorted_rows(loaded.table, "file_id", "cells['A']") == [(1, "value")]
    assert collect_sorted_rows(loaded.quarantine, "file_id", "problem") == [
        (2, "corrupt_archive"),
        (3, "corrupt_archive"),
        (4, "missing_files"),
    ]


def test_loose_and_zipped_upload_folders_load_with_headers_as_columns(spark, tmp_path):
    uploads = {
        "A+B 1%": {**HEADER_ONLY_FILES, "FORMS.csv": b"\xef\xbb\xbfForm Key\nAE\n"},
        "C": {
            "d.zip": build_archive(
                {**HEADER_ONLY_FILES, "FORMS.csv": b"Help,Form Key\nread me,LAB\n"}
            )
        },
    }
    for study, members in uploads.items():
        (tmp_path / "in" / study).mkdir(parents=True)
        for name, content in members.items():
            (tmp_path / "in" / study / name).write_bytes(content)
    files = read_upload_files(spark, str(tmp_path / "in"))
    loaded = load_dictionaries(
        group_loose_uploads(files).union(extract_zipped_uploads(files)),
        str(tmp_path / "out"),
    )
    forms = dictionary_table(loaded.table, "forms")
    assert collect_sorted_rows(forms, "study_key", "`Form Key`", "Help") == [
        ("A+B 1%", "AE", None),
        ("C", "LAB", "read me"),
    ]


def stored(data_dir: str, table_name: str, sort_column: str) -> list[dict]:
    return (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by(sort_column)
        .to_pylist()
    )


def parse_csv(
    content: bytes | None, fill_value: str | None = None
) -> list[dict] | None:
    try:
        return list(
            csv.DictReader(
                io.StringIO(content.decode(), newline=""), restval=fill_value
            )
        )
    except (UnicodeDecodeError, AttributeError):
        return None


def compute_expected_cells(members: dict[str, bytes]) -> list[tuple] | None:
    tables = {name[:-4].lower(): parse_csv(members.get(name)) for name in FILE_NAMES}
    if None in tables.values():
        return None
    return [
        (name, row_no, header, value)
        for name, rows in tables.items()
        for row_no, row in enumerate(rows, start=1)
        for header, value in row.items()
        if header is not None
    ]


def assert_rows_match(result, expected) -> None:
    assert expected
    assert difference([tuple(row) for row in result.collect()], expected) is None


def test_dictionary_loads_match_python_reference(spark, data_dir):
    uploads, archives = defaultdict(dict), {}
    for file in stored(data_dir, "dictionary_files", "file_id"):
        if not file["file_name"].endswith(".zip"):
            uploads[file["study_key"], file["upload_id"]][file["file_name"]] = file[
                "content"
            ]
        elif zipfile.is_zipfile(content := io.BytesIO(file["content"])):
            archive = zipfile.ZipFile(content)
            archives[file["file_id"], file["study_key"]] = {
                name: archive.read(name) for name in archive.namelist()
            }
        else:
            archives[file["file_id"], file["study_key"]] = {}
    for plan, sources in (
        (ingestion.load_dictionary_csv, uploads),
        (ingestion.load_dictionary_zip, archives),
    ):
        expected_cells = [
            (*key, *cell)
            for key, members in sources.items()
            for cell in compute_expected_cells(members) or []
        ]
        assert_rows_match(plan(spark, data_dir), expected_cells)
    unusable_count = sum(
        compute_expected_cells(members) is None
        for members in [*uploads.values(), *archives.values()]
    )
    assert (
        ingestion.unusable_dictionary_uploads(spark, data_dir).count() == unusable_count
    )


def read_latest_uploads(data_dir: str, file_name: str) -> dict[str, list[dict]]:
    files = stored(data_dir, "dictionary_files", "file_id")
    return {
        file["study_key"]: parse_csv(file["content"], "") or []
        for file in files
        if file["file_name"] == file_name
    }


def test_dictionary_drift_matches_python_reference(spark, data_dir):
    questions = read_latest_uploads(data_dir, "QUESTIONS.csv")
    types_in_file = {
        (study, row["Form Key"], row["Variable Name"]): row["Type"]
        for study, rows in questions.items()
        for row in rows
        if row["Form Key"] and row["Variable Name"]
    }
    types_in_service = {
        (row["study_key"], row["form_key"], row["variable_name"]): row["variable_type"]
        for row in stored(data_dir, "form_variables", "ord")
        if row["study_key"] in questions
    }
    expected = [
        (*key, "only_in_file", types_in_file[key], None)
        for key in types_in_file.keys() - types_in_service.keys()
    ]
    expected += [
        (*key, "only_in_service", None, types_in_service[key])
        for key in types_in_service.keys() - types_in_file.keys()
    ]
    expected += [
        (*key, "type_changed", types_in_file[key], types_in_service[key])
        for key in types_in_file.keys() & types_in_service.keys()
        if types_in_file[key].lower() != types_in_service[key].lower()
    ]
    assert_rows_match(oversight.dictionary_drift(spark, data_dir), expected)


def test_decoded_choices_match_python_reference(spark, data_dir):
    choices = defaultdict(dict)
    for study, rows in read_latest_uploads(data_dir, "CHOICES.csv").items():
        for row in rows:
            choices[study, row["Form Key"], row["Variable Name"]][
                row["Choice Value"]
            ] = row["Choice Text"]
    expected = []
    for record in {
        row["record_id"]: row
        for row in stored(data_dir, "form_records", "date_modified")
    }.values():
        try:
            payload_items = json.loads(record["record_data"]).items()
        except (TypeError, ValueError, AttributeError):
            continue
        form = record["study_key"], record["form_key"]
        for name, value in payload_items:
            if (*form, name) in choices and value is not None and not record["deleted"]:
                text = (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, separators=",:", ensure_ascii=False)
                )
                expected.append(
                    (
                        record["record_id"],
                        name,
                        *form,
                        text,
                        choices[*form, name].get(text),
                    )
                )
    assert_rows_match(analysis.decode_choice_values(spark, data_dir), expected)
