"""Tests that the CLI runs each job on a data folder and writes its output to the destination."""

from __future__ import annotations

import json

import pytest

from studyframe.cli import main
from studyframe.plans import discover_plans


def test_list_describes_every_plan(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_plans()) and all(
        line.endswith(".") for line in lines
    )


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("run open_queries", "*.parquet"),
        ("ingest --entities sites users", "users/route=loaded/*.parquet"),
        ("publish", "form_records.parquet/*.parquet"),
        ("export wide-parquet --typed --forms VITALS", "*.parquet"),
        ("export wide-json.gz", "*.json.gz"),
        ("snapshot --format json.gz", "*.json.gz"),
        ("export flat-csv", "*.csv"),
        ("export raw-json", "part-*"),
        ("export-sql long --table cells", "cells/*.parquet"),
        (
            "export-sql per_form --labels --forms LAB --max-columns 9",
            "lab_part2/*.parquet",
        ),
        ("daily --date 2025-06-30", "staging/*/load_date=2025-06-30/*.parquet"),
        ("merge", "records/*1/*.parquet"),
        ("submit", "ledger/*/*.parquet"),
        ("stream requests", "quarantined/*/*.parquet"),
    ],
)
def test_commands_write_their_output(spark, small_data, tmp_path, command, output):
    main([*command.split(), "--data", small_data, "--to", str(tmp_path)])
    assert list(tmp_path.glob(output))


def test_snapshot_accepts_json_filter(spark, small_data, tmp_path):
    filter_spec = '{"formKey": ["AE", "LAB"], "visit_id": {">": 0}}'
    main(
        [
            "snapshot",
            "--filter",
            filter_spec,
            "--data",
            small_data,
            "--to",
            str(tmp_path),
        ]
    )
    rows = [
        json.loads(line)
        for part in tmp_path.glob("*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert rows and all(
        row["form_key"] in ("AE", "LAB") and row["visit_id"] > 0 for row in rows
    )
