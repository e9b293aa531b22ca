"""Small, randomly generated tables for exercising edge cases.

Keys have low cardinality and timestamps come from a small fixed set, so ties, key collisions across
studies, boundary values, cycles and nulls occur frequently.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

from pyspark.sql import SparkSession

from studyframe.entities import ENTITIES, Fields, FieldKind
from studyframe.functions.naming import camel_case
from studyframe.plans import RUN_DATE
from tests.support import page, table

_BASE_DATES = [
    datetime.fromisoformat(day)
    for day in ("2023-03-31", "2024-01-01", "2024-07-01", "2024-07-31", "2025-05-31")
]
_TIME_OFFSETS = [
    timedelta(minutes=m, microseconds=us)
    for m, us in [(0, 0), (0, -1), (5, 0), (30, 0), (60, 1), (1440, 0)]
]
_VARIABLE_NAMES = [
    "grade",
    "Grade",
    "serious",
    "outcome",
    "event_term",
    "drug_name",
    "pulse",
    "bp",
    "bp_sys",
    "seen_on",
]
_VARIABLE_NAMES += ["dateCreated", "a.b", "größe"]
_VARIABLE_VALUES = [
    None,
    True,
    False,
    0,
    2,
    3,
    2.5,
    72.0,
    "2",
    "3",
    "",
    " ",
    "Rash",
    'a,"b"\r\nc ',
    "2024-02-29",
    "2023-02-29",
]
_VARIABLE_VALUES += [
    [],
    [1, "x"],
    {},
    {"sys": 120, "dia": "80"},
    {"sys": {"deep": None}},
]
_VARIABLE_VALUES += [{"dia": 1, "sys": 2}, {"sys": 2, "dia": 1}]

_ID_RANGES = {
    "record_id": 150,
    "parent_record_id": 170,
    "visit_id": 20,
    "interval_id": 15,
    "variable_id": 99,
}
_COLUMN_CHOICES = {
    "study_key": ["S", "S", "T"],
    "subject_key": ["01", "02", "03", "04", ""],
    "subject_oid": ["o1", "o2", ""],
    "subject_status": [
        "Active",
        "Active",
        "Active",
        "active",
        "Active ",
        "Enrolled",
        "Withdrawn",
    ],
    "site_name": ["North", "north", 'S"{é}', ""],
    "site_enrollment_status": ["ACTIVE", "active ", "closed"],
    "form_key": ["AE", "MEDS", "VITALS", "VITALS", "LAB", "lab", "A-1"],
    "form_type": ["CRF", "crf", ""],
    "interval_name": [
        "Screening",
        "Baseline",
        "Baseline",
        "Baseline",
        "Week 1",
        "Week 2",
        "Week 3",
    ],
    "defined_using_interval": [
        "",
        "Screening",
        "Baseline",
        "Week 1",
        "Week 2",
        "Week 3",
        "Nowhere",
    ],
    "variable_name": _VARIABLE_NAMES,
    "variable": ["event_term", "drug_name"],
    "variable_type": [
        "int",
        "Number",
        "FLOAT",
        "bool",
        "checkbox",
        "text",
        "date",
        "radio",
        " text",
    ],
    "label": ["", "Score", "score", 'Say "`x`", é', "visitid"],
    "value": ["Rash", " rash  ", "2", " "],
    "record_status": [
        "Record Complete",
        "Record Complete",
        "Record Locked",
        "record complete",
        "",
    ],
    "role": ["Coordinator", "Investigator", "coordinator"],
    "annotation_type": ["subject", "record", "question"],
    "kind": ["register", "scheduled", "new", "other"],
    "state": ["OPEN"] * 6 + ["completed", "FAILED", "Cancelled", "COMPLETE", "FAILED "],
    "progress": ["7", " 40 ", "62.5", "", "n/a"],
    "extraction_status": ["SUCCESS", "FAILED", "FAILED", "PENDING", "success"],
}
_DIRTY_VALUES_BY_KIND = {
    FieldKind.INTEGER: [None, "", " 3 ", "2.5", 2.5, True, 0],
    FieldKind.FLAG: [None, " Yes", "2", 2, 0, "off"],
    FieldKind.TIME: [
        None,
        "",
        0,
        1_700_000_000,
        "2024-07-01",
        "2024-07-01T02:00:00.5+02:00",
        "soon",
    ],
    FieldKind.PAYLOAD: [None, [1], "none"],
}


class _RandomTableGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def moment(self) -> datetime:
        return self.choice(_BASE_DATES) + self.choice(_TIME_OFFSETS)

    def payload(self) -> dict:
        if self.random() < 0.2:
            return {
                "grade": self.choice([1, 2, "3"]),
                "serious": self.choice([False, False, 0]),
                "outcome": "2",
            }
        return {
            name: self.choice(_VARIABLE_VALUES)
            for name in self.sample(_VARIABLE_NAMES, self.randrange(4))
        }

    def payload_text(self) -> str | None:
        text = json.dumps(self.payload(), separators=",:", ensure_ascii=False)
        return (
            self.choice([None, "[]", '"x"', text[:-1], f" {text}\n"])
            if self.random() < 0.15
            else text
        )

    def value(self, name: str, kind: FieldKind):
        if kind is FieldKind.INTEGER:
            return self.randrange(_ID_RANGES.get(name, 5))
        if kind is FieldKind.FLAG:
            return self.random() < 0.3
        if kind in (FieldKind.TIME, FieldKind.OPTIONAL_TIME):
            return self.moment()
        return (
            self.payload_text()
            if kind is FieldKind.PAYLOAD
            else self.choice(_COLUMN_CHOICES.get(name, ["x", "y"]))
        )

    def row(self, fields: Fields, filled: str = "", **given) -> dict:
        def generate_cell(name, kind):
            if isinstance(kind, FieldKind):
                return self.value(name, kind)
            return [self.maybe(self.row(kind)) for _ in range(self.randrange(4))]

        cells = {name: generate_cell(name, kind) for name, kind in fields.items()}
        non_null_columns = ("study_key", *filled.split())
        return {
            name: value if name in non_null_columns else self.maybe(value)
            for name, value in cells.items()
        } | given

    def item(self, fields: Fields, sloppy: float, nested: bool = False) -> dict:
        format_key = str if self.random() < sloppy else camel_case
        item = {}
        for name, kind in fields.items():
            if not isinstance(kind, FieldKind):
                elements = [self.item(kind, sloppy, nested=True) for _ in range(2)]
                value = self.choice([None, [], elements[0], elements])
            elif self.random() < sloppy:
                value = self.choice(
                    _DIRTY_VALUES_BY_KIND.get(
                        FieldKind.TIME if kind is FieldKind.OPTIONAL_TIME else kind,
                        [None, True, 2.5],
                    )
                )
            else:
                value = (
                    self.payload()
                    if kind is FieldKind.PAYLOAD
                    else self.value(name, kind)
                )
            if nested or self.random() > 0.05:
                item[format_key(name)] = (
                    str(value) if isinstance(value, datetime) else value
                )
        return item

    def pages(self) -> list[dict]:
        pages = []
        entities_by_name = {entity.name: entity for entity in ENTITIES}
        for pull_id, entity in enumerate(
            [
                *ENTITIES * 3,
                *[entities_by_name["records"], entities_by_name["codings"]] * 20,
            ]
        ):
            form_id = (
                self.choice([None, None, 0, 1, 2, 3, 4])
                if entity.name == "records"
                else None
            )
            fetched_at = datetime.combine(RUN_DATE, datetime.min.time()) - timedelta(
                days=self.random() < 0.3
            )
            pull_metadata = {
                "pull_id": pull_id,
                "study_key": self.choice("STU"),
                "endpoint": entity.endpoint,
            }
            dirty_rate = 0 if entity.name in ("forms", "codings") else 0.1
            for fetch_index, page_no in enumerate(self.sample([0, 0, 0, 1, 1, 2], 4)):
                items = [
                    self.maybe(self.item(entity.fields, dirty_rate))
                    for _ in range(self.randrange(4))
                ]
                pagination = self.choice(
                    [{}, {"pagination": {"totalPages": self.randrange(4)}}]
                )
                body = json.dumps(
                    {**pagination, "data": self.maybe(items)},
                    separators=",:",
                    ensure_ascii=False,
                )
                response_overrides = self.choice(
                    [{}] * 9
                    + [{"http_status": 500}, {"http_status": None}, {"body": body[:-1]}]
                )
                page_metadata = {
                    "form_id": form_id,
                    "page_no": page_no,
                    "fetched_at": fetched_at + timedelta(hours=fetch_index),
                }
                pages.append(
                    {
                        **pull_metadata,
                        **page_metadata,
                        "body": body,
                        **response_overrides,
                    }
                )
        return pages

    def full_listings(self) -> list[dict]:
        """Generate one large, valid page per study for each entity a cohort needs, so that join keys overlap."""
        cohort_entities = (
            entity
            for entity in ENTITIES
            if entity.name in ("forms", "variables", "subjects", "records")
        )
        pages = []
        for pull_id, (entity, study_key) in enumerate(
            product(cohort_entities, "ST"), start=1000
        ):
            items = [self.item(entity.fields, sloppy=0) for _ in range(150)]
            body = json.dumps({"data": items}, separators=",:", ensure_ascii=False)
            pages.append(
                page(entity.endpoint, study_key=study_key, pull_id=pull_id, body=body)
            )
        return pages

    def repeated(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 5)

    def tables(self) -> dict[str, list[dict]]:
        fields = {entity.name: entity.fields for entity in ENTITIES}

        def infer_fields(names: str) -> dict[str, FieldKind]:
            return {
                name: (
                    FieldKind.INTEGER
                    if name.endswith(("_id", "_count"))
                    else FieldKind.TEXT
                )
                for name in names.split()
            }

        def generate_rows(
            entity: str, id_column: str, count: int, filled: str, ordered: bool = False
        ) -> list[dict]:
            id_ordinal_pairs = enumerate(self.sample(range(count), count))
            return [
                self.row(
                    fields[entity],
                    filled,
                    **{id_column: row_id},
                    **({"ord": ordinal} if ordered else {}),
                )
                for row_id, ordinal in id_ordinal_pairs
            ]

        required_record_columns = (
            "record_id form_id form_key date_created date_modified"
        )
        versions = [
            self.row(fields["records"], required_record_columns) for _ in range(400)
        ]
        visits = generate_rows("visits", "visit_id", 80, "interval_id subject_key")[2:]
        for record_id, visit in enumerate(self.choices(visits, k=1200), start=1000):
            visit_keys = {
                name: visit[name] for name in ("study_key", "subject_key", "visit_id")
            }
            versions.append(
                self.row(
                    fields["records"],
                    required_record_columns,
                    record_id=record_id,
                    **visit_keys,
                )
            )
        records = list(
            {(row["record_id"], row["date_modified"]): row for row in versions}.values()
        )
        duplicates = [
            {**row, "record_id": 200 + index}
            for index, row in enumerate(records[:30] * 2)
        ]
        request_fields = infer_fields(
            "study_key kind form_key form_id subject_key subject_id subject_oid site_name site_id"
        )
        request_fields |= infer_fields("interval_name interval_id")
        control_fields = infer_fields(
            "study_key form_id form_type record_count extraction_status error_message"
        )
        control_fields["disabled"] = FieldKind.FLAG
        required_variable_columns = "form_id form_key variable_name variable_type"
        variables = generate_rows(
            "variables", "variable_id", 200, required_variable_columns, ordered=True
        )
        polls = [
            self.row(
                infer_fields("study_key state progress result_url"),
                poll_id=poll_id,
                batch_id=f"b{self.randrange(60)}",
                job_id=self.maybe("J"),
                observed_at=_BASE_DATES[0]
                + timedelta(seconds=self.choice([0, 0, 1, 299, 300, 301])),
            )
            for poll_id in range(400)
        ]
        return {
            "form_records": self.repeated(records + duplicates),
            "study_subjects": generate_rows(
                "subjects", "subject_id", 14, "site_id subject_key", ordered=True
            ),
            "subject_visits": self.repeated(visits),
            "study_intervals": generate_rows(
                "intervals", "interval_id", 30, "interval_name", ordered=True
            ),
            "form_variables": [
                {**row, "required": self.maybe(self.random() < 0.05)}
                for row in variables
            ],
            "record_revisions": self.repeated(
                generate_rows(
                    "record_revisions",
                    "record_revision_id",
                    700,
                    "record_id record_revision date_created",
                )
            ),
            "data_queries": self.repeated(
                generate_rows("queries", "annotation_id", 200, "date_created")
            ),
            "write_requests": [
                self.row(
                    request_fields,
                    "kind",
                    batch_id=f"b{self.randrange(70)}",
                    record_data=self.payload_text(),
                )
                for _ in range(250)
            ],
            "job_polls": self.repeated(polls),
            "forms_control": [
                self.row(
                    control_fields,
                    "form_id",
                    load_date=RUN_DATE - timedelta(days=self.randrange(7)),
                )
                for _ in range(110)
            ],
            "dictionary_files": [],
            "api_pages": self.pages() + self.full_listings(),
        }


def write_random_tables(spark: SparkSession, folder: Path, seed: int) -> str:
    """Generate random data for every raw table and write it to ``folder`` as Parquet."""
    for name, rows in _RandomTableGenerator(seed).tables().items():
        table(spark, name, *rows).coalesce(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)
