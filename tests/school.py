"""Build small warehouses for tests. All people, addresses and texts are synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from studypulse.incremental.change_logs import CHANGE_KEYS
from studypulse.sources.schemas import CHANGE_LOG_TARGETS, SCHEMAS

DIAGNOSTIC = "lsac24pt153"
MIDPOINT_1 = "lsac24pt154"
MIDPOINT_2 = "lsac24pt152"
FINAL = "lsac24pt155"

# Synthetic edge cases designed to break CSV writers and readers.
EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    "NULL",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\n",
    "tab\t",
    'nul\x00 "\x00\x00"',
    "\x00",
    "other\u2028breaks\x85\x1a",
    "#hash",
    "it's",
    "Zoë 学生 🎓",
    "\ufeffmark",
    "long " * 2000,
)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


class SchoolBuilder:
    """Test data builder that stores each table as a list of rows. Helpers add valid rows by default."""

    def __init__(self):
        self.tables: dict[str, list[dict]] = {table: [] for table in SCHEMAS}
        self._ids = itertools.count(1001)

    @classmethod
    def with_sheet(cls) -> SchoolBuilder:
        """Create a school with three tutoring products at two destinations, one class product and a few lessons."""
        school = cls()
        school.add_sheet_row(
            "date_range", range_start="2024-01-01", range_end="12/31/2024"
        )
        tutoring_products = [
            ("TUT", "TUT-1", "north"),
            ("TUT", "TUT-13", "south"),
            ("TUT", "TUT-2", "north"),
        ]
        for product_id, (family, code, destination) in enumerate(
            [*tutoring_products, ("LoL", "LOL-1", None)]
        ):
            school.add("products", product_id=product_id, product_code=code)
            school.add_sheet_row(
                "product_lists",
                family=family,
                product_code=code,
                active=1,
                destination=destination,
            )
        school.add_sheet_row(
            "lesson_lists",
            assignment_name="video_a",
            category="Video",
            required_video="video_a",
        )
        school.add_sheet_row(
            "lesson_lists",
            assignment_name="quiz_a",
            category="Quiz",
            perform_quiz="quiz_a",
        )
        return school

    @classmethod
    def read(cls, input_dir: str) -> SchoolBuilder:
        school = cls()
        school.tables = {
            table: pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
            for table in SCHEMAS
        }
        return school

    def altered(self) -> SchoolBuilder:
        """Return a new school with the change logs replayed sequentially."""
        school = SchoolBuilder()
        school.tables = dict(self.tables)
        for log, table in CHANGE_LOG_TARGETS.items():
            for change in sorted(
                self.tables[log], key=lambda row: (row["changed_at"], row["change_id"])
            ):
                unmatched_rows = [
                    row
                    for row in school.tables[table]
                    if any(row[k] != change[k] for k in CHANGE_KEYS[log])
                ]
                school.tables[table] = (
                    unmatched_rows if change["deleted"] else [*unmatched_rows, change]
                )
        return school

    def add(self, table: str, **row) -> dict:
        self.tables[table].append(row)
        return row

    def add_sheet_row(self, table: str, **row) -> dict:
        return self.add(table, row_no=len(self.tables[table]) + 1, **row)

    def enroll(
        self,
        student_id: int | str | None,
        product: str = "TUT-1",
        email="pat@mail.example",
        access=1,
        **overrides,
    ) -> int:
        """Add a person with one enrollment whose purchase and start dates default to 2024-01-10."""
        new_id = next(self._ids)
        start_date = parse_timestamp("2024-01-10")
        self.add(
            "persons",
            person_id=new_id,
            student_id=student_id and str(student_id),
            first_name="Pat",
            email=email,
        )
        product_id = next(
            row["product_id"]
            for row in self.tables["products"]
            if row["product_code"] == product
        )
        defaults = {
            "status": "Active",
            "created_on": start_date,
            "start_date": start_date,
            "expiration_date": parse_timestamp("2026-01-10"),
        }
        self.add(
            "enrollments",
            enrollment_id=new_id,
            person_id=new_id,
            product_id=product_id,
            **(defaults | overrides),
        )
        for _ in range(access):
            self.add("course_access", enrollment_id=new_id)
        return new_id

    def complete(
        self,
        enrollment_id: int | None,
        name: str,
        completed_at: str = "2024-02-01",
        **overrides,
    ) -> dict:
        """Add a completed attempt with no ingestion delay."""
        defaults = {
            "activity_id": next(self._ids),
            "history_db_id": 21,
            "source_system": "current",
            "status": "completed",
            "date_created": parse_timestamp(completed_at) - timedelta(minutes=10),
            "date_completed": parse_timestamp(completed_at),
            "loaded_at": parse_timestamp(completed_at),
        }
        return self.add(
            "activities",
            enrollment_id=enrollment_id,
            activity_name=name,
            **(defaults | overrides),
        )

    def score(
        self,
        enrollment_id: int,
        name: str,
        value: float | None,
        completed_at: str = "2024-02-01",
        **overrides,
    ) -> dict:
        """Add a completed attempt with a score and return its `current_scores` row."""
        attempt = self.complete(enrollment_id, name, completed_at, **overrides)
        shared_fields = {
            key: attempt[key]
            for key in ("activity_id", "history_db_id", "source_system", "loaded_at")
        }
        return self.add(
            "current_scores",
            score_name="scaledScore",
            score_value=value,
            **shared_fields,
        )

    def write(self, output_dir: Path) -> str:
        for table, rows in self.tables.items():
            write_table(output_dir / f"{table}.parquet", table, rows)
        return str(output_dir)


def make_single_student_school() -> SchoolBuilder:
    """Build a minimal school that gives every model a single training row and no variance."""
    school = SchoolBuilder.with_sheet()
    start_date = parse_timestamp("2023-06-01")
    school.tables["date_range"][0]["range_start"] = "2023-01-01"
    enrollment_id = school.enroll(1, created_on=start_date, start_date=start_date)
    counters = dict.fromkeys(
        ["total_scored_items_answered", "total_scored_items_answered_correct"], 5
    )
    for i in range(10):
        school.add_sheet_row("lesson_lists", assignment_name=f"{i}", category="Drill")
        school.complete(
            enrollment_id, f"{i}", "2023-06-02", activity_type="practice", **counters
        )
    school.tables["activities"][0]["total_scored_items_time_elapsed"] = 0
    school.score(enrollment_id, DIAGNOSTIC, 150.0, "2023-06-02")
    school.score(enrollment_id, FINAL, 150.0, "2023-07-01")
    return school


class _RandomDataGenerator(random.Random):
    def one_of(self, *choices):
        return self.choice(choices)

    def mostly(self, default, *edge_cases):
        """Return None or one of `edge_cases` with probability 1/12, otherwise `default`."""
        return self.one_of(None, *edge_cases) if self.random() < 1 / 12 else default

    def time(self) -> datetime:
        """Sample a timestamp near a job cutoff or DST transition, using a coarse grid so ties are common."""
        start = self.one_of(
            "2023-12-29",
            "2024-03-08",
            "2024-12-29",
            "2025-03-29",
            "2025-04-15",
            "2025-04-28",
        )
        return parse_timestamp(start) + timedelta(
            days=self.randrange(5), minutes=self.one_of(0, 0, 60, 120, 150, 210, 271)
        )


_MILESTONE_NAMES = (DIAGNOSTIC, MIDPOINT_1, MIDPOINT_2, FINAL)
_NEAR_MISS_TEST_NAMES = (
    *("LSAC24PT153", "lsac24pt93", "xlsac1530", "lsac24pt153 "),
    *("lsac123\n", "lsac\n123", "lsac\r123", "lſac123"),
)
_INVALID_NUMBER_STRINGS = ("pending", "", "9" * 19, "4\n", "-4", "٤")
_LESSON_NAMES = (
    *[f"lesson_{n}" for n in range(14)],
    "Lesson_1",
    " lesson_2",
    "Éssay",
    "éssay",
    "🎓",
    "～",
    "",
    " ",
)
_PRODUCT_CODES = (
    "TUT-1",
    "TUT-13",
    "TUT-1/1",
    "TUT-2",
    "TUT-3",
    "DUO-1",
    "LOL-1",
    "LOL-2",
)


def make_edge_case_school(seed: int = 0) -> SchoolBuilder:
    """Build a random school with nulls, ties, duplicates and near misses; one enrollment has a third of the activity."""
    school = SchoolBuilder()
    rng = _RandomDataGenerator(seed)
    _add_edge_case_sheet(school, rng)
    _add_edge_case_enrollments(school, rng)
    for i in range(2500):
        _add_edge_case_attempt(
            school,
            rng,
            {"activity_id": 2**40 + i // 2, "history_db_id": (17, 21)[i % 2]},
        )
    school.tables["activities"].sort(key=lambda row: row["loaded_at"])
    for log, table in CHANGE_LOG_TARGETS.items():
        _add_edge_case_changes(school, rng, log, table)
    return school


def _add_edge_case_sheet(school: SchoolBuilder, rng: _RandomDataGenerator) -> None:
    school.add("date_range", row_no=7, range_start="never", range_end=None)
    school.add(
        "date_range", row_no=3, range_start=" 12/30/2023 17:00", range_end="2025-04-30"
    )
    destinations = ("north", "south", "Fjörd/2", "007", " a=b%c: ", "idle")
    for product_id, code in enumerate([*_PRODUCT_CODES, "TUT-1", "tut-1", "", None]):
        school.add("products", product_id=product_id, product_code=code)
    for code in (*_PRODUCT_CODES, *_PRODUCT_CODES, "TUT-99", " "):
        for family in {"TUT": ["TUT"], "LOL": ["LoL"]}.get(code[:3], ["TUT", "LoL"]):
            destination = (
                destinations[-1]
                if code == "TUT-99"
                else rng.mostly(rng.choice(destinations[:-1]), "", " ")
            )
            destination = None if code == "TUT-3" else destination
            school.add_sheet_row(
                "product_lists",
                family=family,
                product_code=code,
                active=rng.mostly(1, 0, 2),
                destination=destination,
            )
    for _ in range(36):
        school.add_sheet_row(
            "lesson_lists",
            assignment_name=rng.mostly(
                rng.choice(_LESSON_NAMES + _MILESTONE_NAMES), "unseen"
            ),
            category=rng.mostly(
                rng.one_of(
                    "Video", "Quiz", "Test", "Drill", "Drill", "Live", "video", "Q&A."
                ),
                " ",
            ),
            **{
                column: rng.one_of(None, None, None, "", rng.choice(_LESSON_NAMES))
                for column in ("required_video", "perform_quiz", "review_quiz")
            },
        )
    for table in ("product_lists", "lesson_lists"):
        rng.shuffle(school.tables[table])


def _add_edge_case_enrollments(
    school: SchoolBuilder, rng: _RandomDataGenerator
) -> None:
    for class_id in range(6):
        start_date = rng.mostly(date(2024, 1 + class_id, 1))
        school.add(
            "classes",
            class_id=class_id,
            class_code=rng.one_of("A", "B's", "", None),
            class_start_date=start_date,
        )
    for person_id in range(90):
        student_id = rng.randrange(60) ** 2
        school.add(
            "persons",
            person_id=person_id,
            student_id=rng.mostly(
                rng.one_of(f"{student_id}", f" 00{student_id} "),
                *_INVALID_NUMBER_STRINGS,
            ),
            first_name=rng.mostly(rng.choice(EDGE_CASE_STRINGS[:-1])),
            last_name=rng.mostly(rng.choice(EDGE_CASE_STRINGS[:-1])),
            email=rng.mostly(
                f"p{rng.randrange(60)}@{rng.one_of('mail', 'mail', 'Mail', 'staff', 'TRASH')}.example",
                "",
                "trash.example@staff.example",
            ),
        )
    for enrollment_id in range(220):
        school.add(
            "enrollments",
            enrollment_id=enrollment_id,
            person_id=rng.mostly(rng.randrange(90), 999),
            product_id=rng.mostly(rng.randrange(9), 9, 10, 11, 999),
            class_id=rng.one_of(None, rng.randrange(7)),
            status=rng.mostly(
                rng.one_of(*["Active"] * 8, "Drop", "Freeze"), "drop", "Drop "
            ),
            created_on=rng.mostly(min(rng.time(), rng.time())),
            start_date=rng.mostly(rng.time()),
            expiration_date=rng.mostly(rng.time()),
        )
        for _ in range(rng.one_of(1, 1, 1, 1, 1, 1, 2, 3)):
            school.add("course_access", enrollment_id=rng.mostly(enrollment_id, 999))
        code = rng.mostly("100", "476", "476", "476 ", "4760")
        billed_enrollment_id = (
            enrollment_id if code == "476" else rng.mostly(enrollment_id, 999)
        )
        school.tables["billing_transactions"] += [
            {"enrollment_id": billed_enrollment_id, "code": code}
        ] * rng.one_of(1, 2)
    for id_prefix, created_on in enumerate(
        [None, parse_timestamp("2025-04-17 23:59"), parse_timestamp("2025-04-18")],
        start=5000,
    ):
        for expiration_date in (
            None,
            parse_timestamp("2025-05-01"),
            parse_timestamp("2025-04-30 23:59"),
        ):
            school.enroll(
                f"{id_prefix}{expiration_date.day if expiration_date else 0}",
                created_on=created_on,
                expiration_date=expiration_date,
            )
    school.enroll(49, "DUO-1", access=2)


def _add_edge_case_attempt(
    school: SchoolBuilder, rng: _RandomDataGenerator, attempt_key: dict
) -> None:
    hot_enrollment_id = school.tables["enrollments"][-1]["enrollment_id"]
    enrollment_id = rng.one_of(
        hot_enrollment_id, rng.randrange(200), rng.randrange(200)
    )
    name = rng.choice(
        rng.one_of(
            _MILESTONE_NAMES,
            _MILESTONE_NAMES,
            _NEAR_MISS_TEST_NAMES,
            _LESSON_NAMES,
            _LESSON_NAMES,
        )
    )
    completed_at = rng.time()
    delays = rng.sample(
        [-1, 0, 1, 24, 25, 48, 49, 72, 73, 2400], rng.one_of(1, 1, 1, 2, 3)
    )
    for delay in delays:
        row = {
            **attempt_key,
            "enrollment_id": rng.mostly(enrollment_id, 999, rng.randrange(200)),
            "source_system": rng.mostly(
                rng.one_of("current", "current", "legacy"), "Current"
            ),
            "activity_name": rng.mostly(name, FINAL),
            "activity_title": rng.mostly(
                rng.choice(EDGE_CASE_STRINGS[:-1]), EDGE_CASE_STRINGS[-1]
            ),
            "activity_type": rng.mostly(
                rng.one_of("lesson", "assessment", "practice", "event"), "Lesson", ""
            ),
            "status": rng.mostly(
                rng.one_of(*["completed"] * 6, "started", "started", "abandoned"),
                "Completed",
            ),
            "date_created": rng.mostly(
                completed_at - timedelta(days=rng.randrange(2)), rng.time()
            ),
            "date_completed": rng.mostly(
                completed_at, completed_at + timedelta(microseconds=1), rng.time()
            ),
            "potential_test_user": rng.mostly(False, True),
            "total_items": rng.mostly(12, 0, -1),
            "total_scored_items": rng.mostly(10, 13),
            "total_scored_items_answered": rng.mostly(rng.randint(6, 10), 0, -3, 11),
            "total_scored_items_answered_correct": rng.mostly(rng.randint(0, 7), -1),
            "total_scored_items_time_elapsed": rng.mostly(
                rng.randrange(0, 900, 30), -5, 2**62 + 1
            ),
            "loaded_at": completed_at + timedelta(hours=delay),
        }
        school.tables["activities"] += [row] * rng.one_of(1, 1, 1, 1, 2)
    for score_table in rng.choices(
        ["legacy_scores", "current_scores"], k=rng.randrange(4)
    ):
        score = {
            **{key: rng.mostly(value, 5) for key, value in attempt_key.items()},
            "source_system": rng.mostly("current", "legacy"),
            "score_name": rng.mostly(
                rng.one_of(*["scaledScore"] * 3, "3-section-scaled_scaled-score"),
                "rawScore",
            ),
            "score_value": rng.mostly(
                float(rng.randrange(120, 181, 6)),
                0.0,
                -1.0,
                999.0,
                150.25,
                float("nan"),
            ),
            "loaded_at": completed_at
            + timedelta(hours=rng.one_of(-24, 0, 0, 24, 48, 900)),
        }
        school.tables[score_table] += [score] * rng.one_of(1, 1, 1, 2)


def _add_edge_case_changes(
    school: SchoolBuilder, rng: _RandomDataGenerator, log: str, table: str
) -> None:
    """Add change events covering duplicates, ties, late arrivals, no-ops, deletes, reinserts and values from other rows."""
    targets = rng.sample(school.tables[table], 25)
    for change_id in rng.sample(range(50), 50):
        target, deleted = rng.choice(targets), rng.one_of(True, False, False, False)
        key = {name: target[name] for name in CHANGE_KEYS[log]}
        if "code" in key and key["enrollment_id"] is not None:
            key["code"] = rng.one_of(key["code"], "476")
        values = {} if deleted else rng.one_of(target, rng.choice(school.tables[table]))
        if "student_id" in values and change_id % 3 == 0:
            values = values | {"student_id": f"{7000 + change_id}"}
        changed_at = parse_timestamp("2025-05-02") + timedelta(
            days=3 * rng.randrange(4)
        )
        timestamps = {
            "changed_at": changed_at,
            "loaded_at": changed_at + timedelta(days=rng.one_of(0, 0, 9)),
        }
        school.tables[log] += [
            values | key | timestamps | {"change_id": change_id, "deleted": deleted}
        ] * rng.one_of(1, 1, 2)
