"""Business rules for the progress report."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass

COMPLETED = "completed"
STARTED = "started"
ABANDONED = "abandoned"

# Product families in the control sheet: one-to-one tutoring and class-based courses.
TUTORING = "TUT"
CLASS_BASED = "LoL"

SCALED_SCORE = "scaledScore"
MIN_SCORE = 120.0
MAX_SCORE = 180.0

# Completions loaded into the warehouse after this delay count as late-arriving.
MAX_LOAD_DELAY_HOURS = 72

DASHBOARD_CATEGORIES = ("Video", "Quiz", "Test", "Drill", "Live", "Workshop")


@dataclass(frozen=True)
class Milestone:
    """A test that every student is expected to take, with its own block of report columns."""

    prefix: str
    heading: str
    activity_name: str


@dataclass(frozen=True)
class CoreList:
    """Maps a required-lesson list from its control sheet column to its report column."""

    sheet_column: str
    count_column: str
    heading: str


# The milestone tests in course order.
MILESTONES = (
    Milestone("diagnostics", "Diagnostics", "lsac24pt153"),
    Milestone("midpoint_1", "Midpoint 1", "lsac24pt154"),
    Milestone("midpoint_2", "Midpoint 2", "lsac24pt152"),
    Milestone("final", "Final", "lsac24pt155"),
)

# The three lists of required lessons. The totals in the headings are display text only.
CORE_LISTS = (
    CoreList("required_video", "n_videos", "# of Videos out of 50"),
    CoreList("perform_quiz", "n_perform_quizzes", "# of Perform Quiz out of 17"),
    CoreList("review_quiz", "n_review_quizzes", "# of Review Quiz out of 9"),
)


@dataclass(frozen=True)
class Rules:
    """Per-school configuration. The defaults reproduce the existing report.

    Three defaults are counterintuitive but relied upon, so each is controlled by a flag:

    * ``drop_any_test_domain``: by default an email address is excluded only when it contains *all*
      test domains, so most test accounts pass the filter.
    * ``unattributed_bar_blocks_all``: by default a barring transaction with a null enrollment id
      makes every enrollment fail the billing check.
    * ``report_latest_class_date``: by default the "Last day of LoL class" column shows the
      student's *first* completion in a class.
    """

    excluded_statuses: tuple[str, ...] = ("Drop", "Freeze")
    barring_code: str = "476"
    unattributed_bar_blocks_all: bool = True
    test_domains: tuple[str, ...] = ("trash.example", "staff.example")
    drop_any_test_domain: bool = False

    legacy_history_db: int = 17
    legacy_score_names: tuple[str, ...] = (SCALED_SCORE,)
    current_source: str = "current"
    current_score_names: tuple[str, ...] = (
        SCALED_SCORE,
        "3-section-scaled_scaled-score",
    )

    milestones: tuple[Milestone, ...] = MILESTONES
    # Java regex: (?i) ignores ASCII case and (?d) makes line feed the only line terminator.
    practice_test_pattern: str = r"(?id)lsac.*\d{3}$"
    report_latest_class_date: bool = False

    report_name: str = "Progress (9/15)"
    stamp_offset_hours: int = -5

    @classmethod
    def from_toml(cls, text: str) -> Rules:
        """Parse rules from TOML, using defaults for omitted fields. Unknown fields raise an error."""
        fields = tomllib.loads(text)
        if "milestones" in fields:
            fields["milestones"] = [
                Milestone(**milestone) for milestone in fields["milestones"]
            ]
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )


DEFAULT_RULES = Rules()
