"""Select the tutoring cohort (students with an eligible tutoring enrollment) and build their profiles.

Membership and profiles depend only on enrollments, so they are computed at that grain, before the
much larger activity table is read.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.operators.bounded import is_broadcastable
from studypulse.operators.ranking import nulls_last
from studypulse.operators.sieve import prefilter_for_join
from studypulse.operators.skew import HotKeys, find_hot_keys_unless_tiny, salted_join
from studypulse.plans.enrollments import (
    ELIGIBLE_COLUMNS,
    once_per_access,
    select_with_standing,
)
from studypulse.plans.extracts import (
    ACTIVITY_EXTRACT_COLUMNS,
    REPORTED_COLUMNS,
    completed_activities,
    left_join_sequences,
)
from studypulse.session import run_concurrently
from studypulse.sources.inputs import Inputs
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import materialize

TUTORING_PART, CLASS_PART = 0, 1
PROFILE_COLUMNS = (
    "student_id",
    "first_name",
    "last_name",
    "email",
    "enrollment_ids",
    "product_codes",
    "class_codes",
    "class_start_date",
    "n_enrollments",
    "n_products",
    "enroll_start_date",
    "enroll_exp_date",
)
TUTORING_LISTS = ("tut_product_codes", "tut_enrollment_ids")


@dataclass(frozen=True)
class Cohort:
    """A run's inputs together with the enrollments of its cohort students.

    ``scorable`` has one row per scorable enrollment of a cohort student, with the flags ``eligible``,
    ``is_tutoring`` and ``is_class_based``. ``hot_students`` holds the skewed keys: students with too
    many enrollments for one task.
    """

    inputs: Inputs
    scorable: DataFrame
    hot_students: HotKeys = HotKeys("student_id")

    @classmethod
    def select(cls, inputs: Inputs) -> Cohort:
        """Apply the enrollment rules once and materialize the result for reuse by all metrics."""
        enrollments = select_with_standing(inputs, repeats=False).dropna(
            subset=["student_id"]
        )
        flags = ("eligible", "is_tutoring", "is_class_based")
        roster = materialize(enrollments.select(*ELIGIBLE_COLUMNS, *flags), "roster")
        tutoring_students = roster.filter("eligible AND is_tutoring").select(
            "student_id"
        )
        return cls(
            inputs, roster, find_hot_keys_unless_tiny(roster, "student_id")
        ).restricted_to(tutoring_students)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Cohort:
        """Build the cohort from a directory of Parquet tables."""
        return cls.select(Inputs.open(spark, data_dir))

    @classmethod
    def select_with_work(
        cls, spark: SparkSession, inputs: Inputs
    ) -> tuple[Cohort, Warehouse]:
        """Validate the inputs and return the cohort and its ``stored_work``, detecting hot keys concurrently."""
        inputs.verify()
        cohort, _ = run_concurrently(
            spark, lambda: cls.select(inputs), lambda: inputs.warehouse.hot_keys
        )
        return cohort, cohort.stored_work()

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to build the cohort."""
        return self.scorable.sparkSession

    @property
    def warehouse(self) -> Warehouse:
        """The source tables for the cohort's activities and scores."""
        return self.inputs.warehouse

    @property
    def enrollments(self) -> DataFrame:
        """The eligible enrollments of cohort students, one row per enrollment."""
        return self.scorable.filter("eligible")

    @property
    def students(self) -> DataFrame:
        """The distinct ``student_id`` values in the cohort."""
        return self.enrollments.select("student_id").distinct()

    def restricted_to(self, students: DataFrame) -> Cohort:
        """Filter the cohort to the ``student_id`` values in ``students``."""
        students = students.distinct() if self.hot_students.values else students
        return replace(
            self, scorable=self.join_students(self.scorable, students, "left_semi")
        )

    def join_students(
        self, enrollments: DataFrame, students: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join enrollment-level rows to student-level rows, salting the hot keys."""
        return salted_join(
            enrollments, students, self.hot_students, ["enrollment_id"], how
        )

    def reading(self, warehouse: Warehouse) -> Cohort:
        """Return a copy with the same enrollments that reads activities and scores from ``warehouse``."""
        return replace(self, inputs=replace(self.inputs, warehouse=warehouse))

    def stored_work(self) -> Warehouse:
        """Return a warehouse with only the cohort's completed activities, materialized with the required columns.

        This lets all parts of the report, and any number of run times, share one scan of the activities.
        """

        def materialize_activities() -> DataFrame:
            completed = completed_activities(self.warehouse).select(*REPORTED_COLUMNS)
            enrollment_ids = self.scorable.select("enrollment_id")
            if is_broadcastable(enrollment_ids.count()):
                return materialize(
                    completed.join(
                        F.broadcast(enrollment_ids), "enrollment_id", "left_semi"
                    ),
                    "work",
                )
            candidates = prefilter_for_join(completed, enrollment_ids)
            return materialize(
                self.warehouse.join_enrollments(
                    candidates, enrollment_ids, "left_semi"
                ),
                "work",
            )

        return self.warehouse.narrowed(materialize_activities)

    def memberships(self) -> DataFrame:
        """Return one row per enrollment, product family (``cohort_part``) and access grant."""
        parts = F.array(
            F.when(F.col("is_tutoring"), TUTORING_PART),
            F.when(F.col("is_class_based"), CLASS_PART),
        )
        by_family = self.enrollments.select(
            *ELIGIBLE_COLUMNS, F.explode(parts).alias("cohort_part")
        )
        return once_per_access(by_family.dropna(subset=["cohort_part"]), self.inputs)

    def tutoring_lists(self) -> DataFrame:
        """Collect each student's tutoring product codes and enrollment ids into independently sorted arrays."""
        by_student = self.enrollments.filter("is_tutoring").groupBy("student_id")
        return by_student.agg(
            F.sort_array(F.collect_set("product_code")).alias("tut_product_codes"),
            F.sort_array(F.collect_list("enrollment_id")).alias("tut_enrollment_ids"),
        )

    def profiles(self) -> DataFrame:
        """Return one row per student with ``PROFILE_COLUMNS`` and the primary tutoring enrollment.

        Enrollments are ordered by purchase date, nulls last, with tutoring before classes on ties.
        Name and email come from the first enrollment. The primary is the first dated tutoring enrollment.
        """
        sort_key = nulls_last("enroll_start_date", "class_only", "enrollment_id")
        is_dated_tutoring = (
            F.col("is_tutoring") & F.col("enroll_start_date").isNotNull()
        )
        purchase = F.struct(
            sort_key.alias("order"), "enrollment_id", "product_code", "class_code"
        )
        summary = (
            self.enrollments.withColumn("class_only", ~F.col("is_tutoring"))
            .groupBy("student_id")
            .agg(
                F.min_by(F.struct("first_name", "last_name", "email"), sort_key).alias(
                    "identity"
                ),
                F.sort_array(F.collect_list(purchase)).alias("purchases"),
                F.min("class_start_date").alias("class_start_date"),
                F.min("enroll_start_date").alias("enroll_start_date"),
                F.max("enroll_exp_date").alias("enroll_exp_date"),
                F.min_by(
                    F.array("product_code"), F.when(is_dated_tutoring, sort_key)
                ).alias("tut_product_codes"),
                F.min_by(
                    F.array("enrollment_id"), F.when(is_dated_tutoring, sort_key)
                ).alias("tut_enrollment_ids"),
            )
        )
        with_arrays = summary.select(
            "*",
            "identity.*",
            F.col("purchases.enrollment_id").alias("enrollment_ids"),
            F.array_distinct("purchases.product_code").alias("product_codes"),
            F.array_compact(F.array_distinct("purchases.class_code")).alias(
                "class_codes"
            ),
        )
        with_counts = with_arrays.withColumns(
            {
                "n_enrollments": F.size("enrollment_ids").cast("bigint"),
                "n_products": F.size("product_codes").cast("bigint"),
            }
        )
        return with_counts.select(*PROFILE_COLUMNS, *TUTORING_LISTS)


def tutoring_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity extract's tutoring rows (part 0) and the same students' class rows (part 1)."""
    cohort = Cohort.open(spark, data_dir)
    extract = left_join_sequences(cohort.memberships(), cohort.warehouse)
    return extract.select(*ACTIVITY_EXTRACT_COLUMNS, "cohort_part")


def student_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity and enrollment summary of each tutoring student."""
    return Cohort.open(spark, data_dir).profiles().select(*PROFILE_COLUMNS)


def tutoring_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's tutoring products and enrollments, used to route the detail rows."""
    return Cohort.open(spark, data_dir).tutoring_lists()


def primary_tutoring_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's earliest tutoring enrollment, used to route the report row."""
    return (
        Cohort.open(spark, data_dir)
        .profiles()
        .select("student_id", *TUTORING_LISTS)
        .dropna()
    )
