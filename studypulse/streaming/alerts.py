"""Detect scores with no matching activity, and stalled attempts. Both jobs require input in load order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from studypulse.functions.dates import to_event_time, timestamp_ntz_literal
from studypulse.functions.measures import is_completed, is_valid_score
from studypulse.operators.ranking import first_per_group, nulls_last
from studypulse.operators.sieve import BloomFilter, should_use_bloom_filter
from studypulse.rules import (
    ABANDONED,
    COMPLETED,
    DEFAULT_RULES,
    SCALED_SCORE,
    STARTED,
    Rules,
)
from studypulse.session import recommended
from studypulse.sources.inputs import read_rules
from studypulse.sources.readers import table_path
from studypulse.sources.schemas import ATTEMPT_KEY, SCHEMAS
from studypulse.sources.warehouse import get_latest_load_time
from studypulse.storage.folders import exists, new_scratch_path
from studypulse.storage.keyed_table import KeyedTable
from studypulse.streaming.job import BatchLog, StatefulStreamJob, StreamJob, key_index

MATCH_WINDOW_HOURS = 24
STALL_HOURS = 48
# An hourly load may be split across two micro-batches, so the watermark lags by one load interval.
_LOAD_INTERVAL = "1 hour"


class ScoreMatch(StatefulStreamJob):
    """Match each score to the earliest completed activity loaded within a day of it, using a stream-stream join.

    An outer join would not emit an unmatched score until a later load advances the watermark. Instead,
    every score is written immediately as unmatched, then upserted when the inner join finds a match.
    """

    tables = ("current_scores", "activities")
    _KEY = (*ATTEMPT_KEY, "score_loaded_at", "score_value")
    _SCHEMA = (
        "activity_id bigint, history_db_id int, score_loaded_at timestamp_ntz, score_value double, "
        "activity_loaded_at timestamp_ntz, enrollment_id bigint, activity_name string"
    )

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self._rules = rules
        sort_keys = ("score_loaded_at", *ATTEMPT_KEY, "score_value")
        self.matches = KeyedTable(spark, f"{folder}/matches", self._SCHEMA, sort_keys)

    def arrivals(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return both input streams, prefiltering a large activity backlog to limit the join state.

        Every score is already stored, is pending in the source folder, or will arrive in a load no older
        than the latest one there. So an activity can match only if its attempt has a score or it is recent.
        """
        scores_df, activities_df = super().arrivals(data_dir, files_per_batch)
        paths = {table: table_path(data_dir, table) for table in self.tables}
        if not all(exists(self.spark, path) for path in paths.values()):
            return [scores_df, activities_df]
        pending_scores_df, backlog_df = (
            self.spark.read.schema(SCHEMAS[table]).parquet(path)
            for table, path in paths.items()
        )
        if should_use_bloom_filter(backlog_df) and (
            latest_load := get_latest_load_time(
                self._scaled(pending_scores_df).dropna()
            )
        ):
            score_keys_df = (
                self._scaled(pending_scores_df)
                .select(*ATTEMPT_KEY)
                .union(self.matches.read().select(*ATTEMPT_KEY))
            )
            cutoff = timestamp_ntz_literal(latest_load) - F.expr(
                f"INTERVAL {MATCH_WINDOW_HOURS} HOURS + INTERVAL {_LOAD_INTERVAL}"
            )
            activities_df, _ = (
                BloomFilter.of(score_keys_df)
                .stored()
                .split(activities_df, also_pass=F.col("loaded_at") >= cutoff)
            )
        return [scores_df, activities_df]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        # The state store retains a whole batch until the watermark advances, which is too large for the heap.
        with recommended(self.spark, "spark.sql.streaming.stateStore.providerClass"):
            return super().start(*streams, every=every)

    def transform(self, scores_df: DataFrame, activities_df: DataFrame) -> DataFrame:
        loaded_at = F.col("loaded_at")
        scaled_df = (
            self._scaled(scores_df)
            .select(
                *ATTEMPT_KEY,
                loaded_at.alias("score_loaded_at"),
                "score_value",
                to_event_time(loaded_at).alias("scored"),
            )
            .dropna()
            .withWatermark("scored", _LOAD_INTERVAL)
        )
        completed_df = (
            activities_df.filter(is_completed())
            .select(
                *[F.col(name).alias(f"done_{name}") for name in ATTEMPT_KEY],
                loaded_at.alias("activity_loaded_at"),
                "enrollment_id",
                "activity_name",
                to_event_time(loaded_at).alias("done"),
            )
            .withWatermark("done", _LOAD_INTERVAL)
        )
        # The event-time bounds let Spark evict old state. Event-time arithmetic is subject to DST in the
        # session time zone, so the bounds are padded and the exact check uses the timestamp_ntz columns.
        padded_window = f"INTERVAL {MATCH_WINDOW_HOURS + 2} HOURS"
        join_condition = F.expr(
            f"""activity_id = done_activity_id AND history_db_id = done_history_db_id
                AND done >= scored - {padded_window} AND done <= scored + {padded_window}
                AND abs(activity_loaded_at - score_loaded_at) <= INTERVAL {MATCH_WINDOW_HOURS} HOURS"""
        )
        matched_df = scaled_df.dropDuplicates().join(
            completed_df.dropDuplicates(), join_condition
        )
        candidates_df = matched_df.select(
            *self._KEY, "activity_loaded_at", "enrollment_id", "activity_name"
        )
        return candidates_df.unionByName(
            scaled_df.select(*self._KEY), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.unionByName(
            self.matches.lookup(batch_df, before=batch_id)
        )
        self.matches.upsert(
            first_per_group(candidates_df, self._KEY, nulls_last("activity_loaded_at")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _scaled(self, scores_df: DataFrame) -> DataFrame:
        is_scaled = (F.col("source_system") == self._rules.current_source) & (
            F.col("score_name") == SCALED_SCORE
        )
        return scores_df.filter(is_scaled & is_valid_score("score_value"))


class StalledAttempts(StreamJob):
    """Alert on attempts that are not closed within two days of first being seen as started.

    Deadlines are checked against the latest load time seen. ``opened`` indexes every attempt ever started,
    so a duplicate start does not reopen it. Each batch of ``waiting`` is a snapshot of the pending attempts.
    """

    needs_load_order = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType.fromDDL(
            "activity_id bigint, history_db_id int, enrollment_id bigint, activity_name string, "
            "opened_at timestamp_ntz, deadline timestamp_ntz"
        )
        self.waiting, self.alerts = (
            BatchLog(spark, f"{folder}/{name}", schema)
            for name in ("waiting", "alerts")
        )
        self.opened = key_index(spark, f"{folder}/opened", ATTEMPT_KEY)

    def transform(self, activities_df: DataFrame) -> DataFrame:
        return activities_df.select(
            *ATTEMPT_KEY, "enrollment_id", "activity_name", "status", "loaded_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_df = self.waiting.read_batch(batch_id - 1).unionByName(
            self._new_openings(batch_df, batch_id)
        )
        open_df = _find_stalled_attempts(pending_df, batch_df)

        latest_load = timestamp_ntz_literal(
            batch_df.agg(F.max("loaded_at").cast("string")).first()[0]
        )
        is_overdue = (F.col("deadline") < latest_load).eqNullSafe(True)
        self.alerts.append(open_df.filter(is_overdue), batch_id)
        self.waiting.append(open_df.filter(~is_overdue), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _new_openings(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        starts_df = (
            batch_df.filter(F.col("status") == STARTED)
            .drop("status")
            .withColumnRenamed("loaded_at", "opened_at")
        )
        new_df = self.first_sightings(
            first_per_group(starts_df, ATTEMPT_KEY, F.col("opened_at")),
            self.opened,
            batch_id,
        )
        return new_df.withColumn(
            "deadline", F.expr(f"opened_at + INTERVAL {STALL_HOURS} HOURS")
        )


def _find_stalled_attempts(
    attempts_df: DataFrame, activities_df: DataFrame
) -> DataFrame:
    closed_df = activities_df.filter(F.col("status").isin(COMPLETED, ABANDONED))
    ends_df = closed_df.selectExpr(
        "activity_id AS ended_id", "history_db_id AS ended_db", "loaded_at AS ended_at"
    )
    join_condition = "activity_id = ended_id AND history_db_id = ended_db AND ended_at BETWEEN opened_at AND deadline"
    return attempts_df.join(ends_df.distinct(), F.expr(join_condition), "left_anti")


def stream_score_match(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Match the available scores to completions. Unmatched scores have null activity columns."""
    job = ScoreMatch(
        spark,
        job_dir or new_scratch_path(spark, "score-match"),
        read_rules(spark, data_dir),
    )
    return job.catch_up(data_dir)


def stream_stalled_attempts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Process the available activities and return alerts for attempts not closed within two days of starting."""
    job = StalledAttempts(spark, job_dir or new_scratch_path(spark, "stalled-attempts"))
    return job.catch_up(data_dir)
