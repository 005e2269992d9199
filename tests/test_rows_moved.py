"""Large jobs minimize shuffles, sorts and streaming state while still producing exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from studypulse import Cohort, Warehouse, session
from studypulse.catalog import find_queries
from studypulse.incremental.upsert import get_attempt_table, merge_load
from studypulse.operators import bounded, sieve
from studypulse.publishing.history import run_archive
from studypulse.streaming.alerts import ScoreMatch
from studypulse.streaming.ingest import ActivityIngest
from tests.compare import assert_same_rows, run_sql_definition, to_records
from tests.school import parse_timestamp
from tests.test_streaming import write_inbox_file

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture(autouse=True)
def large_tables_in_a_plain_session(spark, configure, monkeypatch):
    """Treat every table as large, disable AQE, and reset the writer and state store configs to Spark's defaults."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(sieve, "_WORTH_SIFTING_BYTES", 0)
    # Skip the pre-write repartition, which only applies to tables with very few input splits.
    monkeypatch.setattr(Warehouse, "for_writing", lambda warehouse: warehouse)
    for conf_key in (MAX_WRITERS_CONF, STATE_STORE_CONF):
        configure(conf_key, spark.conf.get(conf_key))
        spark.conf.unset(conf_key)


@pytest.fixture
def crowded(school):
    """Add a tutoring student with two completions (one scored) and a non-tutoring student with 200."""
    tutoring_enrollment = school.enroll(1)
    class_enrollment = school.enroll(2, "LOL-1")
    school.score(tutoring_enrollment, "test", 150.0, "2024-03-01")
    school.complete(tutoring_enrollment, "video_a", "2024-05-01")
    for _ in range(200):
        school.complete(class_enrollment, "video_a", "2024-02-01")
    return school


@pytest.fixture
def watch_writes(monkeypatch):
    """Record, for each later write, how many rows with a given column it shuffles and whether it sorts by partition."""

    def spy_on_writes(column: str) -> tuple[list[int], list[bool]]:
        shuffle_counts, sort_flags = [], []

        def spy_parquet(writer, path, original_write=DataFrameWriter.parquet):
            shuffle_counts.append(get_shuffle_metric(writer._df, column))
            original_write(writer, path)

        def spy_save(writer, path, original_write=DataFrameWriter.save):
            shuffle_counts.append(get_shuffle_metric(writer._df, column))
            sort_flags.append(writer._df.sparkSession.conf.get(MAX_WRITERS_CONF) == "0")
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
        monkeypatch.setattr(DataFrameWriter, "save", spy_save)
        return shuffle_counts, sort_flags

    return spy_on_writes


def get_shuffle_metric(df, column: str, metric: str = "shuffleRecordsWritten") -> int:
    """Sum ``metric`` (rows written by default) over the shuffles in the plan of ``df`` that include ``column``."""

    def find_exchanges(node) -> list:
        children = node.children()
        descendants = [
            exchange
            for i in range(children.size())
            for exchange in find_exchanges(children.apply(i))
        ]
        return (
            [node, *descendants]
            if node.nodeName() == "Exchange" and column in node.schema().json()
            else descendants
        )

    if column not in df.schema.json():
        return 0
    df = df.select("*")
    if exchanges := find_exchanges(df._jdf.queryExecution().executedPlan()):
        df.collect()
    return sum(node.metrics().apply(metric).value() for node in exchanges)


@pytest.mark.parametrize(
    ("n_blocks", "most"), [(1, 3001), (1000, 310)], ids=["full", "roomy"]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, n_blocks, most):
    monkeypatch.setattr(sieve, "_BLOCKS", n_blocks)
    df = spark.range(-1500, 1501).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key % 10 = 0 OR key IS NULL").selectExpr("int(key) AS key")
    matched, unmatched = (
        [row.key for row in part.collect()]
        for part in sieve.BloomFilter.of(keys_df).split(df)
    )
    assert (
        len(matched) <= most
        and len(matched) + len(unmatched) == len({*matched, *unmatched}) == 3001
    )
    assert all(key is not None and key % 10 for key in unmatched)


def test_recommended_config_stays_set_until_last_context_exits(spark, configure):
    first = session.recommended(spark, MAX_WRITERS_CONF)
    second = session.recommended(spark, MAX_WRITERS_CONF)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_CONF) == "16"
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None
    configure(MAX_WRITERS_CONF, "3")
    with session.recommended(spark, MAX_WRITERS_CONF):
        assert spark.conf.get(MAX_WRITERS_CONF) == "3"


def test_score_match_state_excludes_old_unscored_activities(spark, crowded, tmp_path):
    late_score = crowded.score(1, "scored a day later", 160.0, "2024-02-29")
    first_score = crowded.tables["current_scores"][0]
    write_inbox_file(tmp_path, "current_scores", [first_score])
    write_inbox_file(tmp_path, "activities", crowded.tables["activities"])
    job = ScoreMatch(spark, str(tmp_path / "job"))
    query = job.start(*job.arrivals(str(tmp_path)))
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    # Expected state rows: 1 score, 3 attempts (the scored one and two recent ones), and all 4 in the join.
    assert sorted(operator.numRowsUpdated for operator in operators) == [1, 3, 4]
    assert all(
        any(name.startswith("rocksdb") for name in operator.customMetrics)
        for operator in operators
    )
    write_inbox_file(
        tmp_path,
        "current_scores",
        [late_score | {"loaded_at": first_score["loaded_at"]}],
    )
    assert {
        row["activity_name"] for row in to_records(job.catch_up(str(tmp_path)))
    } == {"test", "scored a day later"}


def test_materializing_large_cohort_shuffles_only_cohort_activities(
    spark, crowded, tmp_path, watch_writes, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_KEYS", 0)
    shuffle_counts, _ = watch_writes("activity_name")
    cohort_df = Cohort.open(spark, crowded.write(tmp_path)).stored_work()["activities"]
    assert (
        sorted(row.activity_name for row in cohort_df.collect()) == ["test", "video_a"]
        and sum(shuffle_counts) == 2
    )


def test_cleanup_impact_shuffles_only_reloaded_attempts(
    spark, crowded, tmp_path, watch_writes
):
    scored = crowded.tables["activities"][0]
    crowded.tables["activities"].append(
        scored | {"status": "abandoned", "loaded_at": parse_timestamp("2024-06-01")}
    )
    shuffle_counts, _ = watch_writes("activity_name")
    (changed_row,) = find_queries()["cleanup_impact"](
        spark, crowded.write(tmp_path)
    ).collect()
    assert (
        changed_row.student_id == 1 and "max_score_value" in changed_row.changed_columns
    )
    assert sum(shuffle_counts) == 1


def test_ingest_deduplication_shuffles_only_duplicate_rows(
    spark, crowded, tmp_path, watch_writes, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    rows = crowded.tables["activities"]
    write_inbox_file(tmp_path / "inbox", "activities", [rows[0], *rows[:100]])
    write_inbox_file(tmp_path / "inbox", "activities", rows[99:])
    shuffle_counts, _ = watch_writes("_title")
    landed_df = ActivityIngest(spark, str(tmp_path / "job")).catch_up(
        str(tmp_path / "inbox"), files_per_batch=1
    )
    assert_same_rows(
        landed_df,
        run_sql_definition(crowded.write(tmp_path / "in"), "landed_activities"),
    )
    assert sum(shuffle_counts) == 1


def test_upsert_shuffles_rows_once_and_read_shuffles_only_updates(
    spark, crowded, tmp_path, watch_writes
):
    rows = crowded.tables["activities"]
    rows.append(rows[0] | {"status": None, "loaded_at": parse_timestamp("2024-06-01")})
    input_dir = crowded.write(tmp_path / "in")
    table = get_attempt_table(spark, str(tmp_path / "attempts"))
    activities_df, (shuffle_counts, _) = spark.read.parquet(
        f"{input_dir}/activities.parquet"
    ), watch_writes("_title")
    for batch_filter in ("status IS NOT NULL", "status IS NULL"):
        merge_load(table, activities_df.filter(batch_filter))
    assert_same_rows(table.read(), run_sql_definition(input_dir, "current_attempts"))
    assert (sum(shuffle_counts), get_shuffle_metric(table.read(), "_title")) == (
        len(rows),
        1,
    )


def test_score_extract_shuffles_only_scored_activities(spark, crowded, tmp_path):
    input_dir = crowded.write(tmp_path)
    extract_df = find_queries()["score_extract"](spark, input_dir)
    assert_same_rows(extract_df, run_sql_definition(input_dir, "score_extract"))
    # One row is shuffled twice: for the score join and then for the enrollment join.
    assert get_shuffle_metric(extract_df, "_title") == 2


def test_validation_does_not_shuffle_or_sort_rows(spark, awkward_dir, watch_writes):
    shuffle_counts, sort_flags = watch_writes("_title")
    quarantined_df = find_queries()["activity_validation"](spark, awkward_dir)
    assert_same_rows(
        quarantined_df, run_sql_definition(awkward_dir, "quarantined_activities")
    )
    assert sum(shuffle_counts) == 0 and sort_flags == [False]
