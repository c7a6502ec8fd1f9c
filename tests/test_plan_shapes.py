"""Regression tests for the physical plans of queries that must scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from leaguetally.models.questions import compute_entry_marks
from leaguetally.operators import joins
from leaguetally.operators.keys import find_open_questions
from leaguetally.plans.boards import outlook
from leaguetally.plans.boards.outlook import sum_entry_open_points, simulate_outcomes
from leaguetally.queries import QUERIES
from leaguetally.sources.hosted import (
    read_catalog,
    read_entries,
    read_keys,
    read_latest_key,
    read_submissions,
)
from leaguetally.storage.scratch import materialise
from tests.helpers import add_rows, assert_same_rows, measure_shuffle
from tests.made_up import make_submission


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name", ["weekly_standings", "rank_movement", "top_teams", "prize_shares"]
)
def test_leaderboards_grade_once_in_jvm_without_single_partition_exchange(
    spark, data_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*q00", plan)) == 1
    assert len(re.findall(r"SortMergeJoin \[league_id#\w+, shard", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["overall_ranking", "score_rollup"])
def test_score_windows_are_split_by_block(spark, data_dir, name):
    windows = re.findall(
        r"windowspecdefinition\([^)]*", get_final_plan(QUERIES[name](spark, data_dir))
    )
    assert windows and all("_block" in window for window in windows)


def test_published_lines_are_sorted_once(spark, data_dir, monkeypatch):
    df_class, sorts = type(spark.range(0)), []
    original = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class, "repartitionByRange", lambda *args: sorts.append(1) or original(*args)
    )
    QUERIES["publish_results_csv"](spark, data_dir)
    assert len(sorts) == 1


def test_approx_distinct_answers_does_not_shuffle_or_group_by_answer(spark, data_dir):
    plan = get_final_plan(QUERIES["approx_distinct_answers"](spark, data_dir))
    assert not re.search(r"(hashpartitioning\(|keys=\[)[^)\]]*answer#", plan)


def test_pick_distribution_scans_answers_once(spark, data_dir):
    plan = get_final_plan(QUERIES["pick_distribution"](spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*q00", plan)) == 1


def test_unused_answer_columns_are_pruned(spark, data_dir):
    for name, columns in {
        "two_part_cells": {"q26"},
        "approx_top_statements": {"q25", "q26"},
    }.items():
        scans = re.findall(
            r"FileScan parquet \[([^\]]*)",
            get_final_plan(QUERIES[name](spark, data_dir)),
        )
        assert set(re.findall(r"q\d\d", "".join(scans))) == columns


def test_audit_sample_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_final_plan(QUERIES["audit_sample"](spark, data_dir)),
    )


def test_win_chances_has_no_exchange_or_join_after_cogroup(spark, data_dir):
    downstream_plan, _ = get_final_plan(QUERIES["win_chances"](spark, data_dir)).split(
        "FlatMapCoGroupsInArrow", 1
    )
    assert not re.search("Exchange|Join", downstream_plan)


def test_open_points_parallelism_scales_with_table_size(spark, data_dir, monkeypatch):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    table_bytes = Path(data_dir, "submissions.parquet").stat().st_size
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", table_bytes // num_tasks)
    questions = find_open_questions(
        read_keys(spark, data_dir), read_catalog(spark, data_dir)
    )
    assert (
        sum_entry_open_points(
            read_submissions(spark, data_dir), questions
        ).rdd.getNumPartitions()
        >= num_tasks
    )


def test_teams_that_cannot_lead_are_filtered_before_shuffle(spark, monkeypatch):
    teams = spark.range(5_000).selectExpr(
        "1L AS league_id", "id", "string(id) AS team", "'Free' AS pay_type"
    )
    entries = materialise(
        teams.withColumnRenamed("id", "submission_id").withColumn(
            "answers", lit(["Yes"])
        )
    )
    totals = materialise(
        teams.selectExpr("*", "1 AS week", "if(id = 0, 49990D, id % 10) AS score").drop(
            "id"
        )
    )
    questions = materialise(
        spark.sql(
            "SELECT 1L AS league_id, 1 AS week, 'Q00' AS question_number, 2 AS worth"
        )
    )
    shuffle_counts = []
    monkeypatch.setattr(
        outlook,
        "materialise",
        lambda df: shuffle_counts.append(measure_shuffle(df)) or materialise(df),
    )
    assert_same_rows(
        simulate_outcomes(entries, totals, questions),
        [(1, 1, "Q00", "Yes", 5_000, 49_992.0, 1, False)],
    )
    # Only duplicate entry detection shuffles a row for every team.
    assert 5_000 <= sum(shuffle_counts) < 6_000


@pytest.mark.parametrize("filter_words", [joins.FILTER_WORDS, 1])
def test_answers_are_grouped_only_for_potential_duplicate_teams(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    picks = [(f"Crew {number}", "Free", ["Yes"] * 20) for number in range(300)]
    picks += [
        (None, None, ["Maybe"]),
        ("", None, [""]),
        ("Blank", None, [None]),
        ("Empty", None, []),
    ]
    picks += [(None, "Free", ["No"])] * 2 + [("Late", "Free", ["No"])]
    league_cols = {"league_id": lit(1).cast("bigint")}
    team_schema = "team string, pay_type string"
    entries = spark.createDataFrame(
        picks, f"{team_schema}, answers array<string>"
    ).withColumn("submission_id", lit(1))
    totals = spark.createDataFrame(
        list({(*pick[:2], 1, 5.0) for pick in picks}),
        f"{team_schema}, week int, score double",
    )
    questions = spark.sql("SELECT 1 AS week, 'Q00' AS question_number, 2 AS worth")
    materialised = []
    monkeypatch.setattr(
        outlook,
        "materialise",
        lambda df: materialised.append(materialise(df)) or materialised[-1],
    )
    assert_same_rows(
        simulate_outcomes(
            *(
                materialise(df.withColumns(league_cols))
                for df in (entries, totals, questions)
            )
        ),
        [
            (1, 1, "Q00", "Yes", 300, 7.0, 300, True),
            (1, 1, "Q00", "Maybe", 1, 7.0, 1, True),
            (1, 1, "Q00", "No", 2, 9.0, 1, True),
        ],
    )
    assert max(df.count() for df in materialised) < 2 * len(picks)


def test_answers_are_grouped_only_for_redelivered_submissions(
    spark, data_dir, monkeypatch
):
    shuffle_bytes = []
    monkeypatch.setattr(
        "leaguetally.plans.audits.entries.materialise",
        lambda df: shuffle_bytes.append(measure_shuffle(df, "dataSize"))
        or materialise(df),
    )
    QUERIES["validate_submissions"](spark, data_dir)
    assert (
        0
        < 5 * sum(shuffle_bytes)
        < measure_shuffle(read_submissions(spark, data_dir).repartition(2), "dataSize")
    )


def test_grading_shuffles_entries_once(spark, data_dir):
    entries = read_entries(spark, data_dir)
    marks = compute_entry_marks(
        entries, materialise(read_latest_key(spark, data_dir))
    ).drop("total", "scores")
    assert measure_shuffle(marks, "dataSize") < 2 * measure_shuffle(
        entries.repartition(2), "dataSize"
    )


def test_question_statistics_groups_only_potential_duplicates(spark, data_dir):
    entry_bytes = measure_shuffle(
        read_entries(spark, data_dir).repartition(2), "dataSize"
    )
    assert (
        measure_shuffle(QUERIES["question_statistics"](spark, data_dir), "dataSize")
        < 2.5 * entry_bytes
    )


def test_published_lines_are_rendered_before_range_partition_sampling(
    spark, data_dir, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda *args: plans.append(get_final_plan(args[0])) or original(*args),
    )
    QUERIES["stored_leaderboards"](spark, data_dir)
    assert plans and not any("concat_ws" in plan for plan in plans)


def test_stored_detail_parallelism_scales_with_table_size(spark, tmp_path, monkeypatch):
    leagues = range(400)
    add_rows(tmp_path, "submissions", [make_submission(n, n) for n in leagues])
    add_rows(
        tmp_path,
        "answer_keys",
        [{"league_id": n, "week": 1, "sheet_row": 2} for n in leagues],
    )
    (data_file,) = (tmp_path / "submissions.parquet").iterdir()
    num_tasks = joins.task_count(spark.range(0))
    monkeypatch.setattr(
        joins, "STORED_BYTES_PER_BUCKET", data_file.stat().st_size // (3 * num_tasks)
    )
    assert QUERIES["stored_detail"](
        spark, str(tmp_path), str(tmp_path / "kept")
    ).count() == 50 * len(leagues)
    assert (
        len(list((tmp_path / "kept" / "scored_detail").glob("part-*"))) > 2 * num_tasks
    )


def test_marks_are_aggregated_without_shuffle_after_grading(spark, tmp_path):
    picks = [
        {"submission_id": n, "league_id": 1, "q00": ("Lives", "Dies")[n % 2]}
        for n in (*range(600), 0)
    ]
    key_fields = {
        "points": 3.0,
        "included": True,
        "multiple_answers": False,
        "correct_answer": "Dies",
    }
    add_rows(tmp_path, "submissions", picks)
    add_rows(
        tmp_path,
        "answer_keys",
        [{"league_id": 1, "week": 1, "question_number": "Q00", **key_fields}],
    )
    marks = compute_entry_marks(
        read_entries(spark, str(tmp_path)), read_keys(spark, str(tmp_path))
    )
    assert_same_rows(
        marks.select("submission_id", "hit", "total"),
        [(n, n % 2, n % 2 * 3.0) for n in range(600)],
    )
    downstream_plan, _ = get_final_plan(marks).split("SortMergeJoin", 1)
    assert "Exchange" not in downstream_plan


def test_bucket_partition_count_is_capped(spark, tmp_path, monkeypatch):
    add_rows(tmp_path, "submissions", [make_submission(1, 1)])
    monkeypatch.setattr(joins, "STORED_BYTES_PER_BUCKET", 1)
    assert (
        joins.in_buckets(
            read_entries(spark, str(tmp_path)), "league_id"
        ).rdd.getNumPartitions()
        == 200
    )
