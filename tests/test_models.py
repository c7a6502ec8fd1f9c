"""Tests that compare models with brute-force results or evaluate them on held-out data."""

import itertools
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from leaguetally.models.chances import simulate_win_chances, win_chances
from leaguetally.models.consensus import compute_consensus, weighted_consensus
from leaguetally.models.forecast import (
    RIDGE_PENALTY,
    forecast_final_standing,
    with_forecast,
)
from leaguetally.models.questions import fit_skill_and_difficulty, question_statistics
from leaguetally.models.rivals import approx_nearest_rivals, find_nearest_rivals
from leaguetally.models.segments import pick_segments
from leaguetally.operators.picks import get_choice_entries, count_league_submissions
from leaguetally.plain_sql import plain_sql
from leaguetally.sources.hosted import (
    read_catalog,
    read_entries,
    read_keys,
    read_submissions,
)
from leaguetally.storage.scratch import materialise
from tests import by_hand
from tests.helpers import add_rows, assert_same_rows, measure_shuffle, to_tuples
from tests.made_up import make_answer_key_row, make_submission


def group_by_league(submissions: list[dict]) -> dict[int, list[dict]]:
    return by_hand.group_by(
        by_hand.deduplicate(submissions), lambda row: row["league_id"]
    )


def one_hot_encode(entries: list[dict]) -> np.ndarray:
    feature_index = {}
    active_indices = [
        [
            feature_index.setdefault(vote, len(feature_index))
            for vote in by_hand.votes(entry)
        ]
        for entry in entries
    ]
    features = np.zeros((len(entries), len(feature_index)), np.float32)
    for row, indices in zip(features, active_indices):
        row[indices] = 1
    return features


@pytest.fixture(scope="module")
def marked(tables) -> dict:
    """Map each league to its submission IDs, included question numbers, and correctness and score matrices."""
    answer_keys = by_hand.get_latest_keys(tables["answer_keys"])
    result = {}
    for league_id, entries in group_by_league(tables["submissions"]).items():
        included_rows = [
            key_row for key_row in answer_keys.get(league_id, []) if key_row["included"]
        ]
        questions = sorted(
            {
                question
                for question, *_ in by_hand.grade_against_key(
                    [None] * 49, included_rows
                )
            }
        )
        hits, scores = np.zeros((2, len(entries), len(questions)))
        for index, entry in enumerate(entries):
            for question, _, _, correct, score in by_hand.grade_against_key(
                by_hand.cells(entry), included_rows
            ):
                hits[index, questions.index(question)] += bool(correct)
                scores[index, questions.index(question)] += score or 0
        if questions:
            result[league_id] = (
                [entry["submission_id"] for entry in entries],
                questions,
                hits.clip(max=1),
                scores,
            )
    return result


def test_question_statistics(spark, data_dir, marked):
    actual = {
        row[:2]: row[2:] for row in to_tuples(question_statistics(spark, data_dir))
    }
    assert set(actual) == {
        (league_id, question)
        for league_id, (_, questions, _, _) in marked.items()
        for question in questions
    }
    for league_id, (submission_ids, questions, hits, scores) in marked.items():
        for question, question_hits, question_scores in zip(
            questions, hits.T, scores.T
        ):
            rest_scores = (scores.sum(axis=1) - question_scores).round(6)
            correlation = (
                np.corrcoef(question_hits, rest_scores)[0, 1]
                if np.ptp(question_hits) and np.ptp(rest_scores)
                else None
            )
            assert actual[league_id, question] == pytest.approx(
                (len(submission_ids), question_hits.mean(), correlation), abs=1e-9
            )


def test_skills_and_difficulties_minimise_loss(spark, data_dir, marked):
    rows = to_tuples(fit_skill_and_difficulty(spark, data_dir))
    fitted = {row[:4]: row[4:] for row in rows}
    assert (
        len(rows)
        == len(fitted)
        == sum(
            len(submission_ids) + len(questions)
            for submission_ids, questions, _, _ in marked.values()
        )
    )
    for league_id, (submission_ids, questions, hits, _) in marked.items():
        entry_hits, skills = np.transpose(
            [
                fitted[league_id, "skill", submission_id, None]
                for submission_id in submission_ids
            ]
        )
        question_hits, difficulties = np.transpose(
            [fitted[league_id, "difficulty", None, question] for question in questions]
        )
        assert (entry_hits == hits.sum(axis=1)).all() and (
            question_hits == hits.sum(axis=0)
        ).all()
        # The prior makes the loss strongly convex, so the gradient bounds the distance to the optimum.
        errors = 1 / (1 + np.exp(difficulties - skills[:, None])) - hits
        assert (
            np.linalg.norm(
                [*(errors.sum(axis=1) + skills), *(difficulties - errors.sum(axis=0))]
            )
            < 1e-4
        )


def compute_expected_consensus(
    submissions: list[dict], num_iterations: int
) -> list[tuple]:
    expected = []
    for league_id, entries in group_by_league(submissions).items():
        votes_by_entry = [votes for votes in map(by_hand.votes, entries) if votes]
        weights = [1.0] * len(votes_by_entry)
        for _ in range(num_iterations):
            answer_weights, question_weights = Counter(), Counter()
            for weight, votes in zip(weights, votes_by_entry):
                for vote in votes:
                    answer_weights[vote] += weight
                    question_weights[vote[0]] += weight
            beliefs = {
                vote: answer_weight / question_weights[vote[0]]
                for vote, answer_weight in answer_weights.items()
            }
            weights = [
                sum(map(beliefs.get, votes)) / len(votes) for votes in votes_by_entry
            ]
        expected += [
            (league_id, *vote, count, beliefs[vote])
            for vote, count in Counter(itertools.chain(*votes_by_entry)).items()
        ]
    return expected


def test_consensus_for_single_block_leagues(spark, data_dir, tables):
    assert_same_rows(
        weighted_consensus(spark, data_dir),
        compute_expected_consensus(tables["submissions"], 10),
    )


def test_consensus_for_multi_block_leagues(spark, data_dir, tables):
    submissions_df = read_submissions(spark, data_dir)
    consensus_df = compute_consensus(
        get_choice_entries(submissions_df),
        count_league_submissions(submissions_df),
        passes=4,
        entries_per_block=60,
    )
    assert_same_rows(consensus_df, compute_expected_consensus(tables["submissions"], 4))


def compute_rival_shortfalls(rivals_df, entries_by_league: dict) -> list[np.ndarray]:
    """Validate the rival rows and return, per league, each entry's similarity gap to its exact nearest neighbour."""
    actual = {row[0]: row[1:] for row in to_tuples(rivals_df)}
    shortfalls = []
    for league_id, entries in entries_by_league.items():
        if len(entries) > 1:
            index_by_id = {
                entry["submission_id"]: index for index, entry in enumerate(entries)
            }
            features = one_hot_encode(entries)
            similarity = features @ features.T
            np.fill_diagonal(similarity, -1)
            league_ids, rival_ids, reported_similarity = np.transpose(
                [actual.pop(submission_id) for submission_id in index_by_id]
            )
            assert (league_ids == league_id).all()
            assert (
                reported_similarity
                == similarity[
                    np.arange(len(entries)),
                    [index_by_id[rival_id] for rival_id in rival_ids],
                ]
            ).all()
            shortfalls.append(similarity.max(axis=1) - reported_similarity)
    assert not actual
    return shortfalls


def test_rivals_are_exact_for_single_block_leagues(spark, data_dir, tables):
    shortfalls = compute_rival_shortfalls(
        approx_nearest_rivals(spark, data_dir), group_by_league(tables["submissions"])
    )
    assert not np.concatenate(shortfalls).any()


def test_rival_search_shuffles_fewer_bytes_than_raw_answer_arrays(spark, data_dir):
    entries_df = materialise(get_choice_entries(read_submissions(spark, data_dir)))
    assert measure_shuffle(
        find_nearest_rivals(entries_df), "dataSize"
    ) < 0.7 * measure_shuffle(entries_df.repartition(2), "dataSize")


def test_rivals_are_near_optimal_for_multi_block_league(spark, given_data):
    entries_df = get_choice_entries(
        read_submissions(spark, str(given_data / "sf0.01")).withColumn(
            "league_id", lit(1).cast("long")
        )
    )
    rows = by_hand.deduplicate(
        pq.read_table(given_data / "sf0.01" / "submissions.parquet").to_pylist()
    )
    (shortfalls,) = compute_rival_shortfalls(
        find_nearest_rivals(entries_df, entries_per_block=128), {1: rows}
    )
    assert (shortfalls <= 3).mean() >= 0.9


def test_rival_search_finds_near_duplicates_across_many_blocks(spark):
    pair_id = floor(col("id") / 2)
    is_perturbed = col("id") % 2 == 1
    answers = transform(
        sequence(lit(0), lit(45)),
        lambda q: (
            xxhash64(pair_id, q) % 3
            + 3
            + (is_perturbed & (pmod(q + pair_id, lit(46)) < 6)).cast("int")
        )
        % 3,
    )
    entries_df = spark.range(4_000).select(
        lit(1).cast("long"), "id", answers.cast("array<string>")
    )
    rivals_df = find_nearest_rivals(
        entries_df.toDF("league_id", "submission_id", "answers"), entries_per_block=16
    )
    assert rivals_df.filter("agreeing >= 37").count() >= 0.98 * 4_000


def test_segments_separate_distinct_answers_and_handle_blank_submissions(
    spark, tmp_path
):
    submissions = [
        make_submission(n, q23=f"Name {321 if n % 2 else 185}") for n in range(200)
    ]
    add_rows(tmp_path / "camps", "submissions", submissions)
    add_rows(tmp_path / "blank", "submissions", [make_submission(1)])
    assignments = {
        (row.submission_id % 2, row.segment)
        for row in pick_segments(spark, str(tmp_path / "camps")).collect()
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == 2
    assert_same_rows(pick_segments(spark, str(tmp_path / "blank")), [(1, 1, 0)])


def test_segment_inertia_reduction_is_close_to_best_of_ten_kmeans_runs(
    spark, data_dir, tables
):
    entries = by_hand.deduplicate(tables["submissions"])
    features = one_hot_encode(entries).astype(float)
    segment_by_id = {
        row[0]: row[2] for row in to_tuples(pick_segments(spark, data_dir))
    }
    segments = np.array(
        [segment_by_id.pop(entry["submission_id"]) for entry in entries]
    )
    assert not segment_by_id and set(segments) <= set(range(5))
    assert len(
        {(row.tobytes(), segment) for row, segment in zip(features, segments)}
    ) == len(np.unique(features, axis=0))

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            features[labels == segment].var(axis=0).sum() * (labels == segment).sum()
            for segment in set(labels)
        )

    def run_kmeans(seed: int) -> np.ndarray:
        centroids, labels, previous_labels = (
            np.random.default_rng(seed).choice(features, 5, replace=False),
            0,
            None,
        )
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                (centroids**2).sum(axis=1) - 2 * features @ centroids.T
            ).argmin(axis=1), labels
            centroids = np.array(
                [
                    features[labels == segment].mean(axis=0)
                    for segment in sorted(set(labels))
                ]
            )
        return labels

    baseline_inertia = compute_inertia(np.zeros(len(entries)))
    assert baseline_inertia - compute_inertia(segments) >= 0.9 * max(
        baseline_inertia - compute_inertia(run_kmeans(seed)) for seed in range(10)
    )


def test_segment_checkpoints_use_few_bytes_per_answer(spark, tmp_path):
    rows = [
        make_submission(n, **{f"q{q:02d}": f"Name {n % 5}" for q in range(48)})
        for n in range(2_000)
    ]
    add_rows(tmp_path, "submissions", rows)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    segments_df = pick_segments(spark, str(tmp_path))
    part_files = [
        part
        for rdd_dir in set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        for part in rdd_dir.glob("part-*")
    ]
    assert 0 < sum(part.stat().st_size for part in part_files) < 150 * len(rows)
    assignments = {
        (row.submission_id % 5, row.segment) for row in segments_df.collect()
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == 5


def test_forecast_rows_include_actual_positions(spark, data_dir, duck):
    forecasts = to_tuples(forecast_final_standing(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in forecasts],
        duck.sql(plain_sql("season_positions")).fetchall(),
    )
    assert all(0 <= row[-1] <= 1 for row in forecasts)


def test_forecast_beats_both_baselines_on_held_out_leagues(spark, given_data):
    held_out_df = forecast_final_standing(spark, str(given_data / "sf0.1")).filter(
        "held_out AND position_final IS NOT NULL"
    )
    current, final, forecast = np.transpose(
        to_tuples(held_out_df.select("position_now", "position_final", "forecast"))
    )
    assert len(final) >= 1000
    assert np.mean((forecast - final) ** 2) < min(
        np.mean((current - final) ** 2), np.mean((0.5 - final) ** 2)
    )


def test_held_out_labels_do_not_leak_into_forecast(spark):
    feature_exprs = (
        f"pmod(hash(id, {seed}), 100) / 100 AS {name}"
        for seed, name in enumerate([*RIDGE_PENALTY, "position_now"])
    )
    teams_df = spark.range(300).selectExpr("id", *feature_exprs)
    is_held_out = col("id") % 3 == 0
    first_df, second_df = (
        with_forecast(
            teams_df.withColumn(
                "position_final", when(is_held_out, label).otherwise(col("standing"))
            ),
            is_held_out,
        )
        for label in (0.0, 1.0)
    )
    assert_same_rows(
        first_df.select("id", F.round("forecast", 6)),
        second_df.select("id", F.round("forecast", 6)),
    )


@pytest.mark.parametrize("finished", [1, 5])
def test_forecast_fits_with_few_labelled_rows(spark, finished):
    teams_df = spark.range(6).selectExpr(
        "id", *(f"id / 10 AS {name}" for name in [*RIDGE_PENALTY, "position_now"])
    )
    teams_df = teams_df.withColumn(
        "position_final", when(col("id") < finished, 0.9 - col("standing"))
    )
    forecasts = with_forecast(teams_df, lit(False)).orderBy("id").collect()
    assert forecasts[0].forecast == pytest.approx(0.9, abs=0.01)


def test_win_chances_sum_to_one_and_are_zero_for_eliminated_teams(
    spark, data_dir, duck
):
    chances = {row[:4]: row[4:] for row in to_tuples(win_chances(spark, data_dir))}
    contenders = {
        row[:4]: row[4:] for row in duck.sql(plain_sql("title_contenders")).fetchall()
    }
    assert set(chances) == set(contenders)
    totals = Counter()
    for team_key, (score, expected_score, chance) in chances.items():
        reference_score, _, best_case, in_contention = contenders[team_key]
        assert reference_score == score <= expected_score <= best_case
        assert in_contention or chance == 0
        totals[team_key[:2]] += chance
    assert list(totals.values()) == pytest.approx([1] * len(totals))


@pytest.mark.parametrize("teams_per_block", [2, 100])
def test_win_chances_are_close_to_full_enumeration(spark, tmp_path, teams_per_block):
    picks = [
        ("Ash", "AAAA"),
        ("Birch", "BABA"),
        ("Twin", "BABA"),
        ("Cedar", "BBBC"),
        (None, "ABAB"),
        ("Elm", "BC A"),
        ("Elm", "B  A"),
    ]
    rows = [
        make_submission(
            n, 1, team, **{f"q0{q}": pick for q, pick in enumerate(answers)}
        )
        for n, (team, answers) in enumerate(picks)
    ]
    question_points = [2, 3, 2, 1]
    add_rows(tmp_path, "submissions", rows)
    add_rows(tmp_path, "answer_keys", [make_answer_key_row(1, "Q00", "A", 2.0)])
    headers = [
        {"league_id": 1, "column_index": 5 + q, "header_text": f"? ({points} Points)"}
        for q, points in enumerate(question_points)
    ]
    add_rows(tmp_path, "form_headers", headers)

    expected = Counter()
    answers_by_question = [
        [answers[question] for _, answers in picks if answers[question] != " "]
        for question in (1, 2, 3)
    ]
    for outcome in itertools.product("A", *answers_by_question):
        final_scores = Counter()
        for team, answers in picks:
            final_scores[team] += sum(
                points
                for points, pick, correct_answer in zip(
                    question_points, answers, outcome
                )
                if pick == correct_answer
            )
        winners = [
            team
            for team, score in final_scores.items()
            if score == max(final_scores.values())
        ]
        expected.update(
            dict.fromkeys(
                winners, 1 / len(winners) / math.prod(map(len, answers_by_question))
            )
        )

    input_dfs = (
        read(spark, str(tmp_path)) for read in (read_entries, read_keys, read_catalog)
    )
    actual = dict(
        simulate_win_chances(*input_dfs, teams_per_block=teams_per_block)
        .select("team", "win_chance")
        .collect()
    )
    assert actual == pytest.approx(
        {team: expected[team] for team, _ in picks}, abs=0.03
    )
    assert actual["Birch"] == actual["Twin"]
    assert sum(actual.values()) == pytest.approx(1)


def test_win_chances_beat_current_leader_and_uniform_baselines(spark, given_data):
    teams_pdf = win_chances(spark, str(given_data / "sf0.01")).toArrow().to_pandas()
    group_keys = [teams_pdf.league_id, teams_pdf.week]
    is_leader = teams_pdf.score == teams_pdf.score.groupby(group_keys).transform("max")
    teams_pdf = teams_pdf.assign(
        led=is_leader / is_leader.groupby(group_keys).transform("sum"),
        even=1 / is_leader.groupby(group_keys).transform("size"),
    )
    labelled_pdf = teams_pdf[teams_pdf.week < 6].merge(
        teams_pdf[teams_pdf.week == 6],
        on=["league_id", "team", "pay_type"],
        suffixes=("", "_last"),
    )
    errors = {
        name: ((labelled_pdf[name] - labelled_pdf.led_last) ** 2).sum()
        for name in ("win_chance", "led", "even")
    }
    assert min(errors, key=errors.get) == "win_chance"


@pytest.mark.parametrize("rivals", [1_000, 1_001])
def test_rare_picks_are_weighted_consistently_at_and_above_scenario_count(
    spark, tmp_path, rivals
):
    # Whichever answer is correct, the one team that picked it overtakes the leader.
    rows = [
        make_submission(n, 1, f"Rival {n}", q25=f"statement {n}") for n in range(rivals)
    ]
    add_rows(
        tmp_path, "submissions", [*rows, make_submission(-1, 1, "Leader", q00="Lives")]
    )
    add_rows(tmp_path, "answer_keys", [make_answer_key_row(1, "Q00", "Lives")])
    add_rows(
        tmp_path,
        "form_headers",
        [{"league_id": 1, "column_index": 30, "header_text": "Who? (4 Points)"}],
    )
    teams_pdf = (
        win_chances(spark, str(tmp_path)).toArrow().to_pandas().set_index("team")
    )
    assert teams_pdf.win_chance["Leader"] == 0
    assert teams_pdf.win_chance.max() == pytest.approx(1 / 1_000)
    assert list(teams_pdf.expected_score.drop("Leader")) == pytest.approx(
        [4 / rivals] * rivals, abs=1e-6
    )


def test_correct_answer_count_is_inferred_from_other_answer_keys(spark, tmp_path):
    add_rows(
        tmp_path,
        "submissions",
        [make_submission(n, 1, f"Team {n}", q25=f"statement {n}") for n in range(4)],
    )
    multi_answer_row = make_answer_key_row(
        1, "Q25", "one, two, three", league_id=2, multiple_answers=True
    )
    add_rows(
        tmp_path,
        "answer_keys",
        [make_answer_key_row(1, "Q00", "Lives"), multi_answer_row],
    )
    add_rows(
        tmp_path,
        "form_headers",
        [{"league_id": 1, "column_index": 30, "header_text": "Who? (4 Points)"}],
    )
    teams_pdf = win_chances(spark, str(tmp_path)).toArrow().to_pandas()
    assert list(teams_pdf.expected_score) == pytest.approx([4 * (1 - 0.75**3)] * 4)
    assert list(teams_pdf.win_chance) == pytest.approx([0.25] * 4, abs=0.02)
