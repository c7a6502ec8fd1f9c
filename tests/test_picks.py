"""Test answer and spelling queries against brute-force reference implementations."""

import itertools
import math
import random
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from leaguetally.operators.near_copies import find_near_copies
from leaguetally.plain_sql import plain_sql
from leaguetally.plans.audits.entries import team_name_variants
from leaguetally.plans.audits.marks import near_miss_answers
from leaguetally.plans.boards.distribution import PERCENTILES, approx_score_quantiles
from leaguetally.plans.picks.combinations import frequent_pick_sets
from leaguetally.plans.picks.copies import (
    copied_entries,
    assign_copy_groups,
    list_copy_pairs,
    copy_rings,
)
from leaguetally.plans.picks.sketches import (
    approx_distinct_answers,
    approx_top_statements,
)
from leaguetally.plans.picks.spellings import (
    canonical_spellings,
    with_canonical_spellings,
)
from leaguetally.sources.hosted import read_submissions
from tests import by_hand
from tests.helpers import add_rows, assert_same_rows, to_tuples
from tests.made_up import make_answer_key_row, make_submission


@pytest.fixture(scope="module")
def statements(tables) -> Counter:
    responses = (
        row
        for entry in tables["submissions"]
        for row in by_hand.responses(by_hand.cells(entry))[25:28]
    )
    return Counter(
        (question, by_hand.plain(answer))
        for question, answer in responses
        if by_hand.plain(answer)
    )


def compute_expected_pairs(submissions: list[dict]) -> list[tuple]:
    pairs = []
    for league_id, entries in by_hand.group_by(
        by_hand.deduplicate(submissions), lambda row: row["league_id"]
    ).items():
        entries.sort(key=lambda row: row["submission_id"])
        answers = np.array(
            [[cell or "" for cell in by_hand.cells(row)] for row in entries],
            dtype=object,
        )
        codes = np.unique(answers, return_inverse=True)[1].reshape(answers.shape)
        for i, left in enumerate(entries):
            match_counts = ((codes == codes[i]) & (answers[i] != "")).sum(axis=1)
            for j in np.flatnonzero(match_counts[i + 1 :] >= 47) + i + 1:
                right = entries[j]
                same_team = left["team"] is not None and by_hand.trim(
                    left["team"]
                ) == by_hand.trim(right["team"])
                pairs.append(
                    (
                        league_id,
                        left["submission_id"],
                        right["submission_id"],
                        int(match_counts[j]),
                        same_team,
                    )
                )
    return pairs


def compute_expected_rings(submissions: list[dict]) -> list[tuple]:
    rows_by_id = {row["submission_id"]: row for row in submissions}
    rings = {}
    for _, left_id, right_id, _, _ in compute_expected_pairs(submissions):
        merged = rings.get(left_id, {left_id}) | rings.get(right_id, {right_id})
        rings.update(dict.fromkeys(merged, merged))
    expected = []
    for member, ring in rings.items():
        teams = {by_hand.trim(rows_by_id[other]["team"]) for other in ring} - {None}
        earliest = min(
            ring, key=lambda other: (rows_by_id[other]["received_at"], other)
        )
        expected.append(
            (
                member,
                rows_by_id[member]["league_id"],
                min(ring),
                len(ring),
                len(teams),
                member == earliest,
            )
        )
    return expected


def is_within_one_edit(left: str, right: str) -> bool:
    if abs(len(left) - len(right)) > 1 or left == right:
        return False
    prefix_len = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return (
        left[prefix_len + (len(left) >= len(right)) :]
        == right[prefix_len + (len(right) >= len(left)) :]
    )


def compute_expected_spellings(counts: dict) -> list[tuple]:
    parents = {}
    for (question, text), picks in counts.items():
        candidates = [
            (-n, other_text)
            for (other_question, other_text), n in counts.items()
            if other_question == question
            and n > picks
            and is_within_one_edit(text, other_text)
        ]
        parents[question, text] = min(candidates)[1] if candidates else None
    expected = []
    for (question, text), picks in counts.items():
        root, hops = text, 0
        while parents[question, root]:
            root, hops = parents[question, root], hops + 1
        expected.append((question, text, picks, root, hops))
    return expected


def test_copied_entries(spark, data_dir, tables):
    assert_same_rows(
        copied_entries(spark, data_dir), compute_expected_pairs(tables["submissions"])
    )


def test_copy_rings(spark, data_dir, tables):
    assert_same_rows(
        copy_rings(spark, data_dir), compute_expected_rings(tables["submissions"])
    )


def test_large_near_duplicate_cluster_matches_brute_force(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for submission_id in range(400):
        answers = {f"q{position:02d}": "Yes" for position in range(49)}
        varying_cols = list(answers)[::5] if submission_id % 2 else list(answers)
        answers.update(
            {
                col: rng.choice(["No", str(submission_id), "", None])
                for col in rng.sample(varying_cols, rng.randrange(5))
            }
        )
        rows.append(make_submission(submission_id, **answers))
    add_rows(tmp_path, "submissions", rows)
    near_copies = find_near_copies(read_submissions(spark, str(tmp_path)))
    assert near_copies.cliques is not None
    assert_same_rows(list_copy_pairs(near_copies), compute_expected_pairs(rows))
    assert_same_rows(assign_copy_groups(near_copies), compute_expected_rings(rows))


def test_canonical_spellings(spark, data_dir, statements):
    assert_same_rows(
        canonical_spellings(spark, data_dir), compute_expected_spellings(statements)
    )


def test_detects_typos_at_any_position_in_short_and_long_strings(spark):
    rng = random.Random(2)
    short_texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product("ab⚓", repeat=length)
    ]
    medium_text, long_text = (
        "".join(rng.choices("abcdé🤷 ", k=length)) for length in (37, 20_000)
    )
    variants = [
        base[:position] + inserted + base[position + num_deleted :]
        for base, positions in (
            (medium_text, range(38)),
            (long_text, (0, 141, 142, 19_999)),
        )
        for position in positions
        for inserted, num_deleted in (("x", 0), ("x", 1), ("", 1), ("xy", 1))
    ]
    counts = {("Q25", text): rng.randrange(1, 30) for text in [*short_texts, *variants]}
    counts |= {("Q25", medium_text): 50, ("Q25", long_text): 50, ("Q26", "ab"): 99}
    df = spark.createDataFrame(
        [(*key, picks) for key, picks in counts.items()],
        ["question_number", "statement", "picks"],
    )
    assert_same_rows(with_canonical_spellings(df), compute_expected_spellings(counts))


def test_frequent_pick_sets(spark, data_dir, tables):
    entries = by_hand.deduplicate(tables["submissions"])
    item_bitsets = Counter()
    for index, entry in enumerate(entries):
        item_bitsets.update(
            {
                f"{question}={answer}": 1 << index
                for question, answer in by_hand.votes(entry)
            }
        )
    supports = {
        item: bits.bit_count() / len(entries)
        for item, bits in sorted(item_bitsets.items())
    }
    frequent_items = [item for item, support in supports.items() if support > 0.1]
    expected = []
    for items in [
        *itertools.combinations(frequent_items, 2),
        *itertools.combinations(frequent_items, 3),
    ]:
        count = (
            item_bitsets[items[0]] & item_bitsets[items[1]] & item_bitsets[items[-1]]
        ).bit_count()
        if 5 * count >= len(entries):
            support = count / len(entries)
            expected.append(
                (
                    *[*items, None][:3],
                    count,
                    support,
                    support / math.prod(map(supports.get, items)),
                )
            )
    assert_same_rows(frequent_pick_sets(spark, data_dir), expected)


def test_team_name_variants(spark, data_dir, tables):
    def get_team_key(row: dict) -> tuple:
        normalised = by_hand.normalise(unicodedata.normalize("NFKC", row["team"] or ""))
        return row["league_id"], re.sub(r"[ \t\r\n]+", " ", normalised).strip(" ")

    expected = []
    for (league_id, key), rows in by_hand.group_by(
        by_hand.deduplicate(tables["submissions"]), get_team_key
    ).items():
        spellings = Counter(row["team"] for row in rows)
        if key and len(spellings) > 1:
            expected.append(
                (
                    league_id,
                    key,
                    len(spellings),
                    len(rows),
                    max(sorted(spellings), key=spellings.get),
                )
            )
    assert_same_rows(team_name_variants(spark, data_dir), expected)


def test_near_miss_answers(spark, data_dir, tables):
    keys = by_hand.get_latest_keys(tables["answer_keys"])
    incorrect_counts = Counter(
        (
            entry["league_id"],
            question,
            by_hand.plain(answer),
            key_row["correct_answer"],
            key_row["multiple_answers"],
        )
        for entry in tables["submissions"]
        for question, answer, key_row, correct, _ in by_hand.grade_against_key(
            by_hand.cells(entry), keys.get(entry["league_id"], [])
        )
        if correct is False
        and key_row["included"]
        and None not in (answer, key_row["correct_answer"])
    )
    near_misses = Counter()
    for (
        league_id,
        question,
        text,
        accepted,
        multiple_answers,
    ), count in incorrect_counts.items():
        items = map(
            by_hand.plain, accepted.split(",") if multiple_answers else [accepted]
        )
        distance, item = min((by_hand.levenshtein(text, item), item) for item in items)
        if distance <= (2 if len(text) >= 8 else 0):
            near_misses[league_id, question, text, item, distance] += count
    assert_same_rows(
        near_miss_answers(spark, data_dir),
        [(*row, count) for row, count in near_misses.items()],
    )


def test_near_miss_distance_counts_code_points_not_bytes(spark, tmp_path):
    rng = random.Random(4)
    accepted = "aé🤷aaé⚓aé"
    answers = {
        accepted[:position]
        + "".join(rng.choices("aé🤷⚓", k=rng.randrange(3)))
        + accepted[position + rng.randrange(3) :]
        for position in [*range(9)] * 40
    }
    answers = sorted((answers | {answer[1:] for answer in answers}) - {accepted})
    add_rows(
        tmp_path,
        "submissions",
        [make_submission(index, q23=answer) for index, answer in enumerate(answers)],
    )
    add_rows(tmp_path, "answer_keys", [make_answer_key_row(1, "Q23", accepted)])
    candidates = [
        (1, "Q23", answer, accepted, by_hand.levenshtein(answer, accepted), 1)
        for answer in answers
    ]
    assert_same_rows(
        near_miss_answers(spark, str(tmp_path)),
        [row for row in candidates if len(row[2]) >= 8 and row[4] <= 2],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, tables):
    entries_by_day = by_hand.group_by(
        tables["submissions"], lambda row: row["received_at"].date()
    )
    estimates = {
        row[:2]: row[2:] for row in to_tuples(approx_distinct_answers(spark, data_dir))
    }
    assert len(estimates) == 49 * len(entries_by_day)
    cumulative_answers = set()
    for day in sorted(entries_by_day):
        responses = {
            pair
            for entry in entries_by_day[day]
            for pair in by_hand.responses(by_hand.cells(entry))
        }
        daily_answers = {
            (question, by_hand.plain(answer))
            for question, answer in responses
            if by_hand.plain(answer)
        }
        cumulative_answers |= daily_answers
        counts = [
            Counter(question for question, _ in answers)
            for answers in (daily_answers, cumulative_answers)
        ]
        for question in (f"Q{position:02d}" for position in range(49)):
            for estimate, count in zip(estimates[question, day], counts):
                assert abs(estimate - count[question]) <= (
                    max(2, 0.05 * count[question]) if count[question] else 0
                )


def test_approx_top_statements_include_all_heavy_hitters_within_tolerance(
    spark, data_dir, statements
):
    totals = Counter(question for question, _ in statements.elements())
    estimates = {
        row[:2]: row[2:] for row in to_tuples(approx_top_statements(spark, data_dir))
    }
    assert set(estimates) >= {
        key for key, picks in statements.items() if picks >= 0.01 * totals[key[0]]
    }
    for key, (picks, total) in estimates.items():
        assert total == totals[key[0]]
        assert statements[key] >= 0.005 * total
        assert abs(picks - statements[key]) <= 0.002 * total


def test_approx_score_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    scored = duck.sql(plain_sql("weekly_standings")).filter("score IS NOT NULL")
    scores = dict(scored.aggregate("week, list(score ORDER BY score)").fetchall())
    quantiles = to_tuples(approx_score_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in quantiles) == sorted(
        itertools.product(scores, PERCENTILES)
    )
    for week, percentile, num_teams, score in quantiles:
        min_rank = bisect_left(scores[week], score) + 1
        max_rank = bisect_right(scores[week], score)
        tolerance = 1 + num_teams / 1000
        assert num_teams == len(scores[week])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= num_teams * percentile / 100 <= max_rank + tolerance
        )
