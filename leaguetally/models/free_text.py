"""Classify whether a free-text answer graded as incorrect means the same as an accepted answer.

The accepted statement matches in any tense or voice, after typo correction. Each extra word needs a
precedent: granted appeals with that word in the same position. Wording that organisers reject, negation,
possessives and reversed roles count against a match. Other cases are marked ``unsure`` for manual review.
An entity can be referred to by any alias that organisers have repeatedly accepted for it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    arrays_overlap,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    length,
    levenshtein,
    lit,
    md5,
    size,
    split,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
)

from leaguetally.form import FREE_TEXT_QUESTIONS, KEY_QUESTION, LEAGUE_QUESTION
from leaguetally.functions.matching import accepted_items
from leaguetally.models.statements import (
    DOER,
    PAIR_KEY,
    POSSESSIVE,
    TARGET,
    is_negative,
    extract_pair_features,
)
from leaguetally.operators.grading import grade_answers, with_accepted_text
from leaguetally.operators.joins import join_group_summary, lookup_join
from leaguetally.operators.ranking import first_per_group
from leaguetally.operators.reshape import select_responses
from leaguetally.sources.hosted import read_latest_key, read_submissions
from leaguetally.sources.tables import SCHEMAS, read_table
from leaguetally.storage.paths import exists
from leaguetally.storage.scratch import materialise

# Ordered from best to worst; the first three indicate the same meaning as the accepted answer.
VERDICTS = ["misspelt", "reworded", "rambling", "unsure", "taken_back", "different"]

# Thresholds allow for label noise: valid wording appears in appeals rejected for other reasons, and some rulings are wrong.
APPROVED_SHARE = 0.25
REFUSED_SHARE = 0.1
REFUSED_RULINGS = 6


def classify_pairs(pairs: DataFrame, appeals: DataFrame) -> DataFrame:
    """Label each ``answer`` and ``accepted_answer`` pair with one of `VERDICTS`, using all resolved ``appeals``."""
    resolved = _explode_appeal_pairs(appeals.filter(col("granted").isNotNull()))
    resolved = materialise(
        resolved.filter(
            ~col("granted") | (col("accepted_answer") == trim("granted_as"))
        )
    )
    features = extract_pair_features(
        pairs.select(PAIR_KEY).union(resolved.select(PAIR_KEY)),
        granted=resolved.filter("granted"),
    )
    features = materialise(
        features.withColumn("pair", unhex(md5(to_json(struct(PAIR_KEY)))))
    )

    precedents = (
        join_group_summary(resolved, features.select(*PAIR_KEY, "cues"), PAIR_KEY)
        .select("granted", inline("cues"))
        .groupBy("cue")
    )
    grant_rate = avg(col("granted").cast("int"))
    precedents = precedents.agg(
        (grant_rate >= APPROVED_SHARE).alias("approved"),
        ((grant_rate < REFUSED_SHARE) & (count("*") >= REFUSED_RULINGS)).alias(
            "refused"
        ),
    )
    cues = lookup_join(
        features.select("pair", inline("cues")),
        materialise(precedents),
        ["cue"],
        ["pair"],
        "left",
    )
    pair_flags = cues.fillna(False).groupBy("pair")
    pair_flags = pair_flags.agg(
        bool_and(~col("needed") | col("approved")), bool_or("refused")
    )
    verdicts = features.join(
        pair_flags.toDF("pair", "approved", "refused"), "pair", "left"
    ).select(*PAIR_KEY, _verdict_expr())
    return join_group_summary(pairs, verdicts, PAIR_KEY).fillna(
        "different", ["verdict"]
    )


def _verdict_expr() -> Column:
    answer_text, accepted_text = (
        array_join(name, "") for name in ("typed", "accepted")
    )
    has_mistyped_space = (size("typed") < size("accepted")) & (
        levenshtein(answer_text, accepted_text, 1) >= 0
    )
    is_spacing_variant = (answer_text == accepted_text) | (
        has_mistyped_space & (length(answer_text) > length(accepted_text))
    )
    is_direct_match = col("same_deed") & (size("lead") + size("tail") == 0)
    is_granted = is_direct_match | (col("approved") & ~col("refused"))
    negation_count = size(F.filter(concat("lead", "middle"), is_negative))
    has_possessive = (get("middle", 0) == POSSESSIVE) & ~col("same_deed") | (
        get("tail", 0) == POSSESSIVE
    )
    # If the only recognised name is one of the two entities, the other may appear under an alias that no key uses.
    name_count = size(F.filter("is_name", lambda is_name: is_name))
    may_have_unknown_alias = (name_count == 1) & arrays_overlap(
        "roles", lit([DOER, TARGET])
    )
    return (
        when(
            is_spacing_variant | ((col("said") == col("accepted")) & ~col("renamed")),
            "misspelt",
        )
        .when(
            col("cues").isNull(),
            when(may_have_unknown_alias, "unsure").otherwise("different"),
        )
        .when(
            is_granted,
            when(size("said") <= size("accepted") + 4, "reworded").otherwise(
                "rambling"
            ),
        )
        .when(
            negation_count % 2 != size(F.filter("deed", is_negative)) % 2, "taken_back"
        )
        .when(col("refused") | col("opposite") | has_possessive, "different")
        .otherwise("unsure")
        .alias("verdict")
    )


def _explode_appeal_pairs(appeals: DataFrame) -> DataFrame:
    accepted_answers = array_distinct(
        transform(split("correct_answer", ","), lambda item: trim(item))
    )
    return (
        appeals.distinct()
        .withColumn("accepted_answer", explode_outer(accepted_answers))
        .drop("correct_answer")
    )


def _select_best_verdict(
    classified_pairs: DataFrame, group_cols: list[str], *tie_breakers: Column
) -> DataFrame:
    """Return the best verdict per group, with the matching ``accepted_answer`` and a ``same_meaning`` flag."""
    verdict_rank = array_position(lit(VERDICTS), col("verdict"))
    return first_per_group(
        classified_pairs, group_cols, verdict_rank, *tie_breakers, "accepted_answer"
    ).withColumns(
        {
            "accepted_answer": when(
                col("verdict") != "different", col("accepted_answer")
            ),
            "same_meaning": col("verdict").isin(VERDICTS[:3]),
        }
    )


def classify_answers(
    responses: DataFrame, answer_key: DataFrame, appeals: DataFrame
) -> DataFrame:
    """Return one verdict per league, question and distinct answer that is incorrect under every included key line.

    Text pairs are deduplicated across leagues and classified once. ``points_withheld`` is the total
    that answers with the same meaning would have earned.
    """
    grouped_responses = responses.filter(col("answer") != "").groupBy(
        *LEAGUE_QUESTION, "answer"
    )
    answer_counts = materialise(grouped_responses.agg(count("*").alias("picks")))
    key_lines = with_accepted_text(
        answer_key.filter(col("included") & col("correct_answer").isNotNull())
    )
    graded = grade_answers(answer_counts.join(key_lines.hint("merge"), LEAGUE_QUESTION))
    accepted_answers = accepted_items(col("correct_answer"), col("multiple_answers"))
    candidate_pairs = materialise(
        graded.filter(~col("correct"))
        .join(graded.filter("correct"), [*LEAGUE_QUESTION, "answer"], "left_anti")
        .select(
            *KEY_QUESTION,
            "answer",
            "picks",
            "points",
            explode(accepted_answers).alias("accepted_answer"),
        )
        .withColumn("accepted_answer", trim("accepted_answer"))
    )
    points_withheld = coalesce(
        when(col("same_meaning"), col("picks") * col("points")), lit(0.0)
    )
    best_verdicts = _select_best_verdict(
        classify_pairs(candidate_pairs, appeals),
        [*KEY_QUESTION, "answer"],
        desc("points"),
    )
    metrics = col("picks").alias("answers"), points_withheld.alias("points_withheld")
    return best_verdicts.select(
        *KEY_QUESTION, *PAIR_KEY, "verdict", "same_meaning", *metrics
    )


def judge_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify free-text answers that are incorrect under the latest answer key, using appeals if available."""
    responses = select_responses(read_submissions(spark, data_dir), FREE_TEXT_QUESTIONS)
    if exists(spark, f"{data_dir}/appeals.parquet"):
        appeals = read_table(spark, data_dir, "appeals")
    else:
        appeals = spark.createDataFrame([], SCHEMAS["appeals"]).limit(0)
    return classify_answers(responses, read_latest_key(spark, data_dir), appeals)


def judge_appeals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a verdict for each pending appeal, based on resolved appeals across all leagues."""
    appeals = read_table(spark, data_dir, "appeals")
    pending = materialise(
        _explode_appeal_pairs(appeals.filter(col("granted").isNull()))
    )
    proposed_verdicts = _select_best_verdict(
        classify_pairs(pending, appeals), ["appeal_id"]
    )
    return proposed_verdicts.select(
        "appeal_id", *LEAGUE_QUESTION, *PAIR_KEY, "verdict", "same_meaning"
    )
