"""Extract features for matching a free-text answer to an accepted *subject, action, target* statement.

Every token of the answer becomes a cue, labelled by its position: before, between or after the two parties.
No token is skipped, so a word that has no prior ruling cannot go unnoticed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    md5,
    nullif,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from leaguetally.operators.joins import (
    join_group_summary,
    lookup_join,
    repartition_across_cores,
)
from leaguetally.storage.scratch import materialise

PAIR_KEY = ["answer", "accepted_answer"]
DOER = "<doer>"
TARGET = "<target>"
OTHER = "<other>"

# English auxiliaries that only mark tense or voice, words of negation or doubt, and the possessive suffix.
AUXILIARY_VERB_PATTERN = r"will|shall|is|are|was|were|be|been|gets|get|got|has|have|does|do|did|(?:s )?going to|gonna"
NEGATION_PATTERN = (
    r"no|not|never|nor|neither|none|nobody|nothing|cannot|hardly|unlikely|doubt\p{L}*"
)
POSSESSIVE = "s"

# A word is a typo if exactly one word a letter away is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 20
MIN_CORRECTION_LENGTH = 4

# Thresholds for treating a word as a party's alias: the number of granted answers that use it in place of that party,
# their share of those where it could replace any party, and their share of all granted answers that contain it.
MIN_ALIAS_RULINGS = 3
MIN_ALIAS_AGREEMENT = 0.8
MIN_ALIAS_SHARE = 0.2


def tokenize(text: Column) -> Column:
    """Split into lower-case tokens. ``n't`` and ``'s`` are split off; ``St. Ives`` and ``O'Hara`` are one token each."""
    expanded = regexp_replace(
        regexp_replace(lower(text), r"n['’]t\b", " not"), r"['’]s\b", f" {POSSESSIVE}"
    )
    normalised = regexp_replace(
        expanded, r"['’\p{M}]|(?<=\b(?:st|mr|mrs|ms|dr))\.\s*", ""
    )
    return regexp_extract_all(coalesce(normalised, lit("")), lit(r"[\p{L}\p{N}]+"), 0)


def extract_pair_features(pairs: DataFrame, granted: DataFrame) -> DataFrame:
    """Return the raw tokens (``typed``), corrected tokens (``said``) and ``cues`` for each distinct `PAIR_KEY`.

    Party aliases are learned from the ``granted`` pairs; an answer that uses one is flagged as ``renamed``.
    ``roles`` replaces both parties, and anyone else named in an accepted answer, with placeholders. ``lead``,
    ``middle`` and ``tail`` are its three spans, and are null unless the answer names both parties.
    """
    pairs = materialise(
        repartition_across_cores(pairs.select(PAIR_KEY).dropna(), *PAIR_KEY).distinct()
    )
    accepted = (
        pairs.select("accepted_answer")
        .distinct()
        .withColumn("accepted", tokenize(col("accepted_answer")))
    )
    accepted = materialise(accepted.filter(size("accepted") > 0))
    subject = get("accepted", 0)
    target = try_element_at("accepted", lit(-1))
    granted = granted.withColumn("accepted", tokenize(col("accepted_answer")))
    granted = granted.select(
        _answer_hash(), "accepted", array(subject, target).alias("parties")
    ).distinct()
    corrected_pairs = pairs.join(
        _correct_typos(pairs.select("answer").distinct(), accepted, granted), "answer"
    )

    def tag_role(word: Column, is_name: Column) -> Column:
        return (
            when(word == subject, DOER)
            .when(word == target, TARGET)
            .when(is_name, OTHER)
            .otherwise(word)
        )

    positions = [
        nullif(array_position("said", party), lit(0)).cast("int")
        for party in (subject, target)
    ]
    start, end = col("start"), col("end")
    return (
        lookup_join(
            materialise(corrected_pairs), accepted, ["accepted_answer"], ["answer"]
        )
        .withColumns(
            {
                "roles": zip_with("said", "is_name", tag_role),
                "reversed": positions[1] < positions[0],
            }
        )
        .withColumn("start", when(col("reversed").isNotNull(), least(*positions)))
        .withColumn("end", when(col("reversed").isNotNull(), greatest(*positions)))
        .withColumns(
            {
                "deed": F.slice("accepted", 2, greatest(size("accepted") - 2, lit(0))),
                "lead": F.slice("roles", 1, start - 1),
                "middle": F.slice(
                    "roles", start + 1, greatest(end - start - 1, lit(0))
                ),
                "tail": F.slice("roles", end + 1, size("roles")),
            }
        )
        .withColumns(
            {
                "same_deed": _matches_action(col("reversed")),
                "opposite": _matches_action(~col("reversed")),
            }
        )
        .withColumn("cues", when(start.isNotNull(), _extract_cues()))
    )


def is_negative(word: Column) -> Column:
    """Return whether a word expresses negation or doubt."""
    return word.rlike(rf"\A(?:{NEGATION_PATTERN})\z")


def _answer_hash() -> Column:
    return unhex(md5("answer")).alias("text")


def _correct_typos(
    answers: DataFrame, accepted: DataFrame, granted: DataFrame
) -> DataFrame:
    tokenized = materialise(
        repartition_across_cores(answers, "answer").withColumn(
            "typed", tokenize(col("answer"))
        )
    ).select("*", _answer_hash())
    tokens = tokenized.select("text", posexplode("typed").alias("place", "word"))
    spellchecked = lookup_join(
        tokens,
        materialise(_build_spelling_dictionary(tokens, accepted)),
        ["word"],
        ["text"],
    )
    resolved = lookup_join(
        spellchecked,
        materialise(_find_party_aliases(spellchecked, granted)),
        ["meant"],
        ["text"],
        "left",
    )
    is_alias = col("party").isNotNull()
    resolved = resolved.withColumns(
        {"meant": coalesce("party", "meant"), "is_name": col("is_name") | is_alias}
    )
    sorted_tokens = sort_array(
        collect_list(struct("place", "meant", "is_name", is_alias.alias("renamed")))
    )

    def is_redundant_alias(token: Column) -> Column:
        return token["renamed"] & token["meant"].eqNullSafe(
            get("in_order", token["place"] - 1)["meant"]
        )

    deduplicated = F.filter("in_order", lambda token: ~is_redundant_alias(token))
    corrected = resolved.groupBy("text").agg(sorted_tokens.alias("in_order"))
    corrected = corrected.withColumns(
        {
            "said": deduplicated["meant"],
            "is_name": deduplicated["is_name"],
            "renamed": array_contains("in_order.renamed", True),
        }
    )
    return tokenized.join(corrected, "text").drop("text", "in_order")


def _find_party_aliases(tokens: DataFrame, granted: DataFrame) -> DataFrame:
    """Find the aliases (``meant``), such as surnames, that organisers accept in place of a single ``party``."""
    non_names = collect_set(when(~col("is_name"), col("meant"))).alias("others")
    answer_words = tokens.groupBy("text").agg(
        collect_set("meant").alias("said"), non_names
    )
    missing_parties = array_except("parties", "said")
    party = col("party")
    examples = join_group_summary(granted, answer_words, ["text"], "inner").filter(
        size(missing_parties) <= 1
    )
    candidates = examples.select(
        explode(array_except("others", "accepted")), get(missing_parties, 0)
    ).toDF("meant", "party")
    support = when(party.isNotNull(), col("count"))
    min_support = greatest(
        lit(MIN_ALIAS_RULINGS),
        MIN_ALIAS_AGREEMENT * F.sum(support),
        MIN_ALIAS_SHARE * F.sum("count"),
    )
    aliases = candidates.groupBy("meant", "party").count().groupBy("meant")
    aliases = aliases.agg(
        max_by(party, support).alias("party"),
        (F.max(support) >= min_support).alias("settled"),
    )
    return aliases.filter("settled").drop("settled")


def _build_spelling_dictionary(tokens: DataFrame, accepted: DataFrame) -> DataFrame:
    """Map each ``word`` to its correction (``meant``) and flag party names. Accepted words are never corrected."""
    accepted_tokens = accepted.select(
        size("accepted").alias("size"), posexplode("accepted").alias("place", "word")
    )
    is_party = (col("place") == 0) | (col("place") == col("size") - 1)
    accepted_words = accepted_tokens.groupBy("word").agg(
        bool_or(is_party).alias("is_name")
    )
    boosted_count = coalesce("count", lit(0)) + when(
        col("is_name").isNotNull(), 2 * TYPO_FREQUENCY_RATIO
    ).otherwise(0)
    vocabulary = materialise(
        tokens.groupBy("word")
        .count()
        .join(accepted_words, "word", "full")
        .withColumn("count", boosted_count)
    )

    def hash_deletion(position: Column) -> Column:
        return xxhash64(overlay("word", lit(""), position, 1))

    frequent_words = vocabulary.filter(
        (col("count") >= TYPO_FREQUENCY_RATIO)
        & (length("word") >= MIN_CORRECTION_LENGTH)
    )
    max_length = frequent_words.agg(F.max(length("word"))).first()[0] or 0
    possible_typos = vocabulary.filter(
        col("is_name").isNull()
        & ~is_negative(col("word"))
        & (length("word") <= max_length + 1)
    )
    deletion_hashes = explode(
        transform(sequence(lit(1), length("word") + 1), hash_deletion)
    )
    candidates = frequent_words.withColumn("stump", deletion_hashes).toDF(
        "rival", "rival_count", "names", "stump"
    )
    # Short words that differ only in their first letter, like "sell" and "Dell", are distinct words.
    is_short_rhyme = (length("rival") == MIN_CORRECTION_LENGTH) & (
        substr("word", lit(2)) == substr("rival", lit(2))
    )
    corrections = (
        join_group_summary(
            possible_typos.withColumn("stump", deletion_hashes),
            candidates,
            ["stump"],
            "inner",
        )
        .filter(
            (col("rival_count") >= TYPO_FREQUENCY_RATIO * col("count"))
            & ~is_short_rhyme
        )
        .groupBy("word")
        .agg(
            F.min("rival").alias("rival"),
            F.max("rival").alias("last_rival"),
            F.max("names").alias("names"),
        )
        .filter(col("rival") == col("last_rival"))
    )
    is_name = coalesce("is_name", "names", lit(False)).alias("is_name")
    return vocabulary.join(corrections, "word", "left").select(
        "word", coalesce("rival", "word").alias("meant"), is_name
    )


def _matches_action(is_passive: Column) -> Column:
    """Return whether the middle span matches the accepted action in the given voice, ignoring tense."""

    def stem_tokens(column_name: str) -> Column:
        padded = concat(lit(" "), array_join(array_append(column_name, ""), " "))
        without_auxiliaries = regexp_replace(
            padded, f"(?<= )(?:{AUXILIARY_VERB_PATTERN}) ", ""
        )
        return regexp_replace(
            without_auxiliaries, r"(?<=\p{L}{3})(?:ing|ed|en|es|s|e) ", " "
        )

    return stem_tokens("middle") == concat(
        stem_tokens("deed"), when(is_passive, "by ").otherwise("")
    )


def _extract_cues() -> Column:
    """Extract each unigram and bigram as a ``cue``. Cues not marked ``needed`` count only as negative evidence.

    Unigrams require a precedent. So do bigrams formed by a negation, a possessive or an additional name,
    because those words depend on context: compare ``no doubt`` with ``I doubt``.
    """
    start = col("start")
    end = col("end")
    order = when(col("reversed"), "reversed").otherwise("in order")

    def get_token(position: Column) -> Column:
        return coalesce(get("roles", position - 1), lit("|"))

    def is_context_sensitive(position: Column) -> Column:
        token = get_token(position)
        return (
            (position != start)
            & (position != end)
            & (is_negative(token) | token.isin(POSSESSIVE, DOER, TARGET, OTHER))
        )

    def build_cues(position: Column) -> Column:
        in_middle = (position > start) & (position <= end)
        span = (
            when(in_middle, concat_ws(" ", "deed", order))
            .when(position > end, "tail")
            .otherwise("lead")
        )
        is_word = (position != start) & (position != end) & (position <= size("roles"))
        bigram_required = (
            is_context_sensitive(position - 1)
            | (is_context_sensitive(position) & (position < end))
            | (in_middle & (end == start + 1))
        )
        unigram = struct(
            concat_ws(": ", span, get_token(position)).alias("cue"),
            lit(True).alias("needed"),
        )
        bigram = concat_ws(
            ": ", span, order, get_token(position - 1), get_token(position)
        )
        cues = array(
            when(is_word, unigram),
            struct(bigram.alias("cue"), bigram_required.alias("needed")),
        )
        return when(~(in_middle & col("same_deed")), array_compact(cues))

    return array_distinct(
        flatten(
            array_compact(transform(sequence(lit(1), size("roles") + 1), build_cues))
        )
    )
