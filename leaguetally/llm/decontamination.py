"""Find benchmark passages in documents with a prefix-filtered set join, using only DataFrame operations.

An item's window is a set of shingles, all of which a document must contain. With shingles ordered by
ascending corpus frequency, full containment needs a prefix of just the rarest shingle, so only that one
is joined. Each match gives a candidate start position. Length and positional filters drop candidates
where the window cannot fit, and the rest are verified by exact comparison with the windows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from leaguetally.llm.corpus import ascii_lower, join_with_size_check
from leaguetally.operators.joins import join_null_safe, lookup_join
from leaguetally.storage.scratch import materialise

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 4


def find_benchmark_occurrences(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each match of an item's window: ``doc_id``, zero-based ``start`` word, ``width`` and ``item_id``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter and non-empty.
    Matching ignores ASCII case and word separators. Null text is treated as empty.
    """
    windows = materialise(_build_item_windows(benchmark, window_words))
    # Hashing gives a non-null join key, and a collision only adds a candidate to verify.
    texts = docs.select("doc_id", xxhash64("doc_id").alias("key"), "text")
    positions = materialise(_find_candidate_positions(texts, windows))

    candidate_docs = join_with_size_check(
        texts, positions.select("key"), ["key"], "semi"
    ).join(positions, "key")
    candidate_windows = candidate_docs.select(
        "doc_id", inline_outer(_apply_to_words(_extract_candidate_windows))
    )
    return lookup_join(
        candidate_windows, windows, ["window"], ["doc_id", "start"]
    ).select("doc_id", "start", "width", "item_id")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the word count ``n_words``, matched word count ``n_hit`` and sorted ``item_ids`` per ``doc_id``.

    Matches come from `find_benchmark_occurrences`. Duplicate items count once, and items with a null id count
    towards ``n_hit`` but are not listed. Rows with the same ``doc_id``, including null, are treated as one
    document with the maximum word count and the union of their matches.
    """
    matches = (
        find_benchmark_occurrences(docs, benchmark, window_words)
        .groupBy("doc_id")
        .agg(
            collect_set(struct("start", "width")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    hit_positions = transform(
        "spans", lambda span: sequence(span["start"], span["start"] + span["width"] - 1)
    )
    hits = matches.select(
        "doc_id",
        F.size(array_distinct(flatten(hit_positions))).alias("n_hit"),
        "item_ids",
    )
    n_words = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    return join_null_safe(
        docs.groupBy("doc_id").agg(F.max(n_words).alias("n_words")),
        hits,
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop every row whose ``doc_id`` is matched by `find_benchmark_occurrences`, preserving all columns."""
    contaminated = (
        find_benchmark_occurrences(docs, benchmark, window_words)
        .select("doc_id")
        .distinct()
    )
    return join_with_size_check(docs, materialise(contaminated), ["doc_id"], "anti")


def _tokenise_text() -> Column:
    return regexp_extract_all(
        coalesce(ascii_lower(col("text")), lit("")), lit(WORD_PATTERN), 0
    )


def _apply_to_words(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the text's words, tokenising only once however often ``func`` references them."""
    return transform(array(_tokenise_text()), func)[0]


def _extract_phrase(words: Column, start: Column, width: Column | int) -> Column:
    return concat_ws(" ", F.slice(words, start + 1, width))


def _extract_candidate_windows(words: Column) -> Column:
    return transform(
        "places",
        lambda span: span.withField(
            "window", _extract_phrase(words, span["start"], span["width"])
        ),
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_sliding_windows(words: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(words) - window_words, lit(0)))
        return transform(
            starts, lambda start: _extract_phrase(words, start, window_words)
        )

    windows = benchmark.select(
        "item_id", explode(_apply_to_words(build_sliding_windows)).alias("window")
    )
    return windows.filter(col("window") != "").distinct()


def _build_shingles(df: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """Explode ``words`` into one hashed ``shingle`` per ``position`` and ``size``, along with the array's ``length``."""
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(str(shift))
        for shift in range(max(sizes))
    ]
    # An outer explode stops Spark from inferring a filter that would tokenise every text again.
    ngrams = posexplode_outer(arrays_zip(*shifted)).alias("position", "run")
    hashed = (
        struct(
            lit(size).alias("size"),
            xxhash64(*(f"run.{shift}" for shift in range(size))).alias("shingle"),
        )
        for size in sizes
    )
    exploded = df.select(key, F.size("words").alias("length"), "words").select(
        key, "length", ngrams
    )
    shingles = exploded.select(key, "length", "position", inline_outer(array(*hashed)))
    return shingles.filter(col("position") + col("size") <= col("length"))


def _find_candidate_positions(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the spans (``places``) per ``key`` where a window's rarest shingle matches and the window fits."""
    unique_windows = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    distinct_sizes = unique_windows.select(
        least(F.size("words"), lit(SHINGLE_WORDS)).alias("size")
    ).distinct()
    sizes = sorted(row.size for row in distinct_sizes.collect()) or [SHINGLE_WORDS]
    window_shingles = _build_shingles(unique_windows, "window", sizes).filter(
        col("size") == least("length", lit(SHINGLE_WORDS))
    )
    window_shingles = materialise(
        window_shingles.withColumnsRenamed({"length": "width", "position": "offset"})
    )

    doc_shingles = _build_shingles(
        texts.withColumn("words", _tokenise_text()), "key", sizes
    ).drop("size")
    benchmark_shingles = window_shingles.select("shingle").distinct()
    matches = materialise(
        lookup_join(
            doc_shingles, benchmark_shingles, ["shingle"], ["key", "position"], "semi"
        )
    )
    start = col("position") - col("offset")
    return (
        lookup_join(
            matches,
            materialise(_select_rarest_shingles(window_shingles, matches)),
            ["shingle"],
            ["key", "position"],
        )
        .filter(
            (col("width") <= col("length"))
            & start.between(0, col("length") - col("width"))
        )
        .groupBy("key")
        .agg(collect_set(struct(start.alias("start"), "width")).alias("places"))
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle. Windows with a shingle absent from the corpus cannot match and are dropped."""
    frequencies = window_shingles.join(
        matches.groupBy("shingle").count(), "shingle", "left"
    ).fillna(0, ["count"])
    rarest = frequencies.groupBy("window").agg(
        F.min(struct("count", "shingle", "offset", "width")).alias("token")
    )
    return rarest.select("token.*").filter(col("count") > 0).drop("count").distinct()
