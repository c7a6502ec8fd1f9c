"""Segment entrants by their picks, using k-means over one-hot (question, answer) features.

Entries are stored in integer-encoded blocks at one or two bytes per answer, and a single pass over the blocks
updates the centres of all k-means runs. Centres are indexed by feature, run and segment. Their last row
represents a blank answer and is always 0.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, xxhash64

from leaguetally.operators.encoding import encode_answers
from leaguetally.operators.picks import get_choice_entries
from leaguetally.sources.hosted import read_submissions
from leaguetally.storage.scratch import materialise

NUM_SEGMENTS = 5
NUM_STARTS = 4
MAX_PASSES = 500
# A run has converged when no centre moves further than this in one pass.
TOLERANCE = 0.02
# Number of trials and of sampled entries used to choose the initial centres.
SEEDING_TRIALS = 12
SEEDING_SAMPLE_SIZE = 4_000

_BLOCK_SCHEMA = "submission_id array<bigint>, league_id array<bigint>, options array<string>, codes binary"


class _EncodedBlock(NamedTuple):
    """``features[codes[question, entry]]`` is an answer's feature index. Code and index are -1 for a blank."""

    codes: np.ndarray
    features: np.ndarray


def find_segments(entries: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign a ``segment`` to each row of `get_choice_entries`, using the best of several runs over all entries.

    Each distinct answer to a question is a separate feature, so a centre has one coordinate for each.
    """
    sc = entries.sparkSession.sparkContext
    blocks = materialise(
        entries.select("submission_id", "league_id", "answers").mapInArrow(
            _encode_blocks, _BLOCK_SCHEMA
        )
    )
    if blocks.isEmpty():
        return entries.select("submission_id", "league_id", lit(0).alias("segment"))
    options = sorted(
        blocks.select(explode("options")).distinct().toArrow()[0].to_pylist()
    )
    index = sc.broadcast({option: feature for feature, option in enumerate(options)})

    def count_features(centres: np.ndarray) -> np.ndarray:
        broadcast_centres = sc.broadcast(centres)
        counts = np.zeros(centres.size)
        partial_counts = blocks.mapInArrow(
            partial(_count_partition_features, index, broadcast_centres),
            "cell bigint, count bigint",
        )
        cells, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
        broadcast_centres.destroy()
        counts[cells.to_numpy()] = sums.to_numpy()
        return counts.reshape(centres.shape)

    entry_features = blocks.mapInArrow(
        partial(_list_features, index), "submission_id bigint, features binary"
    )
    sample = entry_features.orderBy(xxhash64("submission_id"), "features").take(
        SEEDING_SAMPLE_SIZE
    )
    initial_centres = _init_centres(
        np.array([np.frombuffer(row.features, np.int32) for row in sample]),
        len(options),
        num_segments,
    )
    best_centres = sc.broadcast(_run_kmeans(initial_centres, count_features)[:, :1])
    return blocks.mapInArrow(
        partial(_assign_segments, index, best_centres),
        "submission_id bigint, league_id bigint, segment int",
    )


def pick_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the picks of all leagues into five segments and assign every submission to one."""
    return find_segments(get_choice_entries(read_submissions(spark, data_dir)))


def _run_kmeans(
    centres: np.ndarray, count_features: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Update each run's centres to their cluster means until convergence, and return the runs best first."""
    active_runs = np.arange(centres.shape[1])
    scores = np.zeros(centres.shape[1])
    for _ in range(MAX_PASSES):
        previous = centres[:, active_runs]
        counts = count_features(previous)
        sizes = counts[-1]
        means = np.where(sizes > 0, counts / np.maximum(sizes, 1), previous)
        means[-1] = 0
        centres[:, active_runs], scores[active_runs] = means, (
            sizes * _squared_norms(means)
        ).sum(axis=1)
        active_runs = active_runs[
            _squared_norms(means - previous).max(axis=1) > TOLERANCE**2
        ]
        if not len(active_runs):
            return centres[:, np.argsort(-scores, kind="stable")]
    raise RuntimeError(f"k-means has not settled after {MAX_PASSES} passes")


def _init_centres(
    sample: np.ndarray, num_features: int, num_segments: int
) -> np.ndarray:
    """Initialise the centres of all runs with k-means++ on the features of the sampled entries."""
    observed_features = np.unique(sample[sample >= 0])
    codes = np.where(sample < 0, -1, np.searchsorted(observed_features, sample))
    block = _EncodedBlock(
        codes.T.copy(), np.append(np.arange(len(observed_features)), -1)
    )
    answer_counts = (sample >= 0).sum(axis=1)
    rng = np.random.default_rng(0)
    trials = np.zeros((len(block.features), SEEDING_TRIALS, num_segments), np.float32)
    min_distances = np.ones((len(sample), SEEDING_TRIALS))
    for segment in range(num_segments):
        seed_indices = (
            min_distances / rng.exponential(size=min_distances.shape)
        ).argmax(axis=0)
        trials[block.codes[:, seed_indices], np.arange(SEEDING_TRIALS), segment] = 1
        trials[-1] = 0
        seeded_centres = trials[:, :, : segment + 1]
        min_distances = answer_counts[:, None] + _distances(
            block, seeded_centres, _squared_norms(seeded_centres)
        ).min(axis=2)
    centres = np.zeros((num_features + 1, NUM_STARTS, num_segments), np.float32)
    centres[observed_features] = _run_kmeans(
        trials, partial(_count_cluster_features, [block])
    )[:-1, :NUM_STARTS]
    return centres


def _squared_norms(centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=0, dtype=float)


def _distances(
    block: _EncodedBlock, centres: np.ndarray, squared_norms: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each entry's answer count, indexed by entry, run and segment."""
    weights = centres[block.features]
    dot_products = np.zeros((block.codes.shape[1], *squared_norms.shape), np.float32)
    for question_codes in block.codes:
        dot_products += weights.take(question_codes, axis=0)
    return squared_norms - 2 * dot_products


def _count_cluster_features(
    blocks: Iterable[_EncodedBlock], centres: np.ndarray
) -> np.ndarray:
    """Count each feature among the entries nearest to each centre. The last row holds the cluster sizes."""
    counts = np.zeros(centres.shape, np.int64)
    squared_norms = _squared_norms(centres)
    num_segments = centres.shape[2]
    for block in blocks:
        offsets = (block.codes + 1) * num_segments
        for run, labels in enumerate(
            _distances(block, centres, squared_norms).argmin(axis=2).T
        ):
            block_counts = np.bincount(
                (offsets + labels).ravel(), minlength=len(block.features) * num_segments
            )
            counts[block.features[:-1], run] += block_counts.reshape(-1, num_segments)[
                1:
            ]
            counts[-1, run] += np.bincount(labels, minlength=num_segments)
    return counts


def _code_dtype(num_options: int) -> np.dtype:
    return np.min_scalar_type(-num_options - 1)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, questions, answers = encode_answers(batch["answers"])
        options = [
            f"{question} {answer}"
            for question, answer in zip(questions, answers.to_pylist())
        ]
        columns = {
            name: batch[name].cast(pa.int64())
            for name in ("submission_id", "league_id")
        }
        columns["options"] = pa.array(options, pa.string())
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {**row, "codes": [codes.T.astype(_code_dtype(len(options))).tobytes()]}
        )


def _decode_blocks(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict[str, pa.Array], _EncodedBlock]]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ids = {name: row[name].values for name in ("submission_id", "league_id")}
        features = [index.value[option] for option in row["options"].as_py()]
        codes = np.frombuffer(
            row["codes"].as_buffer(), _code_dtype(len(features))
        ).astype(np.intp)
        yield ids, _EncodedBlock(
            codes.reshape(-1, len(row["league_id"])),
            np.array([*features, -1], np.int32),
        )


def _list_features(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, block in _decode_blocks(index, batches):
        features = [
            entry_features.tobytes()
            for entry_features in np.ascontiguousarray(block.features[block.codes].T)
        ]
        yield pa.record_batch(
            {"submission_id": ids["submission_id"], "features": features}
        )


def _count_partition_features(
    index: Broadcast, centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = _count_cluster_features(
        (block for _, block in _decode_blocks(index, batches)), centres.value
    ).ravel()
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _assign_segments(
    index: Broadcast, centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    squared_norms = _squared_norms(centres.value)
    for ids, block in _decode_blocks(index, batches):
        labels = _distances(block, centres.value, squared_norms).argmin(axis=2)
        yield pa.record_batch({**ids, "segment": labels.ravel().astype(np.int32)})
