"""Encode texts as sets of word shingles, stored as sorted 64-bit fingerprints."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leaguetally.llm.batches import slice_by_bytes

HASH_BITS = 58
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles, after lowercasing A-Z and splitting on ASCII whitespace.

    A shorter text yields one shingle; a null or blank text yields none. Each fingerprint packs the inverted
    shingle length above a 58-bit hash, so that long shingles, which tend to be rare, sort first.
    """
    for chunk in slice_by_bytes(texts):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(chunk.fill_null("")))
        words = pc.ascii_split_whitespace(trimmed)
        word_counts = pc.list_value_length(words).to_numpy()
        fingerprints = _hash_shingles(words.flatten(), np.cumsum(word_counts), width)
        start = 0
        for n_words, n_bytes in zip(
            word_counts.tolist(), pc.binary_length(trimmed).to_numpy()
        ):
            shingles = np.sort(
                fingerprints[
                    start : start + (max(n_words - width + 1, 1) if n_bytes else 0)
                ]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )
            start += n_words + width - 1


def _hash_shingles(words: pa.Array, text_ends: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint the shingle at each position, padding texts with ``width - 1`` blanks so none spans two texts."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    lengths = pc.binary_length(vocabulary).to_numpy().astype(np.uint64)
    padded_ids = np.insert(
        encoded.indices.to_numpy(), np.repeat(text_ends, width - 1), len(vocabulary)
    )
    hashes, lengths = (
        np.append(values, np.uint64(0))[padded_ids] for values in (hashes, lengths)
    )

    n_shingles = len(padded_ids) - width + 1
    shingle_hashes, shingle_lengths = np.zeros((2, n_shingles), np.uint64)
    for offset in range(width):
        shingle_hashes ^= shingle_hashes >> 29
        shingle_hashes += hashes[offset : offset + n_shingles]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_lengths += lengths[offset : offset + n_shingles]
    max_length = 2 ** (64 - HASH_BITS) - 1
    return (
        max_length - np.minimum(shingle_lengths, max_length)
    ) << HASH_BITS | shingle_hashes >> (64 - HASH_BITS)
