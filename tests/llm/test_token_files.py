"""Test that token counts read from flat files match the input documents, regardless of block boundaries."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from leaguetally.llm.flat_files import write_flat_files
from leaguetally.llm.queries import document_token_counts
from leaguetally.llm.token_files import count_tokens, load_vocabulary, write_token_files
from tests.helpers import assert_same_rows
from tests.llm.made_up import documents, generate_text

EOS_TOKEN_ID = 1


@pytest.mark.parametrize("token_bytes, block_tokens", [(2, 1), (2, 5), (4, 1_000)])
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    expected = []
    for name, lengths, tail_length in [
        ("a", [0, 0, 4, 23, 0, 3, 5], 0),
        ("b", [2], 17),
        ("c", [], 6),
        ("d", [], 0),
    ]:
        # Two consecutive tokens with ID 256 contain the separator's byte pattern, misaligned by one byte.
        tokens = [
            token for length in lengths for token in [256] * length + [EOS_TOKEN_ID]
        ] + [256] * tail_length
        np.array(tokens, f"<u{token_bytes}").tofile(tmp_path / f"{name}.tokens")
        for ordinal, length in enumerate(lengths + [tail_length] * (tail_length > 0)):
            start_offset = sum(lengths[:ordinal]) + ordinal
            expected.append(
                (
                    f"{name}.tokens",
                    ordinal,
                    start_offset,
                    length,
                    ordinal < len(lengths),
                )
            )
    assert_same_rows(
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, token_bytes, block_tokens),
        expected,
    )


def test_counts_match_huggingface_tokenizer(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "It's <|endoftext|> here ⚓",
        generate_text(rng, 20_000),
        *(generate_text(rng, n, "bb") for n in range(30)),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_same_rows(document_token_counts(spark, str(tmp_path)), expected)


def test_handles_long_whitespace_run_and_empty_input(spark, tmp_path):
    vocabulary = load_vocabulary()
    for name, rows, expected in [
        ("blank", [(1, " " * 1_200_000 + "x")], [(1_200_000,)]),
        ("empty", [], []),
    ]:
        write_token_files(documents(spark, rows), str(tmp_path / name), vocabulary)
        assert_same_rows(
            count_tokens(spark, str(tmp_path / name), vocabulary.separator).select(
                "n_tokens"
            ),
            expected,
        )


def test_file_truncated_mid_token_fails_job(spark, tmp_path):
    (tmp_path / "cut.tokens").write_bytes(b"abc")
    with pytest.raises(PythonException, match="cut.tokens ends within a token"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)


def test_write_task_retry_does_not_affect_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield np.array([7, EOS_TOKEN_ID] * len(batch), "<u2").tobytes()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost for the test")

    write_flat_files(
        spark.range(6, numPartitions=2), str(tmp_path), ".tokens", fail_on_first_attempt
    )
    assert_same_rows(
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).select("n_tokens"), [(1,)] * 6
    )
