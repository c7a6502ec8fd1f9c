"""Dictionary-encode answers as small integers, for processing a block of entries in NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class EncodedAnswers(NamedTuple):
    """An option is a (question, answer) pair; ``codes[entry, question]`` is its index, or -1 for a blank."""

    codes: np.ndarray
    questions: np.ndarray
    answers: pa.Array


def encode_answers(answers: pa.ListArray) -> EncodedAnswers:
    """Encode the options in a column of equal-length answer arrays. Null and empty answers are encoded as -1."""
    encoded_texts = answers.flatten().fill_null("").dictionary_encode()
    text_codes = (
        encoded_texts.indices.to_numpy().astype(np.int64).reshape(len(answers), -1)
    )
    num_questions = text_codes.shape[1]
    is_blank = text_codes.ravel() == encoded_texts.dictionary.index("").as_py()
    options = pa.array(
        (text_codes * num_questions + np.arange(num_questions)).ravel(), mask=is_blank
    ).dictionary_encode()
    text_indices, questions = np.divmod(options.dictionary.to_numpy(), num_questions)
    codes = options.indices.fill_null(-1).to_numpy().reshape(text_codes.shape)
    return EncodedAnswers(codes, questions, encoded_texts.dictionary.take(text_indices))
