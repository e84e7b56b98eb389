"""Token counts of words without a space for long, made up for the tests."""

import os

import numpy as np
import pytest

from routecast.llm import token_counts


def test_long_words_have_the_best_split():
    vocabulary = token_counts.UnigramVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    rng = np.random.default_rng(4)
    for letters in ("information", "的一是不了人我在有他这", "aGVsbG8gd29ybGQ+/="):
        word = "".join(rng.choice(list(letters), 700)).encode() + b"information" * 30
        data = np.frombuffer(b" " + word, np.uint8)
        (count,), (score,) = token_counts.count_words(data, np.array([0]), np.array([len(data)]), vocabulary)
        found = token_counts._count_distinct(data, np.array([1]), np.array([len(data)]), vocabulary)
        assert (found[0][0], found[1][0]) == (count, pytest.approx(score))
        for block in (1, 50, 257):
            assert token_counts.count_long_word(data, vocabulary, block) == (count, pytest.approx(score))
