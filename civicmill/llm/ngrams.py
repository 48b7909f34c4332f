"""Tokens and their n-grams as 64-bit hashes."""

import numpy as np

from civicmill.llm.arrays import hash64
from civicmill.llm.texts import TextBuffer

EOS_TOKEN = hash64(np.zeros(1, np.uint64), 2**63)[0]


def tokenise(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ASCII-lowercased words and append ``EOS_TOKEN``. Return the tokens and per-text offsets."""
    words = texts.lowered().words()
    return np.insert(
        words.hashes(), words.bounds[1:], EOS_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def extend(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash the n-grams formed by appending each token to its context."""
    return hash64(tokens, contexts)


def ngrams_by_order(
    tokens: np.ndarray, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``, return the n-gram ending at each token and a validity mask.

    The ``EOS_TOKEN`` preceding a text also serves as its start token, and no n-gram extends back past it.
    """
    ngrams = [(tokens, np.ones(len(tokens), bool))]
    continues_text = np.roll(tokens, 1) != EOS_TOKEN
    for n in range(2, order + 1):
        lower_order, is_valid = ngrams[-1]
        ngrams.append(
            (
                extend(np.roll(lower_order, 1), tokens),
                np.roll(is_valid, 1) & (continues_text | (n == 2)),
            )
        )
    return ngrams
