"""Character n-grams of words as hashed feature ids, for many words at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def ngram_features(words: Sequence[bytes], sizes: Sequence[int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word number, feature id below ``buckets``) of all n-grams of all words.

    Words get a mark at either end, so an n-gram that starts or ends a word
    (an affix) differs from the same letters within one.  ``buckets`` is a
    power of two.
    """
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = np.frombuffer(b"\x02" + b"\x03\x02".join(words) + b"\x03", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.cumsum(lengths)[word] - np.arange(len(letters))  # letters from here to the word's end
    shift = np.uint64(64 - int(buckets).bit_length() + 1)
    of_word, ids = [], []
    for n in sizes:
        if n > len(letters):
            continue
        code = np.full(len(letters) - n + 1, n, np.uint64)
        for k in range(n):
            code = code * np.uint64(1_000_003) + letters[k:len(letters) - n + 1 + k]
        fits = left[:len(code)] >= n
        of_word.append(word[:len(code)][fits])
        ids.append(((code[fits] * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64))
    return np.concatenate(of_word), np.concatenate(ids)
