"""Token ids of whole texts, by public tokenizer files.

These tokenizers never merge across a space that is followed by a visible
character.  So a text can be cut there, each distinct piece encoded once and
the ids joined again.  Prose repeats most of its words, and this gives the
ids of the whole text in a fraction of the time.

Most pieces are a Latin word with a punctuation mark or a line break after
it.  The tokenizers split these too, so such a word goes straight to the
tokenizer's merges, without the search for places to split.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words that a Python worker remembers at most, about 50 MB.
MAX_WORDS = 250_000

_SAFE_CUT = re.compile(r" (?=\S)")
LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]+"  # without the capital I with a dot, which becomes two characters
_SIMPLE = re.compile(rf"({LETTERS})([.,;:!?]?)(?:\n({LETTERS})([.,;:!?]?))?")


class _Letters(dict):
    """How the tokenizer's merges spell a Latin letter, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def spell(self, text: str) -> str:
        normal = self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def __missing__(self, code: int) -> str:
        self[code] = self.spell(chr(code))
        return self[code]


class _Words(dict):
    """Ids of each word with a space before it, encoded when first asked for.

    The words used last are remembered: when half of ``max_words`` are here,
    they become the old ones, and the former old ones are forgotten unless
    they were asked for again.
    """

    def __init__(self, tokenizer: Tokenizer, max_words: int):
        super().__init__()
        self._tokenizer, self._merge, self._most = tokenizer, tokenizer.model.tokenize, max(max_words // 2, 1)
        self._old: dict[str, bytes] = {}
        self._letters = _Letters(tokenizer)
        self._space = self._letters.spell(" a")[:-1]
        self._id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self._signs = {sign: self._whole(sign) for sign in ("", "\n", *".,;:!?")}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, letters: str) -> bytes:
        return b"".join([self._id_bytes[t.id] for t in self._merge(letters)])

    def __missing__(self, word: str) -> bytes:
        form = _SIMPLE.fullmatch(word)
        if form and form.end(1) < len(word):  # made of remembered parts
            first, sign, second, last = form.groups()
            ids = self[first] + self._signs[sign]
            if second:
                ids += self._signs["\n"] + self._merged(second.translate(self._letters)) + self._signs[last]
            return ids
        ids = self._old.get(word)
        if ids is None:
            ids = self._merged(self._space + word.translate(self._letters)) if form else self._whole(" " + word)
        if len(self) >= self._most:
            self._old = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, max_words: int = MAX_WORDS, special: bool = True):
        """With ``special=False`` the names of special tokens in a text are ordinary text."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not special
        self.id_bytes = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.after_space = _Words(self._tokenizer, max_words).__getitem__

    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def _heads(self, heads: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(heads, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a binary column; a null text counts as empty.

        The distinct words of all texts are encoded, and each text takes the
        ids of its own.  Texts with a space that is no safe cut go word by word.
        """
        texts = pc.fill_null(texts, "")
        cut = pc.split_pattern(texts, " ")
        words, edges = cut.flatten().dictionary_encode(), cut.offsets.to_numpy()
        edges, distinct = edges - edges[0], words.dictionary.to_pylist()
        places = words.indices.to_numpy().copy()
        blank = np.array([not w or w[0].isspace() for w in distinct], bool)[places]
        blank[edges[:-1]] = False
        heads = self._heads([distinct[i] for i in places[edges[:-1]].tolist()])
        places[edges[:-1]] = np.arange(len(distinct), len(distinct) + len(heads))
        ids = pa.array([*map(self.after_space, distinct), *heads], pa.binary()).take(pa.array(places))
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int32)[:len(ids) + 1]
        joined = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends[edges]), data])
        unsafe = np.add.reduceat(blank, edges[:-1], dtype=np.int64) > 0 if len(texts) else blank
        if unsafe.any():
            again = [_SAFE_CUT.split(t) for t in texts.filter(pa.array(unsafe)).to_pylist()]
            rest = [head + b"".join(map(self.after_space, w[1:])) for head, w in zip(self._heads([w[0] for w in again]), again)]
            joined = pc.replace_with_mask(joined, pa.array(unsafe), pa.array(rest, pa.binary()))
        return joined

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """As ``encode_array``, from and to a list."""
        return self.encode_array(pa.array(texts, pa.string())).to_pylist()


@lru_cache(1)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, so that a task knows the words of the tasks before it."""
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
