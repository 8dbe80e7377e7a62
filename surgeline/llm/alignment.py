"""Which tokens of two tokenizers cover the same bytes of a text.

The places where a token of both ends cut a text into groups, and every token
of one tokenizer in a group is linked with every token of the other.  How
many documents hold a pair of ids linked tells which id of one vocabulary
best stands for an id of the other.

Neither tokenizer merges across a space between two visible characters, nor
a letter with a punctuation mark after it.  So each distinct word is aligned
once, and a text takes the groups of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from surgeline.llm.texts import read_corpus, slices
from surgeline.llm.tokens import LETTERS, TextEncoder, tokenizer_file
from surgeline.plans.io import write_and_read

#: Distinct words, and distinct groups, that a Python worker remembers between batches.
MAX_WORDS = 400_000
#: Pairs of ids whose counts are broadcast, about 100 MB; more are joined by a shuffle.
MAX_BROADCAST = 2_000_000

_CUT = re.compile(r"(?<=\S) (?=\S)")
_STEM = re.compile(rf"({LETTERS})([.,;:!?])")
_BYTE = re.compile("<0x([0-9A-F]{2})>")

#: Byte-level tokens write a byte as its Latin-1 character if that is visible, else as one from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _VISIBLE} | dict(zip(map(chr, count(256)), sorted(set(range(256)) - set(_VISIBLE))))


def token_groups(first_ends: list[int], second_ends: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Groups (from, to, from, to) of two token lists, given as the place where each token ends."""
    first, second = dict(zip(first_ends, count(1))), dict(zip(second_ends, count(1)))
    a = c = 0
    for end in sorted(first.keys() & second.keys()):
        b, d = first[end], second[end]
        yield a, b, c, d
        a, c = b, d


class _Groups(dict):
    """Numbers of the distinct groups, by the ids on both sides."""

    def __init__(self) -> None:
        super().__init__()
        self.text: list[str] = []
        self.sizes: list[tuple[int, int, int]] = []
        self.pairs: list[list[int]] = []

    def __missing__(self, key: tuple[tuple[int, ...], tuple[int, ...]]) -> int:
        first, second = key
        self.text.append(f"{','.join(map(str, first))}|{','.join(map(str, second))}")
        self.sizes.append((len(first), len(second), len(first) * len(second)))
        self.pairs.append([i << 32 | j for i in first for j in second])
        self[key] = len(self)
        return self[key]


class Aligner:
    """Aligns a byte-level tokenizer with one that marks spaces and may fall back to single bytes."""

    def __init__(self, byte_level: str, pieces: str):
        self._first = TextEncoder(byte_level, special=False)
        self._second = SentencePieceProcessor(model_file=pieces)
        self._first_bytes = {i: bytes(_BYTES[c] for c in token) if _BYTES.keys() >= set(token) else token.encode()
                             for token, i in self._first.vocabulary().items()}
        names = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self._second_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode()
                              for p in names]
        self._forget()

    def _forget(self) -> None:
        self.groups, self._known = _Groups(), {}
        alone = len(self._align("a", self._second.encode("a")))
        self._signs = {s: self._align("a" + s, self._second.encode("a" + s))[alone:] for s in ".,;:!?"}

    def _align(self, word: str, second: list[int]) -> tuple[int, ...] | None:
        """Numbers of the groups of a word with a space before it; None if the tokens don't spell it."""
        first = np.frombuffer(self._first.after_space(word), "<u4").tolist()
        spelled, others = [self._first_bytes[i] for i in first], [self._second_bytes[i] for i in second]
        if not b"".join(spelled) == b"".join(others) == (" " + word).encode():
            return None
        groups = self.groups
        found = token_groups(list(accumulate(map(len, spelled))), list(accumulate(map(len, others))))
        return tuple([groups[tuple(first[a:b]), tuple(second[c:d])] for a, b, c, d in found])

    def words(self, words: list[str]) -> list[tuple[int, ...] | None]:
        """Numbers of the groups of each word with a space before it, valid until the next call."""
        if max(len(self._known), len(self.groups)) > MAX_WORDS:
            self._forget()
        forms = [_STEM.fullmatch(w) for w in words]
        stems = [f[1] if f else w for f, w in zip(forms, words)]
        new = list({s for s in stems if s not in self._known})
        for i in range(0, len(new), 5000):
            part = new[i:i + 5000]
            self._known.update(zip(part, map(self._align, part, self._second.encode(part, num_threads=1))))
        found = map(self._known.__getitem__, stems)
        return [g + self._signs[f[2]] if f and g else g for f, g in zip(forms, found)]


@lru_cache(1)
def _shared_aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _cut(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words of each text, and the texts' order: those with spaces that are no safe cut come last."""
    cut = pc.split_pattern(texts, " ")
    words, edges = cut.flatten().dictionary_encode(), cut.offsets.to_numpy()
    blank = np.array([not w or w[0].isspace() or w[-1].isspace() for w in words.dictionary.to_pylist()], bool)
    loose = np.add.reduceat(blank[words.indices.to_numpy()], edges[:-1] - edges[0], dtype=np.int64) > 0
    if loose.any():
        again = pa.array([_CUT.split(t) for t in texts.filter(pa.array(loose)).to_pylist()], cut.type)
        cut = pa.concat_arrays([cut.filter(pa.array(~loose)), again])
    return np.argsort(loose, kind="stable"), cut


def _ragged(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers of the lists, where each list starts, and how long it is."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, lengths.sum()), np.cumsum(lengths) - lengths, lengths


def _taken(lists: tuple[np.ndarray, np.ndarray, np.ndarray], which: np.ndarray) -> np.ndarray:
    """The numbers of the chosen lists, one list after another."""
    numbers, starts, lengths = lists
    lengths = lengths[which]
    ends = np.cumsum(lengths)
    return numbers[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[which] - ends + lengths, lengths)]


_ALIGNED = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups", pa.string()), ("links", pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int32())])))])
_ALIGNED_SQL = ("struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups:string,"
                "links:array<struct<pair:long,times:int>>>")


def align_texts(aligner: Aligner, texts: pa.Array, digest: bool = True) -> pa.Array:
    """Sizes, groups and linked pairs of each text with a space before it.

    Groups are written as ``a1,a2|b1;a3|b2,b3``, or as the SHA-256 of that.
    A text that is null, empty or not spelled by both tokenizers has none.
    """
    order, cut = _cut(pc.fill_null(texts, ""))
    words, edges = cut.flatten().dictionary_encode(), cut.offsets.to_numpy()
    places, edges = words.indices.to_numpy(), (edges - edges[0]).tolist()
    aligned = aligner.words(words.dictionary.to_pylist())
    unlike, by_word = np.array([a is None for a in aligned], bool), _ragged([a or () for a in aligned])
    names, sizes, by_group = aligner.groups.text, np.array(aligner.groups.sizes), _ragged(aligner.groups.pairs)
    empty = pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0).to_pylist()
    rows = [(0, 0, 0, 0, "")] * len(texts)
    pairs, times = [np.empty(0, np.int64)] * len(texts), [np.empty(0, np.int64)] * len(texts)
    for row, start, end in zip(order.tolist(), edges, edges[1:]):
        used = places[start:end]
        if empty[row] or unlike[used].any():
            continue
        groups = _taken(by_word, used)
        n_a, n_b, n_links = sizes[groups].sum(0).tolist()
        text = ";".join([names[g] for g in groups.tolist()])
        rows[row] = n_a, n_b, len(groups), n_links, sha256(text.encode()).hexdigest() if digest else text
        pairs[row], times[row] = np.unique(_taken(by_group, groups), return_counts=True)
    links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times).astype(np.int32))],
                                       fields=list(_ALIGNED.field("links").type.value_type))
    starts = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _ALIGNED)]
    return pa.StructArray.from_arrays([*columns, pa.ListArray.from_arrays(starts, links)], fields=list(_ALIGNED))


def with_alignment(docs: DataFrame, byte_level: str, pieces: str, out: str = "aligned", digest: bool = True) -> DataFrame:
    """``docs`` with a struct ``out`` of how both tokenizers' tokens of ``text`` align; see ``align_texts``."""
    @F.arrow_udf(_ALIGNED_SQL)
    def align(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _shared_aligner(byte_level, pieces)
        for part in slices(texts, 2000, 8_000_000):
            yield align_texts(aligner, part, digest)

    return docs.withColumn(out, align.asNondeterministic()("text"))


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, holders, is_best): how many documents hold each pair, and if that is the most of its first id.

    ``links`` has one row for each document and distinct pair.  A pair is
    the first id times 2**32 plus the second.
    """
    held = links.groupBy("pair").agg(F.count(F.lit(1)).alias("holders"))
    of_first = Window.partitionBy(F.shiftright("pair", 32))  # at most as many rows as the second vocabulary
    return held.withColumn("is_best", F.col("holders") == F.max("holders").over(of_first))


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How each document's tokens align, and how usual its links are among all documents.

    ``n_best`` counts links to a partner that the first id is linked with in
    the most documents, and ``count_sum`` adds up the documents that hold
    each link.  Rows are told apart by a key of their own, so repeated and
    missing ids do no harm.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    aligned = write_and_read(spark, with_alignment(keyed, byte_level, pieces).select("row", "doc_id", "aligned.*"), "aligned")
    links = aligned.select("row", F.inline("links"))
    counts = write_and_read(spark, pair_counts(links), "pairs")
    if counts.count() <= MAX_BROADCAST:
        counts = F.broadcast(counts)
    usual = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("holders")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), F.col("groups").alias("groups_sha256"))


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of two public tokenizers over all documents."""
    return aligned_documents(read_corpus(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                             tokenizer_file("piece_bpe_32k.model"))
