"""Removal of benchmark passages from training texts.

Test items are cut into windows of ``WINDOW`` words (a shorter item is one
window).  Their hashes are broadcast; each text's word windows are looked up
in them and every hit is verified word by word.  Hit words are cut out of a
text, and a text that mostly consists of them is dropped.

The items are broadcast in parts of at most ``PART_CHARS`` characters of
whole items, one pass over the documents for each part, so a growing
benchmark never outgrows a task.  Null texts, and items without words, match nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from surgeline.llm.texts import plain_words, read_corpus, slices, utf8
from surgeline.plans.io import write_and_read

WINDOW = 10
#: Building the index of a part takes about 85 MB for each million characters.
PART_CHARS = 5_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Windows:
    """Distinct windows of one length: sorted hashes, their word numbers and the items that hold them."""

    factor: int
    hashes: np.ndarray
    words: np.ndarray
    items: list[tuple[str, ...]]


@dataclass(frozen=True)
class WindowIndex:
    vocabulary: dict[bytes, int]
    by_length: dict[int, Windows]


def _hashes(words: np.ndarray, factor: int) -> np.ndarray:
    """Hash of each row of word numbers."""
    total = np.zeros(len(words), np.uint64)
    for column in words.T:
        total = total * np.uint64(factor) + column.astype(np.uint64)
    return total


def index_windows(items: list[tuple[str | None, bytes]], window: int = WINDOW) -> WindowIndex:
    """All windows of the given (item id, text).  Items without an id match but are not named."""
    vocabulary: dict[bytes, int] = {}
    holders: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain_words(text)]
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            holders[length][tuple(words[i:i + length])].update([item] if item is not None else [])
    by_length = {}
    for length, found in holders.items():
        rows, factor = np.array(list(found), np.uint32), 0x9E3779B97F4A7C15
        while len(np.unique(hashes := _hashes(rows, factor))) < len(rows):  # so that a hash stands for one window
            factor += 2
        order = np.argsort(hashes)
        names = [tuple(sorted(x)) for x in found.values()]
        by_length[length] = Windows(factor, hashes[order], rows[order], [names[i] for i in order])
    return WindowIndex(vocabulary, by_length)


def find_windows(index: WindowIndex, texts: list[list[bytes]]) -> list[tuple[list[int], list[str]]]:
    """For each text, given as words: the positions of hit words, and the ids of the items hit."""
    longest = max(index.by_length, default=1)
    gap = [b" "] * longest  # no word, so no window spans two texts
    numbers = np.fromiter(map(index.vocabulary.get, chain.from_iterable(chain(t, gap) for t in texts), repeat(0)),
                          np.uint32)
    starts = np.cumsum([0] + [len(t) + longest for t in texts])
    unknown = np.concatenate(([0], np.cumsum(numbers == 0)))
    hit, named = np.zeros(len(numbers), bool), defaultdict(set)
    for length, windows in index.by_length.items():
        at = np.flatnonzero(unknown[length:] == unknown[:-length])
        rows = numbers[at[:, None] + np.arange(length)]
        place = np.searchsorted(windows.hashes, hashes := _hashes(rows, windows.factor))
        place[place == len(windows.hashes)] = 0
        same = (windows.hashes[place] == hashes) & (windows.words[place] == rows).all(1)
        for i, k in zip(at[same].tolist(), place[same].tolist()):
            hit[i:i + length] = True
            named[int(np.searchsorted(starts, i, "right")) - 1].update(windows.items[k])
    return [(np.flatnonzero(hit[a:b]).tolist(), sorted(named[k]) if k in named else [])
            for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist()))]


def without_words(text: str, gone: list[int]) -> str:
    """A text without the words at the given places, in order, and what stands between neighbours of them."""
    places, kept, at, last = [m.span() for m in _WORD.finditer(text)], [], 0, -2
    for i in gone:
        if i != last + 1:
            kept.append(text[at:places[i][0]])
        at, last = places[i][1], i
    return "".join([*kept, text[at:]])


_HITS = pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string())),
                   ("rest", pa.string())])


def _search(spark: SparkSession, index: WindowIndex, before: Column, rest: bool) -> Column:
    """Hits in ``text``, added to those found before."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(from_arrow_type(_HITS))
    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for part in slices(pa.record_batch(list(c), ["text", "before"]) for c in columns):
            texts = utf8(part["text"])
            words = [plain_words(t or b"") for t in texts]
            rows = []
            for text, w, (hit, items), known in zip(texts, words, find_windows(shared.value, words),
                                                    part["before"].to_pylist()):
                if known:
                    hit, items = sorted({*hit, *known["hit"]}), sorted({*items, *known["items"]})
                rows.append({"n_words": len(w), "hit": hit, "items": items,
                             "rest": without_words(text.decode(), hit) if rest and hit else None})
            yield pa.array(rows, _HITS)

    # Else Spark would search once more for each filter on the result.
    return search.asNondeterministic()("text", before)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, out: str = "hits", window: int = WINDOW,
                        part_chars: int = PART_CHARS, rest: bool = False) -> DataFrame:
    """``docs`` with a struct ``out`` of what was found in ``text``.

    Its fields are n_words, hit (positions of words inside benchmark
    windows), items (their ids) and, if ``rest`` is asked for, the text
    without the words hit; that is null where none is.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    parts = max(1, -(-chars // part_chars))
    found = F.lit(None).cast(from_arrow_type(_HITS))
    for k in range(parts):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        index = index_windows([(r["item_id"], r["text"].encode()) for r in part], window)
        if k:
            docs, found = write_and_read(spark, docs, "benchmark-hits"), F.col(out)
        docs = docs.withColumn(out, _search(spark, index, found, rest and k == parts - 1))
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Texts of which more than ``max_share`` of the words are hit are dropped,
    others lose those words.  Columns stay as they are; ``n_chars``, if there
    is one, is counted anew for texts that changed.
    """
    hits = "_benchmark_hits"
    found = with_benchmark_hits(docs, benchmark, hits, rest=True)
    rest = F.col(f"{hits}.rest")
    changed = {"text": F.coalesce(rest, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length(rest).cast(docs.schema["n_chars"].dataType), "n_chars")
    return (found.filter(F.size(f"{hits}.hit") <= max_share * F.col(f"{hits}.n_words"))
            .withColumns(changed).select(*docs.columns))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items concerned."""
    found = with_benchmark_hits(read_corpus(spark, base_dir, "documents").select("doc_id", "text"),
                                read_corpus(spark, base_dir, "benchmark"))
    return found.select("doc_id", "hits.n_words", F.size("hits.hit").cast("long").alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits.hit") > 0).alias("contaminated"))
