"""Token ids in binary files that training jobs can map into memory.

A file holds the ids of its documents one after another, as 16-bit numbers
where the vocabulary allows, and then two Elias-Fano codes: where each
document ends, and its id.  Such a code splits sorted numbers into low bits,
stored as they are, and high bits, stored as gaps in unary.  That takes
about two bits a document more than the low bits, and a sparse table of
32-bit samples finds the n-th number without reading the others.

    ids | codes | footer (JSON) | length of the footer (4 bytes) | magic

Documents lie in ascending order of their id within and across files; those
without an id come first.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.texts import read_corpus, slices
from surgeline.llm.tokens import shared_encoder, tokenizer_file
from surgeline.session import run_dir

MAGIC = b"EFTOKEN1"
#: One sampled position for so many numbers.
SAMPLE = 256


@dataclass(frozen=True)
class EliasFano:
    """Ascending numbers from 0, in little more space than their differences need."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   ones[::SAMPLE].astype("<u4"))

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low bits of the numbers from ``first`` up to ``last``."""
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low[a // 8:-(-b // 8)], np.uint8), bitorder="little")
        bits = bits[a % 8:a % 8 + b - a].reshape(last - first, self.low_bits).astype(np.uint64)
        return (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def _one(self, i: int) -> int:
        """Place of the ``i``-th set bit among the high bits, from the nearest sample on."""
        at, skip = int(self.samples[i // SAMPLE]), i % SAMPLE
        start, width = at // 8, SAMPLE
        while True:  # a gap may be wide
            bits = np.unpackbits(np.frombuffer(self.high[start:start + width], np.uint8), bitorder="little")
            ones = np.flatnonzero(bits[at % 8:])
            if len(ones) > skip:
                return at + int(ones[skip])
            width *= 4

    def select(self, i: int) -> int:
        """The ``i``-th number."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        return ((self._one(i) - i) << self.low_bits) + int(self._low(i, i + 1)[0])

    def decode(self, first: int, last: int) -> np.ndarray:
        """The numbers from ``first`` up to ``last``; no others are read."""
        if first >= last:
            return np.empty(0, np.uint64)
        a, b = self._one(first), self._one(last - 1) + 1
        bits = np.unpackbits(np.frombuffer(self.high[a // 8:-(-b // 8)], np.uint8), bitorder="little")
        gaps = np.flatnonzero(bits[a % 8:a % 8 + b - a]) + a - np.arange(first, last)
        return (gaps.astype(np.uint64) << np.uint64(self.low_bits)) + self._low(first, last)

    def dump(self) -> tuple[dict[str, int], bytes]:
        """Sizes for the footer, and the code itself."""
        sizes = {"size": self.size, "low_bits": self.low_bits, "low": len(self.low), "high": len(self.high)}
        return sizes, self.low + self.high + self.samples.tobytes()

    @classmethod
    def load(cls, sizes: dict[str, int], data: bytes) -> EliasFano:
        a, b = sizes["low"], sizes["low"] + sizes["high"]
        return cls(sizes["size"], sizes["low_bits"], data[:a], data[a:b], np.frombuffer(data[b:], "<u4"))


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file that all executors share."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)) if ":/" in uri else (fs.LocalFileSystem(), uri)


def write_file(uri: str, rows: Iterator[tuple[int | None, bytes]], id_bytes: int) -> tuple[int, int]:
    """Write (document id, 32-bit ids) in ascending order to one file; returns how many documents and ids."""
    store, path = _store(uri)
    ends, names, total = [], [], 0
    with store.open_output_stream(path) as out:
        for name, ids in rows:
            out.write(np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes())
            total += len(ids) // 4
            ends.append(total)
            names.append(name)
        known = np.array([n for n in names if n is not None], np.int64)
        base = int(known[0]) if len(known) else 0
        footer: dict[str, Any] = {"id_bytes": id_bytes, "tokens": total, "unnamed": len(names) - len(known), "base": base}
        for part, values in (("ends", np.array(ends, np.uint64)), ("names", known.view(np.uint64) - np.uint64(base % 2**64))):
            footer[part], code = EliasFano.encode(values).dump()
            footer[part]["bytes"] = len(code)
            out.write(code)
        tail = json.dumps(footer).encode()
        out.write(tail + len(tail).to_bytes(4, "little") + MAGIC)
    return len(names), total


class TokenFile:
    """One file open for reading: ``len``, ``span(i)``, ``ids(i, j)`` and ``names(i, j)``."""

    def __init__(self, uri: str):
        store, path = _store(uri)
        self._file = store.open_input_file(path)
        size = self._file.size()
        tail = self._file.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        length = int.from_bytes(tail[:4], "little")
        self.footer = json.loads(self._file.read_at(length, size - 12 - length))
        at = self.footer["tokens"] * self.footer["id_bytes"]
        codes = []
        for part in ("ends", "names"):
            codes.append(EliasFano.load(self.footer[part], self._file.read_at(self.footer[part]["bytes"], at)))
            at += self.footer[part]["bytes"]
        self.ends, self._names = codes

    def __len__(self) -> int:
        return self.ends.size

    def span(self, i: int) -> tuple[int, int]:
        """First id of document ``i`` and the one after its last."""
        return self.ends.select(i - 1) if i else 0, self.ends.select(i)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, as 32-bit numbers."""
        width = self.footer["id_bytes"]
        return np.frombuffer(self._file.read_at((end - start) * width, start * width), f"<u{width}").astype("<u4")

    def names(self, first: int, last: int) -> list[int | None]:
        """Ids of the documents from ``first`` up to ``last``."""
        unnamed = self.footer["unnamed"]
        named = self._names.decode(max(first - unnamed, 0), max(last - unnamed, 0)) + np.uint64(self.footer["base"] % 2**64)
        return [None] * (min(last, unnamed) - first) + named.view(np.int64).tolist()

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[tuple[str, int]]:
    """Write all texts, each with its end mark, to files in ``folder``.

    Returns each file with the number of ids in all files before it.  A task
    that runs again writes a new file, and only files of tasks that
    succeeded are returned.  Null texts count as empty.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)

        def rows() -> Iterator[tuple[int | None, bytes]]:
            for part in slices(batches, 1000, 4_000_000):
                for name, ids in zip(part["doc_id"].to_pylist(), encoder.encode_array(part["text"]).to_pylist()):
                    yield name, ids + end

        number = TaskContext.get().partitionId()
        uri = f"{folder}/{number:06d}-{uuid.uuid4().hex[:8]}.tokens"
        n, tokens = write_file(uri, rows(), encoder.id_bytes)
        yield pa.record_batch({"number": [number], "uri": [uri], "documents": [n], "tokens": [tokens]})

    store, path = _store(folder)
    store.create_dir(path)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(ordered.mapInArrow(write, "number long, uri string, documents long, tokens long").collect())
    starts = np.cumsum([0] + [f["tokens"] for f in files]).tolist()
    return [(f["uri"], start) for f, start in zip(files, starts) if f["documents"]]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]], block: int = 1 << 20) -> DataFrame:
    """(doc_id, start, ids) of every document; ``start`` counts the ids of all documents before it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, before in ((r["uri"], r["before"]) for batch in batches for r in batch.to_pylist()):
            source = TokenFile(uri)
            i = 0
            while i < len(source):  # a block of whole documents at a time
                start = source.span(i)[0]
                j = max(i + 1, bisect_right(range(len(source)), start + block, i, key=source.ends.select))
                edges = np.concatenate(([start], source.ends.decode(i, j).astype(np.int64)))
                data, spans = source.ids(start, int(edges[-1])).tobytes(), (4 * (edges - start)).tolist()
                yield pa.record_batch([pa.array(source.names(i, j), pa.int64()), pa.array(edges[:-1] + before),
                                       pa.array([data[a:b] for a, b in zip(spans, spans[1:])], pa.binary())],
                                      ["doc_id", "start", "ids"])
                i = j
            source.close()

    listed = spark.createDataFrame(files, "uri string, before long")
    return listed.repartition(max(len(files), 1), "before").mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and describe what each document's ids are."""
    docs = read_corpus(spark, base_dir, "documents")
    files = write_token_files(docs, run_dir(spark, "tokens"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
