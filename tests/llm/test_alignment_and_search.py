"""Token alignment, vector search and lexical search, each against a plain version in Python."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from surgeline.llm import alignment, lexical_search, vector_search
from surgeline.llm.tokens import tokenizer_file

# Invented texts.
TEXTS = ["The cat, the dog.\nThe end!", "the cat the  cat", None, "", " ", "a", " lead and trail ", "Grüße an Ünal; İzmir ½",
         "日本語 text 😀😀", "<|endoftext|> <s> </s> <unk>", "▁x y", "tab\there\r\n\n new  \n line", "THE cat, the dog.", "the cat the  cat",
         "x" * 3000 + " " + "word, " * 2000, "nbsp\xa0here \x00 \x01"]


def same_rows(frame, expected):
    assert Counter(tuple(r) for r in frame.collect()) == Counter(expected)


# alignment

def plain_alignment(text, first, second):
    """Groups found by walking over every byte offset, with the whole text encoded at once."""
    if not text:
        return None
    whole = (" " + text).encode()
    encoded = first.encode(" " + text, add_special_tokens=False)
    shown = alignment._BYTES
    a_bytes = [bytes(shown[c] for c in t) if set(t) <= shown.keys() else t.encode() for t in encoded.tokens]
    b_ids = second.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
               for p in map(second.id_to_piece, b_ids)]
    if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return None
    groups, group = [], ([], [])
    a_ends, b_ends = dict(zip(accumulate(map(len, a_bytes)), encoded.ids)), dict(zip(accumulate(map(len, b_bytes)), b_ids))
    for end in range(1, len(whole) + 1):
        group[0].extend([a_ends[end]] if end in a_ends else [])
        group[1].extend([b_ends[end]] if end in b_ends else [])
        if end in a_ends and end in b_ends:
            groups.append(group)
            group = ([], [])
    return groups


def test_alignment_equals_a_walk_over_all_bytes(spark):
    byte_level, pieces = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    rows = [(i if i != 5 else None, t, "extra", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, pair int")
    found = {i: plain_alignment(t, first, second) for i, t in enumerate(TEXTS)}
    links = {i: [(a, b) for x, y in g or [] for a in x for b in y] for i, g in found.items()}
    held = Counter(pair for pairs in links.values() for pair in set(pairs))
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    expected = []
    for i, groups in found.items():
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups or [])
        expected.append((i if i != 5 else None, sum(len(x) for x, _ in groups or []), sum(len(y) for _, y in groups or []),
                         len(groups or []), len(links[i]), sum(held[p] == most[p[0]] for p in links[i]),
                         sum(held[p] for p in links[i]), sha256(text.encode()).hexdigest() if groups else ""))
    same_rows(alignment.aligned_documents(docs, byte_level, pieces), expected)
    assert sum(g is None for g in found.values()) >= 3
    assert alignment.aligned_documents(docs.limit(0), byte_level, pieces).count() == 0


def test_groups_end_where_both_tokens_end():
    assert list(alignment.token_groups([1, 3, 6], [3, 4, 6])) == [(0, 2, 0, 1), (2, 3, 1, 3)]
    assert list(alignment.token_groups([], [])) == []


def test_alignment_forgets_words_without_harm(monkeypatch):
    aligner = alignment.Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    whole = alignment.align_texts(aligner, pa.array(TEXTS), digest=False).to_pylist()
    monkeypatch.setattr(alignment, "MAX_WORDS", 2)
    assert [alignment.align_texts(aligner, pa.array([t], pa.string()), digest=False).to_pylist()[0] for t in TEXTS] == whole


# vector search

def plain_nearest(vectors, k):
    found = []
    for q, asked in vectors.items():
        if q % 5 == 0:
            scores = sorted((-int(np.dot(asked, v)), i) for i, v in vectors.items() if i != q)
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("blocks", [(4096, 65536), (7, 40)])
def test_vector_search_equals_all_products(spark, blocks):
    random = np.random.default_rng(3)
    vectors = {i: random.integers(-9, 9, 6) * random.integers(1, 5) for i in range(-3, 400)}
    vectors |= {i: vectors[1] for i in range(400, 460)} | {460: np.zeros(6, int)}  # many equal vectors
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(7, vectors[7].tolist()), (None, [99] * 6), (999, None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    same_rows(vector_search.nearest(frame, F.col("vec_id") % 5 == 0, 4, *blocks), plain_nearest(vectors, 4))


def test_vector_search_of_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [3, 4]), (5, [1])], "vec_id long, vector array<long>")
    is_query = F.col("vec_id") % 5 == 0
    same_rows(vector_search.nearest(frame, is_query, 4), [(0, 1, 5, 3), (5, 1, 0, 3)])
    assert vector_search.nearest(frame.limit(0), is_query, 4).count() == 0


def test_vectors_with_odd_components_are_left_out(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,)]
    frame = spark.createDataFrame(rows, "v array<float>").select(vector_search.whole_vector("v", 256))
    assert [r[0] for r in frame.collect()] == [[128, -1], None, None, None, None]


# lexical search

def plain_ranking(docs, items, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(words(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders, queries, found = Counter(w for _, c in counts for w in c), {}, []
    for item, text in items:
        queries.setdefault(item, set()).update(words(text))
    for item, query in queries.items():
        ranked = []
        for i, c in counts:
            norm = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * norm))
                        for w in query if c[w])
            ranked += [(-score, i is None, i)] if score else []
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(ranked)[:k], 1)]
    return found


@pytest.mark.parametrize("part_chars", [5_000_000, 30])
def test_lexical_search_equals_scoring_every_document(spark, monkeypatch, part_chars):
    monkeypatch.setattr(lexical_search, "STRETCH", 16)
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(random.choice(vocabulary, random.integers(1, 40), p=np.arange(60, 0, -1) / 1830)) for _ in range(300)]
    docs = [*enumerate(texts), *((1000 + i, texts[0]) for i in range(40)), (2000, None), (2001, "..."), (None, "W1 unique")]
    items = [(1, "w0 w1 W2, w59"), (2, "w40"), (3, "absent"), (4, None), (1, "w30"), (None, "unique w1"), (5, " ".join(vocabulary))]
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")),
        spark.createDataFrame(items, "item_id long, text string"), 12, part_chars)
    same_rows(found, plain_ranking(docs, items, 12))


def test_lexical_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items, 5).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0), 5).count() == 0
