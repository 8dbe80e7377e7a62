"""Corpus operators on small invented rows, against brute force and round trips."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surgeline.llm import benchmarks, licenses, line_frequency, packing, simhash, token_files, web_archive
from surgeline.llm.components import connected_components
from surgeline.llm.tokens import TextEncoder, tokenizer_file

#: Invented texts: null, empty, white space, no letters, accents, a repeat and a long one.
ODD = [None, "", " \n\t ", "!!! ... ???", "Élan vital, déjà vu  et cetera", "one two three four five",
       "one two three four five", "word " * 5_000 + "end"]
SCHEMA = "doc_id long, text string, source string, score double, kept boolean, items int"


def odd_docs(spark):
    """The odd texts, with columns whose names also occur in results, and repeated and missing ids."""
    ids = [1, 2, 3, 4, 5, 6, 6, None]
    return spark.createDataFrame([(i, t, None if i == 3 else "host", 0.5, True, 7) for i, t in zip(ids, ODD)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# packing

@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9), max_size=8))
def test_plan_holds_every_piece_once(lengths):
    plan = packing.plan_bins(lengths, 24)
    held = Counter()
    for bins in plan:
        assert sum(n * copies for n, copies in bins.contents) <= 24
        for n, copies in bins.contents:
            held[n] += copies * bins.count
    assert held == Counter(lengths)


def fewest_bins(items, capacity):
    """Least number of bins, by trying every choice for the largest item left."""
    if not items:
        return 0
    first, rest = items[-1], items[:-1]
    best = len(items)
    for mask in range(1 << len(rest)):
        chosen = [i for i in range(len(rest)) if mask >> i & 1]
        if first + sum(rest[i] for i in chosen) <= capacity:
            best = min(best, 1 + fewest_bins([x for i, x in enumerate(rest) if i not in chosen], capacity))
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 10), min_size=1, max_size=6))
def test_fixed_sets_belong_to_a_best_packing(items):
    left = dict(Counter(items))
    fixed = sum(b.count for b in packing._fix_dominant(left, 10))
    rest = sorted(x for x, n in left.items() for _ in range(n))
    assert fixed + fewest_bins(rest, 10) == fewest_bins(sorted(items), 10)


def test_packed_sequences_give_the_tokens_back(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = odd_docs(spark)
    pieces = docs.select("doc_id", F.explode(packing.token_pieces("text", path, 0, 64)).alias("p")).select("doc_id", "p.*")
    packed = packing.pack_pieces(pieces, ["doc_id", "piece"], 64).cache()
    encoder = TextEncoder(path)
    expected = Counter(ids + bytes(4) for ids in encoder.encode_all(ODD))
    whole = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(packed).collect()}
    by_text = defaultdict(dict)
    for r in packed.collect():
        ids = whole[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])]
        assert ids == r["ids"] and len(whole[r["sequence_id"]]) <= 256
        by_text[r["doc_id"]].setdefault(r["start"], []).append(ids)
    assert sum(len(x) for x in whole.values()) == sum(len(x) * n for x, n in expected.items())
    assert b"".join(ids for _, (ids,) in sorted(by_text[None].items())) + b"" in expected
    assert packing.pack_documents(docs.limit(0), path).count() == 0


# token files

@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    texts = [*ODD[1:], "a  b", "x ", "tab\t y", "  two", "a \n b\n\n c", "q\x01 z \x01 y", "It's 12,5 　 日本 語"]
    encoder = TextEncoder(tokenizer_file(name), max_words=3)
    plain = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(texts)] == [e.ids for e in plain]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 1 << 40), max_size=700))
def test_elias_fano_finds_every_number(values):
    values = sorted(values)
    code = token_files.EliasFano.encode(np.array(values, np.uint64))
    assert code.decode(0, len(values)).tolist() == values
    third = len(values) // 3
    assert code.decode(third, 2 * third).tolist() == values[third:2 * third]
    assert [code.select(i) for i in range(0, len(values), 7)] == values[::7]
    sizes, data = code.dump()
    assert token_files.EliasFano.load(sizes, data).decode(0, len(values)).tolist() == values


def test_token_files_give_the_texts_back(spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    files = token_files.write_token_files(odd_docs(spark), f"file://{tmp_path}/tokens", path, 1)
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r["start"])
    expected = Counter(zip([1, 2, 3, 4, 5, 6, 6, None], (x + b"\x01\0\0\0" for x in TextEncoder(path).encode_all(ODD))))
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == expected
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(r["ids"]) // 4 for r in rows])[:-1].tolist()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 6]
    for block in (1, 12):
        assert sorted(token_files.read_token_files(spark, files, block).collect(), key=lambda r: r["start"]) == rows
    empty = token_files.write_token_files(odd_docs(spark).limit(0), f"file://{tmp_path}/none", path, 1)
    assert token_files.read_token_files(spark, empty).count() == 0


# benchmarks

def test_benchmark_words_are_found_and_cut(spark):
    item = "The quick brown fox jumps over the lazy dog while nobody looks."
    docs = spark.createDataFrame([
        (1, f"Own words here. {item} And quite a few more words of its own that stay.", 0, "x"), (2, item, 0, "x"),
        (3, "Clean text about the quick brown fox.", 5, "x"), (4, None, 0, "x"), (5, "Say Tiny Item now, it is short", 0, "x"),
    ], "doc_id long, text string, n_chars int, hits string")
    bench = spark.createDataFrame([(10, item), (11, item), (7, "tiny item"), (None, "..."), (8, None)],
                                  "item_id long, text string")
    for part_chars in (10**6, 40):  # one pass, and several
        found = {r["doc_id"]: r["h"] for r in benchmarks.with_benchmark_hits(docs, bench, "h", part_chars=part_chars)
                 .collect()}
        assert {i: len(h["hit"]) for i, h in found.items()} == {1: 12, 2: 12, 3: 0, 4: 0, 5: 2}
        assert found[1]["items"] == ["10", "11"] and found[5]["items"] == ["7"]
    clean = {r["doc_id"]: r for r in benchmarks.decontaminate(docs, bench).collect()}
    assert clean[1]["text"] == "Own words here. . And quite a few more words of its own that stay."
    assert clean[1]["n_chars"] == len(clean[1]["text"]) and clean[3]["n_chars"] == 5
    assert set(clean) == {1, 3, 4, 5} and clean[4]["text"] is None
    assert benchmarks.decontaminate(docs, bench.limit(0)).count() == 5


# lines

def test_common_lines_are_removed_from_all_but_the_first_text(spark):
    rows = [(i, f"Shared  Banner\nOwn line number {i} of this text", "a") for i in range(6)]
    rows += [(6, "shared banner", "a"), (7, "shared banner", "b"), (8, None, None), (9, rows[0][1], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string")
    found = line_frequency.boilerplate_lines(docs, "host", few_documents=5, least_share=0.3)
    got = {r["doc_id"]: (r["removed"], r["depleted"]) for r in found.collect()}
    assert got[0] == got[7] == got[8] == ([], False)
    assert got[6] == ([0], True) and all(got[i] == ([0], False) for i in (1, 2, 3, 4, 5, 9))
    texts = docs.join(found.select("doc_id", "removed"), "doc_id").filter("doc_id = 3")
    assert texts.select(line_frequency.without_lines("text", "removed")).first()[0] == "Own line number 3 of this text"


def test_all_copies_of_a_page_count_and_one_keeps_its_lines(spark):
    page = "This page is gone\nGo back"
    rows = [(i % 7, page, "a") for i in range(20)] + [(None, page, "a"), (50, "Go back\nto the roots of it all", "a")]
    found = line_frequency.boilerplate_lines(
        spark.createDataFrame(rows * 3, "doc_id long, text string, host string"), "host").collect()
    assert Counter((tuple(r["removed"]), r["depleted"]) for r in found) == {
        ((), False): 1, ((0, 1), True): 62, ((0,), False): 3}


def test_common_lines_do_not_depend_on_the_size_of_the_host(spark):
    for size in (50, 2_000):  # a fifth of the documents hold a banner, one in 25 a short line
        rows = [(i, f"Own line {i}" + "\nBanner" * (i % 5 == 0) + "\nles." * (i % 25 == 1), "a") for i in range(size)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, host string")
        found = line_frequency.boilerplate_lines(docs, "host").filter("size(removed) > 0").collect()
        assert sorted(r["doc_id"] for r in found) == list(range(5, size, 5))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40))
def test_repeated_words_by_brute_force(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    held = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert line_frequency.repeated_words(words, 3) == len(held)


# licences

@pytest.mark.parametrize("text, labels", [
    ("This work is Licensed under the terms of the Apache License, Version 2.0.", ["apache", "apache-notice"]),
    ("licensed under an apache license", ["apache"]),
    ("Copyright (c) 2020 Some Invented Holder. All rights reserved", ["reserved"]),
    ("licensed under the GNU Lesser General Public License", ["gpl", "gpl-notice"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with fee", []),
    ("", []),
])
def test_notices_need_all_mandatory_words(text, labels):
    automata = [licenses.compile_template(*t) for t in licenses.TEMPLATES.items()]
    assert licenses.scan_text(text.encode(), automata)["labels"] == labels


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


@pytest.mark.parametrize("text, label, score", [
    (MIT, "mit-text", 1), (MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS"),
                           "mit-opening", 0.5),
    (ISC, "isc-text", 1), (re.sub(r", provided that.*?copies", "", ISC, flags=re.S), "0bsd-text", 1),
    (ISC.partition("THE")[0], "isc-opening", 0.5),
    (BSD, "bsd-2-text", 1), (BSD.partition("2.")[0], "bsd-opening", 0.5),
    (BSD.replace("THIS SOFTWARE IS", "3. Neither the name of the copyright holder nor the names of its contributors may be "
                 "used to endorse or promote products derived from this software without specific prior written permission. "
                 "THIS SOFTWARE IS"), "bsd-3-text", 1),
])
def test_short_licenses_need_their_full_wording(text, label, score):
    automata = [licenses.compile_template(*t) for t in licenses.TEMPLATES.items()]
    found = licenses.scan_text(f"Some text before. {text} And after.".encode(), automata)
    assert (found["labels"], found["score"]) == ([label], score)


def test_license_places_and_odd_texts(spark):
    automata = [licenses.compile_template("x", "a [b {any:2}] c")]
    find = lambda text: automata[0].find(text.encode().split())
    assert find("a c") == [(0, 1)] and find("a b q c") == [(0, 3)] and find("a b q r c") == [(0, 4)]
    assert find("a b c") == [] and find("a b q r s c") == [] and find("a q c") == [] and find("a a c a c") == [(1, 2), (3, 4)]
    found = licenses.scan_text(b"MIT license mit License, apache license", [])
    assert (found["n_base"], found["first_word"], found["last_word"]) == (3, 0, 4)
    assert odd_docs(spark).select(licenses.license_scan("text").alias("s")).filter("s.score = 0").count() == len(ODD)


# web archive

def test_archive_stores_payloads_once_and_gives_records_back(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u1", "same"), (3, "u3", "same"), (3, "u3", "same"), (2, None, None), (5, "u5", ""),
                                   (None, "u", "é")], "page_id long, url string, html string")
    folder = web_archive.write_archive(pages, f"{tmp_path}/archive", "2026-01-01T00:00:00Z")
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    records = web_archive.read_archive(spark, folder)
    rows = records.select(web_archive.record_field("head", "WARC-Type").alias("type"),
                          F.decode("payload", "utf-8").alias("html"), "head",
                          web_archive.record_bytes(F.col("head"), F.col("payload")).alias("record")).collect()
    assert Counter((r["type"], r["html"]) for r in rows) == Counter(
        {("response", "same"): 1, ("revisit", "same"): 2, ("response", ""): 1, ("revisit", ""): 1, ("response", "é"): 1})
    for r in rows:  # the block is as long as its head says
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        assert len(block) - 4 == int(re.search(rb"Content-Length: (\d+)", head)[1])
    assert web_archive.read_archive(spark, web_archive.write_archive(
        pages.limit(0), f"{tmp_path}/empty", "2026-01-01T00:00:00Z")).count() == 0


# near duplicates

def test_fingerprint_by_its_definition():
    for text in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint((text or "").encode()) == expected


def components_of(prints, radius):
    root = {int(p): int(p) for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for p in prints:
        for q in prints[np.bitwise_count(prints ^ p) <= radius]:
            a, b = find(int(p)), find(int(q))
            root[max(a, b)] = min(a, b)
    return {int(p): find(int(p)) for p in prints}


def test_links_join_all_close_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 150, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), False)) for _ in range(1_500)], np.uint64)
    prints = np.unique(np.concatenate((centres, centres[rng.integers(150, size=1_500)] ^ flips, np.zeros(1, np.uint64))))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    expected = components_of(prints, 4)
    for rows in (50_000, 100):  # whole groups, and groups in slices
        monkeypatch.setattr(simhash, "GROUP_ROWS", rows)
        found = connected_components(simhash.near_links(frame, 4)).collect()
        root = {r["node"] % 2**64: r["root"] % 2**64 for r in found}
        grouped, wanted = defaultdict(set), defaultdict(set)
        for p in map(int, prints):
            grouped[root.get(p, p)].add(p)
            wanted[expected[p]].add(p)
        assert sorted(map(sorted, grouped.values())) == sorted(map(sorted, wanted.values()))


def test_near_duplicates_of_odd_texts(spark):
    rows = simhash.near_duplicates(odd_docs(spark)).collect()
    assert len(rows) == len(ODD)
    got = Counter((r["doc_id"], r["component_id"]) for r in rows)
    assert got[(6, 6)] == 2 and got[(1, 1)] == got[(2, 1)] == got[(3, 1)] == 1
    assert simhash.near_duplicates(odd_docs(spark).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_contamination_digest(spark, small):
    found = benchmarks.document_contamination(spark, small)
    assert found.count() == spark.read.parquet(os.path.join(small, "documents.parquet")).count()
    clean = found.filter("NOT contaminated").select("items_sha256").distinct().collect()
    assert [r[0] for r in clean] == [hashlib.sha256(b"").hexdigest()]
