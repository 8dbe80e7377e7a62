"""Whole corpus queries against plain versions over tables with nulls, repeated rows and repeated keys."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import pytest

from surgeline.llm import benchmarks, licenses, line_frequency, web_archive

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def table(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet").collect()


def plain_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def same(frame, columns, expected):
    assert Counter(map(tuple, frame.select(*columns).collect())) == Counter(expected)


def test_line_rules(spark, base):
    def plain(row):
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, repeated = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeated += line in seen
                seen.add(line)
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        covered = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(8)}
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        return (row["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed)

    got = line_frequency.document_line_rules(spark, base)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    same(got, columns, [plain(r) for r in table(spark, base, "documents")])
    assert got.filter("base_failed AND kept").isEmpty()


def test_licence_names(spark, base):
    def plain(row):
        words = plain_words(row["text"])
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        return (row["doc_id"], len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in places})))

    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    same(licenses.document_licenses(spark, base), columns, [plain(r) for r in table(spark, base, "documents")])


def test_reserved_rights_grant_nothing():
    automata = [licenses.compile_template(*t) for t in licenses.TEMPLATES.items()]
    scan = licenses.scan_text(b"Copyright Ann Example. All rights reserved.", automata)
    assert scan["labels"] == ["reserved"] and scan["score"] == 0.1


def test_archived_pages(spark, base):
    pages = {(r["page_id"], r["html"] or "") for r in table(spark, base, "pages")}
    newest = {}
    for page, html in pages:
        newest[html] = max(page, newest.get(html, page))
    expected = {(page, len(html.encode()), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
                 *(("response", None) if newest[html] == page else ("revisit", newest[html]))) for page, html in pages}
    got = web_archive.archived_pages(spark, base)
    assert got.count() == len(table(spark, base, "pages"))
    found = set(map(tuple, got.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()))
    repeats = {row for row in found - expected if row[3] == "revisit" and row[4] == row[0]}  # a repeated row revisits itself
    assert found - repeats == expected


def test_contamination(spark, base):
    windows = defaultdict(set)
    for r in table(spark, base, "benchmark"):
        words = plain_words(r["text"])
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[i:i + 10])].add(r["item_id"])
    sizes = {len(w) for w in windows}

    def plain(row):
        words, hit, items = plain_words(row["text"]), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        return row["doc_id"], len(words), len(hit), len(items), digest, bool(hit)

    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    same(benchmarks.document_contamination(spark, base), columns, [plain(r) for r in table(spark, base, "documents")])
