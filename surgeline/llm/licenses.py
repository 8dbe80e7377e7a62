"""Licence notices in texts, by templates with optional and replaceable parts.

A template is the wording of a notice.  ``[words]`` may be missing and
``{name:n}`` stands for one to n words of any kind, such as a holder's name.
It compiles to an automaton over words that accepts a passage only if all
mandatory words are there, in order and exactly.  The automaton runs only on
texts that hold the template's longest run of mandatory words.

A text that quotes a whole notice scores 1, any other 0, or 0.5 if it names a
licence or opens like one.  Several licences share their opening sentence, so
that alone does not tell which it is.  Null and empty texts have no words and
no labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.texts import plain_words, read_corpus, slices, utf8

#: Names of licences, and the label each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: End of the labels of opening sentences.
OPENING = "-opening"

#: The label of a notice that grants nothing.
RESERVED = "reserved"

_MIT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files [{name:4}] to deal in [{name:3}] software without restriction")
_ISC = ("permission to use copy modify and or distribute this software for any purpose with or without fee "
        "is hereby granted")
_ISC_DISCLAIMER = (
    " the software is provided as is and {author:12} disclaims all warranties with regard to this software including "
    "all implied warranties of merchantability and fitness in no event shall {author:12} be liable for any special "
    "direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
    "whether in an action of contract negligence or other tortious action arising out of or in connection with the use "
    "or performance of this software")
_BSD = ("redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met")
_BSD_CONDITIONS = (
    " [{number:1}] redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer [{number:1}] redistributions in binary form must reproduce the above copyright notice this "
    "list of conditions and the following disclaimer in the documentation and or other materials provided with the "
    "distribution")
_BSD_NAMES = (
    " [{number:1}] neither the name of {holder:12} nor the names of {contributors:3} may be used to endorse or promote "
    "products derived from this software without specific prior written permission")
_BSD_DISCLAIMER = (
    " this software is provided by {holder:12} as is and any express or implied warranties including but not limited to "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
    "{holder:12} be liable for any direct indirect incidental special exemplary or consequential damages including but "
    "not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence or "
    "otherwise arising in any way out of the use of this software even if advised of the possibility of such damage")

#: Wording of common notices, of short licences and of their opening sentences.
TEMPLATES = {
    "apache-notice": "licensed under the [terms of the] apache license [version {version:3}]",
    "gpl-notice": "licensed under the [terms of the] gnu [{variant:1}] general public license [version {version:2}]",
    "gpl-grant": "you can redistribute it and or modify it under the terms of the gnu [{variant:1}] general public "
                 "license as published by the free software foundation",
    "mit-notice": "[{verb:1}] under the [terms of the] mit license",
    "mit-text": _MIT + " including without limitation the rights to use copy modify merge publish distribute sublicense "
                "and or sell copies of the software and to permit persons to whom the software is furnished to do so "
                "subject to the following conditions the above copyright notice and this permission notice [including "
                "the next paragraph] shall be included in all copies or substantial portions of the software the "
                "software is provided as is without warranty of any kind express or implied including but not limited "
                "to the warranties of merchantability fitness for a particular purpose and noninfringement in no event "
                "shall {holder:12} be liable for any claim damages or other liability whether in an action of contract "
                "tort or otherwise arising from out of or in connection with the software or the use or other dealings "
                "in the software",
    "mit-opening": _MIT,
    "isc-text": _ISC.replace("and or", "and [or]") + " provided that the above copyright notice and this permission "
                "notice appear in all copies" + _ISC_DISCLAIMER,
    "0bsd-text": _ISC + _ISC_DISCLAIMER,
    "isc-opening": _ISC,
    "bsd-2-text": _BSD + _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-text": _BSD + _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-opening": _BSD,
    "cc-notice": "licensed under [a] [the] [creative commons] cc by [{terms:2}] {version:2}",
    "cc-long-notice": "licensed under [a] [the] creative commons attribution [{terms:4}] {version:2} [international] "
                      "license",
    RESERVED: "[copyright {holder:8}] all rights reserved",
}


@dataclass(frozen=True)
class Automaton:
    """``steps[s]``: (word or None for any, next state) pairs; ``closed[s]``: states reached from s without a word."""

    label: str
    anchor: bytes
    steps: tuple[tuple[tuple[bytes | None, int], ...], ...]
    closed: tuple[frozenset[int], ...]
    final: int

    def find(self, words: list[bytes]) -> list[tuple[int, int]]:
        """First and last word of the shortest passages accepted, one for each place where one ends."""
        found, active = [], {}
        for i, word in enumerate(words):
            for state in self.closed[0]:
                active.setdefault(state, i)
            following: dict[int, int] = {}
            for state, start in active.items():
                for expected, target in self.steps[state]:
                    if expected is None or expected == word:
                        for reached in self.closed[target]:
                            following[reached] = max(start, following.get(reached, -1))
            if self.final in following:
                found.append((following.pop(self.final), i))
            active = following
        return found


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one template; optional parts may hold replaceable ones but not each other."""
    steps: list[list[tuple[bytes | None, int]]] = [[]]
    free: list[set[int]] = [set()]
    runs, opened = [[]], None

    def grow() -> int:
        steps.append([])
        free.append(set())
        return len(steps) - 1

    for token in re.findall(r"\[|\]|\{\w+:\d+\}|\w+", template):
        if token == "[":
            opened = len(steps) - 1
        elif token == "]":
            free[opened].add(len(steps) - 1)
            opened = None
        elif token[0] == "{":
            first = len(steps) - 1
            for _ in range(int(token[:-1].rpartition(":")[2])):
                last = len(steps) - 1
                steps[last].append((None, grow()))
            for state in range(first + 1, len(steps) - 1):
                free[state].add(len(steps) - 1)
        else:
            last = len(steps) - 1
            steps[last].append((token.encode(), grow()))
        if opened is None and token.isalnum():
            runs[-1].append(token)
        else:
            runs.append([])

    def closure(state: int) -> frozenset[int]:
        reached, todo = {state}, [state]
        while todo:
            new = free[todo.pop()] - reached
            reached |= new
            todo += new
        return frozenset(reached)

    anchor = " ".join(max(runs, key=lambda run: len(" ".join(run))))
    return Automaton(label, f" {anchor} ".encode(), tuple(map(tuple, steps)),
                     tuple(closure(s) for s in range(len(steps))), len(steps) - 1)


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """Numbers of the words at which ``phrase`` starts, in words joined and enclosed by single spaces."""
    found, word, seen, at = [], 0, 0, joined.find(phrase)
    while at >= 0:
        word += joined.count(b" ", seen, at)
        seen = at
        found.append(word)
        at = joined.find(phrase, at + 1)
    return found


def scan_text(text: bytes, automata: list[Automaton]) -> dict:
    """Places of licence names and notices in one text."""
    words = plain_words(text)
    joined = b" %b " % b" ".join(words)
    named = {phrase: _places(joined, f" {phrase} ".encode()) for phrase in PHRASES} if b" license " in joined else {}
    places = [i for found in named.values() for i in found]
    base = sorted({PHRASES[phrase] for phrase, found in named.items() if found})
    if b"\xe2\x80" in joined:  # typographic quotes are no part of a word
        joined = joined.replace(b"\xe2\x80\x9c", b"").replace(b"\xe2\x80\x9d", b"")
        words = joined[1:-1].split(b" ")
    notices = [{"label": a.label, "first_word": i, "last_word": j}
               for a in automata if a.anchor in joined for i, j in a.find(words)]
    whole = {n["first_word"] for n in notices if not n["label"].endswith(OPENING)}
    notices = [n for n in notices if not n["label"].endswith(OPENING) or n["first_word"] not in whole]
    labels = {n["label"] for n in notices} - {RESERVED}
    granted = any(not label.endswith(OPENING) for label in labels)
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": base,
            "labels": sorted({*base, *(n["label"] for n in notices)}), "notices": notices,
            "score": 1.0 if granted else 0.5 if base or labels else 0.1 if notices else 0.0}


def license_scan(text: Column | str, templates: dict[str, str] | None = None) -> Column:
    """Struct of all licence names and notices in a text; ``notices`` holds the words that each covers."""
    automata = [compile_template(*t) for t in (TEMPLATES if templates is None else templates).items()]
    notice = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
                      ("labels", pa.list_(pa.string())), ("notices", pa.list_(notice)), ("score", pa.float64())])

    @F.arrow_udf("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:array<string>,"
                 "labels:array<string>,notices:array<struct<label:string,first_word:long,last_word:long>>,score:double>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slices(texts):
            yield pa.array([scan_text(t or b"", automata) for t in utf8(part)], kind)

    return scan(text)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    docs = read_corpus(spark, base_dir, "documents")
    return (docs.select("doc_id", license_scan("text").alias("s"))
            .select("doc_id", "s.n_words", "s.n_base", "s.first_word", "s.last_word",
                    F.array_join("s.base_labels", ",").alias("base_labels"), F.array_join("s.labels", ",").alias("labels"),
                    "s.score"))
