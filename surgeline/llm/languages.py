"""The language of each word in mixed texts, by a linear-chain conditional random field.

A word speaks for a language by its affixes and other character n-grams and,
if it is common, by its entry in a learned lexicon.  Learned transitions say
how rarely the language changes from word to word.  The forward-backward
algorithm weighs both over the whole text, so a word that many languages
share takes the language of its surroundings.  A text's language is that of
most of its words.

Texts without a letter, and null texts, have no language: ``und``, score 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.llm.subwords import ngram_features
from surgeline.llm.texts import is_held_out, lower_utf8, plain_words, read_corpus, slices

SIZES = (2, 3, 4)
BUCKETS = 1 << 16
#: Words whose features a Python worker remembers.
MAX_WORDS = 150_000
#: Words times languages in one forward-backward pass.
PASS_CELLS = 4_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Weights for each language: of n-grams, of words in the lexicon, and of each change of language."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    lexicon: dict[bytes, int]
    entries: np.ndarray
    changes: np.ndarray

    def word_weights(self, words: list[bytes]) -> np.ndarray:
        word, ids = ngram_features(words, SIZES, BUCKETS)
        count = np.maximum(np.bincount(word, minlength=len(words)), 1)
        weights = np.stack([np.bincount(word, self.ngrams[ids, k], len(words)) / count
                            for k in range(len(self.languages))], 1)
        return weights + self.entries[[self.lexicon.get(w, -1) for w in words]]


def marginals(weights: np.ndarray, lengths: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each language for each word, and the expected number of each change of language.

    ``weights`` holds the words of all texts, one text after another; every
    text has a word.  Texts go through the chain side by side, longest first.
    """
    k = weights.shape[1]
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")  # texts that have a t-th word
    emit = np.exp(weights - weights.max(1, keepdims=True))
    step = np.exp(changes)
    forward = np.empty_like(emit)
    state = np.full((len(sizes), k), 1 / k)
    for t, n in enumerate(alive.tolist()):
        at = starts[:n] + t
        state = (state[:n] @ step if t else state[:n]) * emit[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    expected = np.zeros((k, k))
    chance = np.empty_like(emit)
    back = np.ones((len(sizes), k))
    for t in range(len(alive) - 1, -1, -1):
        n = int(alive[t])
        at = starts[:n] + t
        here = forward[at] * back[:n]
        chance[at] = here / here.sum(1, keepdims=True)
        if t:
            ahead = emit[at] * back[:n]
            before = forward[at - 1]
            back[:n] = ahead @ step.T
            norm = (before * back[:n]).sum(1, keepdims=True)
            expected += step * ((before / norm).T @ ahead)
            back[:n] /= back[:n].sum(1, keepdims=True)
    return chance, expected


def _mixed(texts: list[list[bytes]], labels: list[int], rng: np.random.Generator, count: int,
           words: int) -> tuple[list[list[bytes]], list[list[int]]]:
    """Code-switched training texts: stretches of labelled texts put together, with a label for each word."""
    found, tags = [], []
    for _ in range(count):
        text: list[bytes] = []
        tag: list[int] = []
        while len(text) < words:
            i = int(rng.integers(len(texts)))
            start, size = int(rng.integers(len(texts[i]))), int(rng.integers(3, words))
            part = texts[i][start:start + size]
            text += part
            tag += [labels[i]] * len(part)
        found.append(text[:words])
        tags.append(tag[:words])
    return found, tags


def fit_languages(texts: list[list[bytes]], labels: list[str], mixed: int = 6_000, words: int = 40, steps: int = 60,
                  rate: float = 0.2, seed: int = 5) -> LanguageModel:
    """Learn from texts of one language each, all with words, by following the likelihood's gradient with Adam.

    Beyond a hundred languages there are more than ``mixed`` training texts,
    so that each language still has its share.
    """
    languages = tuple(sorted(set(labels)))
    k = len(languages)
    rng = np.random.default_rng(seed)
    by_language: dict[str, list[list[bytes]]] = {x: [] for x in languages}
    for text, name in zip(texts, labels):
        by_language[name].append(text)
    even = [(t, i) for i, own in enumerate(by_language.values())
            for t in (own * (-(-400 // len(own))))[:max(400, len(own))]]
    mixes, tags = _mixed([t for t, _ in even], [i for _, i in even], rng, max(mixed, 60 * k), words)
    common = [w for w, n in Counter(w for t in mixes for w in t).most_common(max(5_000, 50 * k)) if n > 4]
    lexicon = {w: i for i, w in enumerate(common)}
    total = len(mixes) * words
    seen = np.zeros((k, k))
    parts = []
    size = max(1, PASS_CELLS // (words * k))
    for at in range(0, len(mixes), size):
        vocabulary: dict[bytes, int] = {}
        flat = np.array([vocabulary.setdefault(w, len(vocabulary)) for t in mixes[at:at + size] for w in t])
        gold = np.array(tags[at:at + size])
        seen += np.bincount((gold[:, :-1] * k + gold[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
        word, ids = ngram_features(list(vocabulary), SIZES, BUCKETS)
        share = 1 / np.maximum(np.bincount(word, minlength=len(vocabulary)), 1)
        entry = np.array([lexicon.get(w, len(lexicon)) for w in vocabulary])
        parts.append((flat, gold.ravel(), word, ids, share, entry))
    params = [np.zeros((BUCKETS, k)), np.zeros((len(lexicon) + 1, k)), np.zeros((k, k))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for i in range(1, steps + 1):
        ngrams, entries, changes = params
        grads = [np.zeros_like(ngrams), np.zeros_like(entries), -seen / total]
        for flat, gold, word, ids, share, entry in parts:
            n = len(entry)
            weights = np.stack([np.bincount(word, ngrams[ids, c], n) * share for c in range(k)], 1) + entries[entry]
            chance, expected = marginals(weights[flat], np.full(len(flat) // words, words), changes)
            chance[np.arange(len(flat)), gold] -= 1
            for c in range(k):
                error = np.bincount(flat, chance[:, c], n) / total
                grads[0][:, c] += np.bincount(ids, (error * share)[word], BUCKETS)
                grads[1][:, c] += np.bincount(entry, error, len(lexicon) + 1)
            grads[2] += expected / total
        grads[1][-1] = 0  # words outside the lexicon have no entry
        for p, (m, v), g in zip(params, moments, grads):
            m += 0.1 * (g + 1e-7 * p - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** i)) / (np.sqrt(v / (1 - 0.99 ** i)) + 1e-8)
    return LanguageModel(languages, params[0], lexicon, params[1], params[2])


def text_languages(model: LanguageModel, texts: list[list[bytes]],
                   known: dict[bytes, int], weights: list[np.ndarray]) -> np.ndarray:
    """Share of each language in each text's words; every text has a word.

    ``known`` and ``weights`` remember the words seen so far.
    """
    words = set().union(*texts)
    if len(known) + len(words) > MAX_WORDS:
        known.clear()
        weights.clear()
    new = [w for w in words if w not in known]
    known.update(zip(new, range(len(known), len(known) + len(new))))
    weights[:] = [np.concatenate([*weights, model.word_weights(new).astype(np.float32)])]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.fromiter((known[w] for t in texts for w in t), np.int64, int(lengths.sum()))
    chance, _ = marginals(weights[0][flat], lengths, model.changes.astype(np.float32))
    return np.add.reduceat(chance, np.cumsum(lengths) - lengths) / lengths[:, None]


def train_languages(docs: DataFrame, per_language: int = 400, max_chars: int = 20_000) -> LanguageModel | None:
    """Fit on ``per_language`` texts of every language that a document names.

    Of a long text only the first ``max_chars`` characters from its first
    letter on are read, and fewer from a hundred languages on, so the sample
    fits in memory.  Held-out documents are never learned from.  Without
    labelled texts there is no model.
    """
    usable = (docs.filter(F.col("lang").isNotNull() & ~is_held_out("doc_id") & F.col("text").rlike(r"\p{L}"))
              .select("doc_id", "lang"))
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (usable.withColumn("n", F.row_number().over(drawn)).filter(F.col("n") <= per_language)
              .select("doc_id", "lang").distinct())
    languages = usable.agg(F.count_distinct("lang")).first()[0]
    stretch = rf"(?s)\p{{L}}.{{0,{max(max_chars // max(languages // 50, 1), 1) - 1}}}"
    found = (docs.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"])
             .select("lang", F.regexp_extract("text", stretch, 0).alias("text")).filter("text != ''").collect())
    same: dict[bytes, bytes] = {}  # one object for each different word
    rows = sorted(([same.setdefault(w, w) for w in plain_words(r["text"].lower().encode())], r["lang"]) for r in found)
    return fit_languages([w for w, _ in rows], [name for _, name in rows]) if rows else None


def text_language(spark: SparkSession, model: LanguageModel | None, text: Column | str) -> Column:
    """Struct of the ``language`` of most of a text's words and the share of it, ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def label(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = shared.value, {}
        weights: list[np.ndarray] = []
        languages = np.array(model.languages if model else ["und"], object)
        most = PASS_CELLS // max(len(languages), 4)  # words in one pass; a longer text takes several
        for column in texts:
            shares = np.zeros((len(column), len(languages)))
            waiting: list[tuple[int, list[bytes]]] = []
            size = 0
            rows = (x for part in slices([column]) for x in zip(part.to_pylist(), lower_utf8(part)))
            for i, (raw, lower) in enumerate(rows):
                words = plain_words(lower) if model and raw and any(map(str.isalpha, raw)) else []
                for start in range(0, max(len(words), 1), most):
                    if words:
                        waiting.append((i, words[start:start + most]))
                        size += len(waiting[-1][1])
                    if waiting and (size >= most or i == len(column) - 1):
                        found = text_languages(model, [part for _, part in waiting], known, weights)
                        np.add.at(shares, [i for i, _ in waiting], found * [[len(part)] for _, part in waiting])
                        waiting, size = [], 0
            total = shares.sum(1)
            names = np.where(total > 0, languages[shares.argmax(1)], "und")
            scores = shares.max(1) / np.where(total > 0, total, 1)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))],
                                             ["language", "score"])

    return label(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    docs = read_corpus(spark, base_dir, "documents")
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"),
                        text_language(spark, train_languages(docs), "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
