"""Toxic texts by subword embeddings.

A word is the average of the vectors of its character n-grams, a text the
average of its words, and a linear softmax tells toxic texts from clean ones.
Vectors and softmax are learned together.  Misspelled or inflected insults
share n-grams with known ones and so are caught unseen.  One insult makes a
text of thousands of words toxic, so a word weighs more in the average the
more toxic it is.

A null or empty text has no words and scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.subwords import ngram_features
from surgeline.llm.texts import is_held_out, labelled_sample, lower_utf8, plain_words, read_corpus, slices

#: Letters of the n-grams.
SIZES = (3, 5, 7)
BUCKETS = 1 << 17
#: How strongly toxic words outweigh others in the average of a text.
SHARP = 10.0
#: Words whose score a Python worker remembers.
MAX_WORDS = 150_000


@dataclass(frozen=True)
class ToxicityModel:
    """``ngrams``: what each n-gram adds to the margin of toxic over clean."""

    ngrams: np.ndarray
    bias: float

    def word_margins(self, words: list[bytes]) -> np.ndarray:
        word, ids = ngram_features(words, SIZES, BUCKETS)
        total = np.bincount(word, self.ngrams[ids], len(words))
        return total / np.maximum(np.bincount(word, minlength=len(words)), 1)


def _weights(margins: np.ndarray, starts: np.ndarray, text: np.ndarray, sharp: float) -> np.ndarray:
    """Each word's weight in the average of its text, by its margin; a text's weights add up to 1."""
    weight = np.exp(sharp * (margins - np.maximum.reduceat(margins, starts)[text]))
    return weight / np.add.reduceat(weight, starts)[text]


def fit_toxicity(texts: list[list[bytes]], labels: np.ndarray, dims: int = 8, steps: int = 60,
                 rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Learn n-gram vectors and softmax jointly by Adam.

    Every text needs a word.  The weights of a text's words start out equal
    and shift to the most toxic ones as learning goes on.
    """
    rng = np.random.default_rng(seed)
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
    n = len(vocabulary)
    flat = np.fromiter((vocabulary[w] for t in texts for w in t), np.int64)
    lengths = np.array([len(t) for t in texts])
    text, starts = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths) - lengths
    word, ids = ngram_features(list(vocabulary), SIZES, BUCKETS)
    used, ids = np.unique(ids, return_inverse=True)
    share = 1 / np.maximum(np.bincount(word, minlength=n), 1)
    params = {"vectors": rng.normal(0, 0.1, (len(used), dims)), "softmax": rng.normal(0, 0.5, (dims, 2)),
              "bias": np.zeros(2)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    for step in range(1, steps + 1):
        vectors, softmax = params["vectors"], params["softmax"]
        pull = softmax[:, 1] - softmax[:, 0]
        margin = (np.bincount(word, (vectors @ pull)[ids], n) * share)[flat]
        weight = _weights(margin, starts, text, SHARP * (step / steps) ** 2)
        total = np.add.reduceat(weight * margin, starts) + params["bias"][1] - params["bias"][0]
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels) / len(labels)
        by_word = np.bincount(flat, weight * error[text], n) * share
        by_gram = np.bincount(ids, by_word[word], len(used))
        inner = vectors.T @ by_gram
        grads = {"vectors": np.outer(by_gram, pull), "softmax": np.stack([-inner, inner], 1),
                 "bias": np.array([-error.sum(), error.sum()])}
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            params[k] = params[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    ngrams = np.zeros(BUCKETS, np.float32)
    ngrams[used] = params["vectors"] @ (params["softmax"][:, 1] - params["softmax"][:, 0])
    return ToxicityModel(ngrams, float(params["bias"][1] - params["bias"][0]))


def score_texts(model: ToxicityModel, texts: list[list[bytes]], known: dict[bytes, float]) -> np.ndarray:
    """Chance of being toxic of each text, given as words; ``known`` remembers word margins."""
    scores = np.zeros(len(texts))
    words = set().union(*texts)
    if not words:
        return scores
    new = [w for w in words if w not in known]
    if len(known) + len(new) > MAX_WORDS:
        known.clear()
        new = list(words)
    known.update(zip(new, model.word_margins(new).tolist()))
    margin = np.fromiter((known[w] for t in texts for w in t), float)
    lengths = np.array([len(t) for t in texts if t])
    text, starts = np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths) - lengths
    total = np.add.reduceat(_weights(margin, starts, text, SHARP) * margin, starts) + model.bias
    scores[[bool(t) for t in texts]] = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
    return scores


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2_500,
                   max_chars: int = 20_000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class, up to ``max_chars`` long.

    Without a labelled text of either class the model knows nothing and
    calls every text clean.
    """
    rows = labelled_sample(docs, labels, "toxic", per_class, max_chars).collect()
    pairs = sorted((plain_words(r["text"].lower().encode()), r["label"]) for r in rows)
    pairs = [(words, label) for words, label in pairs if words]
    if len({label for _, label in pairs}) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -50.0)
    return fit_toxicity([words for words, _ in pairs], np.array([label for _, label in pairs], float))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """Chance (0 to 1) that a text is toxic, read as a whole."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, float] = {}
        for part in slices(texts):
            yield pa.array(score_texts(shared.value, [plain_words(t or b"") for t in lower_utf8(part)], known))

    return score(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: its score and whether it is called toxic."""
    docs = read_corpus(spark, base_dir, "documents")
    model = train_toxicity(docs, read_corpus(spark, base_dir, "labels"))
    return (docs.select("doc_id", is_held_out("doc_id").alias("held_out"),
                        toxicity_score(spark, model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
