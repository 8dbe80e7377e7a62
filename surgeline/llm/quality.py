"""Text quality by a sparse ensemble of rules.

Small boosted trees are grown over statistics of labelled texts.  Every path
from a root to a node is a rule, a conjunction of conditions such as
``symbols > 0.03 and words > 40``.  A lasso-penalised logistic regression
gives most rules the weight zero, and the few that remain become one Spark
column expression over the statistics, readable and cheap.

A null text counts as empty; an empty text has zeros for all statistics.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeline.llm.texts import is_held_out, labelled_sample, read_corpus, slices, utf8

STATISTICS = ("words", "word_length", "symbols", "symbol_share", "pipes", "exclamations", "exclamation_share",
              "capitals", "capital_share", "digit_share", "repeats", "repeat_share", "distinct_share",
              "line_words", "repeated_lines")

Condition = tuple[str, bool, float]  # statistic, above (else at most), threshold


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    weight: float


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float


def statistics(text: bytes) -> tuple[float, ...]:
    """The values of STATISTICS for one text."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(text)
    without = lambda chars: size - len(text.translate(None, chars))
    symbols, exclamations = without(b"#*$%&<>~^=+{}[]\\"), text.count(b"!")
    capitals = without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    repeats = sum(map(operator.eq, words, words[1:]))
    lines = [x for x in text.split(b"\n") if x]
    return (float(n), sum(map(len, words)) / n, float(symbols), symbols / size, text.count(b"|") / n,
            float(exclamations), exclamations / n, float(capitals), capitals / size, without(b"0123456789") / size,
            float(repeats), repeats / n, len(set(words)) / n, n / max(len(lines), 1),
            1 - len(set(lines)) / max(len(lines), 1))


@F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS]))
def text_statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in slices(texts):
        table = np.array([statistics(t or b"") for t in utf8(part)], float).reshape(-1, len(STATISTICS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in table.T.copy()], list(STATISTICS))


def _grow(cuts: list[np.ndarray], bins: np.ndarray, target: np.ndarray, rows: np.ndarray,
          depth: int, path: tuple, paths: list, fitted: np.ndarray) -> None:
    """Grow one regression tree over binned statistics; collects the path to every node."""
    fitted[rows] = target[rows].mean()
    if path:
        paths.append(path)
    if depth == 0 or len(rows) < 20:
        return
    best = (1e-9, 0, 0)
    total, n = target[rows].sum(), len(rows)
    for f, cut in enumerate(cuts):
        if not len(cut):
            continue
        count = np.cumsum(np.bincount(bins[rows, f], minlength=len(cut) + 1))[:-1]
        part = np.cumsum(np.bincount(bins[rows, f], target[rows], len(cut) + 1))[:-1]
        fits = (count >= 5) & (n - count >= 5)
        gain = np.where(fits, part ** 2 / np.maximum(count, 1) + (total - part) ** 2 / np.maximum(n - count, 1)
                        - total ** 2 / n, 0)
        k = int(gain.argmax())
        best = max(best, (float(gain[k]), f, k))
    gain, f, k = best
    if gain <= 1e-9:
        return
    above = bins[rows, f] > k
    for side in (True, False):
        _grow(cuts, bins, target, rows[above == side], depth - 1,
              (*path, (STATISTICS[f], side, float(cuts[f][k]))), paths, fitted)


def _holds(conditions: tuple[Condition, ...], values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(values[:, STATISTICS.index(name)] > at) == above for name, above, at in conditions])


def fit_rules(values: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3,
              penalty: float = 2e-3, steps: int = 600, seed: int = 11) -> RuleEnsemble:
    """Rules from boosted trees over ``values`` (a column for each statistic), weighted by lasso."""
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 65)[1:-1], method="lower")) for c in values.T]
    bins = np.stack([np.searchsorted(cut, c, "left") for cut, c in zip(cuts, values.T)], 1)
    paths: list = []
    margin = np.zeros(len(labels))
    for _ in range(trees):
        residual = labels - 1 / (1 + np.exp(-margin))
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        fitted = np.zeros(len(labels))
        if len(rows):
            _grow(cuts, bins, residual, rows, depth, (), paths, fitted)
        margin += 2 * fitted
    paths = list(dict.fromkeys(paths))
    if not paths:
        share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
        return RuleEnsemble((), float(np.log(share / (1 - share))))
    held = np.stack([_holds(p, values) for p in paths], 1).astype(np.float32)
    centre, spread = held.mean(0), held.std(0) + 1e-3
    scaled = (held - centre) / spread
    step = 4 * len(labels) / np.linalg.norm(scaled, 2) ** 2
    weights = ahead = np.zeros(len(paths))
    intercept, pace = 0.0, 1.0
    for _ in range(steps):  # accelerated proximal gradient
        error = 1 / (1 + np.exp(-(scaled @ ahead + intercept))) - labels
        moved = ahead - step * (scaled.T @ error) / len(labels)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        intercept -= 2 * error.mean()
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    raw = weights / spread
    return RuleEnsemble(tuple(Rule(p, float(w)) for p, w in zip(paths, raw) if w),
                        float(intercept - (raw * centre).sum()))


def rule_score(model: RuleEnsemble, stats: Column) -> Column:
    """The ensemble as one column expression over a struct of statistics: 0 (poor) to 1 (good)."""
    def condition(name: str, above: bool, at: float) -> Column:
        return stats[name] > F.lit(at) if above else stats[name] <= F.lit(at)

    terms = [F.when(reduce(operator.and_, [condition(*c) for c in rule.conditions]), F.lit(rule.weight))
             .otherwise(F.lit(0.0)) for rule in model.rules]
    return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(model.intercept))))


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 10_000,
                  max_chars: int = 200_000) -> RuleEnsemble:
    """Fit on the statistics of at most ``per_class`` labelled texts of each class, up to ``max_chars`` long.

    Without labels every text scores one half.
    """
    rows = (labelled_sample(docs, labels, "quality", per_class, max_chars)
            .select(text_statistics("text").alias("s"), "label").select("s.*", "label").collect())
    if not rows:
        return RuleEnsemble((), 0.0)
    table = np.array(sorted(tuple(r) for r in rows), float)
    return fit_rules(table[:, :-1], table[:, -1])


def with_quality(docs: DataFrame, model: RuleEnsemble, score: str = "score") -> DataFrame:
    """``docs`` with a quality score; all other columns stay."""
    stats = "_text_statistics"
    return (docs.withColumn(stats, text_statistics("text"))
            .withColumn(score, rule_score(model, F.col(stats))).drop(stats))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: its score and whether it is called good."""
    docs = read_corpus(spark, base_dir, "documents")
    model = train_quality(docs, read_corpus(spark, base_dir, "labels"))
    scored = with_quality(docs.select("doc_id", "text", is_held_out("doc_id").alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
