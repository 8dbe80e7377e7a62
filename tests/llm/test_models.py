"""Learned operators: accuracy on held-out documents, and odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surgeline.llm import languages, quality, toxicity
from surgeline.llm.subwords import ngram_features
from surgeline.llm.texts import labelled_sample


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def accuracy(found, truth, predicted, actual):
    """Share of held-out documents predicted right."""
    both = found.filter("held_out").join(truth, "doc_id").filter(F.col(actual).isNotNull())
    return both.agg(F.avg((F.col(predicted) == F.col(actual)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, medium):
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    assert accuracy(quality.document_quality(spark, medium), labels, "predicted", "quality") > 0.95
    assert accuracy(languages.document_languages(spark, medium), docs, "lang_pred", "lang") > 0.97


def test_held_out_toxic_texts_are_found(spark, data_root):
    large = os.path.join(data_root, "sf0.1")  # smaller tables hold out too few toxic texts to tell
    labels = spark.read.parquet(os.path.join(large, "labels.parquet"))
    found = toxicity.document_toxicity(spark, large).filter("held_out").join(labels, "doc_id")
    toxic, called, right = found.agg(F.sum("toxic"), F.sum("predicted"), F.sum(F.col("toxic") * F.col("predicted"))).first()
    assert toxic > 50 and right / toxic > 0.8 and right / called > 0.75


def test_misspelled_insults_are_caught():
    # Invented texts; "grumblex" stands for an insult.
    rng = np.random.default_rng(1)
    clean = [[b"word%d" % i for i in rng.integers(0, 300, 40)] for _ in range(200)]
    toxic = [t[:20] + [b"grumblex"] + t[20:] for t in clean[:60]]
    model = toxicity.fit_toxicity(clean[60:] + toxic, np.array([0] * 140 + [1] * 60, float))
    scores = toxicity.score_texts(model, [clean[0], clean[0] + [b"grumblexx"], clean[1] + [b"grumblez"], []], {})
    assert scores[0] < 0.5 < min(scores[1:3]) and scores[3] == 0


def test_rules_become_one_expression(spark):
    rng = np.random.default_rng(2)
    values = rng.random((800, len(quality.STATISTICS)))
    labels = ((values[:, 2] <= 0.6) | (values[:, 0] > 0.9)).astype(float)
    model = quality.fit_rules(values, labels)
    frame = spark.createDataFrame([tuple(map(float, v)) for v in values], list(quality.STATISTICS))
    scores = np.array([r[0] for r in frame.select(quality.rule_score(model, F.struct("*"))).collect()])
    assert ((scores > 0.5) == labels).mean() > 0.97 and 0 < len(model.rules) < 120


def test_words_of_mixed_text_get_their_own_language():
    rng = np.random.default_rng(4)
    word = lambda letters: bytes(rng.choice(list(letters), 5).tolist())
    texts = [[word(letters) for _ in range(60)] for letters in (b"abcde", b"vwxyz") for _ in range(40)]
    model = languages.fit_languages(texts, ["aa"] * 40 + ["vv"] * 40, mixed=300, steps=30)
    mixed = texts[0][:10] + texts[50][:10] + texts[1][:10]
    chance, _ = languages.marginals(model.word_weights(mixed), np.array([30]), model.changes)
    assert (chance.argmax(1) == [0] * 10 + [1] * 10 + [0] * 10).all()


def test_every_labelled_language_is_learned(spark, monkeypatch):
    # Invented languages of one word each; the last has only texts of over 20,000 characters.
    names = [f"x{i:02}" for i in range(53)]
    rows = [(100 * i + j, f"{name} " * (9_000 if name == names[-1] else 30), name)
            for i, name in enumerate(names) for j in range(20 if i < 50 else 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    monkeypatch.setattr(languages, "fit_languages", lambda texts, labels: list(zip(texts, labels)))
    learned = languages.train_languages(docs)
    assert {name for _, name in learned} == set(names)
    assert all(set(text) == {name.encode()} for text, name in learned)


def test_long_texts_take_several_passes(spark, monkeypatch):
    model = languages.fit_languages([[b"aa", b"ab", b"ba"] * 5, [b"yy", b"yz", b"zy"] * 5], ["aa", "yy"], 100, steps=20)
    docs = spark.createDataFrame([("aa ab ba " * 20 + "yy yz " * 40,), ("",), ("ab",)], "text string").coalesce(1)
    for cells in (4_000, 100):  # the first text in one pass, and in six
        monkeypatch.setattr(languages, "PASS_CELLS", cells)
        found = [r[0] for r in docs.select(languages.text_language(spark, model, "text")).collect()]
        assert [r["language"] for r in found] == ["yy", "und", "aa"] and 0.5 < found[0]["score"] < 0.65


def test_marginals_by_enumeration():
    rng = np.random.default_rng(6)
    weights, changes = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    chance, expected = languages.marginals(weights, np.array([3, 4]), changes)
    at, pairs = 0, np.zeros((2, 2))
    for n in (3, 4):
        total, sums = 0.0, np.zeros((n, 2))
        own = np.zeros((2, 2))
        for path in np.ndindex(*(2,) * n):
            p = np.exp(sum(weights[at + i, s] for i, s in enumerate(path)) + sum(changes[a, b] for a, b in zip(path, path[1:])))
            total += p
            for i, s in enumerate(path):
                sums[i, s] += p
            for a, b in zip(path, path[1:]):
                own[a, b] += p
        assert np.allclose(chance[at:at + n], sums / total)
        pairs += own / total
        at += n
    assert np.allclose(expected, pairs)


def test_affixes_differ_from_inner_letters():
    word, ids = ngram_features([b"ab", b"xabx", b"ab"], (2,), 1 << 16)
    of = [set(ids[word == i]) for i in range(3)]
    assert of[0] == of[2] and len(of[0] & of[1]) == 1
    assert all(len(x) == 0 for x in ngram_features([], (2,), 16))


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "en", 0.5), (2, "", None, 0.5), (None, "12 ?!", "en", 0.5), (4, "words here", None, 1.0)],
                                 "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert {r[0] for r in docs.select(toxicity.toxicity_score(spark, model, "text") < 0.5).collect()} == {True}
    assert quality.with_quality(docs, quality.train_quality(docs, labels)).filter("score = 0.5").count() == 4
    found = docs.select(languages.text_language(spark, languages.train_languages(docs.limit(0)), "text").alias("l"))
    assert {r[0]["language"] for r in found.collect()} == {"und"}


def test_missing_and_repeated_ids_lose_no_document(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (9, texts[4]),
            (8, texts[4]), (8, texts[4]), (None, texts[4])]
    left = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=lambda r: r[1]) == [
        (None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (8, texts[4])]


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    left = docs.withColumn("score", F.lit("clash"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = left.columns, left.count()
        left = stage(spark, left, small).cache()
        assert left.columns == columns and 0.7 * before < left.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, left, small)
    assert packed.select("doc_id").distinct().count() == left.count()


def test_a_class_of_long_texts_is_still_learned(spark):
    # Invented texts: all toxic ones are long; one id is repeated.
    rows = [(i, ("bad " if i % 4 == 0 else "good ") * (60 if i % 4 == 0 else 3)) for i in range(80)] + [(4, "bad " * 60)]
    docs = spark.createDataFrame([*rows, (None, "x"), (99, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    count = lambda limit: {r["label"]: r["n"] for r in labelled_sample(docs, labels, "toxic", 10, limit).groupBy("label").agg(
        F.count("text").alias("n")).collect()}
    assert count(1000) == {0: 10, 1: 10} and count(100) == {0: 10, 1: 10} and count(15)[1] == 7


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(i, "the words here", "en") for i in range(30)], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([("½ ² 12",), ("Ⅷ _ !",), (None,), ("the",)], "text string")
    model = languages.train_languages(docs)
    assert [r[0] for r in texts.select(languages.text_language(spark, model, "text").language).collect()] == ["und"] * 3 + ["en"]
