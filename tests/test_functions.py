"""Column expressions on hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from surgeline.functions import text as tx
from surgeline.functions.validation import post_error


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


def test_validation_errors(spark):
    cases = [
        ("u1", "Hello, #AI @bob!", None),
        ("u1", "x" * 280, None),
        ("u1", " ", None),
        ("u1", "　", None),
        (None, "hi", "blank_user"),
        (" ", "hi", "blank_user"),
        ("u1", None, "blank_text"),
        ("u1", "", "blank_text"),
        ("u1", "   ", "blank_text"),
        ("u1", "x" * 281, "too_long"),
        ("u1", "\U00020000" * 141, "too_long"),
        ("u1", "\U00020000" * 140, None),
        ("u1", "a+b", "bad_characters"),
        ("u1", "hi \U0001F525", "bad_characters"),
        ("u1", "ok\n", "bad_characters"),
        ("u1", "é", "bad_characters"),
        ("u1", "tab\there", "bad_characters"),
    ]
    df = spark.createDataFrame([(u, t, False) for u, t, _ in cases], "u string, t string, m boolean")
    got = [r["e"] for r in df.select(post_error(F.col("u"), F.col("t"), F.col("m")).alias("e")).collect()]
    assert got == [e for _, _, e in cases]


def test_malformed_comes_first(spark):
    df = spark.createDataFrame([(None, None, True)], "u string, t string, m boolean")
    assert df.select(post_error(F.col("u"), F.col("t"), F.col("m")).alias("e")).first()["e"] == "malformed"


def test_extraction(spark):
    texts = ["Go #AI #ai #AI @Bob", "#café a@b.com", "##x #a#b #_1 #日本", "hello world", "lone # and @"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(tx.hashtags(F.col("t")).alias("h"), tx.mentions(F.col("t")).alias("m")).collect()
    assert [r["h"] for r in got] == [["#AI", "#ai"], ["#caf"], ["#_1", "#a", "#b", "#x"], [], []]
    assert [r["m"] for r in got] == [["@Bob"], ["@b"], [], [], []]
    kw = df.select(tx.keywords(tx.hashtags(F.col("t")), tx.mentions(F.col("t"))).alias("k")).collect()
    assert [r["k"] for r in kw] == [["#ai", "@bob"], ["#caf", "@b"], ["#_1", "#a", "#b", "#x"], [], []]


def test_java_hash(spark):
    values = {"hello world": 1794106052, "Aa": 2112, "BB": 2112, "polygenelubricants": -2147483648,
              "": 0, "\U0001F525": sum(u * 31 ** i for i, u in enumerate(reversed([0xD83D, 0xDD25]))) % 2 ** 32}
    df = spark.createDataFrame([(k,) for k in values], "t string")
    got = {r["t"]: r["h"] for r in df.select("t", tx.java_hash(F.col("t")).alias("h")).collect()}
    for text, expected in values.items():
        signed = expected - 2 ** 32 if expected >= 2 ** 31 else expected
        assert got[text] == signed, text


def test_normalize_tag(spark):
    cases = {" #AI ": "#ai", "\t#Ml\n": "#ml", "\u00a0#x": "\u00a0#x", "  ": "", "ai": "ai",
             "@Bob ": "@bob", "\u2003#em\u2003": "#em", "#t\u202f": "#t\u202f", "\u001c#fs": "#fs"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["n"] for r in df.select("t", tx.normalize_tag(F.col("t")).alias("n")).collect()}
    assert got == cases


def test_surge_score_and_message(spark):
    df = spark.createDataFrame([(150, 0, 300_000), (3, 0, 1_999), (3, 0, 999)], "c long, s long, e long")
    got = [r["x"] for r in df.select(tx.surge_score(F.col("c"), F.col("s"), F.col("e")).alias("x")).collect()]
    assert got == [0.5, 3.0, 0.0]
    msg = spark.createDataFrame([("#ai", 7)], "h string, c int").select(
        tx.alert_message(F.col("h"), F.col("c")).alias("m")).first()["m"]
    assert msg == "\U0001F525 #ai spiked to 7"


def test_window_start_is_epoch_aligned(spark):
    df = spark.createDataFrame([(0,), (299_999,), (300_000,), (1_773_468_010_235,)], "t long")
    got = [r["w"] for r in df.select(tx.window_start(F.col("t")).alias("w")).collect()]
    assert got == [0, 0, 300_000, 1_773_468_000_000]
