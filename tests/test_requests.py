"""Bodies that are not one whole JSON object are malformed in both logs."""

import pytest

from surgeline.plans.io import read_existing
from surgeline.sources.requests import parse_interest_commands, parse_post_requests

# Made-up bodies for the test.
BAD = [None, "", "{'userId':'a'}", '{"userId":"a"} tail', '{"userId":"a"}{"userId":"b"}', '{"userId":"a"},{"userId":"b"}',
       '{"userId":NaN}', "null", "[]", '["x"]', '{"userId":"a"', '"text"', "7", '{"userId":"a"}] tail']
GOOD = {'{}': (None, None), ' {"userId":"\\u0041","text":"t","more":{"x":[1]}} ': ("A", "t"),
        '{"text":7,"userId":["p"]}': ('["p"]', "7")}


def test_malformed_bodies(spark):
    rows = [(i, 0, body) for i, body in enumerate([*BAD, *GOOD])]
    posts = parse_post_requests(spark.createDataFrame(rows, "seq long, ts_ms long, body string")).orderBy("seq").collect()
    assert [r["malformed"] for r in posts] == [True] * len(BAD) + [False] * len(GOOD)
    assert [(r["userId"], r["text"]) for r in posts[len(BAD):]] == list(GOOD.values())
    commands = spark.createDataFrame([(i, 0, "u", "follow", body) for i, _, body in rows],
                                     "seq long, ts_ms long, userId string, action string, body string")
    found = parse_interest_commands(commands).orderBy("seq").collect()
    assert [r["malformed"] for r in found] == [True] * len(BAD) + [False] * len(GOOD)


def test_tag_lists_keep_order_repeats_and_nulls(spark):
    bodies = {'{"hashtags":["b",null,"a","b",1]}': ["b", None, "a", "b", "1"], '{"hashtags":"a"}': None,
              '{"hashtags":null}': None, '{"hashtags":[]}': []}
    rows = [(i, 0, "u", "follow", body) for i, body in enumerate(bodies)]
    log = spark.createDataFrame(rows, "seq long, ts_ms long, userId string, action string, body string")
    found = parse_interest_commands(log).orderBy("seq").collect()
    assert [r["hashtags"] for r in found] == list(bodies.values()) and not any(r["malformed"] for r in found)


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_existing(spark, f"{tmp_path}/none", "version long") is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="damaged"):
        read_existing(spark, f"{tmp_path}/damaged", "version long").count()
