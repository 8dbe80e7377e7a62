"""Influence scores against a dense solution of the same equations."""

import numpy as np
import pytest

from surgeline.operators.influence import influence, mention_links


@pytest.mark.parametrize("size", [40, 4])
def test_scores_solve_the_equations(spark, size):
    random = np.random.default_rng(size)
    # made-up posts: a loop that keeps influence, accounts that mention nobody, repeats within a post
    posts = [(f"U{i}", [f"@u{j}" for j in random.integers(0, size, 3)] + ["@U1", "@u1"]) for i in random.integers(0, size // 2, 90)]
    names = [f"u{i}" for i in range(size)]
    weight = np.zeros((size, size))
    for user, mentions in posts:
        for m in {m[1:].lower() for m in mentions} - {user.lower()}:
            weight[int(user[1:]), int(m[1:])] += 1
    total = weight.sum(1)
    passed = np.where(total[:, None] > 0, weight / np.maximum(total, 1)[:, None], 1 / size)
    exact = np.linalg.solve(np.eye(size) - 0.85 * passed.T, np.full(size, 0.15 / size))
    links = mention_links(spark.createDataFrame(posts, "userId string, mentions array<string>"))
    found = {r["account"]: r for r in influence(spark.createDataFrame([(n,) for n in names], "account string"), links).collect()}
    assert len(found) == size and abs(sum(r["score"] for r in found.values()) - 1) < 1e-9
    for i, name in enumerate(names):
        assert found[name]["score"] == pytest.approx(exact[i], rel=1e-3)
        assert found[name]["mentions"] == weight[:, i].sum()
