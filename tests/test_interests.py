"""The interest service against a plain per-user fold, and its edge cases."""

from surgeline.operators import interests as it
from surgeline.operators import alerts as al


def service_fold(commands, stored):
    """commands: (seq, ts, user, action, tags); stored: {user: set}."""
    state = {u: set(t) for u, t in stored.items()}
    known = {u: True for u in stored}
    out = []
    for seq, ts, user, action, tags in sorted(commands):
        tags = set(tags)
        if action == "follow":
            state[user] = state.get(user, set()) | tags
            known[user] = True
            out.append((seq, ts, user, tuple(sorted(state[user])), False))
        elif known.get(user):
            state[user] = state.get(user, set()) - tags
            if state[user]:
                out.append((seq, ts, user, tuple(sorted(state[user])), False))
            else:
                out.append((seq, ts, user, None, True))
                known[user] = False
    return sorted(out, key=repr)


def _frames(spark, commands, stored):
    cmds = spark.createDataFrame([(s, t, u, a, list(g)) for s, t, u, a, g in commands],
                                 "seq long, ts_ms long, userId string, action string, tags array<string>")
    snap = spark.createDataFrame([(u, list(t), 0) for u, t in stored.items()],
                                 "userId string, hashtags array<string>, updatedMs long")
    return cmds, snap


def _rows(df):
    return sorted([(r["seq"], r["ts_ms"], r["userId"], tuple(r["hashtags"]) if r["hashtags"] is not None else None,
                    r["deleted"]) for r in df.collect()], key=repr)


def test_command_sequence(spark):
    commands = [(1, 10, "u", "unfollow", ["#ai"]), (2, 20, "u", "follow", ["#ai", "#ml"]),
                (3, 30, "u", "follow", ["#ai"]), (4, 40, "u", "unfollow", ["#ml"]),
                (5, 50, "u", "unfollow", ["#ai"]), (6, 60, "u", "follow", ["@bob"]),
                (7, 70, "e", "unfollow", ["#x"]), (8, 80, "s", "unfollow", ["#zz"])]
    stored = {"s": [], "k": ["#keep"]}
    cmds, snap = _frames(spark, commands, stored)
    got = _rows(it.changelog(cmds, snap, bucket=2))
    assert got == service_fold(commands, stored)
    assert [r[0] for r in got] == [2, 3, 4, 5, 6, 8]
    edges = {(r["hashtag"], r["userId"]) for r in it.final_edges(cmds, snap).collect()}
    assert edges == {("@bob", "u"), ("#keep", "k")}
    ever = {(r["hashtag"], r["userId"]) for r in it.ever_edges(cmds, snap).collect()}
    assert ever == {("#ai", "u"), ("#ml", "u"), ("@bob", "u"), ("#keep", "k")}
    upserted = {r["userId"]: (tuple(r["hashtags"]), r["updatedMs"]) for r in it.upserted_snapshot(cmds, snap).collect()}
    assert upserted == {"u": (("@bob",), 60), "k": (("#keep",), 0)}


def test_asof_follow_at_window_end(spark):
    end = 600_000
    commands = [(1, end, "a", "follow", ["#ai"]),
                (2, 100, "b", "follow", ["#ai"]), (3, end, "b", "unfollow", ["#ai"]),
                (4, 200, "c", "follow", ["#ai"]), (5, 150, "c", "unfollow", ["#ai"])]
    cmds, snap = _frames(spark, commands, {"d": ["#ai"]})
    trend = spark.createDataFrame([("#ai", 300_000, end, 7, 0.02)],
                                  "hashtag string, windowStart long, windowEnd long, count int, surgeScore float")
    alerts = al.fan_out_asof(trend, it.asof_intervals(cmds, snap))
    assert sorted(r["userId"] for r in alerts.collect()) == ["b", "d"]
