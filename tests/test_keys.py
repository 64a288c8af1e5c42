"""Dense keys and global ranks, checked against brute force in Python."""

from __future__ import annotations

import random

from strata.operators.keys import add_dense_key, extend_dense_key, rank_by


def brute_rank(rows, value_idx, part_idx=None, descending=True, nulls_first=False, dense=False):
    out = []
    for r in rows:
        v = r[value_idx]
        peers = [x for x in rows if part_idx is None or x[part_idx] == r[part_idx]]
        if v is None:
            rank = 1 if nulls_first else 1 + len({x[value_idx] for x in peers if x[value_idx] is not None}
                                                   if dense else [x for x in peers if x[value_idx] is not None])
        else:
            if descending:
                before = [x[value_idx] for x in peers if x[value_idx] is not None and x[value_idx] > v]
            else:
                before = [x[value_idx] for x in peers if x[value_idx] is not None and x[value_idx] < v]
            nulls = [x for x in peers if x[value_idx] is None] if nulls_first else []
            n_null = (1 if nulls else 0) if dense else len(nulls)
            rank = 1 + n_null + (len(set(before)) if dense else len(before))
        out.append(rank)
    return out


def test_dense_key_is_dense_unique_and_stable(spark):
    rows = [(f"c{i % 37}", i % 5 if i % 7 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b int").distinct()
    keyed = add_dense_key(df, ["a", "b"], "k", buckets=7)
    got = keyed.collect()
    keys = sorted(r["k"] for r in got)
    assert keys == list(range(1, len(got) + 1))
    again = {(r["a"], r["b"]): r["k"] for r in add_dense_key(df.repartition(3), ["a", "b"], "k", buckets=7).collect()}
    assert again == {(r["a"], r["b"]): r["k"] for r in got}


def test_dense_key_from_zero(spark):
    df = spark.createDataFrame([(x,) for x in "abcde"], "a string")
    assert sorted(r["k"] for r in add_dense_key(df, ["a"], "k", start=0).collect()) == [0, 1, 2, 3, 4]


def test_extend_keeps_existing_keys(spark):
    old = add_dense_key(spark.createDataFrame([(x,) for x in "abc"], "a string"), ["a"], "k")
    before = {r["a"]: r["k"] for r in old.collect()}
    new = spark.createDataFrame([(x,) for x in "bcdxy"] + [(None,)], "a string")
    after = {r["a"]: r["k"] for r in extend_dense_key(old, new, ["a"], "k").collect()}
    assert all(after[a] == k for a, k in before.items())
    assert sorted(after.values()) == list(range(1, 8))


def test_rank_matches_brute_force_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["x", "y", None]), rnd.choice([None, 1.5, 2.0, 2.0, 3.25, 10.0, -4.0, rnd.random()]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    for kwargs in (dict(), dict(nulls_first=True), dict(descending=False), dict(dense=True)):
        got = {r["id"]: r["r"] for r in rank_by(df, "v", out="r", buckets=5, **kwargs).collect()}
        want = brute_rank(rows, 2, **kwargs)
        assert [got[r[0]] for r in rows] == want, kwargs
    got = {r["id"]: r["r"] for r in rank_by(df, "v", out="r", partition=["g"], buckets=4, nulls_first=True).collect()}
    assert [got[r[0]] for r in rows] == brute_rank(rows, 2, part_idx=1, nulls_first=True)


def test_rank_of_one_hot_value(spark):
    rows = [(i, 5) for i in range(200)] + [(1000 + i, i) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r["id"]: r["r"] for r in rank_by(df, "v", out="r", buckets=3).collect()}
    assert got[0] == 5 and got[1009] == 1 and got[1004] == 206 and got[1000] == 210
