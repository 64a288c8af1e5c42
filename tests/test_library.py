"""Library stock and rental charges against a brute-force replay of the log."""

from __future__ import annotations

import datetime

from strata.plans.library import clean_log, rental_charges, stock_report
from strata.sources.tables import read_table


def replay(rows):
    """Process checkouts and returns in one pass in date order (checkouts first
    at equal times), matching each returned copy to the oldest copy still out."""
    out, still_out = {}, {}
    for kind, user, book, date, copies, _, rent in sorted(rows, key=lambda r: (r[3], r[0].strip().lower())):
        kind, key, copies = kind.strip().lower(), (user.strip(), book), copies or 0
        if kind == "checkout":
            acc = out.setdefault(key, {"rent": None, "fine": 0.0, "out": 0})
            if rent is not None:
                acc["rent"] = (acc["rent"] or 0.0) + rent * copies
            acc["out"] += copies
            still_out.setdefault(key, []).extend([date.date() + datetime.timedelta(days=14)] * copies)
        elif kind == "returned":
            for _ in range(min(copies, len(still_out.get(key, [])))):
                due = still_out[key].pop(0)
                out[key]["fine"] += max(0, (date.date() - due).days) * 2.0
                out[key]["out"] -= 1
    return out


def test_rental_matches_replay_on_made_up_log(spark):
    d = datetime.datetime
    # Made-up log: partial and late returns, returns beyond what was out, also
    # before any checkout, rows out of time order, a null copies and noisy type/user text.
    rows = [
        ("checkout", "ann", 1, d(2024, 1, 1), 2, "Due: x", 1.5),
        (" Returned ", "ann ", 1, d(2024, 1, 30), 1, "Fine: $x", None),
        ("checkout", "ann", 1, d(2024, 1, 10), 1, "Due: y", 2.0),
        ("returned", "ann", 1, d(2024, 2, 20), 5, "", None),
        ("CHECKOUT", "bob", 2, d(2024, 3, 1), None, "Rent: z", 3.0),
        ("checkout", "bob", 2, d(2024, 3, 2), 3, "Rent: z", 3.0),
        ("returned", "bob", 2, d(2024, 3, 10), 1, "", None),
        ("add", "lib", 2, d(2024, 1, 1), 9, "", None),
        ("returned", "eve", 3, d(2024, 1, 1), 2, "", None),
        ("checkout", "eve", 3, d(2024, 1, 2), 2, "", 1.0),
        ("returned", "eve", 3, d(2024, 2, 1), 1, "", None),
        ("returned", "eve", 3, d(2024, 2, 9), 4, "", None),
        ("checkout", "eve", 3, d(2024, 3, 1), 1, "", 1.0),
    ]
    df = spark.createDataFrame(rows, "type string, user string, book_id long, date timestamp_ntz, copies int, notes string, rent double")
    got = {(r["user"], r["book_id"]): (r["total_rent"], r["total_fine"], r["copies_out"])
           for r in rental_charges(clean_log(df)).collect()}
    want = {k: (v["rent"], v["fine"], v["out"]) for k, v in replay(rows).items()}
    assert got == want
    split = {(r["user"], r["book_id"]): (r["total_rent"], r["total_fine"], r["copies_out"])
             for r in rental_charges(clean_log(df), ranges=3).collect()}
    assert split == want


def test_rental_matches_replay_on_stored_log(spark, small):
    raw = read_table(spark, small, "stock_movements")
    rows = [tuple(r) for r in raw.dropDuplicates().collect()]
    got = {(r["user"], r["book_id"]): (r["total_rent"], r["total_fine"], r["copies_out"])
           for r in rental_charges(clean_log(raw)).collect()}
    want = {k: (v["rent"], v["fine"], v["out"]) for k, v in replay(rows).items()}
    assert set(got) == set(want)
    for k in want:
        g, w = got[k], want[k]
        assert g[2] == w[2] and abs(g[1] - w[1]) < 1e-6 and (g[0] is None) == (w[0] is None)
        assert g[0] is None or abs(g[0] - w[0]) < 1e-6


def test_stock_report(spark):
    d = datetime.datetime(2024, 1, 1)
    rows = [("add", "l", 1, d, 5, "", None), ("checkout", "a", 1, d, 2, "", 1.0), ("returned", "a", 1, d, 1, "", None),
            ("checkout", "b", 1, d, 2, "", 1.0), ("add", "l", 2, d, None, "", None)]
    df = spark.createDataFrame(rows, "type string, user string, book_id long, date timestamp_ntz, copies int, notes string, rent double")
    got = {r["book_id"]: tuple(r)[1:] for r in stock_report(clean_log(df)).collect()}
    assert got == {1: (5, 4, 1, 2, True, True), 2: (0, 0, 0, 0, True, False)}


def test_rental_split_path_matches_plain(spark, small):
    log = clean_log(read_table(spark, small, "stock_movements"))
    plain = sorted(tuple(r) for r in rental_charges(log).collect())
    split = sorted(tuple(r) for r in rental_charges(log, ranges=5).collect())
    assert split == plain
