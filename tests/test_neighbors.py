"""Nearest places against a comparison of all pairs, on made-up coordinates."""

import math
import random

from pyspark import TaskContext

from strata.operators import neighbors
from strata.operators.neighbors import nearest
from strata.plans.valuations import comparable_sales


def km(a, b):
    (la, lo), (lb, mo) = [[math.radians(v) for v in p] for p in (a, b)]
    root = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(root)))


def test_equals_all_pairs_in_crowded_and_empty_regions(spark):
    rng = random.Random(3)
    crowd = [(rng.gauss(40, 0.01), rng.gauss(-74, 0.01)) for _ in range(300)]
    world = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    # The date line, a pole, and many marks at one place.
    edge = [(10.0, 179.99), (10.0, -179.99), (89.9, 0.0), (89.9, 180.0)] + [(5.0, 5.0)] * 9
    marks = [("a" if i % 5 else "b", *p, f"m{i:03}", float(i)) for i, p in enumerate(crowd + world + edge)]
    places = [(g, *p) for g in "abc" for p in crowd[::20] + world[::3] + edge] + [(None, 1.0, 1.0), ("a", None, 1.0)]
    got = nearest(spark.createDataFrame(places, "kind string, lat double, lon double"),
                  spark.createDataFrame(marks, "kind string, lat double, lon double, id string, value double"), 4, "kind", block=8)
    found = {(r.kind, r.lat, r.lon): [m.id for m in r.nearest] for r in got.collect()}
    want = {}
    for g, lat, lon in places:
        if g in ("a", "b") and lat is not None:
            want[g, lat, lon] = [m[3] for m in sorted((m for m in marks if m[0] == g), key=lambda m: (km((lat, lon), m[1:3]), m[3]))[:4]]
    assert found == want


def test_comparisons_are_few_and_shared_out_among_tasks(spark, monkeypatch):
    find = neighbors._closest
    tasks = [spark.sparkContext.accumulator(0) for _ in range(int(spark.conf.get("spark.sql.shuffle.partitions")))]

    def counted(group, k):
        closest = find(group, k)

        def run(party, blocks):
            out = closest(party, blocks)
            tasks[TaskContext.get().partitionId()].add(len(out) * len(blocks.column("marks").combine_chunks().flatten()))
            return out

        return run

    monkeypatch.setattr(neighbors, "_closest", counted)
    rng = random.Random(5)
    places = [("a", rng.uniform(30, 40), rng.uniform(-90, -80), f"m{i}", float(i)) for i in range(20000)]
    df = spark.createDataFrame(places, "kind string, lat double, lon double, id string, value double")
    assert nearest(df, df, 6, "kind").count() == 20000
    pairs = [task.value for task in tasks]
    # All pairs would be 20,000 a place.
    assert 0 < sum(pairs) < 2500 * 20000
    assert max(pairs) < sum(pairs) / 2


def test_estimates_come_from_other_sold_homes(spark):
    rows = [("a", "Condo", 1.0, 1.0, 100.0, 1000.0), ("a", "Condo", 1.0, 1.0, 100.0, 1000.0), ("b", "Condo", 1.0, 1.1, 10.0, 200.0),
            ("c", "Condo", 1.0, 1.3, 10.0, 400.0), ("d", "Condo", 1.0, 1.2, None, 50.0), ("e", "Land", 1.0, 1.0, 10.0, 10.0),
            ("f", None, 1.0, 1.0, 10.0, 10.0)]
    df = spark.createDataFrame(rows, "id string, propertyType string, latitude double, longitude double, squareFootage double, lastSalePrice double")
    got = {r.property_id: (r.comparable_ids, r.price_per_sqft, r.estimated_value) for r in comparable_sales(df).collect()}
    assert got == {"a": (["b", "c"], 30.0, 3000.0), "b": (["a", "c"], 25.0, 250.0), "c": (["b", "a"], 15.0, 150.0),
                   "d": (["b", "c", "a"], 20.0, None), "e": ([], None, None)}
    assert comparable_sales(df.limit(0)).count() == 0
