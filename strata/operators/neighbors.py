"""The nearest places on the globe, exactly, without comparing all pairs.

Marked places are cut into small blocks of neighbours along a curve that keeps
close places together, searched places into parties along the same curve. A
party first compares itself with the bounds of the blocks: a full block promises
enough marks within its farthest corner, and only blocks that begin nearer than
that are read. Sparse and crowded regions get blocks of the same size and a
party reads a bounded number of marks, so neither slows the search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import default_buckets
from strata.session import stage

EARTH_KM = 6371.0
#: Marks in a block; more once there would be over MOST_BLOCKS blocks, whose
#: bounds (some 80 bytes each) every task gets.
BLOCK = 32
MOST_BLOCKS = 1 << 16
#: Places in a party, and marks that it reads at once.
PARTY = 256
MOST_MARKS = 1 << 13


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    up, across = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    root = F.sqrt(up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across)
    return 2 * EARTH_KM * F.asin(F.least(root, F.lit(1.0)))


def nearest(places: DataFrame, marks: DataFrame, k: int, group: str, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest ``marks`` of the same ``group`` for every place.

    ``places`` has the columns ``group``, ``lat`` and ``lon``; ``marks`` has
    ``id`` and ``value`` as well. Each different place comes back once, with
    ``nearest``: up to ``k`` structs of km, id and value, nearest first and the
    smaller id first at equal distance; a place whose group has no marks is
    missing. Rows without group or coordinates are left out.
    """
    usable = F.col(group).isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    point = [F.col(c).cast("double").alias(c) for c in ("lat", "lon")]
    # Of marks at one place only the first k can be among the nearest of anything.
    here = Window.partitionBy(group, "lat", "lon").orderBy("id")
    marks = marks.where(usable).withColumn("_n", F.row_number().over(here)).where(F.col("_n") <= k)
    blocks = _blocks(marks.select(group, *point, "id", "value"), group, max(block, k))
    bounds = blocks.drop("marks").toPandas()

    searched = stage(places.where(usable).select(group, *point).distinct().withColumn("_curve", _curve()))
    # Partitions by the number of places, since few bytes mean much work here.
    count = max(1, min(default_buckets(places), -(-searched.count() // (16 * PARTY))))
    ranged = searched.repartitionByRange(count, group, "_curve").sortWithinPartitions(group, "_curve").drop("_curve")
    kind = ranged.schema[group].dataType.simpleString()
    parties = ranged.mapInPandas(_search(bounds, group, k), f"`{group}` {kind}, lat array<double>, lon array<double>, blocks array<long>")
    parties = stage(parties.withColumn("party", F.monotonically_increasing_id()))
    reads = parties.select(F.col("party").alias("reader"), F.explode("blocks").alias("block")).join(blocks.select("block", "marks"), "block")

    listed = blocks.schema["marks"].dataType.simpleString()
    close = (
        parties.drop("blocks").repartition(count, "party").groupBy("party")
        .cogroup(reads.select("reader", "marks").repartition(count, "reader").groupBy("reader"))
        .applyInArrow(_closest(group, k), f"`{group}` {kind}, lat double, lon double, marks {listed}")
    )
    found = F.transform("marks", lambda m: F.struct(
        distance_km(F.col("lat"), F.col("lon"), m["lat"], m["lon"]).alias("km"), m["id"].alias("id"), m["value"].alias("value")))
    return (
        close.select(group, "lat", "lon", F.slice(F.array_sort(found), 1, k).alias("found"))
        .groupBy(group, "lat", "lon")
        .agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("nearest"))
    )


def _curve() -> Column:
    """Where ``lat`` and ``lon`` lie on a curve that keeps close places together."""
    # Reading the bits of both coordinates as digits to base 4 interleaves them.
    steps = [F.floor(part * (1 << 20)).cast("long") for part in ((F.col("lat") + 90) / 180, (F.col("lon") + 180) / 360)]
    bits = [F.conv(F.bin(F.greatest(F.lit(0), F.least(F.lit(1 << 20), s))), 4, 10).cast("long") for s in steps]
    return 2 * bits[0] + bits[1]


def _blocks(marks: DataFrame, group: str, block: int) -> DataFrame:
    """Blocks of neighbouring marks with their bounds as points of the unit sphere."""
    ranged = stage(marks.withColumn("_curve", _curve()).repartitionByRange(default_buckets(marks), group, "_curve").withColumn("_part", F.spark_partition_id()))
    size = max(block, -(-ranged.count() // MOST_BLOCKS))
    place = F.row_number().over(Window.partitionBy("_part", group).orderBy("_curve")) - 1
    lat, lon = F.radians("lat"), F.radians("lon")
    sphere = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    edges = [f(axis).alias(f"{name}_{axis}") for name, f in (("low", F.min), ("high", F.max)) for axis in sphere]
    grouped = ranged.withColumn("_place", F.floor(place / size)).withColumns(sphere).groupBy("_part", group, "_place")
    built = grouped.agg(F.collect_list(F.struct("lat", "lon", "id", "value")).alias("marks"), F.count("*").alias("n"), *edges)
    return stage(built.withColumn("block", F.monotonically_increasing_id()).drop("_part", "_place"))


def _search(bounds: pd.DataFrame, group: str, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that cuts places, which arrive in the order of the curve, into
    parties and names the blocks which each has to read."""
    axes = ["x", "y", "z"]
    known = {
        name: (b[[f"low_{a}" for a in axes]].to_numpy(), b[[f"high_{a}" for a in axes]].to_numpy(), b["n"].to_numpy(), b["block"].to_numpy())
        for name, b in bounds.groupby(group)
    }

    def needed(first: np.ndarray, last: np.ndarray, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Which blocks can hold one of the k nearest marks of places between two corners."""
        first, last = first[:, None], last[:, None]
        near = (np.maximum(np.maximum(low - last, first - high), 0) ** 2).sum(2)
        far = (np.maximum(last - low, high - first) ** 2).sum(2)
        # A full block holds k marks, and so do any k blocks.
        reach = np.where(n >= k, far, np.inf).min(1, keepdims=True)
        if len(n) >= k:
            reach = np.minimum(reach, np.partition(far, k - 1, axis=1)[:, k - 1:k])
        # The margin covers rounding; it only lets a block too many in.
        return (near <= reach * (1 + 1e-9) + 1e-15).any(0)

    def parties(lat: np.ndarray, lon: np.ndarray, low: np.ndarray, high: np.ndarray, n: np.ndarray, block: np.ndarray) -> Iterator[tuple]:
        up, across = np.radians(lat), np.radians(lon)
        at = np.stack([np.cos(up) * np.cos(across), np.cos(up) * np.sin(across), np.sin(up)], 1)
        todo = [(0, len(at), np.arange(len(block)))]
        while todo:
            start, end, seen = todo.pop()
            some = at[start:end]
            seen = seen[needed(some.min(0)[None], some.max(0)[None], low[seen], high[seen], n[seen])]
            large = len(some) > PARTY or len(some) * len(seen) > 1 << 18
            if not large:
                seen = seen[needed(some, some, low[seen], high[seen], n[seen])]
            if len(some) > 1 and (large or n[seen].sum() > MOST_MARKS):
                middle = (start + end) // 2
                todo += [(start, middle, seen), (middle, end, seen)]
                continue
            for part in np.split(seen, np.flatnonzero(np.diff(np.cumsum(n[seen]) // MOST_MARKS)) + 1):
                yield lat[start:end], lon[start:end], block[part]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby(group):
                if name in known:
                    for lat, lon, read in parties(rows["lat"].to_numpy(), rows["lon"].to_numpy(), *known[name]):
                        yield pd.DataFrame({group: [name], "lat": [lat], "lon": [lon], "blocks": [read]})

    return search


def _closest(group: str, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds the marks nearest to each place of a party: ``k``,
    and those which rounding can't tell from the last of them."""

    def sphere(points: list[pa.Array]) -> list[np.ndarray]:
        lat, lon = [np.radians(p.to_numpy(zero_copy_only=False)) for p in points]
        return [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]

    def closest(party: pa.Table, blocks: pa.Table) -> pa.Table:
        places = [party.column(c).combine_chunks().flatten() for c in ("lat", "lon")]
        marks = blocks.column("marks").combine_chunks().flatten().flatten()
        chords = sum((a[:, None] - b) ** 2 for a, b in zip(sphere(places), sphere(marks[:2]), strict=True))
        if chords.shape[1] > k:
            last = np.partition(chords, k - 1, axis=1)[:, k - 1:k]
            row, hit = np.nonzero(chords <= (np.sqrt(last) * (1 + 1e-9) + 1e-13) ** 2)
        else:
            row, hit = np.nonzero(chords >= 0)
        ends = np.searchsorted(row, np.arange(len(chords) + 1)).astype(np.int32)
        found = pa.StructArray.from_arrays([m.take(pa.array(hit)) for m in marks], names=["lat", "lon", "id", "value"])
        name = party.column(group).combine_chunks().take(pa.array(np.zeros(len(chords), np.int64)))
        return pa.table([name, *places, pa.ListArray.from_arrays(pa.array(ends), found)], names=[group, "lat", "lon", "marks"])

    return closest
