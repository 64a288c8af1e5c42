"""Laws of the loads: stars keep every row, reruns change nothing, streams
equal batches, and results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.keys import add_dense_key
from strata.plans import bank, movies, retail
from strata.sources.tables import read_table
from strata.streaming import movie_catalog


def sums(df, cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first().asDict()


def test_retail_star_keeps_every_line(spark, small, scratch):
    clean = retail.cleaned(spark, small)
    star = retail.retail_star_load(spark, small, out_dir=scratch)
    assert star.count() == clean.count()
    assert sums(star, ["amount", "profit", "quantity"]) == sums(clean, ["amount", "profit", "quantity"])
    for key, attrs in (("customer_sk", retail.CUSTOMER), ("product_sk", retail.PRODUCT), ("location_sk", retail.LOCATION)):
        per_key = star.groupBy(key).agg(*[F.count_distinct(F.coalesce(F.col(a), F.lit("<null>"))).alias(a) for a in attrs])
        assert per_key.where(" OR ".join(f"{a} > 1" for a in attrs)).count() == 0
        keys = sorted(r[0] for r in spark.read.parquet(f"{scratch}/dim_{key[:-3]}").select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
    assert star.where("order_date IS NULL AND date_id IS NOT NULL").count() == 0


def test_flagship_equals_grouping_clean_lines(spark, small):
    clean = retail.cleaned(spark, small)
    flat = {(r[0], r[1]): (r[2], r[3]) for r in clean.groupBy("category", "city").agg(
        F.sum("amount"), F.sum("profit")).collect()}
    star = {(r[0], r[1]): (r[2], r[3]) for r in retail.profit_by_category_city(spark, small).collect()}
    assert star == flat


def test_warehouse_rerun_keeps_surrogate_keys(spark, small, scratch):
    first = bank.bank_warehouse_load(spark, small, out_dir=scratch)
    second = bank.bank_warehouse_load(spark, small, out_dir=scratch)
    a = {r["customer_id"]: r["customer_sk"] for r in first.select("customer_id", "customer_sk").distinct().collect()}
    b = {r["customer_id"]: r["customer_sk"] for r in second.select("customer_id", "customer_sk").distinct().collect()}
    assert a == b


def test_incremental_catalog_is_order_and_split_free(spark, small, scratch):
    pages = read_table(spark, small, "movie_pages")
    whole = sorted(tuple(r) for r in movies.load_increment(spark, pages, f"{scratch}/whole").collect())
    later = pages.where("batch_start > 1")
    earlier = pages.where("NOT (batch_start > 1)")
    movies.load_increment(spark, later, f"{scratch}/split")
    movies.load_increment(spark, earlier, f"{scratch}/split")
    again = movies.load_increment(spark, pages, f"{scratch}/split")
    assert sorted(tuple(r) for r in again.collect()) == whole
    history = spark.read.parquet(f"{scratch}/split/history")
    records = movies.page_records(pages).where("id IS NOT NULL").count()
    assert history.count() == history.select("fetch_id", "pos").distinct().count() == records


def test_incremental_catalog_completes_a_stopped_run(spark, small, scratch):
    pages = read_table(spark, small, "movie_pages")
    whole = sorted(tuple(r) for r in movies.load_increment(spark, pages, f"{scratch}/whole").collect())
    state = f"{scratch}/stopped"
    movies.load_increment(spark, pages.where("batch_start > 1"), state)
    # A run that appended its records to the history and stopped before
    # writing the catalogue.
    movies.tagged_records(pages.where("NOT (batch_start > 1)")).write.parquet(f"{state}/history/load=2")
    again = movies.load_increment(spark, pages, state)
    assert sorted(tuple(r) for r in again.collect()) == whole


def test_stream_equals_batch_and_restarts(spark, small, scratch):
    batch = sorted(tuple(r) for r in movies.movie_catalog_incremental(spark, small, f"{scratch}/b").collect())
    root = movie_catalog.run_catalog_stream(spark, small, f"{scratch}/s", file_glob="movie_pages.parquet")
    assert sorted(tuple(r) for r in movie_catalog.latest_catalog(spark, root).collect()) == batch
    root = movie_catalog.run_catalog_stream(spark, small, f"{scratch}/s", file_glob="movie_pages.parquet")
    assert sorted(tuple(r) for r in movie_catalog.latest_catalog(spark, root).collect()) == batch


def test_keys_do_not_depend_on_partitioning(spark, small):
    lines = retail.cleaned(spark, small).select(*retail.CUSTOMER).distinct()
    a = {tuple(r)[:-1]: r[-1] for r in add_dense_key(lines, retail.CUSTOMER, "k").collect()}
    b = {tuple(r)[:-1]: r[-1] for r in add_dense_key(lines.repartition(5), retail.CUSTOMER, "k").collect()}
    assert a == b


def test_stream_over_several_late_micro_batches(spark, small, scratch):
    import os

    pages = read_table(spark, small, "movie_pages")
    landing = os.path.join(scratch, "landing")
    # Land the newest fetches first, so older records arrive late.
    cut = pages.approxQuantile("fetch_id", [0.5], 0.0)[0]
    pages.where(F.col("fetch_id") > cut).coalesce(1).write.mode("append").parquet(landing)
    root = movie_catalog.run_catalog_stream(spark, landing, f"{scratch}/s", max_files_per_trigger=1, buckets=4)
    partial = movie_catalog.latest_catalog(spark, root).count()
    pages.where(F.col("fetch_id") <= cut).coalesce(1).write.mode("append").parquet(landing)
    root = movie_catalog.run_catalog_stream(spark, landing, f"{scratch}/s", max_files_per_trigger=1, buckets=4)
    got = sorted(tuple(r) for r in movie_catalog.latest_catalog(spark, root).collect())
    want = sorted(tuple(r) for r in movies.movie_catalog_incremental(spark, small, f"{scratch}/b").collect())
    assert partial > 0 and got == want
