"""The book catalogue on made-up pages, and the counts that loads store."""

from strata.plans import bank, movies

LIST = """<html><body><article class="product_pod"><h3><a href="a.html" title="A &amp; B">A...</a></h3>
<p class="star-rating Three"></p><p class="price_color">&pound;51.77</p><p class="availability"> In Stock </p></article>
<article class="product_pod"><h3><a href="b.html" title="C">C</a></h3><p class="star-rating Six"><p class="price_color">n/a</p></article>"""
DETAIL = """<ul class="breadcrumb"><li><a>Home</a><li><a>Books</a><li><a>{0}</a></ul><p>In stock ({1} available)</p>"""


def _counts(spark, path):
    return {r[0]: r[1] for r in spark.read.parquet(path).collect()}


def test_merges_and_rejects_store_their_counts(spark, small, scratch):
    changes = bank.customer_merge_changes(spark, small, f"{scratch}/merge")
    actions = {r.action: r["count"] for r in changes.groupBy("action").count().collect()}
    stored = _counts(spark, f"{scratch}/merge/changes_counts")
    assert {k: n for k, n in stored.items() if n} == actions and set(stored) == {"insert", "update", "unchanged"}
    checked = bank.loan_load_with_rejects(spark, small, f"{scratch}/loans")
    statuses = {r.status: r["count"] for r in checked.groupBy("status").count().collect()}
    assert {k: n for k, n in _counts(spark, f"{scratch}/loans/checked_counts").items() if n} == statuses
    assert spark.read.parquet(f"{scratch}/loans/rejects").where("status = 'loaded'").isEmpty()


def test_skipped_pages_are_counted_by_status(spark, small, scratch):
    movies.movie_page_records(spark, small, scratch)
    pages = spark.read.parquet(f"{small}/movie_pages.parquet")
    failed = {r.status: r["count"] for r in pages.where("status <> 200").groupBy("status").count().collect()}
    assert {s: n for s, n in _counts(spark, f"{scratch}/skipped_pages").items() if s != 200} == failed
