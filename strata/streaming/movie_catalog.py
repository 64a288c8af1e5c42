"""Continuously maintained movie catalogue from landed API pages.

Landed pages are read as a file stream. Records are reduced per movie id with
a streaming aggregation (``min_by`` over the order key fetched_at, fetch_id,
position), whose state lives in the checkpoint; rows may arrive late and in
any order, because a minimum does not depend on arrival. Each micro-batch's
changed ids are upserted through ``foreachBatch`` into a Parquet catalogue
kept in hash buckets of id: a micro-batch rewrites only the buckets it
touches and then commits a small bucket -> version map. A replayed
micro-batch rewrites the same files, so a restart from the checkpoint neither
loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import upsert
from strata.plans.movies import CATALOG_COLUMNS, tagged_records
from strata.session import work_path
from strata.sources.tables import table_path

PAGE_SCHEMA = ("fetch_id bigint, batch_start int, batch_end int, page int, status int, "
               "fetched_at timestamp_ntz, body string")


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epoch folders under ``root`` whose write finished (have _SUCCESS)."""
    jpath, fs = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _bucket_map(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """Latest committed map of bucket -> epoch holding that bucket's rows
    (at most ``buckets`` entries)."""
    epochs = [e for e in _committed_epochs(spark, f"{root}/maps") if before is None or e < before]
    if not epochs:
        return {}
    rows = spark.read.parquet(f"{root}/maps/epoch={epochs[-1]}").collect()
    return {r["bucket"]: r["epoch"] for r in rows}


def _bucket_paths(root: str, mapping: dict[int, int], buckets) -> list[str]:
    return [f"{root}/data/epoch={mapping[b]}/bucket={b}" for b in sorted(buckets) if b in mapping]


def catalog_updates(pages: DataFrame) -> DataFrame:
    """Streaming: per movie id, the first record by (loaded_at, fetch_id, pos)."""
    recs = tagged_records(pages)
    order = F.struct("loaded_at", "fetch_id", "pos")
    best = recs.groupBy("id").agg(F.min_by(F.struct(*[c for c in CATALOG_COLUMNS if c != "id"], "fetch_id", "pos"),
                                           order).alias("r"))
    return best.select("id", "r.*")


STORED_COLUMNS = [*CATALOG_COLUMNS, "fetch_id", "pos"]


def upsert_batch(root: str, buckets: int = 64):
    """foreachBatch handler: upsert a micro-batch of changed ids.

    The catalogue is stored in ``buckets`` hash buckets of id. A micro-batch
    rewrites only the buckets it touches, as version ``epoch`` of those
    buckets, then commits a new bucket -> epoch map. A replayed epoch reads the
    same earlier map and rewrites the same files, so replays are idempotent.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*STORED_COLUMNS).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        if not touched:
            return
        mapping = _bucket_map(spark, root, before=epoch)
        paths = _bucket_paths(root, mapping, touched)
        if paths:
            current = spark.read.parquet(*paths).select(*STORED_COLUMNS)
            current = current.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
            nxt = upsert(current, changed, ["id"])
        else:
            nxt = changed
        nxt.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/data/epoch={epoch}")
        mapping.update({b: epoch for b in touched})
        spark.createDataFrame(sorted(mapping.items()), "bucket int, epoch long").coalesce(1).write.mode(
            "overwrite").parquet(f"{root}/maps/epoch={epoch}")
    return handle


def run_catalog_stream(spark: SparkSession, pages_path: str, state_dir: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, buckets: int = 64) -> str:
    """Process every landed page file available in the folder ``pages_path``
    (optionally only files matching ``file_glob``) and return the folder of
    catalogue versions."""
    root = state_dir.rstrip("/")
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(pages_path)
    query = (catalog_updates(pages).writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(upsert_batch(f"{root}/catalog", buckets))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return f"{root}/catalog"


def latest_catalog(spark: SparkSession, catalog_root: str) -> DataFrame:
    """The catalogue as of the last committed micro-batch."""
    mapping = _bucket_map(spark, catalog_root)
    if not mapping:
        return spark.createDataFrame([], "id bigint, original_title string, overview string, popularity double, "
                                         "release_date date, rating double, vote_count bigint, batch_id string, "
                                         "loaded_at timestamp_ntz")
    return spark.read.parquet(*_bucket_paths(catalog_root, mapping, mapping)).select(*CATALOG_COLUMNS)


def movie_catalog_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Maintain the catalogue from the landed pages read as a stream and
    return the catalogue once every available page is processed. The table may
    be a folder of part files or a single file."""
    table = table_path(data_dir, "movie_pages")
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    pages, glob = (table, None) if folder else (data_dir, "movie_pages.parquet")
    root = run_catalog_stream(spark, pages, state_dir or work_path(spark, "movie_stream"), file_glob=glob)
    return latest_catalog(spark, root)
