"""Movie catalogue from landed pages of a paged movie API.

Each landed page is a row ``(fetch_id, batch_start, batch_end, page, status,
fetched_at, body)``. Successful pages hold a JSON body whose ``results`` array
carries the movie records. The catalogue keeps, per movie id, the record
first by (fetched_at, fetch_id, position in results); because that rule is a
minimum, loading pages in any number of runs, in any order, gives the same
catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleaning import first_per_key
from strata.session import stage, work_path
from strata.sources.sinks import write_table
from strata.sources.tables import read_table

RECORD = T.StructType([
    T.StructField("adult", T.BooleanType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("id", T.LongType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
])
BODY = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("results", T.ArrayType(RECORD)),
    T.StructField("total_pages", T.LongType()),
    T.StructField("total_results", T.LongType()),
])

CATALOG_COLUMNS = ["id", "original_title", "overview", "popularity", "release_date", "rating", "vote_count",
                   "batch_id", "loaded_at"]
ORDER_COLUMNS = ["loaded_at", "fetch_id", "pos"]
MISSING_RELEASE = "1900-01-01"


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every successful page, with the page columns and
    ``pos``, the 0-based position in ``results``. Other statuses and bodies
    without ``results`` give no rows."""
    ok = pages.where(F.col("status") == 200).withColumn("_body", F.from_json("body", BODY))
    exploded = ok.select("fetch_id", "batch_start", "batch_end", "page", "fetched_at",
                         F.posexplode("_body.results").alias("pos", "r"))
    return exploded.select("fetch_id", F.col("pos").cast("int").alias("pos"), "batch_start", "batch_end", "page",
                           "fetched_at", "r.*")


def skipped_pages(pages: DataFrame) -> DataFrame:
    """Pages that gave no records, counted by status."""
    body = F.from_json("body", BODY)
    no_results = (F.col("status") != 200) | body.getField("results").isNull()
    return pages.where(no_results).groupBy("status").agg(F.count(F.lit(1)).alias("pages"))


def movie_page_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed movie records of the successful landed pages. How many pages gave
    none, by status, is stored as the table ``skipped_pages``."""
    pages = read_table(spark, data_dir, "movie_pages")
    write_table(skipped_pages(pages), f"{out_dir or work_path(spark, 'movie_pages')}/skipped_pages")
    recs = page_records(pages)
    return recs.select("fetch_id", "pos", F.col("batch_start").cast("int").alias("batch_start"),
                       F.col("page").cast("int").alias("page"), "fetched_at", "id", "original_title",
                       "release_date", "popularity", "vote_average", "vote_count")


def release_date(c: Column) -> Column:
    """yyyy-MM-dd, with empty, missing or unparseable dates as 1900-01-01."""
    return F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"), F.to_date(F.lit(MISSING_RELEASE)))


def tagged_records(pages: DataFrame) -> DataFrame:
    """Catalogue columns of every record plus its order columns (fetch_id,
    pos) used to decide which record of an id came first."""
    recs = page_records(pages)
    return recs.select(
        "id", "original_title", "overview", "popularity", release_date(F.col("release_date")).alias("release_date"),
        F.col("vote_average").alias("rating"), "vote_count",
        F.concat(F.lit("batch_"), F.col("batch_start").cast("string"), F.lit("_"),
                 F.col("batch_end").cast("string")).alias("batch_id"),
        F.col("fetched_at").alias("loaded_at"), "fetch_id", "pos",
    ).where(F.col("id").isNotNull())


def first_seen(records: DataFrame) -> DataFrame:
    """Per id, the record first by (loaded_at, fetch_id, pos)."""
    return first_per_key(records, ["id"], [(c, False) for c in ORDER_COLUMNS])


def _committed_loads(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the ``load=<n>`` sub-folders whose write finished."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("load=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def load_increment(spark: SparkSession, pages: DataFrame, state_dir: str) -> DataFrame:
    """Load landed pages into the catalogue under ``state_dir``; returns the
    catalogue.

    Each run appends the records not yet in the history (matched on fetch_id
    and position) as a new numbered load, then writes the next catalogue as
    the first-seen record per id over the previous catalogue and every load
    it does not include yet. A run that stopped after appending is completed
    by the next run, so nothing is lost or repeated, and the work of a run
    grows with the catalogue and the new pages, not with all history.
    """
    root = state_dir.rstrip("/")
    history_root, catalog_root = f"{root}/history", f"{root}/catalog"
    loads = _committed_loads(spark, history_root)
    catalogs = _committed_loads(spark, catalog_root)
    incoming = tagged_records(pages)
    if loads:
        seen = spark.read.parquet(*[f"{history_root}/load={n}" for n in loads]).select("fetch_id", "pos")
        incoming = incoming.join(seen, ["fetch_id", "pos"], "left_anti")
    current = (loads[-1] if loads else 0) + 1
    incoming.write.mode("overwrite").parquet(f"{history_root}/load={current}")
    included = catalogs[-1] if catalogs else 0
    pending = spark.read.parquet(*[f"{history_root}/load={n}" for n in [*loads, current] if n > included])
    if catalogs:
        pending = spark.read.parquet(f"{catalog_root}/load={included}").unionByName(pending)
    first_seen(pending).write.mode("overwrite").parquet(f"{catalog_root}/load={current}")
    return spark.read.parquet(f"{catalog_root}/load={current}").select(*CATALOG_COLUMNS)


def movie_catalog_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load the landed pages into the catalogue, keeping the first-seen
    record per id; safe to rerun."""
    pages = read_table(spark, data_dir, "movie_pages")
    return load_increment(spark, pages, state_dir or work_path(spark, "movie_catalog"))


def similar_by_genre(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies most like each movie of ``(id, title, genres, rating,
    votes)`` by the share of genres in common; ties go to the better rated.

    Only the distinct genre sets are compared with each other. Each set offers
    its ``k + 1`` best rated movies (one may be the movie itself), which is all
    that any top ``k`` can need from it.
    """
    best = [F.col("rating").desc_nulls_last(), F.col("votes").desc_nulls_last(), F.col("id")]
    place = F.row_number().over(Window.partitionBy("genres").orderBy(*best))
    offered = movies.withColumn("_place", place).where(F.col("_place") <= k + 1).drop("_place")
    sets = stage(movies.select("genres").distinct())
    ours = sets.select(F.col("genres").alias("own"), F.explode("genres").alias("genre"))
    theirs = sets.select("genres", F.explode("genres").alias("genre"))
    shared = ours.join(theirs, "genre").groupBy("own", "genres").agg(F.count(F.lit(1)).alias("n"))
    alike = shared.select("own", "genres", (F.col("n") / (F.size("own") + F.size("genres") - F.col("n"))).alias("similarity"))
    place = F.row_number().over(Window.partitionBy("own").orderBy(F.col("similarity").desc(), *best))
    top = alike.join(offered, "genres").withColumn("_place", place).where(F.col("_place") <= k + 1)
    lists = top.groupBy("own").agg(F.sort_array(F.collect_list(F.struct("_place", "id", "title", "similarity"))).alias("top"))
    found = movies.select("id", F.col("genres").alias("own")).join(lists, "own")
    others = F.slice(F.filter("top", lambda m: m["id"] != F.col("id")), 1, k)
    return found.select(F.col("id").alias("movie_id"), F.posexplode(others).alias("pos", "m")).select(
        "movie_id", (F.col("pos") + 1).alias("rank"), F.col("m.id").alias("similar_id"),
        F.col("m.title").alias("similar_title"), "m.similarity")


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten others most like it by genre."""
    records = page_records(read_table(spark, data_dir, "movie_pages")).where(F.col("id").isNotNull())
    order = F.struct("fetched_at", "fetch_id", "pos")
    genres = F.array_sort(F.array_distinct(F.array_compact("genre_ids")))
    first = records.groupBy("id").agg(F.min_by(F.struct(
        F.col("original_title").alias("title"), genres.alias("genres"), F.col("vote_average").alias("rating"),
        F.col("vote_count").alias("votes")), order).alias("m"))
    return similar_by_genre(stage(first.select("id", "m.*").where(F.size("genres") > 0)))


# Reference SQL (DuckDB dialect) over a view ``movie_pages`` of the raw table.

_RECORDS_SQL = """
WITH ok AS (SELECT * FROM movie_pages WHERE status = 200 AND json_type(body, '$.results') = 'ARRAY'),
r AS (SELECT fetch_id, batch_start, batch_end, page, fetched_at, body,
             unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos FROM ok),
rec AS (SELECT fetch_id, CAST(pos AS INT) AS pos, batch_start, batch_end, page, fetched_at,
               json_extract(body, '$.results[' || pos || ']') AS j FROM r)
"""

MOVIE_PAGE_RECORDS_SQL = _RECORDS_SQL + """
SELECT fetch_id, pos, batch_start, page, fetched_at, CAST(json_extract(j, '$.id') AS BIGINT) AS id,
       json_extract_string(j, '$.original_title') AS original_title, json_extract_string(j, '$.release_date') AS release_date,
       CAST(json_extract(j, '$.popularity') AS DOUBLE) AS popularity, CAST(json_extract(j, '$.vote_average') AS DOUBLE) AS vote_average,
       CAST(json_extract(j, '$.vote_count') AS BIGINT) AS vote_count
FROM rec
"""

MOVIE_CATALOG_INCREMENTAL_SQL = _RECORDS_SQL + """
, t AS (SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS id, json_extract_string(j, '$.original_title') AS original_title,
               json_extract_string(j, '$.overview') AS overview, CAST(json_extract(j, '$.popularity') AS DOUBLE) AS popularity,
               coalesce(CAST(try_strptime(json_extract_string(j, '$.release_date'), '%Y-%m-%d') AS DATE), DATE '1900-01-01') AS release_date,
               CAST(json_extract(j, '$.vote_average') AS DOUBLE) AS rating, CAST(json_extract(j, '$.vote_count') AS BIGINT) AS vote_count,
               'batch_' || batch_start || '_' || batch_end AS batch_id, fetched_at AS loaded_at, fetch_id, pos FROM rec)
SELECT id, original_title, overview, popularity, release_date, rating, vote_count, batch_id, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, fetch_id, pos) AS rn FROM t WHERE id IS NOT NULL)
WHERE rn = 1
"""

MOVIE_RECOMMENDATIONS_SQL = _RECORDS_SQL + """
, f AS (SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS id, json_extract_string(j, '$.original_title') AS title,
               list_distinct(CAST(json_extract(j, '$.genre_ids') AS BIGINT[])) AS genres,
               CAST(json_extract(j, '$.vote_average') AS DOUBLE) AS rating, CAST(json_extract(j, '$.vote_count') AS BIGINT) AS votes,
               row_number() OVER (PARTITION BY CAST(json_extract(j, '$.id') AS BIGINT) ORDER BY fetched_at, fetch_id, pos) AS rn FROM rec),
m AS (SELECT * FROM f WHERE rn = 1 AND id IS NOT NULL AND len(genres) > 0),
p AS (SELECT a.id AS movie_id, b.id AS similar_id, b.title AS similar_title, b.rating, b.votes,
             len(list_intersect(a.genres, b.genres)) / len(list_distinct(list_concat(a.genres, b.genres))) AS similarity
      FROM m a JOIN m b ON a.id <> b.id AND list_has_any(a.genres, b.genres)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, rating DESC NULLS LAST, votes DESC NULLS LAST, similar_id) AS rank FROM p)
SELECT movie_id, CAST(rank AS INT) AS rank, similar_id, similar_title, similarity FROM ranked WHERE rank <= 10
"""
