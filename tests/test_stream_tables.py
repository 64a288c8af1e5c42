"""The streaming catalogue reads a table stored as one file or as a folder."""

import os
import shutil

from strata.plans.movies import movie_catalog_incremental
from strata.sources.tables import read_table
from strata.streaming.movie_catalog import movie_catalog_stream


def test_stream_equals_batch_for_a_file_and_a_folder(spark, small, scratch):
    os.makedirs(f"{scratch}/file")
    shutil.copy(f"{small}/movie_pages.parquet", f"{scratch}/file/movie_pages.parquet")
    read_table(spark, small, "movie_pages").repartition(3).write.parquet(f"{scratch}/folder/movie_pages.parquet")
    want = sorted(r["id"] for r in movie_catalog_incremental(spark, small).collect())
    for kind in ("file", "folder"):
        assert sorted(r["id"] for r in movie_catalog_stream(spark, f"{scratch}/{kind}").collect()) == want != []
