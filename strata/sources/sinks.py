"""Writers: table sets to Parquet/CSV/JSON, storage zones, SQL scripts, JDBC.

Writes always overwrite a whole table folder and are read back from storage
where a job must report what landed. Output paths come from the caller (or
``strata.session.work_path``), never from a fixed local folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write one table; CSV gets a header. Returns the path."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("escape", '"')
    w.save(path)
    return path


def write_partitioned(df: DataFrame, path: str, column: str) -> str:
    """Write one table with a folder for each value of ``column``, so that
    readers of one value skip the others."""
    df.write.mode("overwrite").partitionBy(column).parquet(path)
    return path


def read_written(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read back a table written by ``write_table``."""
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", True).option("escape", '"')
        r = r.schema(schema) if schema is not None else r.option("inferSchema", False)
    elif schema is not None:
        r = r.schema(schema)
    return r.load(path)


def write_tables(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet",
                 parallel: int = 4) -> dict[str, str]:
    """Write each table under ``root/<name>``.

    The tables of one call are independent of each other (one tier of a
    load: dimensions, or facts), so up to ``parallel`` write jobs are
    submitted at once and share the cluster; callers write parents in an
    earlier call than children.
    """
    root = root.rstrip("/")
    items = list(tables.items())
    if parallel <= 1 or len(items) <= 1:
        return {name: write_table(df, f"{root}/{name}", fmt) for name, df in items}
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        futures = {name: pool.submit(write_table, df, f"{root}/{name}", fmt) for name, df in items}
        return {name: f.result() for name, f in futures.items()}


def observed(df: DataFrame, **counts: Column) -> tuple[DataFrame, Observation]:
    """``df`` with counts that are taken while it is written: after the write,
    ``get`` of the second result holds them, without another pass."""
    seen = Observation()
    return df.observe(seen, *[c.alias(name) for name, c in counts.items()]), seen


def write_counted(df: DataFrame, root: str, name: str, **counts: Column) -> DataFrame:
    """Write the table ``root/name`` and read it back. The counts, taken in the
    same job, are stored beside it as ``root/<name>_counts``: ``what`` and ``rows``."""
    df, seen = observed(df, **counts)
    path = write_table(df, f"{root.rstrip('/')}/{name}")
    lines = [(what, seen.get.get(what) or 0) for what in counts]
    write_table(df.sparkSession.createDataFrame(lines, "what string, rows long"), f"{path}_counts")
    return read_written(df.sparkSession, path)


def publish_zones(spark: SparkSession, zones: Mapping[str, Mapping[str, DataFrame]], root: str,
                  fmt: str = "parquet") -> DataFrame:
    """Overwrite table sets under ``root/<zone>/<table>`` and return a
    manifest ``(zone, table_name, rows_written)`` counted from the read-back
    right after each write (one number per table reaches the driver)."""
    root = root.rstrip("/")

    def publish(zone: str, name: str, df: DataFrame) -> tuple[str, str, int]:
        path = write_table(df, f"{root}/{zone}/{name}", fmt)
        back = read_written(spark, path, fmt, schema=df.schema if fmt == "csv" else None)
        return zone, name, back.count()

    jobs = [(zone, name, df) for zone, tables in zones.items() for name, df in tables.items()]
    with ThreadPoolExecutor(max_workers=min(4, len(jobs))) as pool:
        rows = list(pool.map(lambda j: publish(*j), jobs))
    return spark.createDataFrame(rows, "zone string, table_name string, rows_written bigint")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: Mapping[str, str] | None = None,
               batchsize: int = 10000, num_partitions: int | None = None) -> None:
    """Append to or replace a database table with batched inserts."""
    w = df.write.mode(mode).option("batchsize", batchsize)
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    w.jdbc(url, table, properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table or query, split on ``column`` when bounds are given."""
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions or 1, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def load_star(spark: SparkSession, root: str, dims: Mapping[str, DataFrame],
              build_facts: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]],
              fmt: str = "parquet") -> dict[str, str]:
    """Write the dimensions, read them back, build the facts from the stored
    dimensions (so fact keys are the stored keys and no dimension is
    recomputed) and write the facts. Returns every table's path."""
    paths = write_tables(dims, root, fmt)
    stored = {name: read_written(spark, path, fmt) for name, path in paths.items()}
    paths.update(write_tables(build_facts(stored), root, fmt))
    return paths
