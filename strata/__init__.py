"""strata: cleaning, warehousing and reporting jobs on Spark.

The package turns raw flat extracts, landed API pages, nested records and
stored web pages into clean tables, star schemas and business reports.

Layout:

* ``strata.functions`` -- column expressions (text, dates, numbers, nested
  values) that stay inside Spark's generated code.
* ``strata.operators`` -- ``DataFrame -> DataFrame`` building blocks:
  cleaning, keys and ranks, dimensional modelling, keyed loads, profiling and
  HTML extraction.
* ``strata.sources`` -- readers and writers (Parquet, CSV, JSON, JDBC,
  storage zones, SQL scripts).
* ``strata.plans`` -- the end-to-end jobs and reports, one function per job,
  each taking ``(spark, data_dir)``.
* ``strata.streaming`` -- the continuously maintained movie catalogue.
"""

__version__ = "0.1.0"
