"""Session helpers: a local session for tests and tools, and shared work paths.

Jobs never pick a machine-local folder for intermediate or published tables.
They write below the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the running session); callers may also pass an explicit location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder set with ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting. A session without either gets a folder in
    its own warehouse, which all its executors reach as well.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get())
    folder = context.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    context.setCheckpointDir(folder)
    return str(context._jsc.sc().getCheckpointDir().get())


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path below the shared checkpoint folder.

    With ``fresh`` a unique run folder is added, so a job never overwrites a
    path it may be reading.
    """
    root = checkpoint_root(spark).rstrip("/")
    run = [f"run-{uuid.uuid4().hex[:12]}"] if fresh else []
    return "/".join([root, "strata", *run, *parts])


def stage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one cleaned input feeds several branches of a job (dimensions
    and facts), so the cleaning shuffles run once. Survives executor loss,
    unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
