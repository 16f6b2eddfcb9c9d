"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock timestamps are read and written in
# UTC, and ANSI mode stays on so that only explicit try_* casts may fail softly.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state, staging tables and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``. Only when the session has
    none is a folder under the SQL warehouse chosen and registered as the
    checkpoint folder, so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tillroll_work"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def work_area(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for what one load stages; it goes when the load ends, also by an error."""
    folder = new_work_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a frame as Parquet and read it back, so that later passes read only the columns they need."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Cut lineage by a reliable checkpoint in the shared work folder.

    Used before a frame feeds several passes (quantiles, counts, numbering),
    so that its upstream work runs once and a lost executor recomputes
    nothing upstream.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(module_name: str) -> None:
    """Send a module's executor-side Python code to workers by value.

    Pandas UDFs and ``mapInPandas`` functions are pickled with cloudpickle;
    registering their module by value means executors need not have this
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
