"""Session helpers.

Jobs work in UTC and under ANSI SQL; every clock value is an argument, never
read from the wall clock, so reruns are reproducible.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "viewscope",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume.

    Adaptive execution is on so that shuffle partitions coalesce and skewed
    join partitions split at run time.  The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        **UTC_SETTINGS,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so parsed times do not depend on the host."""
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session and must name storage that every
    executor sees.  Only a local session, whose executors share one machine,
    may leave it unset; it then gets a fresh temporary folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="viewscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Cuts the lineage: what follows reads the files, so a lost executor
    costs no recomputation of ``df``, and several readers share one pass.
    ``compression`` is a Parquet codec; the session's own by default.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module) -> None:
    """Pickle the functions of ``module`` by value for Python workers.

    Workers then need only pandas and pyarrow, not this package, which
    keeps Arrow-batched steps working when the library is present on the
    driver alone.
    """
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
