"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins at
# runtime (broadcast only when a shuffle stage proves small, split skewed
# partitions), and UTC keeps day and hour boundaries stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_conf(total_cores: int, input_split_mb: int = 256) -> dict[str, str]:
    """Sizing for a cluster run over large inputs: a generous initial shuffle
    partition count (adaptive execution coalesces it down to partitions of
    the advisory size at runtime), input splits sized to executor memory,
    and skew splitting for partitions several times the median."""
    return {
        "spark.sql.shuffle.partitions": str(max(200, 4 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": f"{input_split_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def build_session(master: str = "local[*]", app_name: str = "shopstream",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; every
    executor can reach it and it survives executor loss. Only a local session
    without that setting gets a private folder of its own, which is then
    registered as the checkpoint folder so that later calls agree.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="shopstream-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(local + "/checkpoints")
    _LOCAL_DIRS[app] = local
    return local


_LOCAL_DIRS: dict[str, str] = {}


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: later steps see exactly these rows, whatever executors
    are lost meanwhile, and do not compute them again. ``remove_staged``
    deletes the written tables when their readers are done.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    _STAGED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession) -> None:
    """Delete the tables that ``staged`` wrote in this process."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while _STAGED:
        path = jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        path.getFileSystem(conf).delete(path, True)


_STAGED: list[str] = []


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")
