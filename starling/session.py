"""Session helpers: a local session for tests and timing, and the shared folder for
checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job of this library is written for: AQE re-planning with partition
#: coalescing and skew-join splitting, UTC session time, and ANSI mode (Spark's default).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "starling") -> SparkSession:
    """Build (or reuse) a local session for tests and timing runs.

    The web UI stays off; the checkpoint folder is a fresh scratch folder because a
    local run has no shared storage.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir() and not _conf(spark, "spark.checkpoint.dir"):
        folder = tempfile.mkdtemp(prefix="starling-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). It is registered with the SparkContext so ``DataFrame.checkpoint`` works.

    On a cluster this must be shared storage; a job refuses to invent a machine-local
    folder there. Only a local-mode session gets a scratch folder when nothing is set.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster")
        folder = tempfile.mkdtemp(prefix="starling-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root, for a job's own output
    when the caller gives none."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict, max_workers: int | None = None) -> dict:
    """Run independent Spark actions from driver threads so that small jobs (numbering
    several dimensions, writing several tables) share the executors instead of queueing
    one behind another. ``tasks`` maps a name to a zero-argument callable; returns the
    results by name and re-raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
