"""SparkSession setup. The library also works with any session provided by the caller."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Streaming and iterative jobs run the same stages repeatedly. These settings let them reuse
# generated code, which by default is compiled separately per stream and per position in a plan.
CODEGEN_REUSE_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

SESSION_SETTINGS = {
    **CODEGEN_REUSE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a cached aggregate keeps all its shuffle partitions, however small they are.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default timestamp type, INT96, does not support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task holds several off-heap copies of each Arrow batch it sends to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Recording the Python call site of every expression costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return `build_session` settings tuned for local mode and up to a few gigabytes of data."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # Every sort and aggregate first zeroes a memory page, which by default is up to 64 MB.
        "spark.buffer.pageSize": "2m",
        # Without Hadoop's native library, each file write spawns a process; vfork is fastest.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork"
        ),
        # For the same reason, checkpoint files are renamed directly. Hadoop still checksums them.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the SQL config of `spark`, plus overrides that apply only to it."""
    session = spark.newSession()
    inherited = {
        k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)
    }
    for key, value in {**inherited, **settings}.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently to make use of idle cores.

    All actions run to completion in the caller's job group. The first failure in argument order
    is then raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
