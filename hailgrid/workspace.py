"""Shared storage for intermediate results, so that completed work survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.sinks.parquet import write_and_read, write_compact

BROADCAST_THRESHOLD_BYTES = 32 << 20


class SharedPath:
    """A file or folder on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def numbers(self, column: str) -> list[int]:
        """Return the values of this folder's `column=<integer>` partitions in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(n.removeprefix(prefix)) for n in self.names() if n.startswith(prefix)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return [entry.getPath().toString() for entry in matches]

    def text(self) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_new(self, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path._path)) as stream:
            stream.write(text.encode())
        temp_path.move_to(self)

    def touch(self) -> None:
        self._fs.create(self._path, True).close()

    def set_modified(self, epoch_ms: int) -> None:
        self._fs.setTimes(self._path, epoch_ms, -1)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def new_temporary_folder(self, label: str) -> "SharedPath":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{label}-{uuid.uuid4().hex}"
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hailgrid-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return str(SharedPath(spark, get_shared_root(spark)).new_temporary_folder(label))


def resolve_output_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """Return the caller's persistent output folder if given, otherwise a new scratch folder."""
    return folder or create_scratch_folder(spark, label)


@contextmanager
def recovery_folder(parent: SharedPath, label: str) -> Iterator[SharedPath]:
    """Yield a new folder that is deleted on success and kept for recovery on failure."""
    folder = parent / f"{label}-{uuid.uuid4().hex}"
    folder._fs.mkdirs(folder._path)
    yield folder
    folder._fs.delete(folder._path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, truncating the lineage."""
    return write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


class ScratchTables:
    """Context manager for a job's intermediate tables, which are deleted on exit.

    `compact` enables stronger compression, which suits jobs that repeatedly rewrite large tables.
    """

    def __init__(self, spark: SparkSession, compact: bool = False):
        self._spark = spark
        self._write = write_compact if compact else write_and_read
        self._folders: dict[str, SharedPath] = {}

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def folder(self, label: str) -> str:
        """Return the folder for `label`, creating it on first use."""
        if label not in self._folders:
            self._folders[label] = SharedPath(
                self._spark, create_scratch_folder(self._spark, label)
            )
        return str(self._folders[label])

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows`, then delete any previous table for `label`, which `rows` may read."""
        materialized = self._write(rows, self.folder(f"{label}-next"))
        self.discard(label)
        self._folders[label] = self._folders.pop(f"{label}-next")
        return materialized

    def discard(self, *labels: str) -> None:
        """Delete tables that are no longer needed."""
        for folder in [
            self._folders.pop(label) for label in labels if label in self._folders
        ]:
            folder._fs.cancelDeleteOnExit(folder._path)
            folder._fs.delete(folder._path, True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized table for broadcast if its JSON size fits `BROADCAST_THRESHOLD_BYTES`.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 32
    is_small = (
        compute_scalar_aggregate(df, F.sum(row_bytes)) or 0
    ) <= BROADCAST_THRESHOLD_BYTES
    return F.broadcast(df) if is_small else df.hint("merge")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block, leaving an existing cache untouched."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def compute_scalar_aggregate(rows: DataFrame, aggregate: Column):
    """Evaluate one aggregate expression over all rows and return its value."""
    return rows.agg(aggregate).collect()[0][0]
