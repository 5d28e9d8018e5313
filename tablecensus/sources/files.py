"""File-system helpers for staged output, through Hadoop's FileSystem so they
work on any store Spark can write to."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and staged output.

    Read from ``spark.checkpoint.dir``.  Only a local session without the
    setting gets a fresh temporary folder of its own, set as its checkpoint
    folder; a cluster session must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tablecensus-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of a written folder (names not starting with ``_`` or ``.``)."""
    fs, p = _fs_path(spark, path)
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isFile() and not s.getPath().getName().startswith(("_", "."))
    )


class StagingArea:
    """A folder of staging versions.  Each staging writes a new version folder;
    the latest version replaces earlier ones for readers, and nothing is deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def new_version(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return posixpath.join(self.root, f"v-{stamp}-{uuid.uuid4().hex[:8]}")

    def latest(self) -> str | None:
        """The newest version whose write committed (Spark left ``_SUCCESS``);
        a version an interrupted job left behind is never read."""
        for name in reversed([v for v in list_folders(self.spark, self.root) if v.startswith("v-")]):
            if path_exists(self.spark, posixpath.join(self.root, name, "_SUCCESS")):
                return posixpath.join(self.root, name)
        return None


class LatestVersionTables:
    """Tables kept as version folders ``<root>/<name>/v-...``; a name resolves
    to its latest complete version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, table_name: str):
        from tablecensus.sources.tables import MissingTableError

        latest = StagingArea(self.spark, posixpath.join(self.root, table_name)).latest()
        if latest is None:
            raise MissingTableError(table_name, f"no version under {self.root}")
        return self.spark.read.parquet(latest)


class BatchVersions:
    """Versions of a small table written once per streaming micro-batch.

    A batch's version is complete when Spark has committed it (``_SUCCESS``).
    A replayed batch finds its complete version and skips the write, so each
    batch is applied once even when a stopped stream restarts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _first_complete(self, names: list[str]) -> str | None:
        paths = (posixpath.join(self.root, name) for name in names)
        return next((p for p in paths if path_exists(self.spark, posixpath.join(p, "_SUCCESS"))), None)

    def _versions(self, prefix: str = "b-") -> list[str]:
        return [name for name in list_folders(self.spark, self.root) if name.startswith(prefix)]

    def applied(self, batch_id: int) -> bool:
        return self._first_complete(self._versions(f"b-{batch_id:012d}-")) is not None

    def new_path(self, batch_id: int) -> str:
        return posixpath.join(self.root, f"b-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def latest(self) -> str | None:
        """The newest complete version, looked for from the newest back, so that
        old versions are not checked however many there are."""
        return self._first_complete(self._versions()[::-1])
