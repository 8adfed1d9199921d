"""Materialised stages of the rating pipeline, shared by the jobs.

Each job of the library (a split, a model, a profile) starts from the same
few stages: validated ratings, interactions, the three-way split and the
fitted effects.  A :class:`Workspace` builds each stage once per input
state of the input folder, writes it as a Parquet table and hands out reads of that table.
Writing cuts the lineage (an effect table no longer drags the split's plan
behind it), survives the loss of executors, and lets later scans prune
columns and partitions.

Tables go under the session's checkpoint folder (``spark.checkpoint.dir`` or
the context's checkpoint directory), which on a cluster is shared storage.
Only on a local master with no such setting does the workspace create a
temporary folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_LOCK = threading.RLock()
_REGISTRY: dict[tuple[str, str], "Workspace"] = {}


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Name, change time, size and file count of each table in the folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = []
    for table in fs.listStatus(folder):
        content = fs.getContentSummary(table.getPath())
        state.append(
            (table.getPath().getName(), table.getModificationTime(), content.getLength(), content.getFileCount())
        )
    return tuple(sorted(state))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only when none exists locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return (sc.getCheckpointDir() or conf).rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="ratinglab-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", path)
        sc.setCheckpointDir(path)
        return (sc.getCheckpointDir() or path).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ratinglab jobs")


class Workspace:
    """Stages built from one input folder within one Spark application."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, state: tuple = ()):
        self.spark = spark
        self.state = state
        self.data_dir = data_dir
        self.root = root
        self._tables: dict[str, tuple[str, object]] = {}
        self._values: dict[str, object] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
        with _LOCK:
            ws = _REGISTRY.get(key)
            state = input_state(spark, data_dir)
            if ws is None or ws.state != state:
                root = f"{checkpoint_root(spark)}/ratinglab/{uuid.uuid4().hex}"
                ws = cls(spark, data_dir.rstrip("/"), root, state)
                _REGISTRY[key] = ws
            return ws

    def discard(self) -> None:
        """Delete the stages that this workspace has written; later jobs build them anew."""
        with _LOCK:
            jvm = self.spark.sparkContext._jvm
            for path, _ in self._tables.values():
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self._tables, self._values = {}, {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Read stage ``name``, building and writing it first if needed."""
        with _LOCK:
            if name not in self._tables:
                df = build()
                # A fresh folder per attempt: a failed write never blocks a retry.
                target = self.path(f"{name}-{uuid.uuid4().hex[:8]}")
                writer = df.write.mode("errorifexists")
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.parquet(target)
                self._tables[name] = (target, df.schema)
        path, schema = self._tables[name]
        # The written schema keeps partition columns typed (not inferred as text).
        return self.spark.read.schema(schema).parquet(path)

    def value(self, name: str, compute: Callable[[], object]) -> object:
        """A small result (a mean, a chosen penalty) computed once."""
        with _LOCK:
            if name not in self._values:
                self._values[name] = compute()
            return self._values[name]
