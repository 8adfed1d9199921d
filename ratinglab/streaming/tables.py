"""Tables that are replaced part by part, for jobs that merge into what is stored.

A table has parts, named by the values of one text column.  A merge writes the parts
that it changes to a new folder, then a manifest: a small JSON file that names
the folder of every part.  Readers follow the newest manifest, so they see all
of a merge or nothing.  Nothing is renamed or overwritten, which also suits
object stores.  One job at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class PartTable:
    """A table under ``root`` with rows of ``schema``, in parts by the column ``part``; files may be sorted by ``order``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, part: str = "part", order: tuple[str, ...] = ()):
        self.spark, self.root, self.schema, self.part, self.order = spark, root.rstrip("/"), schema, part, order

    def _path(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _versions(self) -> list[str]:
        fs, folder = self._path("manifests")
        return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []

    def parts(self) -> dict[str, str]:
        """The folder of each part in the newest version."""
        for version in reversed(self._versions()):
            text = self.spark.read.text(f"{self.root}/manifests/{version}", wholetext=True).first()
            # A job that ended while it wrote a manifest has left it without its end.
            if text and text[0].endswith("}"):
                return json.loads(text[0])
        return {}

    def exists(self) -> bool:
        return bool(self.parts())

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """All rows, or those of the named ``parts``; parts that don't exist are empty."""
        stored = self.parts()
        folders = [f"{self.root}/{stored[p]}" for p in (stored if parts is None else parts) if p in stored]
        if not folders:
            return self.spark.createDataFrame([], self.schema).withColumn(self.part, F.lit(""))
        # The part is in the folder's name.
        name = F.regexp_extract(F.col("_metadata.file_path"), f"/{self.part}=([^/]*)/", 1)
        return self.spark.read.schema(self.schema).parquet(*folders).withColumn(self.part, name)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Put ``combine`` of the stored and the new rows in place of the parts that ``rows`` touch, and return these parts.

        ``rows`` has the column ``part`` besides the table's own, and so do the
        rows that ``combine`` gets and returns.
        """
        touched = [str(r[0]) for r in rows.select(self.part).distinct().collect()]
        if touched:
            self.replace(combine(self.read(touched).unionByName(rows)), touched)
        return touched

    def replace(self, rows: DataFrame, parts: list[str]) -> None:
        """Write ``rows``, which have the column ``part`` besides the table's own, as the new content of ``parts``."""
        folder = f"data/{uuid.uuid4().hex}"
        # Rebalancing gives each part few files and splits a part that is much larger than others.
        balanced = rows.hint("rebalance", F.col(self.part))
        if self.order:
            balanced = balanced.sortWithinPartitions(self.part, *self.order)
        balanced.write.partitionBy(self.part).parquet(f"{self.root}/{folder}")
        fs, path = self._path(folder)
        written = [f.getPath().getName() for f in fs.listStatus(path)]
        new = {name.split("=", 1)[1]: f"{folder}/{name}" for name in written if name.startswith(f"{self.part}=")}
        kept = {part: name for part, name in self.parts().items() if part not in parts}
        text, versions = json.dumps(kept | new), self._versions()
        number = int(versions[-1].split(".")[0]) + 1 if versions else 0
        fs, manifest = self._path(f"manifests/{number:012d}.json")
        out = fs.create(manifest, False)
        out.write(bytearray(text.encode()))
        out.close()

    def unused(self) -> list[str]:
        """Folders of parts that the newest version no longer holds; delete them when no reader needs older versions."""
        used = set(self.parts().values())
        found = []
        fs, data = self._path("data")
        for written in fs.listStatus(data) if fs.exists(data) else []:
            name = written.getPath().getName()
            parts = (f.getPath().getName() for f in fs.listStatus(written.getPath()))
            found += [f"{self.root}/data/{name}/{p}" for p in parts if "=" in p and f"data/{name}/{p}" not in used]
        return found

