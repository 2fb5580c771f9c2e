"""A versioned table that streaming jobs merge micro-batches into.

Micro-batch ``n`` writes version ``n`` from older versions and its own rows.
A batch that runs again after a failure starts from the same older versions,
so nothing is lost or applied twice, and the stream's checkpoint decides
which batch runs next.  Only complete versions (with a ``_SUCCESS`` marker)
are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PartitionedVersions:
    """A table partitioned by some columns, where each micro-batch rewrites only the partitions it touches.

    The current table is, for every partition, the newest version that wrote
    it.  Folders are listed once a run (one entry per partition, not per row);
    after that a batch looks at its own partitions only, so its work doesn't
    grow with the batches before it.  When batch ``n`` is written, the stream
    has passed all before it: the versions of its partitions that neither it
    nor a repeat of it reads are removed, as far as this run made them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_cols: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = partition_cols
        self._made: set[str] = set()
        self._versions: dict[tuple[str, ...], dict[int, str]] | None = None

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        return self._path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _found(self, folder: str) -> dict[tuple[str, ...], str]:
        """Partition folders of one complete version."""
        fs = self._fs()
        if not fs.exists(self._path(f"{folder}/_SUCCESS")):
            return {}
        level = {(): folder}
        for _ in self.partition_cols:
            level = {(*key, s.getPath().getName()): s.getPath().toString()
                     for key, path in level.items() for s in fs.listStatus(self._path(path)) if s.isDirectory()}
        return level

    def _all(self) -> dict[tuple[str, ...], dict[int, str]]:
        if self._versions is None:
            self._versions = {}
            root = self._path(self.root)
            for status in self._fs().listStatus(root) if self._fs().exists(root) else []:
                name = status.getPath().getName()
                if name.startswith("v="):
                    self._note(int(name[2:].split("-")[0]), status.getPath().toString())
        return self._versions

    def _note(self, version: int, folder: str) -> list[tuple[str, ...]]:
        found = self._found(folder)
        for key, path in found.items():
            self._versions.setdefault(key, {})[version] = path
        return list(found)

    def partitions(self, before: int | None = None) -> dict[tuple[str, ...], str]:
        """Newest folder of every partition written by a version older than ``before``."""
        newest = {key: max((v for v in versions if before is None or v < before), default=None) for key, versions in self._all().items()}
        return {key: self._all()[key][v] for key, v in newest.items() if v is not None}

    def read(self, before: int | None = None, only: list[tuple] | None = None) -> DataFrame:
        """Current rows (as of versions older than ``before``), optionally of some partitions only."""
        parts = self.partitions(before)
        if only is not None:
            wanted = {tuple(f"{c}={_escape(v)}" for c, v in zip(self._folder_cols, key)) for key in only}
            parts = {k: v for k, v in parts.items() if k in wanted}
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        # Rows carry their partition values as data columns too, so leaf folders read directly.
        return self.spark.read.schema(self.schema).parquet(*sorted(parts.values()))

    @property
    def _folder_cols(self) -> list[str]:
        return ["_part_" + c for c in self.partition_cols]

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the new content of every partition it has rows for."""
        before = self._all()
        cols = [f.name for f in self.schema.fields]
        out = df.select(*cols).withColumns({"_part_" + c: F.col(c) for c in self.partition_cols})
        # Adaptive execution joins small partitions in one task and splits a large one over several.
        folder = f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:8]}"
        out.hint("rebalance", *map(F.col, self._folder_cols)).write.partitionBy(*self._folder_cols).parquet(folder)
        self._made.add(folder.rsplit("/", 1)[1])
        for key in self._note(version, folder):
            passed = sorted(v for v in before[key] if v < version)[:-1]
            for v in passed:
                path = before[key].pop(v)
                if not self._made.isdisjoint(path.split("/")):
                    self._fs().delete(self._path(path), True)


def _escape(value) -> str:
    """Folder-name form of a partition value, as Spark writes it; an empty text shares the folder of null."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    out = []
    for ch in str(value):
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append("%%%02X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)
