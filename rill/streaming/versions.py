"""Tables in storage whose changes readers see in one step.

A table is a folder of data files and, below ``_versions``, one small file per version that names
the data folders the version consists of.  A writer first writes new data, which no version
names yet, and then adds the version's file by a rename.  A reader takes the newest version file,
so it sees the whole old table or the whole new one, also while a write is running or after one
has failed.

A table can be split into parts.  A new version then shares with its predecessor all parts that
did not change, so a small change writes little however large the table is.

Versions are numbered by the micro-batches that write them: a batch that is replayed after a
restart finds its version and writes nothing.  A table therefore belongs to one checkpoint.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rill.session import storage

WHOLE = "all"


@dataclass(frozen=True)
class Version:
    """What one version consists of: data folders (relative to the table) by part."""

    number: int
    schema: str
    parts: dict[str, str]
    # Into how many parts the table is split; 0 if it is not.
    split: int = 0


class VersionedTable:
    """The table in folder ``root``; rows of a version are written by ``replace`` or ``replace_parts``.

    ``keep`` versions stay readable.  Older data is removed if this object wrote it; what earlier
    runs left is never touched.
    """

    def __init__(self, root: str, keep: int = 2):
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: list[tuple[str, Version]] = []
        self._folders: set[str] = set()

    def _path(self, spark: SparkSession, name: str):
        return storage(spark, f"{self.root}/{name}")

    def current(self, spark: SparkSession) -> Version | None:
        """The newest version, or None before the first."""
        files, folder = self._path(spark, "_versions")
        if not files.exists(folder):
            return None
        names = [s.getPath().getName() for s in files.listStatus(folder)]
        newest = max((n for n in names if n.endswith(".json") and not n.startswith((".", "_"))), default=None)
        if newest is None:
            return None
        stream = files.open(self._path(spark, f"_versions/{newest}")[1])
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(**json.loads(text))

    def has(self, spark: SparkSession, number: int) -> bool:
        """Whether this version, or a later one, was written already."""
        version = self.current(spark)
        return version is not None and version.number >= number

    def read(self, spark: SparkSession, parts: Iterable[int] | None = None) -> DataFrame | None:
        """The newest version, or only some of its parts; None before the first version.

        The result keeps reading the version that was the newest when this was called.
        """
        version = self.current(spark)
        if version is None:
            return None
        wanted = version.parts if parts is None else {str(p) for p in parts} & version.parts.keys()
        schema = T.StructType.fromJson(json.loads(version.schema))
        folders = [f"{self.root}/{version.parts[p]}" for p in sorted(wanted)]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, number: int) -> None:
        """Make ``rows`` the whole table, as version ``number``, unless that was done before."""
        spark = rows.sparkSession
        if self.has(spark, number):
            return
        folder = self._new_folder(number)
        rows.write.parquet(f"{self.root}/{folder}")
        self._commit(spark, Version(number, rows.schema.json(), {WHOLE: folder}), {folder})

    def replace_parts(self, rows: DataFrame, number: int, part: str, parts: Iterable[int], split: int) -> None:
        """Replace the given ``parts`` of a table of ``split`` parts; all others stay as they are.

        The column ``part`` holds each row's part; it is not stored.  Parts without rows become empty.
        """
        spark = rows.sparkSession
        before = self.current(spark)
        if before is not None and before.number >= number:
            return
        if before is not None and before.split != split:
            raise ValueError(f"{self.root} is split into {before.split} parts, not {split}")
        folder = self._new_folder(number)
        rows.write.partitionBy(part).parquet(f"{self.root}/{folder}")
        files, path = self._path(spark, folder)
        found = {s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()}
        changed = {str(p): f"{folder}/{part}={p}" for p in parts if f"{part}={p}" in found}
        kept = {p: f for p, f in before.parts.items() if int(p) not in set(parts)} if before else {}
        schema = T.StructType([f for f in rows.schema if f.name != part]).json()
        self._commit(spark, Version(number, schema, kept | changed, split), set(changed.values()))

    def _new_folder(self, number: int) -> str:
        return f"data/{number}-{uuid.uuid4().hex[:12]}"

    def _commit(self, spark: SparkSession, version: Version, folders: set[str]) -> None:
        name = f"_versions/{version.number:020d}.json"
        files, target = self._path(spark, name)
        _, draft = self._path(spark, f"_versions/.{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(json.dumps(asdict(version)).encode())
        stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another writer made version {version.number} of {self.root}")
        self._written.append((name, version))
        self._folders |= folders
        self._remove_old(spark)

    def _remove_old(self, spark: SparkSession) -> None:
        """Remove this object's versions beyond ``keep`` and the data that only they name."""
        old, self._written = self._written[: -self.keep], self._written[-self.keep :]
        if not old:
            return
        named = {folder for _, version in self._written for folder in version.parts.values()}
        for name in [n for n, _ in old] + sorted(self._folders - named):
            files, path = self._path(spark, name)
            files.delete(path, True)
        self._folders &= named


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the table in folder ``root``."""
    table = VersionedTable(root).read(spark)
    if table is None:
        raise FileNotFoundError(f"no table at {root}")
    return table
