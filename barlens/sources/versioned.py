"""A versioned table store: every write is a new version, readers take the newest.

Each write goes to a folder of its own (``<root>/v00000012-<random>/<part>/``),
never reused. A version becomes visible only when its entry, naming that
folder, is appended to ``<root>/_versions`` after all of its parts were
written, so a run that fails half-way leaves the previous version readable
and its partial folder is simply never referenced. The store assumes one
writer at a time; a replayed write adds an identical version.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)


class VersionedTable:
    """Versions of one or more named parts (tables) under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self) -> str:
        return f"{self.root}/_versions"

    def _committed(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_ENTRY_SCHEMA).json(self._entries())
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def resolve(self, version: int | None = None) -> tuple[int, str] | None:
        """(version, folder) of a committed version, the newest by default; one small query."""
        entries = self._committed()
        if entries is None:
            return None
        if version is not None:
            entries = entries.where(F.col("version") == version)
        row = entries.orderBy(F.col("version").desc()).select("version", "folder").first()
        if row is None:
            if version is not None:
                raise KeyError(f"version {version} of {self.root} is not committed")
            return None
        return int(row[0]), f"{self.root}/{row[1]}"

    def latest_version(self) -> int | None:
        """The newest committed version, or None when nothing was written."""
        found = self.resolve()
        return None if found is None else found[0]

    def read(self, part: str, schema: T.StructType, version: int | tuple[int, str] | None = None) -> DataFrame:
        """A part of a version (the newest by default); empty when there is none.

        ``version`` may be a number or a pair from :meth:`resolve`, which
        saves looking the folder up again.
        """
        found = version if isinstance(version, tuple) else self.resolve(version)
        if found is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{found[1]}/{part}")

    def versions(self) -> list[int]:
        """All committed versions, oldest first."""
        try:
            rows = self.spark.read.schema(_ENTRY_SCHEMA).json(self._entries()).select("version").distinct().collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(int(r[0]) for r in rows)

    def write(self, parts: dict[str, DataFrame], after: int | None = None) -> int:
        """Write every part as a new version, then commit it; returns the version.

        ``after`` is the version the caller last read, if known, which saves
        looking it up again.
        """
        v = (after if after is not None else (self.latest_version() or 0)) + 1
        folder = f"v{v:08d}-{uuid.uuid4().hex[:12]}"
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{folder}/{name}")
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(v, folder, now)], _ENTRY_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self._entries())
        return v
