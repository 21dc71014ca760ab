"""Published tables with all-or-nothing visibility.

Parquet folders have no transactions: overwriting three tables one after another lets a
reader see a new fact with old dimensions, and a stop half way leaves a mix. Here each
publish writes its tables into fresh version folders and only then appends one commit
record naming them. Readers resolve a table through the newest commit that holds it, so
they see either the previous complete set or the new one. A stopped publish leaves
version folders that no commit names; they are never read, and a rerun writes new ones.
Every commit record lies in a folder of its own, so jobs may publish at the same time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_RECORD = "version string, tables array<string>, committed_at bigint, parts map<string, array<string>>"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that the session can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


class ChangedMeanwhile(RuntimeError):
    """Another job published a table that this one was about to append to."""


class TableStore:
    """Versioned tables under one root folder (shared storage on a cluster).

    An object remembers the versions it committed, so reading back what it just published
    needs no look at the commit log and is not disturbed by other jobs.

    A table's rows lie in the folders of one or more versions: a publish replaces them all,
    an append adds one and leaves the others as they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[str, list[str]] = {}  # versions that make up the tables this object committed itself
        self._seen: dict[str, list[str]] = {}  # versions that made up each table when this object last read or wrote it

    def _commit_log(self) -> DataFrame | None:
        path = f"{self.root}/{_COMMITS}"
        if not path_exists(self.spark, path):  # no commit yet
            return None
        return self.spark.read.schema(_RECORD).option("recursiveFileLookup", True).json(path)

    def current_version(self, table: str) -> str | None:
        """The version that last changed the table."""
        parts = self._parts(table)
        return parts and parts[-1]

    def _parts(self, table: str) -> list[str] | None:
        return self._committed.get(table) or (self._newest_parts([table]) or {}).get(table)

    def _newest_parts(self, tables: Sequence[str]) -> dict[str, list[str]] | None:
        """What makes up each table in the newest commit that holds all of ``tables``."""
        log = self._commit_log()
        if log is None:
            return None
        row = (
            log.where(F.size(F.array_intersect("tables", F.array(*map(F.lit, tables)))) == len(tables))
            .orderBy(F.col("committed_at").desc(), F.col("version").desc())
            .select("version", "parts").limit(1).collect()
        )
        return {t: (row[0].parts or {}).get(t, [row[0].version]) for t in tables} if row else None

    def exists(self, table: str) -> bool:
        return self._parts(table) is not None

    def path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v-{version}"

    def _load(self, table: str, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*[self.path(table, v) for v in parts])

    def read(self, table: str) -> DataFrame:
        parts = self._parts(table)
        if parts is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        self._seen[table] = parts
        return self._load(table, parts)

    def read_together(self, *tables: str) -> list[DataFrame] | None:
        """The tables as the newest commit that holds all of them left them, so that a fact
        meets the very dimensions it was built against; None before such a commit."""
        parts = self._newest_parts(tables)
        if parts is None:
            return None
        self._seen.update(parts)
        return [self._load(t, parts[t]) for t in tables]

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, list[str]] | None = None,
        validate: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame] | None] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        keep: Sequence[str] = (),
    ) -> str:
        """Write every table, optionally validate the written copies, then commit them together.

        ``append`` adds rows to tables that this object has read before, writing only the new
        rows; they need the table's columns and types, and the table no partition columns.
        ``keep`` names tables, read before as well, that stay as they are but belong to the
        commit, so that ``read_together`` finds them with the others. If another job has
        published an appended or kept table since it was read, ``ChangedMeanwhile`` is raised.
        That is looked up right before the commit; two appends that commit in the same moment
        are not told apart, so one table's appends belong in one job at a time.

        ``validate`` receives the written tables read back, appended and kept ones as a whole
        (cheap columnar scans, no recomputation), and raises to abort; an aborted version is
        never committed. It may return further tables, such as a report of its findings, to
        commit alongside. Returns the version id.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        append = append or {}
        base = {name: self._seen[name] for name in (*append, *keep)}
        for name, rows in append.items():
            self._check_columns(name, rows)
        for name, df in {**tables, **append}.items():
            writer = df.write.mode("errorifexists")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(self.path(name, version))
        parts = {name: [version] for name in tables} | {name: [*base[name], version] for name in append} | {
            name: base[name] for name in keep}
        if validate is not None:
            extra = validate({name: self._load(name, made_of) for name, made_of in parts.items()}) or {}
            for name, df in extra.items():
                df.write.mode("errorifexists").parquet(self.path(name, version))
                parts[name] = [version]
        for name, made_of in base.items():
            if self._newest_parts([name])[name] != made_of:
                raise ChangedMeanwhile(f"table {name!r} was published by another job")
        record = self.spark.createDataFrame([(version, list(parts), time.time_ns(), parts)], _RECORD)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{_COMMITS}/{version}")
        self._committed.update(parts)
        self._seen.update(parts)
        return version

    def _check_columns(self, table: str, rows: DataFrame) -> None:
        """Rows to append must have the table's columns, in its order and types."""
        there, here = ([(f.name, f.dataType) for f in df.schema] for df in (self._load(table, self._seen[table]), rows))
        if there != here:
            raise ValueError(f"rows for {table!r} have the columns {here}, the table has {there}")
