"""Versioned tables: a change to any number of tables becomes visible in one step.

Parquet has no in-place update, so every write goes to a new folder, and a small commit
file lists the folders that make up each table. Readers follow the newest commit. A job
that dies before its commit leaves the version before it readable and whole, and its
half-written folders are never read. Of two jobs that change the tables at the same time,
the later commit fails and can be run again.

    warehouse/
      transaction_state/write=<name>/part-*.parquet
      _commits/000000000007.json

A commit may carry marks, such as the number of the last stream batch it holds, by which
a repeated run sees that its work is already done. Folders of replaced versions stay for
readers that still use them; remove them by the storage's own retention rules.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnrisk.sources.tables import path_exists


class Warehouse:
    """The versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._jvm = spark.sparkContext._jvm

    def _file(self, *parts: str):
        path = self._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_commits", *parts))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def newest(self) -> dict:
        """The newest commit: its ``version``, ``tables`` and ``marks``."""
        if not path_exists(self.spark, os.path.join(self.root, "_commits")):
            return {"version": 0, "tables": {}, "marks": {}}
        folder, fs = self._file()
        names = sorted(n for n in (s.getPath().getName() for s in fs.listStatus(folder)) if n.endswith(".json"))
        if not names:
            return {"version": 0, "tables": {}, "marks": {}}
        stream = fs.open(self._file(names[-1])[0])
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def mark(self, name: str):
        return self.newest()["marks"].get(name)

    def has(self, table: str) -> bool:
        return table in self.newest()["tables"]

    def read(self, table: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The table's current rows; with ``schema``, no rows if it was never written."""
        stored = self.newest()["tables"].get(table)
        if stored is None:
            if schema is None:
                raise ValueError(f"{self.root} has no table {table}")
            return self.spark.createDataFrame([], schema)
        kind = T.StructType.fromJson(stored["schema"])
        paths = [os.path.join(self.root, table, write) for write in stored["writes"]]
        return self.spark.read.schema(kind).option("basePath", os.path.join(self.root, table)).parquet(*paths).select(*kind.names)

    def commit(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
               partition_by: dict[str, str] | None = None, marks: dict | None = None) -> int:
        """Write new versions of some tables and new rows of others, then switch to them in one step.

        ``partition_by`` names the column by which a table's files are parted; a table keeps it while rows are added.
        """
        before = self.newest()
        tables = dict(before["tables"])
        for name, df, adds in [*((n, d, False) for n, d in (replace or {}).items()),
                               *((n, d, True) for n, d in (append or {}).items())]:
            old = tables.get(name) if adds else None
            parted = old["partition_by"] if old else (partition_by or {}).get(name)
            write = f"write=w{uuid.uuid4().hex}"
            df.write.partitionBy(*[parted] if parted else []).parquet(os.path.join(self.root, name, write))
            tables[name] = {"schema": json.loads(df.schema.json()), "partition_by": parted, "writes": [*(old["writes"] if old else []), write]}
        version = before["version"] + 1
        self._publish(version, json.dumps({"version": version, "tables": tables, "marks": before["marks"] | (marks or {})}))
        return version

    def _publish(self, version: int, text: str) -> None:
        final, fs = self._file(f"{version:012d}.json")
        draft, _ = self._file(f"{version:012d}.{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.root} was written by another job; run this one again")

    def new_rows(self, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """``rows`` whose keys the table doesn't hold yet.

        Only the key columns are read, and of those only what the new keys may match.
        """
        if not self.has(table):
            return rows
        held = self.read(table).select(*keys).join(rows.select(*keys).distinct(), keys, "left_semi").distinct()
        return rows.join(held, keys, "left_anti")
