"""Read the domain tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    path = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(path):
        return path
    return os.path.join(root, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read domain table ``name`` from Parquet under ``root`` with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the domain tables of one storage root.

    ``Tables(spark, root).users`` reads ``users`` under its declared schema;
    each attribute is read once per instance. Nothing is scanned until an
    action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """Read table ``name`` under ``root`` as a stream under its declared schema.

    A table stored as one ``name.parquet`` file is streamed from its folder
    with a file-name filter; a table stored as a folder of files streams the
    folder, picking up new files as they land.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = os.path.join(root, f"{name}.parquet")
    if "://" not in root and os.path.isfile(single):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(table_path(root, name))


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled feature rows from CSV files with a header, under the declared schema.

    Types are declared, not inferred, so a retyped or missing column fails at
    the scan instead of silently changing the model's inputs.
    """
    return (spark.read.schema(schemas.LABELLED_HISTORY).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST").csv(path))
