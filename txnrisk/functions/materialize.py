"""Cut long lineages by checkpointing to the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A cluster must name a shared folder there. Only a local session without
    one gets a private folder of its own, since its executors share the
    driver's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="txnrisk-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from the copy.

    Used where a result feeds several later steps (or an iterative solver),
    so its plan runs once and a lost executor costs a re-read, not a rerun
    of the whole lineage. Writing a table computes the plan once (an RDD
    checkpoint of an unpersisted plan would compute it twice) and keeps the
    copy columnar, so later steps read only the columns they use.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
