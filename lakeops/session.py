"""Where jobs keep their own intermediate output on a cluster.

Streaming checkpoints, sinks and merge targets live under the shared folder the cluster
names in ``spark.checkpoint.dir``; never in a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that keep state need a shared folder")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/lakeops/{job}/{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Serialize functions of ``module_name`` by value when Spark sends them to Python
    workers, so executors need not have this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df: DataFrame) -> DataFrame:
    """Save an intermediate that several branches of a plan read (to the checkpoint
    folder, reliably), so the source is scanned and parsed once instead of per branch."""
    return df.checkpoint(eager=True)
