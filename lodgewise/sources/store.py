"""Path-based table storage for the bronze, silver and gold layers.

Tables are Parquet folders under one root.  The root normally lives in the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor can read what another wrote and a lost executor never takes a
table with it.  A written table also cuts lineage: later jobs start from the
files, not from a replay of the plan that made them.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_LOCK = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without the setting get a fresh scratch folder, which is
    then registered as their checkpoint folder.  A cluster session without it
    is refused, since a machine-local folder is invisible to other executors.
    """
    with _LOCK:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            configured = spark.sparkContext.getCheckpointDir()
        if configured:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(configured)
            return configured.rstrip("/")
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running jobs"
            )
        local = tempfile.mkdtemp(prefix="lodgewise-")
        spark.conf.set("spark.checkpoint.dir", local)
        spark.sparkContext.setCheckpointDir(local)
        return local


def new_scratch(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root, unique to this call."""
    return f"{shared_root(spark)}/scratch/{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named Parquet tables under a root folder: ``root/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              accept: Callable[[], None] | None = None) -> DataFrame:
        """Replaces the table, or adds to it with mode ``append``.

        ``accept`` is called once the rows are written elsewhere, and may raise to keep them out.
        """
        if accept:
            aside = new_scratch(self.spark, "batch")
            df.write.parquet(aside)
            accept()
            df = self.spark.read.schema(df.schema).parquet(aside)
        df.write.mode(mode).parquet(self.path(name))
        return self.read(name)

    def reset(self, name: str, schema: T.StructType) -> DataFrame:
        """Replace the table with an empty one of the given schema."""
        return self.write(self.spark.createDataFrame([], schema), name, "overwrite")

    def child(self, name: str) -> "TableStore":
        return TableStore(self.spark, self.path(name))
