"""Session helpers: the shared checkpoint folder and per-run scratch folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, training progress and streaming state live here so that they
    survive the loss of an executor.  The setting is read from the session; the
    library never invents a machine-local folder.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(folder)
    # Spark keeps its own checkpoints in a new subfolder for each session; progress must outlive it.
    return (folder or sc.getCheckpointDir().rsplit("/", 1)[0]).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/tollcast/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the reloaded frame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder and read back, so that it is computed only once."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_folder(spark: SparkSession, purpose: str, *inputs) -> str:
    """A folder under the checkpoint folder named by a job and its inputs.

    Running the same job on the same inputs again finds the same folder, so
    a stopped run continues from its saved progress instead of starting over.
    """
    key = hashlib.sha1(repr(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/tollcast/{purpose}-{key}"


def files_key(table: DataFrame) -> tuple:
    """Identifies the stored files that ``table`` reads, by path, size and time of change."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The parquet files at ``path``, or no rows if the path does not exist; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
