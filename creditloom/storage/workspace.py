"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and make it the checkpoint directory if none is set.

    If no folder is configured, fall back to a temporary folder in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="creditloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Data written there is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/creditloom/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the output path for ``name``: under ``out_dir`` if given, otherwise a new shared path."""
    return f"{out_dir}/{name}" if out_dir else new_shared_path(spark, name)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared folder that is deleted on application exit."""
    folder = new_shared_path(spark, "scratch")
    files.create_temporary_folder(spark, folder)
    return f"{folder}/rows"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table that is deleted on application exit.

    This truncates lineage, and the result survives executor loss. Unlike a checkpoint, it is
    compressed and supports column pruning.
    """
    df.write.parquet(path := scratch_path(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as per-fold metrics, without needing a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
