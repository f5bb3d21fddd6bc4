"""CSV export of predictions for the lender's decision system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.csv_files import write_csv
from creditloom.sources.schemas import APPLICANT_ID, TARGET


def export_predictions(
    predictions: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write CSV with the header ``SK_ID_CURR,TARGET`` into the folder ``path``, and return it as read back.

    Once it is complete the export replaces any earlier one, so the folder holds each applicant once.
    """
    write_csv(
        predictions.select(APPLICANT_ID, TARGET).toDF(
            APPLICANT_ID.upper(), TARGET.upper()
        ),
        path,
        single_file,
    )
    return read_predictions(predictions.sparkSession, path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export."""
    return spark.read.csv(
        path,
        schema=f"{APPLICANT_ID} bigint, {TARGET} double",
        header=True,
        mode="FAILFAST",
    )
