"""The category vocabulary that determines which category share features are generated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.vocabulary import learn_vocabulary, index_categories
from creditloom.sources.tables import SourceTables
from creditloom.storage.versioned import save_result


def category_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn and save the history tables' category vocabulary for use as ``known_vocabulary`` in later builds."""
    return save_result(
        index_categories(learn_vocabulary(SourceTables(spark, data_dir))),
        "vocabulary",
        out_dir,
    )
