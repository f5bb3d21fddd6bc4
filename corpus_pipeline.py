"""From raw documents to token ids: filter, de-duplicate, decontaminate, pseudonymize and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the output of the previous stage. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from creditloom.llm.bpe import BytePairCodec, tokenizer_path
from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.distributed import stored
from creditloom.llm.jaccard import drop_near_duplicates
from creditloom.llm.pseudonyms import get_pseudonym_key, pseudonymize_documents
from creditloom.llm.queries import BYTE_BPE_FILE
from creditloom.llm.repetition import drop_repetitive
from creditloom.session import build_session
from creditloom.sources.tables import read_table
from creditloom.storage.handover import publish


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive."""
    return drop_repetitive(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` per group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy, paraphrase or extensively quote an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No documents are dropped, and null text stays null."""
    return pseudonymize_documents(docs, get_pseudonym_key(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text). Null counts as empty."""
    result = BytePairCodec.load(spark, tokenizer_path(BYTE_BPE_FILE)).round_trip(
        col("text")
    )
    ids = result["ids"]
    is_lossless = result["decoded"] == coalesce("text", lit(""))
    return docs.withColumns(
        {
            "token_ids": ids,
            "n_tokens": size(ids).cast("long"),
            "round_trip": is_lossless,
        }
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish its result as Parquet. The output directory never contains partial results."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the encoded documents"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    with publish(spark, args.output) as staging_dir:
        run(spark, args.input).write.parquet(staging_dir)


if __name__ == "__main__":
    main()
