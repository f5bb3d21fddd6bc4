"""Build and persist feature matrices from the source tables, in checkpointed stages that a restart can skip."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.features.bureau import balance_features, bureau_features
from creditloom.features.instalments import instalment_features
from creditloom.features.matrix import (
    APPLICATION,
    assemble_matrix_with_layout,
    assemble_matrix,
    get_features_by_source,
)
from creditloom.features.preparation import (
    IMPUTATION_GROUPS,
    MedianImputer,
    ApplicationPreprocessor,
    fit_category_codes,
    compute_group_medians,
)
from creditloom.features.previous import previous_features
from creditloom.features.snapshots import card_features, pos_cash_features
from creditloom.features.vocabulary import (
    CATEGORY_TABLES,
    Vocabulary,
    extend_vocabulary,
    collect_vocabulary,
    learn_vocabulary,
)
from creditloom.operators.columns import project, split_label
from creditloom.operators.encoding import Categories, LabelEncoder
from creditloom.operators.joins import disable_broadcast_if_large
from creditloom.session import (
    WIDE_ROW_SETTINGS,
    default_settings,
    run_together,
    shuffle_tasks,
    small_broadcast_blocks,
    sweeping_shuffle_files,
)
from creditloom.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    HISTORY_TABLES,
    SPLIT,
    TARGET,
    TEST,
    TRAIN,
)
from creditloom.sources.tables import SourceTables
from creditloom.storage import files
from creditloom.storage.versioned import StoredTable
from creditloom.storage.workspace import output_path

STAGES = (*HISTORY_TABLES, "matrix")

_HISTORY_AGGREGATORS = {
    "bureau_balance": balance_features,
    "bureau": bureau_features,
    "previous_application": previous_features,
    "pos_cash_balance": pos_cash_features,
    "credit_card_balance": card_features,
    "installments_payments": instalment_features,
}

# Spark sizes partitions by the application data's bytes, but the joins make each row six times as wide.
_MATRIX_ROWS_PER_TASK = 4000
# With this many columns, zstd alone compresses nearly as well as dictionary encoding and writes 25% faster.
_MATRIX_FILE_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "zstd"}
# Bloom filters let streaming jobs skip history feature row groups that contain none of a micro-batch's applicants.
_HISTORY_FILE_OPTIONS = {
    f"parquet.bloom.filter.enabled#{APPLICANT_ID}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class FeatureEncoding(NamedTuple):
    """Fitted artifacts that define a matrix's columns. ``layout`` is an empty DataFrame with the matrix schema."""

    codes: DataFrame
    medians: DataFrame
    vocabulary: DataFrame
    layout: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FeatureEncoding:
        """Load an encoding saved by ``write``."""
        return cls(
            *run_together(
                spark,
                [
                    partial(spark.read.parquet, f"{folder}/{name}")
                    for name in cls._fields
                ],
            )
        )

    def write(self, folder: str) -> None:
        """Write the four tables to ``folder`` as Parquet."""
        write_jobs = [
            partial(df.write.parquet, f"{folder}/{name}")
            for name, df in self._asdict().items()
        ]
        run_together(self.layout.sparkSession, write_jobs)

    def preparation(self) -> ApplicationPreprocessor:
        """Return a preprocessor that uses the category codes and the training medians."""
        return ApplicationPreprocessor(
            LabelEncoder(self.codes), MedianImputer(self.medians)
        )

    def known_columns(self, applications: DataFrame) -> DataFrame:
        """Drop columns added since fitting, as they could change totals such as the document count."""
        known_cols = {
            APPLICANT_ID,
            SPLIT,
            *get_features_by_source(self.layout, APPLICATION),
        }
        return project(
            applications, [name for name in applications.columns if name in known_cols]
        )


@dataclass
class FeatureStore:
    """Provides access to the tables persisted by a feature build."""

    spark: SparkSession
    folder: str

    def stage(self, name: str) -> StoredTable:
        """Return the stored table for one of ``STAGES``, or ``vocabulary``, ``codes``, ``medians`` or ``labels``."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def table(self, name: str) -> DataFrame:
        """Read the output of a completed stage."""
        return self.stage(name).read()

    @cached_property
    def matrix(self) -> DataFrame:
        """The feature matrix for all splits, identified by the ``split`` column."""
        return self.table("matrix")

    @cached_property
    def labels(self) -> DataFrame:
        """The target labels of the training applicants."""
        return self.table("labels")

    def has_split(self, name: str) -> bool:
        """Return whether a completed matrix has a partition for this split."""
        matrix = self.stage("matrix")
        return matrix.exists() and files.exists(
            self.spark, f"{matrix.current().path}/{SPLIT}={name}"
        )

    def split(self, name: str) -> DataFrame:
        """Return the matrix for one split. Partition pruning skips the other split's files."""
        return self.matrix.where(col(SPLIT) == name).drop(SPLIT)

    def histories(self) -> dict[str, DataFrame]:
        """Return the per-applicant features of the five history tables."""
        return {name: self.table(name) for name in APPLICANT_HISTORY_TABLES}

    def encoding(self) -> FeatureEncoding:
        """Return the encoding fitted on the training applications and the history tables."""
        medians = self.table("medians").where(col(SPLIT) == TRAIN)
        return FeatureEncoding(
            self.table("codes"), medians, self.table("vocabulary"), self.matrix.limit(0)
        )


class FeatureBuilder:
    """Builds features from the source tables and checkpoints each stage in an output directory.

    Each stage is stored with a fingerprint of its inputs. A later run reuses the stage if it
    is complete and the fingerprint still matches, and records its name in ``reused``.

    Pass a previous build's vocabulary as ``known_vocabulary`` to generate all of its share features,
    including those for categories missing from the current tables.
    """

    def __init__(
        self,
        tables: SourceTables,
        folder: str,
        known_vocabulary: DataFrame | None = None,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.store = FeatureStore(tables.spark, folder)
        self.reused: set[str] = set()
        self._known_vocabulary = known_vocabulary
        self._vocabulary: Vocabulary | None = None
        self._learning_vocabulary = threading.Lock()

    def run(self, splits: Sequence[str] = (TRAIN, TEST)) -> FeatureStore:
        """Build or reuse all stages, processing the history tables and applications concurrently.

        If the store already has a test matrix, the test split is included even if only training is requested.
        """
        if self.store.has_split(TEST):
            splits = (TRAIN, TEST)
        jobs = [self.histories, partial(self._applications, splits), self._labels]
        with (
            default_settings(self.spark, WIDE_ROW_SETTINGS),
            small_broadcast_blocks(self.spark),
            sweeping_shuffle_files(self.spark),
        ):
            histories, (applications, num_rows), _ = run_together(self.spark, jobs)
            upstream_tags = [self.store.stage(name).current().tag for name in histories]
            fingerprint = self.tables.fingerprint(
                _application_tables(splits), upstream_tags
            )
            if not self._takes_over("matrix", fingerprint):
                writer = self._assemble(applications, histories).write.options(
                    **_MATRIX_FILE_OPTIONS
                )
                with self.store.stage("matrix").new_version(fingerprint) as path:
                    # A partitioned write of an empty DataFrame produces no data files, so the schema would be lost.
                    writer.partitionBy([SPLIT] if num_rows else []).parquet(path)
        return self.store

    def histories(
        self, names: Sequence[str] = APPLICANT_HISTORY_TABLES
    ) -> dict[str, DataFrame]:
        """Build or reuse the stages for the given history tables and return their features."""
        return dict(
            zip(
                names,
                run_together(
                    self.spark, [partial(self._history, name) for name in names]
                ),
            )
        )

    def preparation(self, splits: Sequence[str] = (TRAIN,)) -> ApplicationPreprocessor:
        """Build or reuse the training category codes and per-split medians, and return a preprocessor."""
        encoder = LabelEncoder(self._codes())

        def compute_medians() -> DataFrame:
            input_df = self.tables.applications(splits).select(
                SPLIT, *IMPUTATION_GROUPS, *sorted(set(IMPUTATION_GROUPS.values()))
            )
            return compute_group_medians(
                encoder.encode(input_df, exclude=[SPLIT]), input_df.count()
            )

        return ApplicationPreprocessor(
            encoder,
            MedianImputer(
                self._complete("medians", _application_tables(splits), compute_medians)
            ),
        )

    def vocabulary(self) -> DataFrame:
        """Build or reuse the history tables' vocabulary and return it, with any known categories first."""
        vocabulary_df = self._complete(
            "vocabulary", CATEGORY_TABLES, partial(learn_vocabulary, self.tables)
        )
        return (
            vocabulary_df
            if self._known_vocabulary is None
            else extend_vocabulary(self._known_vocabulary, vocabulary_df)
        )

    def _codes(self) -> DataFrame:
        return self._complete(
            "codes",
            ["application_train"],
            lambda: fit_category_codes(self.tables["application_train"]),
        )

    def _forms(self, splits: Sequence[str]) -> DataFrame:
        return self.tables.applications(splits)

    def _assemble(
        self, applications: DataFrame, histories: dict[str, DataFrame]
    ) -> DataFrame:
        return assemble_matrix(applications, histories)

    def _categories(self, name: str) -> Categories:
        """Return one table's categories, lazily initializing the vocabulary shared by all history stages."""
        with self._learning_vocabulary:
            if self._vocabulary is None:
                self._vocabulary = collect_vocabulary(self.vocabulary())
        return self._vocabulary[name]

    def _history(self, name: str) -> DataFrame:
        sources = [name, "bureau_balance"] if name == "bureau" else [name]
        categories = {
            source: self._categories(source)
            for source in sources
            if source in CATEGORY_TABLES
        }
        options = {"categories": categories[name]} if name in categories else {}
        if name == "bureau":
            options["per_loan"] = disable_broadcast_if_large(
                self._history("bureau_balance")
            )

        def compute_sorted_features() -> DataFrame:
            features = _HISTORY_AGGREGATORS[name](self.tables[name], **options)
            return features.sortWithinPartitions(features.columns[0])

        return self._complete(name, sources, compute_sorted_features, categories)

    def _applications(self, splits: Sequence[str]) -> tuple[DataFrame, int]:
        applications = self._forms(splits)
        num_rows = applications.count()
        num_partitions = min(
            1 + num_rows // _MATRIX_ROWS_PER_TASK, shuffle_tasks(self.spark)
        )
        return self.preparation(splits).by_split(applications, num_partitions), num_rows

    def _labels(self) -> DataFrame:
        _, labels = split_label(self.tables["application_train"], APPLICANT_ID, TARGET)
        return self._complete("labels", ["application_train"], lambda: labels)

    def _complete(
        self,
        name: str,
        sources: Sequence[str],
        compute: Callable[[], DataFrame],
        settings: object = None,
    ) -> DataFrame:
        fingerprint = self.tables.fingerprint(sources, settings)
        if self._takes_over(name, fingerprint):
            return self.store.table(name)
        options = _HISTORY_FILE_OPTIONS if name in APPLICANT_HISTORY_TABLES else {}
        return self.store.stage(name).replace(compute(), fingerprint, **options)

    def _takes_over(self, name: str, fingerprint: str) -> bool:
        is_reusable = self.store.stage(name).holds(fingerprint)
        if is_reusable:
            self.reused.add(name)
        return is_reusable


class InferenceFeatureBuilder(FeatureBuilder):
    """Builds features for saved models, reusing their codes, vocabulary and feature names instead of refitting.

    Stages don't record which encoding produced them, so each encoding needs its own directory.
    """

    def __init__(self, tables: SourceTables, folder: str, encoding: FeatureEncoding):
        super().__init__(tables, folder)
        self._encoding = encoding

    def vocabulary(self) -> DataFrame:
        return self._encoding.vocabulary

    def _codes(self) -> DataFrame:
        return self._encoding.codes

    def _forms(self, splits: Sequence[str]) -> DataFrame:
        return self._encoding.known_columns(super()._forms(splits))

    def _assemble(
        self, applications: DataFrame, histories: dict[str, DataFrame]
    ) -> DataFrame:
        return assemble_matrix_with_layout(
            self._encoding.layout, applications, histories
        )


def encoding_fingerprint(tables: SourceTables) -> str:
    """Return a fingerprint that matches across datasets only if their codes and share features are equivalent."""
    return tables.fingerprint(["application_train", *CATEGORY_TABLES])


def build_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: Sequence[str] = (TRAIN, TEST),
) -> FeatureStore:
    """Run the feature build, writing to ``features`` under ``out_dir`` or, by default, a new shared directory."""
    return FeatureBuilder(
        SourceTables(spark, data_dir), output_path(spark, out_dir, "features")
    ).run(splits)


def _application_tables(splits: Sequence[str]) -> list[str]:
    """Return the tables that preprocessing depends on: the training table (for the codes) and each split's table."""
    return [f"application_{split}" for split in (TRAIN, *splits)]
