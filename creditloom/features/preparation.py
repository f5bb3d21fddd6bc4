"""Application preprocessing: label-encode string columns and impute selected columns with group medians."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from creditloom.features.application import add_application_features
from creditloom.functions.aggregates import total
from creditloom.functions.names import quoted
from creditloom.operators.columns import columns_of_type, project, records
from creditloom.operators.encoding import (
    LabelEncoder,
    count_categories,
    fit_label_codes,
)
from creditloom.operators.joins import ColumnLookups
from creditloom.operators.medians import exact_median
from creditloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES, SPLIT, TRAIN
from creditloom.storage.workspace import materialize

# Map each column to impute to its grouping column.
SCORE_GROUPS = dict.fromkeys(EXTERNAL_SCORES, "name_income_type")
ANNUITY_GROUPS = {"amt_annuity": "code_gender"}
IMPUTATION_GROUPS = {**SCORE_GROUPS, **ANNUITY_GROUPS}

# Only this column falls back to its mean when all values in a group are null.
MEAN_FALLBACK_COLUMN = "ext_source_3"


def fit_category_codes(train_df: DataFrame) -> DataFrame:
    """Fit label codes for the training set's string columns, assigned in applicant id order."""
    return fit_label_codes(train_df, columns_of_type(train_df, "text"), APPLICANT_ID)


def nullify_unseen_categories(
    applications: DataFrame, train_df: DataFrame, cols: Iterable[str]
) -> DataFrame:
    """Replace categories not seen in the training set with null.

    This gives the same grouping as label encoding without assigning codes.
    """
    cols = sorted(set(cols))
    category_counts = materialize(count_categories(train_df, cols))
    lookups = ColumnLookups(
        category_counts.select(
            "column_name", "category", col("category").alias("_seen")
        ),
        ["category"],
    )
    for name in cols:
        applications = (
            lookups[name]
            .join(applications, on=[name])
            .withColumn(name, col("_seen"))
            .drop("_seen")
        )
    return applications


def unpivot_for_imputation(
    applications: DataFrame, groups: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per application and column to impute: ``column_name``, ``group_value`` and ``value``."""
    row_specs = [
        {"column_name": lit(name), "group_value": group_col, "value": name}
        for name, group_col in groups.items()
    ]
    return applications.select(*keep, records(row_specs))


def compute_group_medians(
    applications: DataFrame,
    num_rows: int,
    groups: Mapping[str, str] = IMPUTATION_GROUPS,
) -> DataFrame:
    """Compute the exact median, null and non-null counts and sum of each column to impute, per split and group.

    ``num_rows`` is the number of applications, which is cheaper to count before encoding.
    """
    agg_exprs = {
        "known_count": count("value"),
        "missing_count": count_if(isnull("value")),
        "known_total": total("value"),
    }
    long_df = unpivot_for_imputation(applications, groups, keep=[SPLIT])
    return exact_median(
        long_df,
        [SPLIT, "column_name", "group_value"],
        "value",
        agg_exprs,
        group_bound=num_rows,
    )


class MedianImputer:
    """Imputes nulls from persisted ``compute_group_medians`` output, using the medians of each row's ``split``."""

    def __init__(
        self, medians: DataFrame, groups: Mapping[str, str] = IMPUTATION_GROUPS
    ):
        self._groups = groups
        lookup_df = medians.select(
            "column_name", SPLIT, "group_value", col("median_value").alias("_median")
        )
        self._lookups = ColumnLookups(lookup_df, [SPLIT, "group_value"])
        self._fallback = (
            self._mean_after_fill(medians) if MEAN_FALLBACK_COLUMN in groups else None
        )

    @staticmethod
    def _mean_after_fill(medians: DataFrame) -> Column:
        """Return the per-split mean after median imputation, computed from group statistics instead of the rows."""
        group_stats = medians.where(
            (col("column_name") == MEAN_FALLBACK_COLUMN) & isnotnull("median_value")
        )
        imputed_total = F.sum(
            col("known_total") + col("missing_count") * col("median_value")
        )
        means = group_stats.groupBy(SPLIT).agg(
            imputed_total / F.sum(col("known_count") + col("missing_count"))
        )
        return coalesce(
            *[when(col(SPLIT) == split, mean) for split, mean in means.collect()],
            lit(None),
        )

    def fill(self, applications: DataFrame) -> DataFrame:
        """Impute nulls. Grouping columns must use the same encoding as when the medians were computed."""
        for name, group_col in self._groups.items():
            fallback = [self._fallback] if name == MEAN_FALLBACK_COLUMN else []
            joined_df = self._lookups[name].join(applications, on=[SPLIT, group_col])
            applications = joined_df.withColumn(
                name, coalesce(name, "_median", *fallback)
            ).drop("_median")
        return applications


@dataclass(frozen=True)
class ApplicationPreprocessor:
    """Label-encodes applications, imputes nulls and adds the application-level features."""

    encoder: LabelEncoder
    filler: MedianImputer

    def by_split(
        self, applications: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Preprocess applications using each split's own medians. Requires a ``split`` column."""
        required_cols = {
            APPLICANT_ID,
            SPLIT,
            *IMPUTATION_GROUPS,
            *IMPUTATION_GROUPS.values(),
            *self.encoder.columns_in(applications),
        }
        # Each lookup join copies the row field by field, so pack the passthrough columns into a single struct.
        passthrough = struct(
            *[
                quoted(name)
                for name in applications.columns
                if name not in required_cols
            ]
        )
        packed_df = applications.select(
            *map(quoted, sorted(required_cols)), passthrough.alias("_others")
        )
        imputed_df = self.filler.fill(self.encoder.encode(packed_df, exclude=[SPLIT]))
        # The history joins need this shuffle anyway. Doing it here shuffles half as many columns and keeps
        # the generated code on either side of the exchange small enough to compile.
        shuffled_df = (
            imputed_df.repartition(num_partitions, APPLICANT_ID)
            if num_partitions
            else imputed_df.repartition(APPLICANT_ID)
        )
        return add_application_features(
            project(shuffled_df.select("*", "_others.*"), applications.columns)
        )

    def as_if_labelled(self, applications: DataFrame) -> DataFrame:
        """Preprocess applications using the training medians, so each row is independent of the others."""
        if SPLIT not in applications.columns:
            return self.by_split(applications.withColumn(SPLIT, lit(TRAIN))).drop(SPLIT)
        # Wrap the original split in a struct so that it is not label-encoded as a string column.
        preprocessed_df = self.by_split(
            applications.withColumns({"_own": struct(SPLIT), SPLIT: lit(TRAIN)})
        )
        return preprocessed_df.withColumn(SPLIT, col("_own")[SPLIT]).drop("_own")
