"""Labeled datasets with a unique key, a binary label, and numeric features in all other columns."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.functions.quoting import sql_name

USABLE_COLUMN = "usable"


@dataclass(frozen=True)
class Samples:
    """A DataFrame together with the names of its key, label and feature columns."""

    rows: DataFrame
    key: str
    label: str
    features: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, key: str = "sample_id", label: str = "quality"
    ) -> "Samples":
        """Create samples using every column except key and label as a feature, in schema order."""
        features = tuple(name for name in df.columns if name not in (key, label))
        if len(features) != len(df.columns) - 2 or not features:
            raise ValueError(
                f"Expected {key}, {label} and features, but found {df.columns}"
            )
        return cls(df, key, label, features)

    def with_rows(self, df: DataFrame) -> "Samples":
        """Return a copy backed by ``df``. Additional columns are not treated as features."""
        return replace(self, rows=df)

    def where(self, condition: Column | str) -> "Samples":
        """Filter the samples by a condition."""
        return self.with_rows(self.rows.where(condition))

    def status(self) -> Column:
        """Return the first match of ``bad_feature``, ``unlabelled``, ``bad_label``, ``usable``."""
        label = F.col(sql_name(self.label))
        return (
            F.when(~all_finite(self.features), "bad_feature")
            .when(label.isNull(), "unlabelled")
            .when(~label.isin(0, 1), "bad_label")
            .otherwise(USABLE_COLUMN)
        )

    def usable(self) -> "Samples":
        """Return the valid samples: those with a label of 0 or 1 and only finite features."""
        return self.where(
            F.col(sql_name(self.label)).isin(0, 1) & all_finite(self.features)
        )

    def feature_matrix(self) -> DataFrame:
        """Return each sample's key and status, plus its ``features`` and ``label`` where valid."""
        return self.rows.withColumn("status", self.status()).selectExpr(
            sql_name(self.key),
            "status",
            f"IF(status = 'bad_feature', NULL, array({_cast_to_double_sql(self.features)})) AS features",
            f"IF(status = '{USABLE_COLUMN}', CAST({sql_name(self.label)} AS int), NULL) AS label",
        )


def all_finite(columns: tuple[str, ...]) -> Column:
    """Return a null-safe predicate that is true when no column is null, NaN or infinite."""
    condition = " AND ".join(
        f"abs({sql_name(name)}) < double('inf')" for name in columns
    )
    return F.expr(f"({condition}) IS TRUE")


def _cast_to_double_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"double({sql_name(name)})" for name in columns)
