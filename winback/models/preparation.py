"""Feature encoding, imputation and scaling, with fitted statistics reusable on new data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, when

from winback.functions.shapes import explode_records
from winback.operators.quantiles import exact_quantiles_of
from winback.operators.sequences import POSITION_COLUMN, with_sequence_columns
from winback.operators.skew import find_hot_keys
from winback.sources import files
from winback.sources.scratch import materialize
from winback.sources.versions import Versions

# Placeholder for null categorical values.
MISSING_CATEGORY = "nan"


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's exact median, defaulting to 0 if it has no non-null values."""
    double_cols = {name: col(name).cast("double") for name in columns}
    medians = exact_quantiles_of(df, double_cols, [0.5])
    return {name: median or 0.0 for name, [median] in medians.items()}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Cast the columns in ``fill_values`` to double and replace nulls with the given values."""
    cast_df = df.withColumns({name: col(name).cast("double") for name in fill_values})
    return cast_df.fillna(dict(fill_values))


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an ordinal encoding lookup table with ``column``, ``value`` and ``code``.

    Each column's distinct values are indexed from 0 in code point order. The lookup stays a
    DataFrame because free-text columns have unbounded cardinality.
    """
    pairs = explode_records(
        {"column": name, "value": _category(name)} for name in columns
    )
    distinct_values = materialize(df.select(pairs).distinct())
    indexed = with_sequence_columns(
        distinct_values, find_hot_keys(distinct_values, ["column"]), ["value"]
    )
    return materialize(
        indexed.select("column", "value", (col(POSITION_COLUMN) - 1).alias("code"))
    )


def encode(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_encoded`` for each column. Unseen categories are encoded as null."""
    for name in columns:
        lookup = codes.filter(col("column") == name).select(
            col("value").alias("_category"), col("code").alias(encoded_name(name))
        )
        df = df.join(lookup, _category(name) == col("_category"), "left").drop(
            "_category"
        )
    return df


def encoded_name(column: str) -> str:
    """Return the encoded column name for a categorical column."""
    return f"{column}_encoded"


@dataclass(frozen=True)
class Standardizer:
    """Encodes categories, imputes medians and scales features to zero mean and unit variance.

    Unseen categories are treated as missing. Constant features are scaled to 0.
    """

    categories: tuple[str, ...]
    codes: DataFrame
    medians: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]

    @property
    def features(self) -> list[str]:
        """The names of the standardised columns."""
        return list(self.means)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        measured_on: DataFrame | None = None,
    ) -> Self:
        """Fit category codes on ``df`` and feature statistics on ``measured_on`` (default ``df``)."""
        codes = fit_category_codes(df, categorical_cols)
        encoded = encode(
            df if measured_on is None else measured_on, codes, categorical_cols
        )
        features = [*numeric_cols, *map(encoded_name, categorical_cols)]
        encoded = materialize(encoded.select(*features))
        medians = fit_medians(encoded, features)
        stddev_expr = when(
            F.min("value") < F.max("value"), stddev_pop("value")
        ).otherwise(0.0)
        stats = (
            fill_missing(encoded, medians)
            .unpivot([], features, "feature", "value")
            .groupBy("feature")
            .agg(avg("value"), stddev_expr)
        )
        means = dict.fromkeys(features, 0.0)
        stddevs = dict.fromkeys(features, 0.0)
        for name, mean, stddev in stats.collect():
            means[name], stddevs[name] = mean, stddev
        return cls(tuple(categorical_cols), codes, medians, means, stddevs)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace or add the standardised ``features``; other columns pass through."""
        imputed = fill_missing(encode(df, self.codes, self.categories), self.medians)
        return imputed.withColumns(
            {
                name: (col(name) - self.means[name]) / stddev if stddev else lit(0.0)
                for name, stddev in self.deviations.items()
            }
        )

    def save(self, path: str) -> None:
        """Save the category codes and fitted statistics as a new version under ``path``."""
        codes_dir = files.generate_unique_name("codes")
        self.codes.write.parquet(files.join(path, codes_dir))
        version_log = Versions(self.codes.sparkSession, path)
        version_log.publish(vars(self) | {"codes": codes_dir}, version_log.latest())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest version saved under ``path``."""
        version = Versions(spark, path).latest()
        if version is None:
            raise FileNotFoundError(f"No feature scaling has been saved in {path}")
        params = version.content
        codes = spark.read.parquet(files.join(path, params["codes"]))
        return cls(
            **params | {"categories": tuple(params["categories"]), "codes": codes}
        )


def _category(column: str) -> Column:
    return coalesce(column, lit(MISSING_CATEGORY))
