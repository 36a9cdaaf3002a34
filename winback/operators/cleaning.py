"""Clean the master extract for modelling and record why each row was removed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from winback.functions.shapes import case_when
from winback.operators.quantiles import exact_quantiles
from winback.runtime import create_local_dataframe
from winback.sources.scratch import materialize

# Order values above OUTLIER_FACTOR times the OUTLIER_QUANTILE value are treated as data errors.
OUTLIER_FACTOR = 10
OUTLIER_QUANTILE = 0.99

# Cleaning rules in evaluation order. A removed row is attributed to the first rule it violates.
RULES = (
    "duplicate_row",
    "null_order_value",
    "negative_order_value",
    "non_positive_quantity",
    "negative_unit_price",
    "extreme_order_value",
)


@dataclass(frozen=True)
class CleaningResult:
    """The result of cleaning an extract.

    Attributes:
        graded: The counted extract, with ``removed_by`` set to the violated rule (null if valid).
    """

    graded: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows that pass every rule. Each represents ``variants`` distinct extract rows."""
        return self.graded.filter(col("removed_by").isNull()).drop(
            "copies", "removed_by"
        )

    def audit(self) -> DataFrame:
        """Return one row per rule with the number of rows removed and remaining."""
        counts = (
            self.graded.groupBy("removed_by")
            .agg(F.sum("copies"), F.sum("variants"))
            .collect()
        )
        total = sum(copies for _, copies, _ in counts)
        removed = {rule: variants for rule, _, variants in counts}
        removed["duplicate_row"] = total - sum(removed.values())
        audit_rows, remaining = [], total
        for step, rule in enumerate(RULES, start=1):
            count = removed.get(rule, 0)
            remaining -= count
            audit_rows.append(
                (step, rule, count, remaining, 100 * count / total if total else None)
            )
        return create_local_dataframe(
            self.graded.sparkSession,
            audit_rows,
            "step int, rule_name string, rows_removed bigint, rows_left bigint, removed_pct double",
        )


def clean_extract(
    counted_extract: DataFrame, keep: Sequence[str] | None = None
) -> CleaningResult:
    """Apply ``RULES`` to a counted extract (see ``operators.extract``), scanning it once.

    ``keep`` selects the columns to retain and must include ``order_value``. A null quantity or
    unit price does not cause a row to be removed.
    """
    columns = [*keep, "copies", "variants"] if keep else counted_extract.columns
    flagged_df = materialize(
        counted_extract.select(*columns, _first_violated_rule().alias("removed_by"))
    )
    valid_df = flagged_df.filter(col("removed_by").isNull())
    [quantile] = exact_quantiles(
        valid_df, "order_value", [OUTLIER_QUANTILE], weight="variants"
    )
    threshold = None if quantile is None else OUTLIER_FACTOR * quantile
    outlier_rule = when(col("order_value") > threshold, "extreme_order_value")
    return CleaningResult(
        flagged_df.withColumn("removed_by", coalesce("removed_by", outlier_rule))
    )


def _first_violated_rule() -> Column:
    return case_when(
        [
            (col("order_value").isNull(), "null_order_value"),
            (col("order_value") < 0, "negative_order_value"),
            (col("quantity") <= 0, "non_positive_quantity"),
            (col("unit_price") < 0, "negative_unit_price"),
        ]
    )
