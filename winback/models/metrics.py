"""Model evaluation metrics. All are exact, and none moves the full dataset into a single task.

The classification metrics expect a 0/1 ``churned`` label column alongside the given score.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
)

from winback.functions.numbers import to_flag, null_to_zero, safe_divide
from winback.functions.risk import predicted_churn_flag
from winback.functions.shapes import explode_records
from winback.operators.sequences import (
    POSITION_COLUMN,
    with_sequence_columns,
    with_global_row_number,
    running_sum,
)
from winback.operators.skew import find_hot_keys
from winback.runtime import create_local_dataframe
from winback.sources.scratch import materialize

# Target recall on high-value churners, and the relative error tolerance for forecasts.
RECALL_TARGET = Decimal("0.70")
ERROR_MARGIN = Decimal("0.15")

TOP_K_VALUES = (10, 100, 1000)
CLASS_NAMES = {0: "Retained", 1: "Churned"}

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def roc_auc(df: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Compute ROC AUC for each named score, counting ties as half.

    Avoids a pairwise join by using a running sum of the retained customers below each distinct
    score. Rows with a null score are excluded from that score's metrics.
    """
    exploded_scores = explode_records(
        {"score_name": name, "score": score} for name, score in scores.items()
    )
    counts_df = materialize(
        df.select("churned", exploded_scores)
        .filter(col("score").isNotNull())
        .groupBy("score_name", "score")
        .agg(
            F.sum("churned").alias("positives"),
            F.sum(1 - col("churned")).alias("negatives"),
        )
    )
    cumulative_df = with_sequence_columns(
        counts_df,
        find_hot_keys(counts_df, ["score_name"]),
        ["score"],
        running={"negatives_so_far": running_sum(col("negatives"))},
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    auc_df = cumulative_df.groupBy("score_name").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        safe_divide(
            safe_divide(u_statistic, F.sum("positives")), F.sum("negatives")
        ).alias("roc_auc"),
    )
    names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in scores], "score_name string"
    )
    return names_df.join(auc_df, "score_name", "left").fillna(
        0, ["positives", "negatives"]
    )


def classification_report(df: DataFrame, score_col: str) -> DataFrame:
    """Compute accuracy and per-class and average precision, recall and F1; 0 on division by zero."""
    actual = col("churned")
    predicted = predicted_churn_flag(col(score_col))

    def build_class_metrics(class_id: int) -> Column:
        tp = count_if((actual == class_id) & (predicted == class_id))
        support = count_if(actual == class_id)
        num_predicted = count_if(predicted == class_id)
        metrics = (
            safe_divide(tp, num_predicted),
            safe_divide(tp, support),
            safe_divide(2 * tp, num_predicted + support),
        )
        fields = (
            null_to_zero(metric).alias(name)
            for name, metric in zip(_METRIC_COLUMNS, metrics)
        )
        return struct(*fields, support.alias("support")).alias(CLASS_NAMES[class_id])

    metrics_df = df.agg(
        *map(build_class_metrics, CLASS_NAMES),
        count("*").alias("total"),
        null_to_zero(avg(to_flag(actual == predicted))).alias("accuracy"),
    )
    class_metrics = [col(label) for label in CLASS_NAMES.values()]

    def build_average_row(
        label: str, weights: Sequence[Column | int]
    ) -> dict[str, object]:
        means = {
            name: null_to_zero(
                safe_divide(
                    sum(c[name] * w for c, w in zip(class_metrics, weights)),
                    sum(weights),
                )
            )
            for name in _METRIC_COLUMNS
        }
        return {"label": label, **means, "support": col("total")}

    report_rows = [
        {
            "label": label,
            **{name: col(label)[name] for name in (*_METRIC_COLUMNS, "support")},
        }
        for label in CLASS_NAMES.values()
    ]
    report_rows.append(build_average_row("macro avg", [1] * len(class_metrics)))
    report_rows.append(
        build_average_row(
            "weighted avg", [metrics["support"] for metrics in class_metrics]
        )
    )
    return metrics_df.select(explode_records(report_rows), "accuracy")


def recall_by_value(df: DataFrame, score_col: str, is_high_value: Column) -> DataFrame:
    """Compute churn recall separately for high-value customers and all others."""

    def build_group_metrics(name: str, in_group: Column) -> dict[str, object]:
        is_churner = in_group & (col("churned") == 1)
        churners = count_if(is_churner)
        tp = count_if(is_churner & (predicted_churn_flag(col(score_col)) == 1))
        return {
            "value_group": name,
            "customer_count": count_if(in_group),
            "churners": churners,
            "caught": tp,
            "recall_score": safe_divide(tp, churners),
            "meets_target": when(churners > 0, tp >= churners * RECALL_TARGET),
        }

    return df.agg(
        explode_records(
            [
                build_group_metrics("high_value", is_high_value),
                build_group_metrics("other", ~is_high_value),
            ]
        )
    )


def precision_at_k(
    df: DataFrame, score_col: str, k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Compute precision among the top k scores for each k; ties go to the smaller customer id."""
    top_df = df.orderBy(desc(score_col), "customer_id").limit(max(k_values))
    entry = struct(
        (-col(score_col)).alias("rank_key"), "customer_id", "churned", score_col
    )
    ranking_df = top_df.agg(sort_array(collect_list(entry)).alias("ranking"))
    top_k = F.slice("ranking", 1, col("k"))
    num_selected = size(top_k).cast("bigint")
    churners = size(F.filter(top_k, lambda customer: customer.churned == 1)).cast(
        "bigint"
    )
    return ranking_df.withColumn("k", explode(lit(list(k_values)))).select(
        "k",
        num_selected.alias("selected"),
        churners.alias("churners"),
        safe_divide(churners, num_selected).alias("precision_at_k"),
        try_element_at(top_k, lit(-1))[score_col].alias("lowest_score"),
    )


def lift_table(df: DataFrame, score_col: str) -> DataFrame:
    """Compute cumulative gain and lift by score decile (top 10%, top 20% and so on).

    ``df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    customers = df.select("customer_id", score_col, "churned")
    total = df.count()
    ranked_df = with_global_row_number(customers, [desc(score_col), "customer_id"])
    rank_cutoffs = {
        percent: (total * percent + 99) // 100 for percent in range(10, 101, 10)
    }
    rank = col(POSITION_COLUMN)
    deciles_df = ranked_df.filter(col("churned") == 1).agg(
        count("*").alias("all_churners"),
        explode_records(
            {
                "top_percent": percent,
                "selected": cutoff,
                "churners": count_if(rank <= cutoff),
            }
            for percent, cutoff in rank_cutoffs.items()
        ),
    )
    return deciles_df.select(
        "top_percent",
        col("selected").cast("bigint"),
        "churners",
        safe_divide("churners", "all_churners").alias("gain"),
        safe_divide(
            safe_divide("churners", "selected"), safe_divide("all_churners", total)
        ).alias("lift"),
    )


def rmse(forecast_col: str, actual_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(F.pow(col(forecast_col) - col(actual_col), 2)))


def forecast_errors(forecast_col: str, actual_col: str) -> list[Column]:
    """Return aggregates for RMSE over all rows and relative errors over nonzero actuals."""
    abs_error = F.abs(col(forecast_col) - col(actual_col))
    abs_actual = F.abs(actual_col)
    within_margin = when(
        abs_actual > 0, to_flag(abs_error <= abs_actual * ERROR_MARGIN)
    )
    return [
        count("*").alias("customer_count"),
        rmse(forecast_col, actual_col).alias("rmse"),
        count_if(abs_actual > 0).alias("nonzero_count"),
        (100 * avg(safe_divide(abs_error, abs_actual))).alias("mape"),
        avg(within_margin).alias("share_within_margin"),
    ]
