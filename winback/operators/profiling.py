"""First looks at a table: its size, gaps, repeats and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    sort_array,
    stddev_samp,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from winback.functions.numbers import null_to_zero, percentage, divide_and_round
from winback.functions.shapes import explode_records
from winback.runtime import create_local_dataframe

_COLUMN_KINDS = (
    (NumericType, "numeric"),
    ((DateType, TimestampType, TimestampNTZType), "date"),
    (StringType, "text"),
)
_STAT_DECIMAL_TYPE = "decimal(12,2)"


def classify_data_type(data_type: DataType) -> str:
    """'numeric', 'date', 'text' or 'other'."""
    return next(
        (kind for types, kind in _COLUMN_KINDS if isinstance(data_type, types)), "other"
    )


def describe_schema(rows: DataFrame) -> DataFrame:
    """The name, type and kind of each column."""
    fields = [
        (f.name, f.dataType.simpleString(), classify_data_type(f.dataType))
        for f in rows.schema
    ]
    schema = "column_name string, column_type string, column_kind string"
    return create_local_dataframe(rows.sparkSession, fields, schema)


def count_missing_values(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """The kind of each column and its nulls, in one scan. ``weight`` is how often a row counts."""
    fields = [field for field in rows.schema if field.name != weight]
    kinds = [classify_data_type(field.dataType) for field in fields]
    copies = col(weight) if weight else lit(1)
    nulls = array(*(F.sum(when(isnull(field.name), copies)) for field in fields))
    counts = rows.agg(
        F.sum(copies).alias("total"), posexplode(nulls).alias("index", "nulls")
    )
    return counts.select(
        get(lit([field.name for field in fields]), "index").alias("column_name"),
        get(lit(kinds), "index").alias("column_kind"),
        null_to_zero("nulls").alias("null_count"),
        percentage(null_to_zero("nulls"), "total").alias("null_pct"),
    )


def compute_table_size(rows: DataFrame) -> DataFrame:
    """One row with the numbers of rows, columns and null cells."""
    return rows.agg(
        count("*").alias("num_rows"),
        lit(len(rows.columns)).cast("bigint").alias("num_columns"),
        sum(count_if(isnull(name)) for name in rows.columns).alias("null_cells"),
    )


def compute_column_checksums(rows: DataFrame) -> DataFrame:
    """Per column: the rows, the null or empty values and the code points of its text.

    Equal figures before and after an export show that nothing was cut, split or dropped.
    """

    def contents(field: StructField) -> dict[str, object]:
        value = col(field.name)
        is_text = classify_data_type(field.dataType) == "text"
        missing = value.isNull() | (value == "") if is_text else value.isNull()
        length = (
            null_to_zero(F.sum(F.length(value)))
            if is_text
            else lit(None).cast("bigint")
        )
        return {
            "column_name": field.name,
            "row_count": count("*"),
            "missing_count": count_if(missing),
            "text_length": length,
        }

    return rows.agg(explode_records(map(contents, rows.schema)))


def count_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: all rows, the surplus copies among them, the keys, and keys whose rows differ."""
    variants = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    keys = variants.groupBy(*key).agg(
        F.sum("copies").alias("rows"), count("*").alias("variants")
    )
    return keys.agg(
        null_to_zero(F.sum("rows")).alias("row_count"),
        null_to_zero(F.sum(col("rows") - col("variants"))).alias("duplicate_rows"),
        count("*").alias("distinct_keys"),
        count_if(col("variants") > 1).alias("conflicting_keys"),
    )


def summarize_extract(extract: DataFrame) -> DataFrame:
    """One row with the extract's size, its customers and orders, its dates and its statuses."""
    orders = extract.groupBy(
        "customer_id", "order_id", "order_date", "order_status"
    ).count()
    statuses = collect_set(nullif("order_status", lit("")))
    return orders.agg(
        null_to_zero(F.sum("count")).alias("row_count"),
        lit(len(extract.columns)).cast("bigint").alias("column_count"),
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("order_id").alias("unique_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        array_join(sort_array(statuses), "|").alias("order_statuses"),
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Each value's ``row_count`` and its ``percentage`` of all rows, the most frequent first."""
    counts = rows.groupBy(column).agg(count("*").alias("row_count"))
    share = divide_and_round(col("row_count") * 100, "total").cast("decimal(5,2)")
    return (
        counts.withColumn("total", counts.agg(F.sum("row_count")).scalar())
        .select(column, "row_count", share.alias("percentage"))
        .orderBy(desc("row_count"), column)
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """The customers of each segment, and their percentage of all."""
    return value_counts(
        customers.select(col("customer_segment").alias("label")), "label"
    )


def category_distribution(products: DataFrame) -> DataFrame:
    """The products of each category, and their mean base price."""
    return products.groupBy(coalesce("category", lit("(none)")).alias("label")).agg(
        count("*").alias("row_count"), _rounded_mean("base_price").alias("avg_value")
    )


def order_value_statistics(orders: DataFrame) -> DataFrame:
    """One row, labelled 'all', with the mean, range and sample deviation of the order values."""
    return orders.agg(
        lit("all").alias("label"),
        count("*").alias("row_count"),
        _rounded_mean("order_value").alias("avg_value"),
        F.min("order_value").cast(_STAT_DECIMAL_TYPE).alias("min_value"),
        F.max("order_value").cast(_STAT_DECIMAL_TYPE).alias("max_value"),
        stddev_samp("order_value").cast(_STAT_DECIMAL_TYPE).alias("stddev_value"),
    )


def _rounded_mean(amount: str) -> Column:
    return divide_and_round(F.sum(amount), count(amount)).cast(_STAT_DECIMAL_TYPE)
