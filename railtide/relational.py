"""General-purpose DataFrame helpers that tolerate skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtide.functions import Sql
from railtide.functions.logic import quoted
from railtide.storage.scratch import materialize


def select(rows: DataFrame, /, *kept: str, **derived: Sql) -> DataFrame:
    """Select existing columns, followed by named SQL expressions."""
    return rows.selectExpr(
        *kept, *(f"{expression} AS `{name}`" for name, expression in derived.items())
    )


def with_columns(rows: DataFrame, /, **derived: Sql) -> DataFrame:
    """Add or replace columns using named SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in derived.items()}
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: Sql) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{measure} AS `{name}`") for name, measure in measures.items())
    )


def evaluate_once(rows: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Add columns behind a barrier that blocks predicate pushdown.

    Catalyst inlines a column's expression into every filter on it. For parsing expressions this multiplies the
    work and quickly makes the generated method too long for the JVM to compile.
    """
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_small_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few parameter rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sql, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each task shuffles at most
    ``n`` rows per key regardless of its input size.
    """
    ranked = with_columns(
        rows,
        _place=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})",
    )
    return ranked.where(f"_place <= {n:d}").drop("_place")


def join_summary(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to a summary that was grouped by the join keys.

    In a plain join the final aggregation runs in the join's stage, so adaptive query execution (AQE) can neither
    measure the summary nor split skewed partitions. An extra shuffle exposes the summary's size, letting AQE
    broadcast it if it is small and apply skew join handling otherwise.
    """
    return rows.join(summary.repartition(F.xxhash64(*join_keys)), list(join_keys), how)


def hint_sort_merge_join(facts: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill, for a table that grows with the data.

    Spark estimates a scan by its size on disk. Timetables and departures compress so well that millions of
    rows can fall under the broadcast threshold.
    """
    return facts.hint("merge")


def explode_dimensions(rows: DataFrame, dimensions: Mapping[str, Sql]) -> DataFrame:
    """Explode each row into one ``dimension`` and ``dimension_value`` row per dimension, dropping null values.

    Grouping the result computes several breakdowns in one pass, with partial aggregation before the shuffle.
    """
    pairs = ", ".join(
        f"struct({quoted(name)} AS name, string({value}) AS value)"
        for name, value in dimensions.items()
    )
    exploded = rows.selectExpr(
        "*", f"inline(array({pairs})) AS (dimension, dimension_value)"
    )
    return exploded.where("dimension_value IS NOT NULL")


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no`` in the given order, without sorting a whole group in one task.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the cumulative partition counts.
    """
    sorted_rows = rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    indexed = with_columns(
        sorted_rows,
        _range="spark_partition_id()",
        _serial="monotonically_increasing_id()",
    )
    indexed = materialize(indexed, "sorted-rows")
    partition_stats = aggregate(
        indexed, [*within, "_range"], _rows="count(*)", _last="max(_serial)"
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    offsets = with_columns(
        partition_stats,
        _offset=f"sum(_rows) OVER ({partition_clause} ORDER BY _range) - _last",
    )
    return select(
        join_summary(indexed, offsets, [*within, "_range"]),
        *rows.columns,
        row_no="_serial + _offset",
    )
