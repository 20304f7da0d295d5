"""Rank rows without sorting a large group in a single task. Ranks are 1-based."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, spark_partition_id

from kindred.plans.partitioning import parallelism
from kindred.plans.scratch import materialize

# Maximum number of rows per group to sort in a single task.
WINDOW_ROWS = 1_000_000

SortOrder = Sequence[Column | str]


def _with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their `rank`.

    Spark applies the limit within each input partition first, so large groups are truncated before the shuffle.
    """
    return _with_row_number(df, group_cols, order).filter(f"rank <= {k}")


def top_rows(df: DataFrame, sort_exprs: Sequence[str], k: int) -> DataFrame:
    """Return the first `k` rows in ascending order of the given SQL expressions, with `rank` as the first column."""
    sort_keys = ", ".join(f"{sql} AS sort_{i}" for i, sql in enumerate(sort_exprs))
    return (
        df.orderBy(*map(expr, sort_exprs))
        .limit(k)
        .agg(
            expr(
                f"sort_array(collect_list(struct({sort_keys}, struct(*) AS row))) AS kept"
            )
        )
        .selectExpr("posexplode(kept.row) AS (place, row)")
        .selectExpr("place + 1 AS rank", "row.*")
    )


def rank_within_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, max_group_size: int
) -> DataFrame:
    """Add each row's `rank` within its group; `max_group_size` is an upper bound on the rows per group.

    If a group may be too large for one task, rows are range-partitioned, numbered within each
    partition, and offset by the group's row count in the preceding partitions.
    """
    if max_group_size <= WINDOW_ROWS:
        return _with_row_number(df, group_cols, order)
    partitioned = df.repartitionByRange(
        parallelism(df.sparkSession), *group_cols, *order
    )
    partitioned = materialize(partitioned.withColumn("range_id", spark_partition_id()))
    range_keys = [*group_cols, "range_id"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("range_id")
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, (running_count - col("count")).alias("earlier"))
    )
    return (
        _with_row_number(partitioned, range_keys, order)
        .join(offsets, range_keys)
        .selectExpr(*df.columns, "int(earlier + rank) AS rank")
    )


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list:
    """Return the values at the given ranks of the sorted column. Ranks must not exceed the row count.

    The column is range-partitioned, and only partitions containing a requested rank are sorted.
    """
    partitioned = df.select(column).repartitionByRange(
        parallelism(df.sparkSession), column
    )
    partitioned = materialize(partitioned.withColumn("range_id", spark_partition_id()))
    range_counts = sorted(partitioned.groupBy("range_id").count().collect())
    offsets = [0, *accumulate(count for _, count in range_counts)]
    positions = [
        (
            range_counts[(i := bisect_left(offsets, rank) - 1)].range_id,
            rank - offsets[i],
        )
        for rank in ranks
    ]
    ranked = _with_row_number(
        partitioned.filter(
            col("range_id").isin([range_id for range_id, _ in positions])
        ),
        ["range_id"],
        [column],
    )
    rows = ranked.filter(col("rank").isin([rank for _, rank in positions])).collect()
    values = {(range_id, rank): value for value, range_id, rank in rows}
    return [values[position] for position in positions]
