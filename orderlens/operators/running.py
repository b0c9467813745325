"""Running totals over a histogram, without a single-partition sort.

A histogram has one row per group and distinct, non-null value, so even a heavily skewed value takes only one row.
It is range-partitioned by value, with one range per shuffle partition. Only the range subtotals go through a single
window per group; each range is then accumulated independently, offset by the subtotal of all preceding ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    first,
    least,
    lit,
    spark_partition_id,
)

from orderlens.runtime import materialize


def running_totals(
    histogram: DataFrame,
    value_col: str,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding values, and ``<weight>_total``, the group total."""
    totals_df = _accumulate(histogram, value_col, weight_cols, by, descending, F.sum)
    return totals_df.withColumns(
        {f"{name}_before": coalesce(f"{name}_before", lit(0)) for name in weight_cols}
    )


def running_minimum(
    histogram: DataFrame, value_col: str, column: str, descending: bool = False
) -> DataFrame:
    """Replace ``column`` with its minimum over the current and all preceding rows, ordered by ``value_col``."""
    minimums_df = _accumulate(histogram, value_col, [column], (), descending, F.min)
    return minimums_df.withColumn(column, least(column, f"{column}_before")).select(
        histogram.columns
    )


def running_totals_low_cardinality(
    histogram: DataFrame,
    value_col: str,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_totals`` with one window per group, for low-cardinality values such as ratings or deciles."""
    w = Window.partitionBy(*by).orderBy(value_col)
    return histogram.select(
        "*",
        *(
            coalesce(F.sum(name).over(_preceding_window(w)), lit(0)).alias(
                f"{name}_before"
            )
            for name in weight_cols
        ),
        *(
            F.sum(name).over(_unbounded_window(w)).alias(f"{name}_total")
            for name in weight_cols
        ),
    )


def _accumulate(
    histogram: DataFrame,
    value_col: str,
    columns: Sequence[str],
    by: Sequence[str],
    descending: bool,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both uses below the same partitioning.
    ranged_df = materialize(
        histogram.repartitionByRange(*by, value_col).withColumn(
            "_range", spark_partition_id()
        )
    )

    sort_order = desc_nulls_first if descending else asc_nulls_first
    subtotals_df = ranged_df.groupBy(*by, "_range").agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    group_window = Window.partitionBy(*by).orderBy(sort_order("_range"))
    offsets_df = subtotals_df.select(
        *by,
        "_range",
        *(
            agg_func(name).over(_preceding_window(group_window)).alias(name)
            for name in columns
        ),
        *(
            agg_func(name).over(_unbounded_window(group_window)).alias(f"{name}_total")
            for name in columns
        ),
    )

    # Offset rows have a null value and sort first in their range, so the window picks them up without a join.
    range_window = Window.partitionBy(*by, "_range").orderBy(sort_order(value_col))
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Each range was written as one file and gets its own partition; hash partitioning would make some collide.
    num_partitions = max(1, len(ranged_df.inputFiles()))
    return (
        ranged_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(num_partitions, "_range")
        .select(
            *histogram.columns,
            *(
                agg_func(name)
                .over(_preceding_window(range_window))
                .alias(f"{name}_before")
                for name in columns
            ),
            *(
                first(f"{name}_total").over(cumulative_window).alias(f"{name}_total")
                for name in columns
            ),
        )
        .where(col(value_col).isNotNull())
    )


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
