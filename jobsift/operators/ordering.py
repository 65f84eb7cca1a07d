"""Row numbering and window functions for groups that are too large for a single task.

A standard window shuffles each group, or the whole table, to a single task. Here rows are
range-partitioned into similarly sized blocks that are processed independently, and only per-block
summaries cross partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from jobsift.functions.lists import literal_array
from jobsift.sources.scratch import checkpoint_dataframe

_BLOCK_COLUMN = "_block"
_GROUP_COLUMN = "_group"


def add_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, 1-based row number as ``position``. ``order_by`` must have no ties."""
    helper_columns = {
        _BLOCK_COLUMN: spark_partition_id(),
        "_counter": monotonically_increasing_id(),
    }
    ordered = checkpoint_dataframe(df.orderBy(*order_by).withColumns(helper_columns))
    block_stats = sorted(
        ordered.groupBy(_BLOCK_COLUMN).agg(F.min("_counter"), count("*")).collect()
    )

    offsets = [0] * (block_stats[-1][_BLOCK_COLUMN] + 1 if block_stats else 0)
    next_position = 1
    for block, first_counter, row_count in block_stats:
        offsets[block] = next_position - first_counter
        next_position += row_count
    position = col("_counter") + literal_array(offsets, "bigint")[col(_BLOCK_COLUMN)]
    return ordered.select(position.alias("position"), *df.columns)


class DistributedWindow:
    """A window whose groups may span multiple Spark partitions.

    Call ``split`` once, then call ``running`` and ``neighbours`` on its result as needed. The
    ``order_by`` columns are sorted ascending and must have no ties within a group.
    """

    def __init__(self, partition_by: Sequence[str], order_by: Sequence[str]) -> None:
        self._keys = list(partition_by)
        self._order = list(order_by)
        self._in_block = Window.partitionBy(_GROUP_COLUMN, _BLOCK_COLUMN).orderBy(
            *order_by
        )
        self._over_blocks = Window.partitionBy(_GROUP_COLUMN).orderBy(_BLOCK_COLUMN)

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into blocks and add the group and block helper columns."""
        group_key = struct(*self._keys) if self._keys else lit(0)
        partitioned = df.repartitionByRange(*self._keys, *self._order)
        return checkpoint_dataframe(
            partitioned.withColumns(
                {_GROUP_COLUMN: group_key, _BLOCK_COLUMN: spark_partition_id()}
            )
        )

    def running(
        self,
        df: DataFrame,
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add cumulative sums and maxima, current row included, given as ``{result: source}``."""
        cumulative_window = self._in_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_blocks_window = self._over_blocks.rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_exprs, result_exprs = {}, {}
        for name, source in (sums or {}).items():
            carry_exprs[name] = F.sum(F.sum(source)).over(prior_blocks_window)
            local_sum = F.sum(source).over(cumulative_window)
            result_exprs[name] = zeroifnull(local_sum) + zeroifnull(
                _carry_column_name(name)
            )
        for name, source in (maxima or {}).items():
            carry_exprs[name] = F.max(F.max(source)).over(prior_blocks_window)
            result_exprs[name] = greatest(
                F.max(source).over(cumulative_window), _carry_column_name(name)
            )
        return _join_carry_values(df, carry_exprs, result_exprs)

    def neighbours(
        self,
        df: DataFrame,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add lag (``previous``) and lead (``following``) values, given as ``{result: source}``."""
        sort_key = struct(*self._order)
        carry_exprs, result_exprs = {}, {}
        for columns, shift_fn, boundary_agg in (
            (previous, lag, max_by),
            (following, lead, min_by),
        ):
            for name, source in (columns or {}).items():
                # Wrap in a struct to distinguish a null value from no adjacent row in the block.
                wrapped = struct(col(source).alias("value"))
                carry_exprs[name] = shift_fn(boundary_agg(wrapped, sort_key)).over(
                    self._over_blocks
                )
                local_value = shift_fn(wrapped).over(self._in_block)
                result_exprs[name] = coalesce(local_value, _carry_column_name(name))[
                    "value"
                ]
        return _join_carry_values(df, carry_exprs, result_exprs)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _join_carry_values(
    df: DataFrame, carry_exprs: Mapping[str, Column], result_exprs: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [
        expr.alias(_carry_column_name(name)) for name, expr in carry_exprs.items()
    ]
    carry_df = df.groupBy(_GROUP_COLUMN, _BLOCK_COLUMN).agg(*agg_exprs)
    # At most one group spans each block boundary, which limits the broadcast to two rows per block.
    carry_df = carry_df.dropna(
        how="all", subset=[_carry_column_name(name) for name in carry_exprs]
    )
    joined = df.join(broadcast(carry_df), [_GROUP_COLUMN, _BLOCK_COLUMN], "left")
    return joined.select(
        *df.columns, *(expr.alias(name) for name, expr in result_exprs.items())
    )
