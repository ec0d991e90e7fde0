"""Top-N ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The default of `spark.sql.optimizer.windowGroupLimitThreshold`.
MAX_WINDOW_GROUP_LIMIT = 1000
NUM_SHARDS = 256


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    top_n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `top_n` rows per group, ranked from 1. `order_cols` should break all ties.

    No task receives a whole group. Up to `MAX_WINDOW_GROUP_LIMIT`, Spark applies the limit within
    each partition before the shuffle. For a larger `top_n`, rows are first ranked within shards.
    """

    def keep_top_n(df: DataFrame, *shard_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, *shard_cols).orderBy(*order_cols)
        )
        return df.withColumn(rank, row_number).filter(F.col(rank) <= top_n)

    if top_n > MAX_WINDOW_GROUP_LIMIT:
        df = keep_top_n(df, F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SHARDS))).drop(
            rank
        )
    return keep_top_n(df)
