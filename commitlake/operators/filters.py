"""Row filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, supports predicate pushdown."""
    for name in required_cols:
        df = df.filter(F.col(name).isNotNull())
    return df
