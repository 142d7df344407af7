"""Histograms with equal-width bins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.functions.quoting import sql_double, sql_name


def histogram(
    df: DataFrame, column: str, low: float, high: float, num_bins: int
) -> DataFrame:
    """Return ``bin_no, bin_low, bin_high, count`` for every bin, including empty ones.

    Each bin includes its lower edge, and the last also includes its upper edge. Values outside
    ``[low, high]`` are ignored.
    """
    if num_bins < 1 or not low < high:
        raise ValueError("A histogram needs at least one bin and low < high")
    value_sql = sql_name(column)
    low_sql = sql_double(low)
    range_sql = sql_double(high - low)

    def edge_sql(index_sql: str) -> str:
        return f"({low_sql} + {range_sql} * ({index_sql}) / {num_bins})"

    # Rounding can put a value that lies on an edge one bin off, so check it against the bin edges.
    bin_no = f"""least({num_bins - 1}, CASE WHEN {value_sql} < {edge_sql("guess")} THEN guess - 1
                                        WHEN {value_sql} >= {edge_sql("guess + 1")} THEN guess + 1
                                        ELSE guess END)"""
    counts_df = (
        df.where(F.col(value_sql).between(low, high))
        .selectExpr(
            value_sql,
            f"floor(({value_sql} - {low_sql}) * {num_bins} / {range_sql}) AS guess",
        )
        .groupBy(F.expr(bin_no).alias("id"))
        .count()
    )
    all_bins_df = df.sparkSession.range(num_bins, numPartitions=1).join(
        counts_df, "id", "left"
    )
    return all_bins_df.selectExpr(
        "CAST(id AS int) AS bin_no",
        f"{edge_sql('id')} AS bin_low",
        f"IF(id = {num_bins - 1}, {sql_double(high)}, {edge_sql('id + 1')}) AS bin_high",
        "coalesce(count, 0) AS count",
    )
