"""Dense 0-based numbering of rows by a sort key, without a single-task window.

A bare ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Instead rows are range-partitioned by the key, sorted and numbered within
each partition, and stored once. Storing them freezes the partitions, so the number of
rows before each one is a running total over a table of one row per partition, and a
task that is repeated gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_bayes.session import stored

#: monotonically_increasing_id holds the partition above this bit, the row below.
_PARTITION_BIT = 33


def dense_index(
    df: DataFrame,
    order_cols: list[str],
    index_col: str,
    rows_per_bucket: int = 2_000_000,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``index_col`` = 0-based rank of each row by ``order_cols``.

    ``order_cols`` must be non-null and unique per row (ties would be broken
    arbitrarily). A table known to have at most ``rows_per_bucket`` rows is numbered
    by one task; any other is shuffled and written once, and nothing of it passes
    the driver."""
    if n_rows is not None and n_rows <= rows_per_bucket:
        w = Window.partitionBy(F.lit(0)).orderBy(*order_cols)
        return df.withColumn(index_col, (F.row_number().over(w) - 1).cast("bigint"))
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", _PARTITION_BIT)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    offsets = sizes.select("_part", before.alias("_before"))
    row = F.col("_at").bitwiseAND(F.lit((1 << _PARTITION_BIT) - 1))
    # one row per partition, whatever the table's size
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(index_col, F.col("_before") + row).drop("_at", "_part", "_before")
