"""Reading the source tables from a relational database over JDBC.

The database holds the same three tables as the Parquet folders.  Large tables are read
in parallel by splitting a numeric column into ranges; filters and column selections
applied to the returned DataFrame are pushed into the database's query by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A database table as a DataFrame, with the schema the database reports.

    With ``partition_column`` and its bounds, ``num_partitions`` tasks each read one range
    of it (rows outside the bounds still land in the first or last range).  Without them
    the table is read by a single task, which suits small tables such as the GDP table.
    """
    options = dict(properties or {})
    options["fetchsize"] = str(fetch_size)
    reader = spark.read.options(**options)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        return reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )
    return reader.jdbc(url, table)
