"""Readers for the raw source tables, with declared schemas.

Each table is one Parquet dataset named ``<table>.parquet`` in a folder.  Reading with a
declared schema keeps the jobs from inferring types from the data and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GDP_KEY_FIELDS = [
    T.StructField("Country", T.StringType(), True),
    T.StructField("Code", T.StringType(), True),
]

# Year columns of the wide GDP table are named gdp_ followed by the four-digit year.
GDP_YEAR_COLUMN = re.compile(r"^gdp_(\d{4})$")

EMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("Entity", T.StringType(), True),
        T.StructField("Code", T.StringType(), True),
        T.StructField("Year", T.IntegerType(), True),
        T.StructField("annual_co2_emissions_tonnes", T.DoubleType(), True),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("country_or_area", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("comm_code", T.StringType(), True),
        T.StructField("commodity", T.StringType(), True),
        T.StructField("flow", T.StringType(), True),
        T.StructField("trade_usd", T.DoubleType(), True),
        T.StructField("weight_kg", T.DoubleType(), True),
        T.StructField("quantity_name", T.StringType(), True),
        T.StructField("quantity", T.DoubleType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("country_or_area", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("comm_code", T.StringType(), True),
        T.StructField("flow", T.StringType(), True),
        T.StructField("trade_usd", T.DoubleType(), True),
        T.StructField("weight_kg", T.DoubleType(), True),
        T.StructField("quantity", T.DoubleType(), True),
    ]
)

ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("trade_name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("requested_name", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("periods", T.IntegerType(), True),
        T.StructField("seed", T.LongType(), True),
    ]
)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def last_finished(spark: SparkSession, prefix: str, before: int | None = None) -> int | None:
    """The largest number n, under ``before`` if given, for which Spark finished writing the
    folder named ``prefix`` and n."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{prefix}*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    start = prefix.rsplit("/", 1)[-1]
    numbers = [int(f.getPath().getParent().getName().removeprefix(start)) for f in found or []]
    return max((n for n in numbers if before is None or n < before), default=None)


def file_states(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of the files in a folder, or of a single file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def gdp_schema(spark: SparkSession, folder: str) -> T.StructType:
    """Key columns plus every ``gdp_YYYY`` column the dataset carries, all as doubles.

    The set of year columns grows as years are published, so it is taken from the file
    footers; the types are declared, never inferred.
    """
    found = spark.read.parquet(table_path(folder, "gdp_data")).schema.fieldNames()
    years = sorted(
        (name for name in found if GDP_YEAR_COLUMN.match(name)),
        key=lambda name: int(GDP_YEAR_COLUMN.match(name).group(1)),
    )
    missing = [f.name for f in GDP_KEY_FIELDS if f.name not in found]
    if missing:
        raise ValueError(f"gdp_data lacks columns {missing}")
    return T.StructType(GDP_KEY_FIELDS + [T.StructField(y, T.DoubleType(), True) for y in years])


def read_gdp(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(gdp_schema(spark, folder)).parquet(table_path(folder, "gdp_data"))


def read_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EMISSIONS_SCHEMA).parquet(table_path(folder, "global_emissions"))


def read_trade(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TRADE_SCHEMA).parquet(table_path(folder, "global_trade"))


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ALIASES_SCHEMA).parquet(table_path(folder, "country_aliases"))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REQUESTS_SCHEMA).parquet(table_path(folder, "country_requests"))


def read_settings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SETTINGS_SCHEMA).parquet(table_path(folder, "run_settings"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "trade_feed"))


class Sources:
    """The raw tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def gdp(self) -> DataFrame:
        return read_gdp(self.spark, self.folder)

    @property
    def emissions(self) -> DataFrame:
        return read_emissions(self.spark, self.folder)

    @property
    def trade(self) -> DataFrame:
        return read_trade(self.spark, self.folder)

    @property
    def aliases(self) -> DataFrame:
        return read_aliases(self.spark, self.folder)

    @property
    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.folder)

    @property
    def settings(self) -> DataFrame:
        return read_settings(self.spark, self.folder)

    @property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.folder)
