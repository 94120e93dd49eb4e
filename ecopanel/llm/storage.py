"""Tables that cut a long job into steps, written to the folder all nodes share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopanel.session import fresh_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run in here leave no shuffle files on the executors' disks.

    Otherwise these files stay until the driver happens to collect its garbage, so that a job
    of several steps may hold those of all steps at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` below the session's checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and work that several of
    them share is done once.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores as keep it apart from the columns of ``docs``."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, name: str = "row_number") -> DataFrame:
    """``docs``, stored, with a number that is unique per row, whatever its ids are worth."""
    return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")
