"""Re-exports and the imports they must come from, matched as both arrive.

A micro-batch is matched with itself and with the earlier rows within reach, and writes only
what it adds: imports counted per re-export.  Every pair is counted in the batch of its later
row, so the sums over all batches are exact whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecopanel.functions.columns import usable_year
from ecopanel.sources.tables import path_exists
from ecopanel.streaming.feed import StreamRun

KEY = ["country_or_area", "comm_code", "year"]
DAY = 86_400_000_000  # in microseconds
REACH = 90 * DAY


def imports_near(reexports: DataFrame, imports: DataFrame, reach: int = REACH) -> DataFrame:
    """Per re-export: its matches among ``imports``, their number and smallest feed_id.

    Both have the columns of ``KEY``, feed_id and ``at`` in microseconds; a match has the same
    key and lies at most ``reach`` before or after.  Re-exports without a match are left out.

    Time is cut into blocks of twice the reach, so what is near a re-export is the end of one
    block and the start of the next.  Both are running counts: no pair is ever made.
    """
    block = 2 * reach
    probes = reexports.select(
        *KEY,
        F.col("feed_id").alias("probe_id"),
        F.explode(F.array(*[F.struct(F.lit(side).alias("side"), (F.col("at") + side * reach).alias("at")) for side in (-1, 1)])).alias("p"),
    ).select(*KEY, "probe_id", "p.side", "p.at")
    rows = probes.unionByName(imports.select(*KEY, "at", "feed_id"), allowMissingColumns=True)
    rows = rows.withColumn("block", F.floor(F.col("at") / block))
    within = Window.partitionBy(*KEY, "block")
    upto = within.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onward = within.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.select(
        "probe_id",
        *[
            F.when(F.col("side") == 1, function("feed_id").over(upto)).otherwise(function("feed_id").over(onward)).alias(name)
            for name, function in (("n_imports", F.count), ("first_import_id", F.min))
        ],
    ).where(F.col("probe_id").isNotNull() & (F.col("n_imports") > 0))
    return counted.groupBy(F.col("probe_id").alias("feed_id")).agg(
        F.sum("n_imports").alias("n_imports"), F.min("first_import_id").alias("first_import_id")
    )


def match_reexports(stream: DataFrame, run: StreamRun) -> DataFrame:
    """Process everything available now; return every re-export seen so far with its matches."""
    spark: SparkSession = stream.sparkSession
    rows_path, counts_path = f"{run.output}/rows", f"{run.output}/counts"
    schema = "feed_id long, country_or_area string, comm_code string, flow string, year int, at long"

    def match(batch: DataFrame, batch_id: int) -> None:
        own_path = f"{rows_path}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(own_path)
        own = spark.read.schema(schema).parquet(own_path)
        first, last = own.agg(F.min("at"), F.max("at")).first()
        # A batch that is run again leaves out what later attempts may have written.
        near = F.col("at").between((first or 0) - REACH, (last or 0) + REACH)
        earlier = spark.read.schema(f"{schema}, batch long").parquet(rows_path).where((F.col("batch") < batch_id) & near).drop("batch")
        of = lambda rows, flow: rows.where((F.col("flow") == flow) & F.col("year").isNotNull())
        new = imports_near(of(own, "Re-Export"), of(own.unionByName(earlier), "Import"))
        late = imports_near(of(earlier, "Re-Export"), of(own, "Import"))
        new.unionByName(late).write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")

    rows = stream.where(F.col("flow").isin("Re-Export", "Import")).select(
        "feed_id", "country_or_area", "comm_code", "flow", usable_year("year").alias("year"), F.unix_micros("received_at").alias("at")
    )
    (
        rows.writeStream.foreachBatch(match)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], "feed_id long, n_imports long, first_import_id long")
    reexports = spark.read.schema(schema).parquet(rows_path).where(F.col("flow") == "Re-Export")
    counts = spark.read.parquet(counts_path).groupBy("feed_id").agg(
        F.sum("n_imports").alias("n_imports"), F.min("first_import_id").alias("first_import_id")
    )
    return reexports.join(counts, "feed_id", "left").select(
        "feed_id", F.coalesce("n_imports", F.lit(0)).cast("long").alias("n_imports"), "first_import_id"
    )


# Reference SQL (DuckDB dialect): the result from all feed rows at once, used by the tests.
STREAM_REEXPORT_IMPORTS_SQL = r"""
WITH typed AS (
    SELECT *, TRY_CAST(regexp_extract("year", '^\s*([0-9]+)\s*$', 1) AS INTEGER) AS y FROM trade_feed
)
SELECT r.feed_id, count(i.feed_id) AS n_imports, min(i.feed_id) AS first_import_id
FROM typed r LEFT JOIN typed i
    ON i.flow = 'Import' AND i.country_or_area = r.country_or_area AND i.comm_code = r.comm_code AND i.y = r.y
    AND i.received_at BETWEEN r.received_at - INTERVAL 2160 HOUR AND r.received_at + INTERVAL 2160 HOUR
WHERE r.flow = 'Re-Export' GROUP BY r.feed_id
"""
