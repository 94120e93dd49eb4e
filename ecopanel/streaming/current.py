"""A table that batches replace in part, while readers always see whole batches.

Rows lie in hash buckets of a key.  A batch writes the buckets of the keys it touched anew, in
a folder of its own, and then a short list that says for every bucket which folder holds its
rows.  The list counts once Spark has marked it as finished, so a batch appears in one step: a
reader gets the rows of the newest finished list and opens no older files.  A batch that fails
before that step leaves the table as it was; run again, it starts from the same earlier list.
Replaced files stay where they are, for readers that still use them, until you delete them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ecopanel.sources.tables import last_finished

PARTS = "bucket int, part string"


@dataclass
class CurrentTable:
    """The current rows of ``schema`` below ``root``, replaced by values of ``key``."""

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    buckets: int = 64

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _parts(self, before: int | None) -> dict[int, str]:
        """The folder of each bucket that has rows; at most ``buckets`` entries."""
        batch = last_finished(self.spark, f"{self.root}/published/batch=", before)
        if batch is None:
            return {}
        rows = self.spark.read.schema(PARTS).parquet(f"{self.root}/published/batch={batch}")
        return {r.bucket: r.part for r in rows.collect()}

    def _rows(self, parts: dict[int, str], among: Collection[int]) -> DataFrame:
        paths = [f"{self.root}/rows/{part}/bucket={b}" for b, part in parts.items() if b in among]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def exists(self) -> bool:
        return last_finished(self.spark, f"{self.root}/published/batch=") is not None

    def read(self, before: int | None = None) -> DataFrame:
        """The table after its newest batch, or after the last one numbered under ``before``."""
        return self._rows(self._parts(before), range(self.buckets))

    def replace(self, rows: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Put ``rows`` in place of all rows whose key occurs in ``touched``.

        A touched key without new rows disappears.  Without ``touched``, ``rows`` become the
        whole table.  ``rows`` may only hold touched keys.
        """
        parts = self._parts(before=batch_id)
        new = rows.select(*self.schema.names)
        changed: Collection[int] = range(self.buckets)
        if touched is not None:
            keys = touched.select(F.col(self.key).alias("_touched")).distinct()
            changed = {r[0] for r in touched.select(self._bucket()).distinct().collect()}
            old = self._rows(parts, changed)
            new = old.join(keys, F.col(self.key).eqNullSafe(F.col("_touched")), "left_anti").unionByName(new)
        part = uuid.uuid4().hex
        path = f"{self.root}/rows/{part}"
        new.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        stored = self.spark.read.schema(StructType([*self.schema]).add("bucket", "integer")).parquet(path)
        now = {b: p for b, p in parts.items() if b not in changed}
        now |= {r.bucket: part for r in stored.select("bucket").distinct().collect()}
        listed = self.spark.createDataFrame(sorted(now.items()), PARTS)
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/published/batch={batch_id}")
