"""A table replaced in part: batches appear whole or not at all."""

import random
import tempfile

import pytest
from pyspark.sql.types import StructType

from ecopanel.streaming.current import CurrentTable

SCHEMA = StructType().add("name", "string").add("value", "long")


@pytest.fixture
def table(spark):
    return CurrentTable(spark, tempfile.mkdtemp(prefix="current-") + "/t", SCHEMA, "name", buckets=4)


def stored(df):
    return sorted((r.name or "", r.value) for r in df.collect())


def test_equals_a_dictionary_after_every_batch(spark, table):
    # Names and values made up for the test; one name is null, some lose all their rows.
    draw = random.Random(5)
    names = [None, "", *(f"n{i}" for i in range(12))]
    now = {n: [1, 1] for n in names}
    table.replace(spark.createDataFrame([(n, v) for n in now for v in now[n]], SCHEMA), -1)
    history = {}
    for batch in range(4):
        touched = draw.sample(names, 4)
        fresh = {n: [draw.randrange(99) for _ in range(draw.randrange(3))] for n in touched}
        rows = spark.createDataFrame([(n, v) for n in fresh for v in fresh[n]], SCHEMA)
        table.replace(rows, batch, spark.createDataFrame([(n,) for n in touched * 2], "name string"))
        now |= fresh
        history[batch] = sorted((n or "", v) for n in now for v in now[n])
        assert stored(table.read()) == history[batch]
    assert stored(table.read(before=2)) == history[1]


def test_failed_batch_changes_nothing_and_is_run_again(spark, table, monkeypatch):
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), -1)
    new, touched = spark.createDataFrame([("a", 3)], SCHEMA), spark.createDataFrame([("a",)], "name string")

    def fails(*args, **kwargs):
        raise RuntimeError("failure made up for the test")

    with monkeypatch.context() as patch:
        # The rows are written by then; only the list of folders is missing.
        patch.setattr(type(spark), "createDataFrame", fails)
        with pytest.raises(RuntimeError, match="made up for the test"):
            table.replace(new, 0, touched)
    assert stored(table.read()) == [("a", 1), ("b", 2)]
    table.replace(new, 0, touched)
    table.replace(new, 0, touched)
    assert stored(table.read()) == [("a", 3), ("b", 2)]


def test_reads_open_no_replaced_files(spark, table):
    one = spark.createDataFrame([("a", 1)], SCHEMA)
    for batch in range(5):
        table.replace(one, batch, one)
    assert len(table.read().inputFiles()) == 1


def test_empty_table(spark, table):
    assert not table.exists()
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([], SCHEMA), -1)
    assert table.exists() and table.read().count() == 0
