"""The JSON-lines store: exact text, whole writes only, streams that resume, and skipped files. Rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from riverbed.sources.custom import FORMAT, JsonLinesSource, register_sources, transfer_rows

SCHEMA = "id int, name string"
ROWS = [(1, 'say "hi", then\nleave'), (2, None), (None, " é\r\n"), (3, ""), (3, ""), (4, "null x")]


@pytest.fixture()
def store(spark, tmp_path):
    register_sources(spark)
    return str(tmp_path / "store")


def save(spark, rows, folder, mode="append"):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.format(FORMAT).mode(mode).save(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rows_arrive_unchanged(spark, store, tmp_path):
    save(spark, ROWS, store)
    assert rows(transfer_rows(spark, store, f"file://{tmp_path}/copy", SCHEMA)) == sorted(ROWS, key=repr)
    assert rows(transfer_rows(spark, store, f"{tmp_path}/copy", SCHEMA)) == sorted(ROWS * 2, key=repr)
    save(spark, ROWS[:1], store, "overwrite")
    assert rows(spark.read.format(FORMAT).schema(SCHEMA).load(store)) == ROWS[:1]


def test_a_failed_task_leaves_no_rows(spark, store):
    save(spark, ROWS[:1], store)
    broken = spark.range(0, 100, numPartitions=4).select(F.col("id").cast("int"), F.when(F.col("id") == 99, F.raise_error("broken row")).otherwise("x").alias("name"))
    with pytest.raises(Exception, match="broken row"):
        broken.write.format(FORMAT).mode("append").save(store)
    assert rows(spark.read.format(FORMAT).schema(SCHEMA).load(store)) == ROWS[:1]
    assert len(os.listdir(f"{store}/_commits")) == 1


def test_a_restarted_stream_reads_each_row_once(spark, store, tmp_path):
    def run():
        stream = spark.readStream.format(FORMAT).schema(SCHEMA).load(store)
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/check").option("path", f"{tmp_path}/out")
        query.start().processAllAvailable()
        [one.stop() for one in spark.streams.active]
        return rows(spark.read.parquet(f"{tmp_path}/out"))

    save(spark, ROWS[:2], store)
    assert run() == sorted(ROWS[:2], key=repr)
    save(spark, ROWS[2:], store)
    assert run() == sorted(ROWS, key=repr)


def test_filters_skip_files(spark, store):
    for k in (1, 10, 100):
        save(spark, [(k + i, "x") for i in range(5)], store)
    found = spark.read.format(FORMAT).schema(SCHEMA).load(store).where("id > 12 and id <= 101")
    assert sorted(r.id for r in found.collect()) == [13, 14, 100, 101]
    from pyspark.sql.datasource import GreaterThan
    from pyspark.sql.types import StructType

    source = JsonLinesSource({"path": store})
    reader = source.reader(StructType.fromDDL(SCHEMA))
    every = len(reader.partitions())
    assert list(reader.pushFilters([GreaterThan(("id",), 50)])) and len(reader.partitions()) < every
