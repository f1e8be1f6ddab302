"""Writing to and reading from a relational database over JDBC.

Writes go in batches of at most ``batchsize`` rows per round trip from
every task in parallel; reads are split into ``num_partitions`` ranges
of a numeric key so every task pulls one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batchsize: int = 100_000, mode: str = "overwrite") -> None:
    """Writes ``df`` to ``table`` in batches of at most ``batchsize`` rows."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batchsize).options(**(properties or {})).mode(mode).save())


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
              properties: dict[str, str] | None = None,
              schema: str | None = None) -> DataFrame:
    """Reads ``table`` in parallel, split into ranges of the numeric ``key``.

    The key's bounds come from one small MIN/MAX query pushed to the database.
    """
    props = properties or {}
    bounds = (spark.read.format("jdbc").option("url", url).options(**props)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .load().first())
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if schema:
        reader = reader.option("customSchema", schema)
    if bounds is None or bounds[0] is None:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", int(bounds[0]))
            .option("upperBound", int(bounds[1]) + 1).option("numPartitions", num_partitions)
            .load())


def jdbc_roundtrip(df: DataFrame, url: str, table: str, key: str,
                   properties: dict[str, str] | None = None, batchsize: int = 100_000,
                   num_partitions: int = 8) -> DataFrame:
    """Writes ``df`` to the database and reads it back with the same column types."""
    write_jdbc(df, url, table, properties, batchsize)
    back = read_jdbc(df.sparkSession, url, table, key, num_partitions, properties)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])
