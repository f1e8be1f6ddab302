"""The star schema as Parquet tables registered in a Spark catalog namespace.

The files under the warehouse root are the source of truth; the catalog
entries are external tables over them and are recreated idempotently, so
a restarted job (with a fresh in-memory catalog) finds every table and
partition again. ``fact_trip`` is partitioned by ``source_month`` so a
month can be replaced on its own and read with partition pruning.

A warehouse may start from an archive of trips, which is read in place:
``fact_trip`` is then a view of the archive and of ``fact_trip_loads``, the
months loaded since. A month is read from one of them only, from the loads as
soon as they hold it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from cabstar.schemas import (
    BASE_TABLES,
    BASE_TABLE_KEYS,
    FACT_TRIP_COLUMNS,
    RAW_TRIP_SCHEMA,
)
from cabstar.sources.code_lists import code_dimensions

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_MONTH = re.compile(r"^\d{4}-\d{2}$")

PARTITIONED = dict.fromkeys(["fact_trip", "fact_trip_loads", "quarantine", "removed_trips", "month_summaries"], "source_month")

QUARANTINE_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields] + ["reason", "source_month"]


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def check_month(month: str) -> str:
    if not _MONTH.match(month):
        raise ValueError(f"month must look like 'YYYY-MM': {month!r}")
    return month


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Base tables, quarantine and marts of one star schema."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "public",
                 archive: str | None = None):
        self.spark = spark
        self.archive = archive
        self.root = root.rstrip("/")
        self.namespace = _ident(namespace)

    # ------------------------------------------------------------ layout
    def path(self, table: str) -> str:
        return f"{self.root}/{_ident(table)}"

    def name(self, table: str) -> str:
        return f"{self.namespace}.{_ident(table)}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _written(self, table: str) -> str:
        """The table that takes the rows written to ``table``."""
        return self.name("fact_trip_loads" if self.archive and table == "fact_trip" else table)

    def _loaded_months(self) -> set[str]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self._written('fact_trip')}").collect()
        return {r["partition"].partition("=")[2] for r in rows}

    def _archived(self) -> DataFrame:
        return self.spark.read.schema(BASE_TABLES["fact_trip"]).parquet(self.archive)

    def _show_trips(self) -> None:
        """Points the ``fact_trip`` view to the loads for every month they hold."""
        cols = ", ".join(FACT_TRIP_COLUMNS)
        months = ", ".join(f"'{m}'" for m in sorted(self._loaded_months()))
        rest = f"WHERE source_month IS NULL OR source_month NOT IN ({months})" if months else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name('fact_trip')} AS "
            f"SELECT {cols} FROM {self.name('fact_trip_archive')} {rest} "
            f"UNION ALL SELECT {cols} FROM {self._written('fact_trip')}"
        )

    def _register(self, table: str, schema) -> None:
        if self.spark.catalog.tableExists(self.name(table)):
            return
        part = PARTITIONED.get(table)
        clause = f"PARTITIONED BY ({part})" if part else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) "
            f"USING parquet {clause} LOCATION '{self.path(table)}'"
        )
        partitioned = any(c.isPartition for c in self.spark.catalog.listColumns(self.name(table)))
        if part and partitioned:
            try:
                self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
            except Exception as err:
                # a table created over a folder not yet written has nothing to recover
                if "does not exist" not in str(err) and "PATH_NOT_FOUND" not in str(err):
                    raise

    def ensure_tables(self) -> None:
        """Creates the namespace and any missing base table; existing rows stay."""
        if not self.spark.catalog.databaseExists(self.namespace):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        for table, schema in BASE_TABLES.items():
            self._register(self._written(table).partition(".")[2], schema)
        if self.archive:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name('fact_trip_archive')} "
                f"({_ddl(BASE_TABLES['fact_trip'])}) USING parquet LOCATION '{self.archive}'"
            )
            self._show_trips()

    def create_tables(self) -> DataFrame:
        """Creates any missing base table and lists every table's columns.

        Returns one row per table and column afterwards: table_name,
        ordinal, column_name, data_type.
        """
        self.ensure_tables()
        return self.describe_tables()

    def describe_tables(self) -> DataFrame:
        rows = []
        for table in BASE_TABLES:
            for i, f in enumerate(self.table(table).schema.fields, start=1):
                rows.append((table, i, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "table_name string, ordinal int, column_name string, data_type string"
        )

    def ensure_quarantine(self) -> None:
        from pyspark.sql import types as T

        schema = T.StructType(
            RAW_TRIP_SCHEMA.fields
            + [T.StructField("reason", T.StringType()), T.StructField("source_month", T.StringType())]
        )
        if not self.spark.catalog.databaseExists(self.namespace):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        self._register("quarantine", schema)

    def ensure_zone_versions(self) -> None:
        """Creates the table of zone labels over time if it is missing."""
        self._register("zone_versions", StructType([*BASE_TABLES["dim_location"].fields, StructField("valid_from", DateType())]))

    def ensure_table(self, table: str, schema: StructType) -> None:
        """Creates a further table of the warehouse if it is missing."""
        self._register(table, schema)

    # ------------------------------------------------------------ writes
    def _view(self, df: DataFrame, stem: str) -> str:
        """A temporary view of ``df`` under a name no other call uses."""
        view = f"_cabstar_{stem}_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(view)
        return view

    def overwrite_table(self, table: str, df: DataFrame) -> None:
        """Replaces every row of a base table (used to adopt an existing store)."""
        cols = [f.name for f in self.table(table).schema.fields]
        view = self._view(df.select(*cols), table)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)

    def append(self, table: str, df: DataFrame, months: list[str] | None = None) -> None:
        """Appends rows; partitioned tables take each row's own partition value.

        ``months`` may name the months of appended trips, which are otherwise
        looked up. One that is still in the archive is first copied from there.
        """
        cols = [f.name for f in self.table(table).schema.fields]
        rows = df.select(*cols)
        archived = self.archive and table == "fact_trip"
        if archived:
            if months is None:
                months = [r[0] for r in rows.select("source_month").distinct().collect() if r[0]]
            for month in sorted(set(months) - self._loaded_months()):
                held = self._archived().where(F.col("source_month") == month)
                if not held.isEmpty():
                    self.replace_month(table, month, held)
        rows.write.insertInto(self._written(table))
        if archived:
            self._show_trips()

    def replace_month(self, table: str, month: str, df: DataFrame) -> None:
        """Replaces one ``source_month`` partition with ``df``'s rows.

        The new rows are written aside and take the partition's place when
        the whole write has succeeded, so a failed write leaves the old month
        as it was. No other month is touched, so rerunning it is harmless.
        An empty ``df`` empties the month.
        """
        check_month(month)
        cols = [f.name for f in self.table(table).schema.fields if f.name != "source_month"]
        session = df.sparkSession
        view = f"_cabstar_{table}_{month.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
        df.select(*cols).createOrReplaceTempView(view)
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = session.conf.get(mode)
        # only a dynamic overwrite keeps the old files until the new ones are committed
        target, value = ("(source_month = '%s')" % month, "") if df.isEmpty() else ("(source_month)", f", '{month}'")
        session.conf.set(mode, "dynamic" if value else "static")
        try:
            session.sql(
                f"INSERT OVERWRITE TABLE {self._written(table)} PARTITION {target} SELECT *{value} FROM {view}"
            )
            if self.archive and table == "fact_trip":
                # an emptied month keeps its partition, or the archive's rows would show again
                self.spark.sql(
                    f"ALTER TABLE {self._written(table)} ADD IF NOT EXISTS PARTITION (source_month = '{month}')"
                )
                self._show_trips()
        finally:
            session.conf.set(mode, before)
            session.catalog.dropTempView(view)

    def reserve_trip_ids(self, number: int) -> int:
        """Sets ``number`` consecutive trip_ids aside for one load and returns the first.

        The next free key is kept in the small table ``trip_keys``; the stored
        trips are only searched for it before the first load. A load that fails
        leaves its keys unused. Loads of one warehouse run one after another.
        """
        self._register("trip_keys", StructType([StructField("next_trip_id", LongType())]))
        base = self.table("trip_keys").agg(F.max("next_trip_id")).first()[0]
        if base is None:
            base = (self.table("fact_trip").agg(F.max("trip_id")).first()[0] or 0) + 1
        self.spark.sql(f"INSERT INTO {self.name('trip_keys')} VALUES ({base + number})")
        return base

    # ------------------------------------------------------------ bootstrap
    @classmethod
    def adopt(cls, spark: SparkSession, root: str, namespace: str,
              archive: str | None = None,
              dim_location: DataFrame | None = None) -> "Warehouse":
        """A warehouse at ``root`` that starts from stored trips, read in place, and zones."""
        wh = cls(spark, root, namespace, archive)
        wh.ensure_tables()
        if dim_location is not None:
            wh.overwrite_table("dim_location", dim_location)
        return wh

    @classmethod
    def attach(cls, spark: SparkSession, root: str, namespace: str,
               stored: dict[str, str], code_views: bool = False) -> "Warehouse":
        """A warehouse that reads some base tables in place, without copying them.

        ``stored`` maps base table names to existing Parquet paths; those
        tables are registered over their files as they are (read-only use:
        views, marts and checks). With ``code_views`` the code dimensions are
        catalog views over the fixed code lists, so nothing is written for
        them. Missing tables are created under ``root``.
        """
        from cabstar.sources.code_lists import CODE_LISTS, code_list_sql

        wh = cls(spark, root, namespace)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.namespace}")
        if code_views:
            for table, (codes, schema) in CODE_LISTS.items():
                spark.sql(f"CREATE OR REPLACE VIEW {wh.name(table)} AS {code_list_sql(codes, schema)}")
        for table, path in stored.items():
            schema = BASE_TABLES[_ident(table)]
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {wh.name(table)} ({_ddl(schema)}) "
                f"USING parquet LOCATION '{path}'"
            )
        wh.ensure_tables()
        return wh

    def row_counts(self) -> DataFrame:
        """Rows of each base table, read by name from the namespace."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("table_name"), "row_count")
            for t in BASE_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def code_dimension_frames(self) -> dict[str, DataFrame]:
        return code_dimensions(self.spark)

    @staticmethod
    def key_of(table: str) -> str:
        return BASE_TABLE_KEYS[table]
