"""Publishing the staging and intermediate views and rebuilding the marts.

Views are catalog views over the warehouse's base tables, so anyone with
the catalog can query ``staging.*`` and ``intermediate.*`` by name. Marts
are Parquet tables in ``marts``, always written with overwrite; the hour
and zone marts read the freshly written ``marts.fct_trips`` instead of
recomputing the joins.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.operators.enrich import FCT_TRIPS_COLUMNS, fct_trips
from cabstar.operators.joins import fits_broadcast
from cabstar.operators.marts import trips_by_hour, trips_by_zone
from cabstar.plans.warehouse import Warehouse

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
ENRICHED_VIEW = "int_trips_descrips_calc_filtros"

# Staging views: name -> (base table, columns passed through).
STAGING_VIEWS = {
    "stg_fact_trip": ("fact_trip", [
        "trip_id", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "passenger_count", "trip_distance", "ratecode_id", "store_and_fwd_flag",
        "pu_location_id", "do_location_id", "payment_type", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
        "airport_fee"]),
    "stg_dim_vendor": ("dim_vendor", ["vendor_id", "vendor_name"]),
    "stg_dim_ratecode": ("dim_ratecode", ["ratecode_id", "ratecode_desc"]),
    "stg_dim_payment_type": ("dim_payment_type", ["payment_type_id", "payment_desc"]),
    "stg_dim_location": ("dim_location", ["location_id", "borough", "zone", "service_zone"]),
}


def enriched_view_sql(staging: str = STAGING, broadcast_zones: bool = True) -> str:
    """The enriched view's SELECT over the staging views."""
    text = resources.files("cabstar.plans").joinpath("enriched_view.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    hint = "/*+ BROADCAST(dv, dr, dp, pu, dz) */" if broadcast_zones else "/*+ BROADCAST(dv, dr, dp) */"
    return body.format(staging=staging, zone_hint=hint)


def _counts(spark, names: list[tuple[str, ...]], cols: list[str]) -> DataFrame:
    """Lazily counted rows of each named relation, as rows of ``cols`` plus row_count.

    Each entry of ``names`` is the label columns' values, the last being
    the relation's catalog name.
    """
    parts = []
    for labels in names:
        rel = labels[-1]
        parts.append(spark.table(rel).agg(F.count(F.lit(1)).alias("row_count")).select(
            *[F.lit(v).alias(c) for v, c in zip(labels[:-1], cols)], "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_views(wh: Warehouse, row_counts: bool = True) -> DataFrame:
    """Publishes the five staging views and the enriched view.

    Returns one row per view: namespace, view_name, row_count.
    """
    spark = wh.spark
    for ns in (STAGING, INTERMEDIATE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    for view, (table, cols) in STAGING_VIEWS.items():
        select = ", ".join(cols)
        spark.sql(
            f"CREATE OR REPLACE VIEW {STAGING}.{view} AS SELECT {select} FROM {wh.name(table)}"
        )
    small = fits_broadcast(wh.table("dim_location"))
    spark.sql(
        f"CREATE OR REPLACE VIEW {INTERMEDIATE}.{ENRICHED_VIEW} AS "
        + enriched_view_sql(STAGING, small)
    )
    rows = [(STAGING, v) for v in STAGING_VIEWS] + [(INTERMEDIATE, ENRICHED_VIEW)]
    if not row_counts:
        return spark.createDataFrame(rows, "namespace string, view_name string")
    return _counts(spark, [(ns, v, f"{ns}.{v}") for ns, v in rows], ["namespace", "view_name"])


def write_mart(wh: Warehouse, df: DataFrame, name: str) -> None:
    """Replaces ``marts.<name>`` with ``df`` (overwrite, never append)."""
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {MARTS}")
    path = f"{wh.root}/{MARTS}/{name}"
    df.write.mode("overwrite").option("path", path).saveAsTable(f"{MARTS}.{name}")


MART_BUILDERS = {"dm_trips_by_hour": trips_by_hour, "dm_trips_by_zone": trips_by_zone}


def publish_marts(wh: Warehouse, aggregates: tuple[str, ...] = tuple(MART_BUILDERS)) -> DataFrame:
    """Rebuilds marts.fct_trips, then the hour and zone marts from it.

    Expects the enriched view to be published. ``aggregates`` picks which
    of the aggregate marts to rebuild. Returns table_name and row_count
    of each rebuilt mart read back.
    """
    spark = wh.spark
    enriched = spark.table(f"{INTERMEDIATE}.{ENRICHED_VIEW}")
    write_mart(wh, fct_trips(enriched).select(*FCT_TRIPS_COLUMNS), "fct_trips")
    fct = spark.table(f"{MARTS}.fct_trips")
    for name in aggregates:
        write_mart(wh, MART_BUILDERS[name](fct), name)
    names = [f"{MARTS}.fct_trips"] + [f"{MARTS}.{n}" for n in aggregates]
    return _counts(spark, [(n, n) for n in names], ["table_name"])


def publish_mart(wh: Warehouse, name: str) -> DataFrame:
    """Rebuilds one aggregate mart straight from the enriched view and reads it back."""
    enriched = wh.spark.table(f"{INTERMEDIATE}.{ENRICHED_VIEW}")
    write_mart(wh, MART_BUILDERS[name](fct_trips(enriched)), name)
    return read_mart(wh, name)


def refresh_marts(wh: Warehouse) -> DataFrame:
    """Publishes every view and rebuilds every mart; one row per relation."""
    views = publish_views(wh)
    marts = publish_marts(wh)
    v = views.select(F.concat_ws(".", "namespace", "view_name").alias("relation"), "row_count")
    m = marts.select(F.col("table_name").alias("relation"), "row_count")
    return v.unionByName(m)


def read_mart(wh: Warehouse, name: str) -> DataFrame:
    """A mart table by name, sorted as the mart defines (stored tables have no order)."""
    df = wh.spark.table(f"{MARTS}.{name}")
    if name == "dm_trips_by_hour":
        return df.orderBy("pickup_hour")
    if name == "dm_trips_by_zone":
        return df.orderBy(F.desc("total_viajes"), F.asc_nulls_last("partida"),
                          F.asc_nulls_last("pu_borough"))
    return df
