"""Demand and revenue marts over the trip fact mart.

Every aggregate here is a built-in ``groupBy().agg()``: Spark computes a
partial aggregate in each task before the shuffle, so only one small row
per group and task crosses the network, and a hot key (one zone holding a
large share of trips) costs no more than any other key. Sorting happens on
the few aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions import exact_mean, exact_sum


def trips_by_hour(fct: DataFrame) -> DataFrame:
    """Per pickup hour: trips and mean revenue, passengers and distance."""
    return (
        fct.groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("total_viajes"),
            exact_mean("total_amount").alias("ingreso_promedio"),
            exact_mean("passenger_count").alias("pasajeros_promedio"),
            exact_mean("trip_distance").alias("distancia_promedio"),
        )
        .orderBy("pickup_hour")
    )


def order_zones(zones: DataFrame) -> DataFrame:
    """Busiest zones first; ties by zone name, then borough, NULLs last."""
    return zones.orderBy(
        F.desc("total_viajes"), F.asc_nulls_last("partida"), F.asc_nulls_last("pu_borough")
    )


def trips_by_zone(fct: DataFrame) -> DataFrame:
    """Per pickup zone name and borough: trips, total and mean revenue, mean distance.

    Codes sharing both names merge, and NULL names form a group of their own.
    """
    agg = fct.groupBy("partida", "pu_borough").agg(
        F.count(F.lit(1)).alias("total_viajes"),
        exact_sum("total_amount").alias("ingreso_total"),
        exact_mean("total_amount").alias("ingreso_promedio"),
        exact_mean("trip_distance").alias("distancia_promedio"),
    )
    return order_zones(agg)


def trips_by_day(fct: DataFrame) -> DataFrame:
    """Trips per calendar pickup date."""
    return (
        fct.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("total_viajes"))
        .orderBy("pickup_date")
    )


def revenue_by_day(fct: DataFrame) -> DataFrame:
    """Sum of recomputed totals per calendar pickup date."""
    return (
        fct.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(exact_sum("total_amount").alias("ingreso_total"))
        .orderBy("pickup_date")
    )


def with_share(counts: DataFrame, count_col: str = "total_viajes") -> DataFrame:
    """Adds ``share``, each row's fraction of the column total.

    The window has no partition key, but it only ever sees the handful of
    already-aggregated rows it is applied to.
    """
    return counts.withColumn(
        "share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy())
    )


def payment_mix(fct: DataFrame) -> DataFrame:
    """Trips and share of all trips per payment label (codes 0 and 5 merge)."""
    counts = fct.groupBy("payment_desc").agg(F.count(F.lit(1)).alias("total_viajes"))
    return with_share(counts).orderBy(F.desc("total_viajes"), F.asc("payment_desc"))


def peak_hours(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest pickup hours, ranked; ties go to the earlier hour."""
    ranked = hourly.select("pickup_hour", "total_viajes").orderBy(
        F.desc("total_viajes"), F.asc("pickup_hour")
    ).limit(k)
    w = Window.orderBy(F.desc("total_viajes"), F.asc("pickup_hour"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "pickup_hour", "total_viajes"
    ).orderBy("rank")


def top_zones(zone_mart: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of the zone mart in its order, ranked."""
    order = [F.desc("total_viajes"), F.asc_nulls_last("partida"), F.asc_nulls_last("pu_borough")]
    head = zone_mart.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "partida", "pu_borough", "total_viajes", "ingreso_total",
    ).orderBy("rank")


def trips_by_date_hour(fct: DataFrame) -> DataFrame:
    """Trips, revenue and mean revenue per pickup date and hour."""
    ts = F.col("tpep_pickup_datetime")
    return (
        fct.groupBy(F.to_date(ts).alias("pickup_date"), F.hour(ts).cast("int").alias("pickup_hour"))
        .agg(
            F.count(F.lit(1)).alias("total_viajes"),
            exact_sum("total_amount").alias("ingreso_total"),
            exact_mean("total_amount").alias("ingreso_promedio"),
        )
        .orderBy("pickup_date", "pickup_hour")
    )


def weekday_hour_matrix(fct: DataFrame) -> DataFrame:
    """Trips and mean revenue for each weekday (Sunday 0) and pickup hour."""
    return (
        fct.groupBy("pickup_day_number", "pickup_day_name", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("total_viajes"),
            exact_mean("total_amount").alias("ingreso_promedio"),
        )
        .select("pickup_day_number", "pickup_day_name", "pickup_hour", "total_viajes",
                "ingreso_promedio")
        .orderBy("pickup_day_number", "pickup_hour")
    )


def zone_pair_flows(enriched: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, revenue, mean distance and duration per zone pair."""
    return (
        enriched.groupBy("pu_location_id", "do_location_id", "partida", "llegada")
        .agg(
            F.count(F.lit(1)).alias("total_viajes"),
            exact_sum("total_amount").alias("ingreso_total"),
            exact_mean("trip_distance").alias("distancia_promedio"),
            exact_mean("trip_duration").alias("duracion_promedio"),
        )
        .orderBy("pu_location_id", "do_location_id")
    )


def borough_flows(fct: DataFrame) -> DataFrame:
    """Trips and their share between each pickup and drop-off borough."""
    counts = fct.groupBy("pu_borough", "do_borough").agg(F.count(F.lit(1)).alias("total_viajes"))
    return with_share(counts).orderBy(F.desc("total_viajes"), "pu_borough", "do_borough")


def vendor_monthly(fct: DataFrame) -> DataFrame:
    """Trips and revenue per vendor and pickup 'YYYY-MM'."""
    ym = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    return (
        fct.groupBy("vendor_name", ym.alias("pickup_year_month"))
        .agg(F.count(F.lit(1)).alias("total_viajes"), exact_sum("total_amount").alias("ingreso_total"))
        .orderBy("vendor_name", "pickup_year_month")
    )


def ratecode_summary(fct: DataFrame) -> DataFrame:
    """Trips, mean revenue and mean distance per rate-code label."""
    return (
        fct.groupBy("ratecode_desc")
        .agg(
            F.count(F.lit(1)).alias("total_viajes"),
            exact_mean("total_amount").alias("ingreso_promedio"),
            exact_mean("trip_distance").alias("distancia_promedio"),
        )
        .orderBy(F.desc("total_viajes"), "ratecode_desc")
    )


def passenger_mix(fct: DataFrame) -> DataFrame:
    """Trips and share per recorded passenger count; NULL is a row of its own."""
    counts = fct.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("total_viajes"))
    return with_share(counts).orderBy(F.asc_nulls_first("passenger_count"))


def tip_share_by_payment(fct: DataFrame) -> DataFrame:
    """Trips, tipped trips, total tips and tips as a fraction of fares, per payment label."""
    tips = F.sum(F.col("tip_amount").cast("decimal(20,6)"))
    fares = F.sum(F.col("fare_amount").cast("decimal(20,6)"))
    return (
        fct.groupBy("payment_desc")
        .agg(
            F.count(F.lit(1)).alias("total_viajes"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
            exact_sum("tip_amount").alias("propinas_total"),
            (tips.cast("double") / F.when(fares != 0, fares.cast("double"))).alias("tip_fraction"),
        )
        .orderBy(F.desc("total_viajes"), "payment_desc")
    )


# Distance bands in miles, lower bound included: (label, lower bound).
DISTANCE_BANDS = [("0-1", 0.0), ("1-2", 1.0), ("2-5", 2.0), ("5-10", 5.0), ("10-20", 10.0),
                  ("20+", 20.0)]


def distance_band(c: str = "trip_distance"):
    """The band label of a distance; NULL for NULL or negative distances."""
    expr = None
    for label, lower in reversed(DISTANCE_BANDS):
        cond = F.col(c) >= lower
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def distance_bands(fct: DataFrame) -> DataFrame:
    """Trips, mean revenue and mean duration per distance band."""
    order = F.create_map(*[x for i, (lbl, _) in enumerate(DISTANCE_BANDS)
                           for x in (F.lit(lbl), F.lit(i))])
    return (
        fct.groupBy(distance_band().alias("distance_band"))
        .agg(
            F.count(F.lit(1)).alias("total_viajes"),
            exact_mean("total_amount").alias("ingreso_promedio"),
            exact_mean("trip_duration").alias("duracion_promedio"),
        )
        .orderBy(order[F.col("distance_band")])
    )


def airport_trips_by_hour(fct: DataFrame) -> DataFrame:
    """Hourly trips and mean revenue of trips charged the airport fee."""
    return (
        fct.where(F.col("airport_fee") > 0)
        .groupBy("pickup_hour")
        .agg(F.count(F.lit(1)).alias("total_viajes"),
             exact_mean("total_amount").alias("ingreso_promedio"))
        .orderBy("pickup_hour")
    )


def zone_month_over_month(enriched: DataFrame) -> DataFrame:
    """Monthly pickups per zone and the change against the previous calendar month.

    The trips are first reduced to one row per zone and month; the previous
    month is then found by joining that small table to itself shifted by
    one month, so gaps (a month without trips) give 0, not the last month
    that had trips.
    """
    month_start = F.trunc(F.to_date("tpep_pickup_datetime"), "month")
    monthly = enriched.groupBy("pu_location_id", month_start.alias("_m")).agg(
        F.count(F.lit(1)).alias("total_viajes")
    )
    prev = monthly.select(
        "pu_location_id",
        F.add_months("_m", 1).alias("_m"),
        F.col("total_viajes").alias("prev_viajes"),
    )
    joined = monthly.join(prev, ["pu_location_id", "_m"], "left")
    prev_n = F.coalesce(F.col("prev_viajes"), F.lit(0)).cast("long")
    return joined.select(
        "pu_location_id",
        F.date_format("_m", "yyyy-MM").alias("month"),
        "total_viajes",
        prev_n.alias("prev_viajes"),
        F.when(prev_n > 0, 100.0 * (F.col("total_viajes") - prev_n) / prev_n).alias("change_pct"),
    ).orderBy("pu_location_id", "month")


def rolling_zone_trips_7d(enriched: DataFrame) -> DataFrame:
    """Daily pickups per zone with the trailing seven-calendar-day total.

    The window runs over the per-zone daily counts, not over trips, and its
    frame is a range of day numbers, so days without trips count as 0.
    """
    day = F.to_date("tpep_pickup_datetime")
    daily = enriched.groupBy("pu_location_id", day.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("total_viajes")
    )
    w = (
        Window.partitionBy("pu_location_id")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("viajes_7d", F.sum("total_viajes").over(w)).orderBy(
        "pu_location_id", "pickup_date"
    )
