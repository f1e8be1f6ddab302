"""Ready-made jobs over a folder of Parquet tables.

Every function takes a SparkSession and the folder holding the tables
``trip_records``, ``zone_lookup``, ``dim_location`` and ``fact_trip``
(one ``<name>.parquet`` each) and returns the job's result as a DataFrame.
Jobs that write (loads, publishing, streams) work in a fresh folder under
the session's shared checkpoint folder and in a fresh catalog namespace,
but published views and marts share the ``staging``, ``intermediate`` and
``marts`` namespaces, so only one run at a time should publish.
"""

from __future__ import annotations

import uuid
from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.operators import audits, enrich, graph, levels, marts, models, quality, routes, sketches, traffic, vehicles
from cabstar.operators.joins import StarDimensions
from cabstar.operators.normalize import (
    conform_types as conform,
    filter_known_codes as known,
    loadable_trips,
    normalize_columns as normalize,
    with_surrogate_key,
)
from cabstar.plans import history, loads, monthly, publish, repair, summaries
from cabstar.plans.warehouse import Warehouse
from cabstar.plans.workspace import new_run_folder
from cabstar.schemas import DIM_LOCATION_SCHEMA, FACT_TRIP_SCHEMA, RAW_TRIP_COLUMNS
from cabstar.sources import files
from cabstar.streaming import aggregates as streams
from cabstar.streaming.incremental import incremental_hourly_mart
from cabstar.streaming.ingest import ingest_new_files as ingest_stream

# ------------------------------------------------------------ inputs


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _landing(data_dir: str) -> str:
    """The landed trip files as a glob a file stream can watch."""
    return f"{data_dir.rstrip('/')}/trip_records*.parquet"


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FACT_TRIP_SCHEMA).parquet(_path(data_dir, "fact_trip"))


def read_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DIM_LOCATION_SCHEMA).parquet(_path(data_dir, "dim_location"))


def read_raw(spark: SparkSession, data_dir: str, provenance: bool = False) -> DataFrame:
    return files.scan_trips(spark, _path(data_dir, "trip_records"), provenance)


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.scan_zones(spark, _path(data_dir, "zone_lookup"))


def _stored_dims(spark: SparkSession, data_dir: str) -> StarDimensions:
    return StarDimensions.of(spark, read_dim_location(spark, data_dir))


def _seeded_dims(spark: SparkSession, data_dir: str) -> StarDimensions:
    """Code lists and the stored zones plus the lookup's codes they lack."""
    zones = loads.zone_parent(read_dim_location(spark, data_dir), read_lookup(spark, data_dir))
    return StarDimensions.of(spark, zones)


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enriched_trips(read_fact(spark, data_dir), _stored_dims(spark, data_dir))


def read_fct(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.fct_trips(read_enriched(spark, data_dir))


def _reading_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse over the folder's fact_trip and dim_location in place, code lists as views.

    For jobs that only read the base tables (views, marts, checks): nothing
    is copied, and new tables go to a fresh folder.
    """
    root = new_run_folder(spark, "warehouse")
    ns = f"cabstar_{uuid.uuid4().hex[:10]}"
    return Warehouse.attach(spark, root, ns, {"fact_trip": _path(data_dir, "fact_trip"),
                                              "dim_location": _path(data_dir, "dim_location")},
                            code_views=True)


def new_warehouse(spark: SparkSession, data_dir: str, code_lists: bool = True,
                  facts: bool = True) -> Warehouse:
    """A fresh warehouse that starts from the folder's fact_trip, read in place (unless
    ``facts`` is False), and a copy of its dim_location, with the code dimensions seeded unless
    ``code_lists`` is False."""
    root = new_run_folder(spark, "warehouse")
    ns = f"cabstar_{uuid.uuid4().hex[:10]}"
    wh = Warehouse.adopt(spark, root, ns, _path(data_dir, "fact_trip") if facts else None,
                         read_dim_location(spark, data_dir))
    if code_lists:
        for table, rows in wh.code_dimension_frames().items():
            wh.append(table, rows)  # the code tables were just created empty
    return wh


# ------------------------------------------------------------ scans and shaping
def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed raw trip row, read with the declared raw schema."""
    return read_raw(spark, data_dir)


def select_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows of the March 2024 file, tagged with their month."""
    return files.select_month(read_raw(spark, data_dir), 2024, 3)


def scan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with positional names and 'N/A' read as NULL."""
    return read_lookup(spark, data_dir)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows reduced to the eighteen trip columns in snake case."""
    return normalize(read_raw(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized raw rows cast to the stored types, NaN as NULL."""
    return conform(normalize(read_raw(spark, data_dir)))


def filter_known_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose vendor, rate code and payment type are known."""
    return known(read_raw(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a unique, repeatable 64-bit trip_id."""
    raw = read_raw(spark, data_dir, provenance=True)
    return with_surrogate_key(raw).select(*RAW_TRIP_COLUMNS, "trip_id")


def count_loadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and loadable rows per landed file."""
    return loads.count_loadable(read_raw(spark, data_dir))


def page_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 101-150 of January's loadable trips in full-column order."""
    raw = read_raw(spark, data_dir).where(F.col("source_file") == "trips_2024-01.parquet")
    return loads.page_trips(loadable_trips(raw), offset=100, limit=50)


# ------------------------------------------------------------ star schema
def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips with their five labels, before any validity rule."""
    return enrich.star_join(read_fact(spark, data_dir), _stored_dims(spark, data_dir))


def positive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips with a positive distance."""
    return enrich.positive_distance(read_fact(spark, data_dir))


def positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips whose drop-off is after pickup."""
    return enrich.positive_duration(read_fact(spark, data_dir))


def positive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips whose eight charges add up to more than zero."""
    return enrich.positive_total(read_fact(spark, data_dir))


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in minutes and recomputed total of every stored trip."""
    return enrich.trip_measures(read_fact(spark, data_dir))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup hour, weekday number and name, and month of every stored trip."""
    return enrich.calendar(read_fact(spark, data_dir))


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, measured and valid stored trips (the enriched view's rows)."""
    return read_enriched(spark, data_dir)


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact mart, written to marts.fct_trips and read back."""
    wh = _reading_warehouse(spark, data_dir)
    publish.publish_views(wh, row_counts=False)
    publish.publish_marts(wh, aggregates=())
    return spark.table(f"{publish.MARTS}.fct_trips")


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart, written to marts.dm_trips_by_hour and read back in order."""
    wh = _reading_warehouse(spark, data_dir)
    publish.publish_views(wh, row_counts=False)
    return publish.publish_mart(wh, "dm_trips_by_hour")


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone mart, written to marts.dm_trips_by_zone and read back in order."""
    wh = _reading_warehouse(spark, data_dir)
    publish.publish_views(wh, row_counts=False)
    return publish.publish_mart(wh, "dm_trips_by_zone")


def hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart computed directly, without writing it."""
    return marts.trips_by_hour(read_fct(spark, data_dir))


def zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone mart computed directly, without writing it."""
    return marts.trips_by_zone(read_fct(spark, data_dir))


# ------------------------------------------------------------ analyses
def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per calendar pickup date."""
    return marts.trips_by_day(read_fct(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of valid trips per calendar pickup date."""
    return marts.revenue_by_day(read_fct(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share of all valid trips per payment label."""
    return marts.payment_mix(read_fct(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup hours."""
    return marts.peak_hours(hourly_mart(spark, data_dir), k=5)


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones with their revenue."""
    return marts.top_zones(zone_mart(spark, data_dir), k=10)


def anomalies_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, duration and total anomalies of stored trips per payment code."""
    return quality.anomalies_by_payment(read_fact(spark, data_dir))


def trips_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean revenue per pickup date and hour."""
    return marts.trips_by_date_hour(read_fct(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean revenue per weekday and pickup hour."""
    return marts.weekday_hour_matrix(read_fct(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean distance and duration per pickup and drop-off zone."""
    return marts.zone_pair_flows(read_enriched(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share per pickup and drop-off borough."""
    return marts.borough_flows(read_fct(spark, data_dir))


def vendor_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per vendor and pickup month."""
    return marts.vendor_monthly(read_fct(spark, data_dir))


def ratecode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean revenue and mean distance per rate-code label."""
    return marts.ratecode_summary(read_fct(spark, data_dir))


def passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share per recorded passenger count."""
    return marts.passenger_mix(read_fct(spark, data_dir))


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping per payment label."""
    return marts.tip_share_by_payment(read_fct(spark, data_dir))


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean revenue and mean duration per distance band."""
    return marts.distance_bands(read_fct(spark, data_dir))


def zone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickups per zone and the change on the previous month."""
    return marts.zone_month_over_month(read_enriched(spark, data_dir))


def rolling_zone_trips_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per zone with the trailing seven-day total."""
    return marts.rolling_zone_trips_7d(read_enriched(spark, data_dir))


def airport_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips and mean revenue of trips charged the airport fee."""
    return marts.airport_trips_by_hour(read_fct(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips on the road at once in each clock hour, to judge the fleet needed."""
    return traffic.trips_in_progress(read_enriched(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips that cost far more or less than usual on their route."""
    return traffic.route_fare_outliers(read_enriched(spark, data_dir))


def vehicle_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with the earlier trip that left their vehicle, and how long it waited."""
    return vehicles.vehicle_reuse(read_enriched(spark, data_dir))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least travel time between any two zones, over one leg or several."""
    return routes.fastest_routes(read_enriched(spark, data_dir))


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days with one lasting level of demand, per zone, over the stored months."""
    months = F.min("source_month"), F.max("source_month")
    first, last = read_fact(spark, data_dir).agg(*months).select(
        *(F.to_date(F.concat(c, F.lit("-01"))) for c in ("min(source_month)", "max(source_month)"))).first()
    if first is None:
        return spark.createDataFrame([], levels.LEVELS)
    last = last.replace(day=monthrange(last.year, last.month)[1])
    return levels.demand_level_shifts(read_enriched(spark, data_dir), first, last)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and estimated distinct zone pairs per pickup date."""
    return sketches.approx_distinct_routes(read_enriched(spark, data_dir))


def fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile revenue per pickup zone."""
    return sketches.fare_quantiles_by_zone(read_enriched(spark, data_dir))


def duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile duration per pickup hour."""
    return sketches.duration_quantiles_by_hour(read_enriched(spark, data_dir))


def approx_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter pickup zones of the raw feed with estimated counts."""
    return sketches.approx_top_zones(read_raw(spark, data_dir))


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of valid trips, stratified by hour."""
    return sketches.sample_trips(read_fct(spark, data_dir), fraction=0.01, seed=7)


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by PageRank over the trip flow graph."""
    return graph.zone_pagerank(read_enriched(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by the shape of their daily demand."""
    return models.zone_demand_clusters(read_enriched(spark, data_dir), k=4)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of revenue on distance and duration."""
    return models.fare_regression(read_enriched(spark, data_dir))


def tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out credit-card trips scored by a tip classifier."""
    return models.tip_prediction(read_enriched(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hourly pickups per zone for the week after the stored months."""
    fact = read_fact(spark, data_dir)
    return models.hourly_demand_forecast(
        enrich.enriched_trips(fact, _stored_dims(spark, data_dir)), fact.select("source_month")
    )


# ------------------------------------------------------------ checks
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone codes listed more than once in the zone lookup."""
    lookup = spark.read.parquet(_path(data_dir, "zone_lookup"))
    return quality.check_unique(lookup, "LocationID")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rows per column of the raw trip files."""
    return quality.check_not_null(read_raw(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw code values outside their allow-lists, with row counts."""
    from cabstar.sources.code_lists import (
        KNOWN_PAYMENT_TYPES,
        KNOWN_RATECODE_IDS,
        KNOWN_VENDOR_IDS,
    )

    accepted = {"VendorID": KNOWN_VENDOR_IDS, "RatecodeID": KNOWN_RATECODE_IDS,
                "payment_type": KNOWN_PAYMENT_TYPES}
    return quality.check_accepted_values(read_raw(spark, data_dir), accepted)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips whose zone codes have no zone row."""
    return quality.check_relationships(
        read_fact(spark, data_dir), "trip_id", ["pu_location_id", "do_location_id"],
        read_dim_location(spark, data_dir), "location_id",
    )


def check_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning check: stored trips with zero or negative distance."""
    return quality.check_distance(read_fact(spark, data_dir))


def check_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning check: stored trips ending at or before their start."""
    return quality.check_duration(read_fact(spark, data_dir))


def check_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning check: stored trips whose charges add up to zero or less."""
    return quality.check_total(read_fact(spark, data_dir))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint counts of the March batch against the stored zones plus new lookup codes."""
    raw = files.select_month(read_raw(spark, data_dir, provenance=True), 2024, 3)
    batch = loads.keyed_facts(raw, "2024-03", 0)
    zones = loads.zone_parent(read_dim_location(spark, data_dir), read_lookup(spark, data_dir))
    return loads.constraint_violations(batch, zones)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty graded checks over a warehouse seeded from the folder's tables."""
    wh = _reading_warehouse(spark, data_dir)
    publish.publish_views(wh, row_counts=False)
    return monthly.write_quality_report(wh)


# ------------------------------------------------------------ audits
def month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: raw, unknown-code, loadable, valid and dropped rows."""
    return audits.month_reconciliation(read_raw(spark, data_dir), _seeded_dims(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows sent more than once, with their copies."""
    return audits.duplicate_trip_rows(read_raw(spark, data_dir))


def stray_pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips picked up outside their file's month."""
    return audits.stray_pickup_dates(read_raw(spark, data_dir))


def zone_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough and zone names shared by several zone codes."""
    return audits.zone_name_conflicts(read_lookup(spark, data_dir))


def stored_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips loaded more than once, with their keys."""
    return audits.stored_duplicate_trips(read_fact(spark, data_dir))


# ------------------------------------------------------------ warehouse jobs
def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates the missing base tables next to the stored ones; a second run changes nothing."""
    root = new_run_folder(spark, "warehouse")
    ns = f"cabstar_{uuid.uuid4().hex[:10]}"
    wh = Warehouse.attach(spark, root, ns, {"fact_trip": _path(data_dir, "fact_trip"),
                                            "dim_location": _path(data_dir, "dim_location")})
    return wh.create_tables()


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What seeding the four dimensions inserted."""
    wh = new_warehouse(spark, data_dir, code_lists=False, facts=False)
    return loads.seed_dimensions(wh, read_lookup(spark, data_dir))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension after adding the lookup's new codes."""
    wh = new_warehouse(spark, data_dir, facts=False)
    loads.insert_if_absent(wh, "dim_location", read_lookup(spark, data_dir))
    return wh.table("dim_location")


def zone_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension with its earlier labels, after the lookup's changes of March 2024."""
    wh = new_warehouse(spark, data_dir, code_lists=False, facts=False)
    return history.update_zone_history(wh, read_lookup(spark, data_dir), "2024-03-01")


def zone_labels_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips with the zone labels of their time; the lookup's changes count from January 2024."""
    wh = new_warehouse(spark, data_dir, code_lists=False, facts=False)
    versions = history.update_zone_history(wh, read_lookup(spark, data_dir), "2024-01-01")
    return history.labels_at_pickup(read_fact(spark, data_dir), versions)


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with one of each set of copies, after the marts were rebuilt from it."""
    return repair.remove_double_loads(new_warehouse(spark, data_dir))


def stored_month_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every span of stored months, from the months' summaries alone."""
    return summaries.span_figures(summaries.summarize_months(new_warehouse(spark, data_dir, code_lists=False)))


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after appending every landed file's loadable rows."""
    wh = new_warehouse(spark, data_dir)
    raw = files.tag_source_month(read_raw(spark, data_dir, provenance=True))
    return loads.append_facts(wh, raw)


def chunked_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable rows written in files of at most 100,000 rows, read back."""
    raw = files.tag_source_month(read_raw(spark, data_dir))
    rows = loadable_trips(raw, keep=["source_month"])
    return loads.chunked_write(spark, rows, new_run_folder(spark, "chunks"), 100_000)


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five base tables read by name."""
    wh = _reading_warehouse(spark, data_dir)
    return Warehouse(spark, wh.root, wh.namespace).row_counts()


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the published staging and enriched views."""
    wh = _reading_warehouse(spark, data_dir)
    return publish.publish_views(wh)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the rebuilt mart tables."""
    wh = _reading_warehouse(spark, data_dir)
    publish.publish_views(wh, row_counts=False)
    return publish.publish_marts(wh)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every view and mart after a full rebuild."""
    wh = _reading_warehouse(spark, data_dir)
    return publish.refresh_marts(wh)


def load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """February 2024's batch with each row's violation and whether the strict load took it."""
    wh = new_warehouse(spark, data_dir, code_lists=False)
    raw = files.select_month(read_raw(spark, data_dir, provenance=True), 2024, 2)
    return loads.try_load_month(wh, raw.drop("source_month"), "2024-02", read_lookup(spark, data_dir))


def load_month_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """February 2024 loaded with broken rows quarantined; the quarantine."""
    wh = new_warehouse(spark, data_dir, code_lists=False)
    raw = files.select_month(read_raw(spark, data_dir, provenance=True), 2024, 2)
    return loads.load_with_quarantine(wh, raw.drop("source_month"), "2024-02",
                                      read_lookup(spark, data_dir), replace=False)


def reload_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after replacing January 2024 with its landed file."""
    wh = new_warehouse(spark, data_dir, code_lists=False)
    raw = files.select_month(read_raw(spark, data_dir, provenance=True), 2024, 1)
    loads.load_with_quarantine(wh, raw.drop("source_month"), "2024-01",
                               read_lookup(spark, data_dir), replace=True)
    return wh.table("fact_trip")


def _stream_dirs(spark):
    root = new_run_folder(spark, "stream")
    return f"{root}/output", f"{root}/checkpoint"


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after streaming in every landed file once."""
    wh = new_warehouse(spark, data_dir, code_lists=False)
    _, ck = _stream_dirs(spark)
    return ingest_stream(wh, _landing(data_dir), read_lookup(spark, data_dir), ck)


def incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart kept current month by month while files stream in."""
    wh = new_warehouse(spark, data_dir, code_lists=False)
    _, ck = _stream_dirs(spark)
    return incremental_hourly_mart(wh, _landing(data_dir), read_lookup(spark, data_dir), ck)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: stored, mart and quarantined rows after the full monthly run."""
    wh = new_warehouse(spark, data_dir, code_lists=False)
    _, ck = _stream_dirs(spark)
    return monthly.monthly_refresh(wh, _landing(data_dir), read_lookup(spark, data_dir), ck)


def stream_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and revenue per one-hour window, from the stream."""
    out, ck = _stream_dirs(spark)
    return streams.stream_hourly_trips(spark, _landing(data_dir), _seeded_dims(spark, data_dir),
                                       out, ck)


def stream_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running valid trips and revenue per pickup zone, from the stream."""
    out, ck = _stream_dirs(spark)
    return streams.stream_zone_revenue(spark, _landing(data_dir), _seeded_dims(spark, data_dir),
                                       out, ck)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running data-quality counts per landed file, from the stream."""
    out, ck = _stream_dirs(spark)
    return streams.stream_quality_counts(spark, _landing(data_dir), out, ck)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trip counts with a two-hour lateness bound, from the stream."""
    out, ck = _stream_dirs(spark)
    return streams.stream_late_rows(spark, _landing(data_dir), _seeded_dims(spark, data_dir),
                                    out, ck)
