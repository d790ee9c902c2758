"""Runnable jobs: each takes a session and a folder of raw tables and returns a DataFrame.

The folder holds ``raw_properties``, ``raw_rooms``, ``raw_tenancies`` and
``export_lines`` as ``<name>.parquet``. Jobs that publish tables write under
the shared folder named by ``spark.checkpoint.dir`` and return what they read
back, so their output is the stored table itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from nightledger.operators import graph, insights, intervals, merges, occupancy, quality, reports, spells, staging, stays
from nightledger.plans import build
from nightledger.plans.relations import Relations
from nightledger.session import ensure_utc
from nightledger.sources import exports
from nightledger.sources.publish import TableStore, input_version
from nightledger.sources.tables import ENTITY_TABLES, entity_schema, read_export_lines

# Parameters of the parameterised jobs.
RETENTION_AS_OF = dt.date(2029, 7, 1)
RETENTION_PARTITION_DAYS = 3650
BACKFILL_FROM = dt.date(2024, 1, 1)
BACKFILL_TO = dt.date(2024, 12, 1)
EXPIRY_FROM, EXPIRY_TO = dt.date(2026, 7, 1), dt.date(2027, 6, 30)
PUBLISHED_AT, TABLE_HOURS = dt.datetime(2026, 7, 8, tzinfo=dt.timezone.utc), 87_600
EXPIRY_RUNS = [dt.datetime(2036, 7, *at, tzinfo=dt.timezone.utc) for at in ((4, 23, 59, 59), (5,), (6,))]
FRESHNESS_AS_OF = "2026-07-08T00:00:00Z"
FRESHNESS_MAX_AGE_HOURS = 48
TOP_K = 10
TOP_MIN_AVAILABLE = 300


def _r(spark: SparkSession, tables_dir: str) -> Relations:
    return Relations.from_folder(spark, tables_dir)


# Staging ---------------------------------------------------------------------

def stage_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed and tolerantly typed properties, published as view stg_properties."""
    r = _r(spark, tables_dir)
    r.properties.createOrReplaceTempView("stg_properties")
    return spark.table("stg_properties")


def stage_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed and tolerantly typed rooms, published as view stg_rooms."""
    r = _r(spark, tables_dir)
    r.rooms.createOrReplaceTempView("stg_rooms")
    return spark.table("stg_rooms")


def stage_tenancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed and tolerantly typed stays with normalized status, published as view stg_tenancies."""
    r = _r(spark, tables_dir)
    r.tenancies.createOrReplaceTempView("stg_tenancies")
    return spark.table("stg_tenancies")


def unparsed_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed raw column: values present and values nulled by tolerant typing."""
    return staging.unparsed_values_report(_r(spark, tables_dir).raw)


def latest_tenancy_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged row per tenancy id, the latest by update time."""
    return staging.latest_tenancy_versions(_r(spark, tables_dir).tenancies)


# Intervals -------------------------------------------------------------------

def availability_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each property's lease and deletion folded into one inclusive window."""
    return _r(spark, tables_dir).windows


def active_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stays that can occupy a room."""
    return _r(spark, tables_dir).stays


def room_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room with its property's availability window."""
    return _r(spark, tables_dir).inventory


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last available day over non-empty windows."""
    return intervals.date_bounds(_r(spark, tables_dir).windows)


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per calendar day between the data-derived bounds."""
    return intervals.date_spine(intervals.date_bounds(_r(spark, tables_dir).windows))


def available_room_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every room expanded into its available days (day grain)."""
    return intervals.available_room_days(_r(spark, tables_dir).inventory)


def match_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available room-days with each covering active stay, or NULLs when vacant."""
    r = _r(spark, tables_dir)
    return intervals.match_stays(r.inventory, r.stays)


def room_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One occupied-or-vacant flag per distinct available room-day."""
    r = _r(spark, tables_dir)
    return occupancy.room_day_status_from_masks(r.inventory, r.stays)


def expected_month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month the mart should cover."""
    return intervals.expected_month_bounds(_r(spark, tables_dir).windows)


# Occupancy -------------------------------------------------------------------

def monthly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly occupancy mart, computed (not published)."""
    return _r(spark, tables_dir).mart


def room_month_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available and occupied nights per room and month."""
    r = _r(spark, tables_dir)
    return occupancy.room_month_occupancy(r.inventory, r.stays)


def occupancy_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly occupancy per property and normalized room type."""
    r = _r(spark, tables_dir)
    inv = intervals.room_inventory(r.windows, r.rooms, extra=["room_type"])
    return occupancy.occupancy_by_room_type(inv, r.stays)


def daily_property_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms available and occupied per property and calendar day."""
    r = _r(spark, tables_dir)
    return occupancy.daily_property_occupancy(r.inventory, r.stays)


def month_end_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms available and occupied on the last day of each mart month."""
    r = _r(spark, tables_dir)
    return occupancy.month_end_snapshot(r.inventory, r.stays)


def reconcile_mart_to_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart occupied nights against per-stay available nights."""
    r = _r(spark, tables_dir)
    return occupancy.reconcile_mart_to_stays(r.inventory, r.stays, r.mart)


def stays_outside_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active stays with nights outside their room's availability."""
    r = _r(spark, tables_dir)
    return occupancy.stays_outside_availability(r.inventory, r.stays)


def distinct_tenants_by_property_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct tenants per mart row."""
    r = _r(spark, tables_dir)
    return occupancy.distinct_tenants_by_property_month(r.inventory, r.tenant_stays)


def approx_distinct_tenants_by_property_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tenants per mart row from mergeable HLL sketches."""
    r = _r(spark, tables_dir)
    return occupancy.distinct_tenants_by_property_month(r.inventory, r.tenant_stays, approximate=True)


def occupied_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive occupied available nights per room."""
    r = _r(spark, tables_dir)
    return spells.spells(r.inventory, r.stays, occupied=True)


def vacancy_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive vacant available nights per room."""
    r = _r(spark, tables_dir)
    return spells.spells(r.inventory, r.stays, occupied=False)


# Mart reports ----------------------------------------------------------------

def actual_month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month present in the mart."""
    return quality.actual_month_bounds(_r(spark, tables_dir).mart)


def mart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mart ordered by month and property name."""
    return reports.mart_report(_r(spark, tables_dir).mart)


def mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 mart rows by month and property id."""
    return reports.mart_preview(_r(spark, tables_dir).mart, 100)


def top_properties_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-occupied properties per month with at least 300 available nights."""
    return reports.top_properties_by_month(_r(spark, tables_dir).mart, TOP_K, TOP_MIN_AVAILABLE)


def occupancy_rollup_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by city and month, by month and overall."""
    return reports.occupancy_rollup_sets(_r(spark, tables_dir).mart)


def property_lifetime_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period occupancy per property."""
    return reports.property_lifetime_occupancy(_r(spark, tables_dir).mart)


def rolling_three_month_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-month occupancy per mart row."""
    return reports.rolling_three_month_occupancy(_r(spark, tables_dir).mart)


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in rate from the previous calendar month."""
    return reports.month_over_month_change(_r(spark, tables_dir).mart)


def cancelled_tenancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cancelled stay ordered by check-in."""
    return reports.cancelled_tenancies(_r(spark, tables_dir).tenancies)


def soft_deleted_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-deleted properties and rooms."""
    r = _r(spark, tables_dir)
    return reports.soft_deleted_entities(r.properties, r.rooms)


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw tables and staged relations side by side."""
    r = _r(spark, tables_dir)
    return reports.reconcile_row_counts({**r.raw, **r.staged})


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest update, age and freshness of each raw table at a fixed instant."""
    r = _r(spark, tables_dir)
    return reports.source_freshness(r.staged, FRESHNESS_AS_OF, FRESHNESS_MAX_AGE_HOURS)


# Checks ----------------------------------------------------------------------

def null_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows missing a required value, per check."""
    return quality.null_required_fields(_r(spark, tables_dir).staged)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key values repeated in staging."""
    return quality.duplicate_keys(_r(spark, tables_dir).staged)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms without a property and stays without a room."""
    return quality.orphan_references(_r(spark, tables_dir).staged)


def unexpected_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized statuses other than active and cancelled."""
    return quality.unexpected_status_values(_r(spark, tables_dir).tenancies)


def rate_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows with a rate outside [0, 1]."""
    return quality.rate_out_of_range(_r(spark, tables_dir).mart)


def occupied_exceeds_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows with more occupied than available nights."""
    return quality.occupied_exceeds_available(_r(spark, tables_dir).mart)


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row when the mart's first or last month is not the expected one."""
    r = _r(spark, tables_dir)
    return quality.period_coverage(intervals.expected_month_bounds(r.windows), quality.actual_month_bounds(r.mart))


def accounting_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows breaking available = occupied + vacant or the rate range."""
    return quality.accounting_identity(_r(spark, tables_dir).mart)


def mart_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows with NULLs in required columns."""
    return quality.mart_null_fields(_r(spark, tables_dir).mart)


def run_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22 data checks over staging and the mart, one pass/fail row each."""
    r = _r(spark, tables_dir)
    return quality.run_checks(r.staged, r.mart, intervals.expected_month_bounds(r.windows))


def tenancy_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged stays that cannot be trusted, written with their reasons to a quarantine table."""
    r = _r(spark, tables_dir)
    store = TableStore.fresh(spark, "quarantine")
    return build.publish_quarantine(store, stays.tenancy_quarantine(r.tenancies, r.rooms))


# Stays and tenants -----------------------------------------------------------

def overlapping_tenancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of overlapping active stays in one room."""
    return stays.overlapping_tenancies(_r(spark, tables_dir).tenancies)


def stay_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of active stay lengths."""
    return stays.stay_length_distribution(_r(spark, tables_dir).stays)


def median_stay_length_by_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and mean stay length per property."""
    r = _r(spark, tables_dir)
    return stays.median_stay_length_by_property(r.stays, r.rooms)


def approx_stay_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate stay-length percentiles per property."""
    r = _r(spark, tables_dir)
    return stays.approx_stay_length_quantiles(r.stays, r.rooms)


def turnover_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnovers, overlaps and idle nights between consecutive stays per room."""
    return stays.turnover_gaps(_r(spark, tables_dir).stays)


def monthly_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins and check-outs per property and month."""
    r = _r(spark, tables_dir)
    return stays.monthly_movements(r.stays, r.rooms)


def tenant_stay_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant: stays, nights, first check-in and last check-out."""
    return stays.tenant_stay_history(_r(spark, tables_dir).tenant_stays)


def tenant_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant: most concurrent stays and nights with two or more."""
    return stays.tenant_concurrency(_r(spark, tables_dir).tenant_stays)


def repeat_tenants_across_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants with stays in two or more properties."""
    r = _r(spark, tables_dir)
    return stays.repeat_tenants_across_properties(r.tenant_stays, r.rooms)


def approx_top_tenants_by_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants holding a large share of all stayed nights."""
    return stays.heavy_tenants_by_nights(_r(spark, tables_dir).tenant_stays)


def tenant_property_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties grouped into components linked by shared tenants."""
    r = _r(spark, tables_dir)
    edges = graph.tenant_property_edges(r.tenant_stays, stays.room_properties(r.rooms))
    return graph.connected_components(edges)


# Publishing ------------------------------------------------------------------

def _store_with_raw(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    store = TableStore.fresh(spark, label)
    build.adopt_raw_tables(store, tables_dir)
    return store


def monthly_occupancy_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart from the raw tables and publish it, month-partitioned; return the stored table."""
    r = _r(spark, tables_dir)
    store = TableStore.fresh(spark, "mart")
    staging.publish_staging_views(r.properties, r.rooms, r.tenancies)
    return build.publish_mart(store, build.build_mart(r))


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mart, then expire month partitions older than 3650 days at 2029-07-01."""
    r = _r(spark, tables_dir)
    store = TableStore.fresh(spark, "retention")
    build.publish_mart(store, build.build_mart(r))
    return build.apply_retention(store, RETENTION_AS_OF, RETENTION_PARTITION_DAYS)


def backfill_mart_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the 2024 mart months one partition at a time, resumably."""
    r = _r(spark, tables_dir)
    store = TableStore.lasting(spark, "backfill", input_version(spark, *r.raw.values()))
    return build.backfill_months(store, r, BACKFILL_FROM, BACKFILL_TO, f"{store.location}/_backfill_progress")


def expire_mart_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mart with a lifetime of ten years, then expire it shortly before, at and after its end."""
    store = TableStore.fresh(spark, "expiry")
    build.publish_mart(store, build.build_mart(_r(spark, tables_dir)))
    store.set_expiry(build.MART_TABLE, PUBLISHED_AT + dt.timedelta(hours=TABLE_HOURS))
    rows = []
    for as_of in EXPIRY_RUNS:
        store.drop_expired(build.MART_TABLE, as_of)
        there = store.exists(build.MART_TABLE)
        rows.append((as_of.strftime("%Y-%m-%d %H:%M:%S"), there, store.read(build.MART_TABLE).count() if there else 0))
    found = spark.createDataFrame(rows, "as_of string, table_exists boolean, row_count long")
    return found.withColumn("as_of", F.col("as_of").cast("timestamp"))


def publish_staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging relations as lasting views and report each of their columns as another session sees it."""
    ensure_utc(spark)
    namespace = build.publish_staging_views(_store_with_raw(spark, tables_dir, "staging"))
    other, rows = spark.newSession(), []
    for name in staging.STAGED_TABLES:
        view = other.table(f"`{namespace}`.`{name}`")
        filled = view.agg(*(F.count(c).alias(c) for c in view.columns)).first()
        rows += [(name, k + 1, c, kind, filled[c]) for k, (c, kind) in enumerate(view.dtypes)]
    return spark.createDataFrame(rows, "view_name string, position int, column_name string, column_type string, filled_rows long")


def mart_restatement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published monthly figures that the export batch would restate, before it is accepted."""
    return build.restatement_report(_r(spark, tables_dir), read_export_lines(spark, tables_dir))


def incremental_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export batch into the raw tables and refresh only the changed mart months."""
    store = _store_with_raw(spark, tables_dir, "incremental")
    return build.incremental_refresh(store, read_export_lines(spark, tables_dir))


def archive_export_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every delivered export line with its batch and checksum, and mark repeated deliveries.

    The archive lasts: with the same input a later call finds it and adds nothing.
    """
    ensure_utc(spark)
    lines = read_export_lines(spark, tables_dir)
    return build.archive_lines(TableStore.lasting(spark, "archive", input_version(spark, lines)), lines).drop("line")


def load_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict all-or-nothing load of the export batch into the raw tables."""
    store = _store_with_raw(spark, tables_dir, "load")
    return build.load_raw_exports(store, read_export_lines(spark, tables_dir))


def _merge_job(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    store = _store_with_raw(spark, tables_dir, f"merge_{entity}")
    build.merge_batch(store, read_export_lines(spark, tables_dir), [entity])
    return store.read(ENTITY_TABLES[entity])


def merge_property_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert exported property versions into the raw properties table."""
    return _merge_job(spark, tables_dir, "properties")


def merge_room_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert exported room versions into the raw rooms table."""
    return _merge_job(spark, tables_dir, "rooms")


def merge_tenancy_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert exported stay versions into the raw tenancies table."""
    return _merge_job(spark, tables_dir, "tenancies")


def build_and_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, publish the mart, then evaluate and report all 22 checks."""
    r = _r(spark, tables_dir)
    store = TableStore.fresh(spark, "build")
    return build.build_and_check(store, r)


# Export lines ----------------------------------------------------------------

def export_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that must make a strict load fail, with the first reason."""
    return exports.contract_violations(read_export_lines(spark, tables_dir))


def parse_property_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid property export lines as raw property records."""
    return exports.parse_entity_lines(read_export_lines(spark, tables_dir), "properties")


def parse_room_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid room export lines as raw room records."""
    return exports.parse_entity_lines(read_export_lines(spark, tables_dir), "rooms")


def parse_tenancy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stay export lines as raw tenancy records."""
    return exports.parse_entity_lines(read_export_lines(spark, tables_dir), "tenancies")


def export_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys seen in export objects per entity, with counts and whether the schema knows them."""
    return exports.export_key_drift(read_export_lines(spark, tables_dir))


def export_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines and landing times per entity and export day."""
    return exports.export_arrival_report(read_export_lines(spark, tables_dir))


def stale_export_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records older than the stored version of the same document."""
    r = _r(spark, tables_dir)
    records = build.batch_records(read_export_lines(spark, tables_dir))
    stored = {"properties": r.raw_properties, "rooms": r.raw_rooms, "tenancies": r.raw_tenancies}
    return merges.stale_export_versions(stored, records)


def property_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of property names and cities from stored and exported versions."""
    r = _r(spark, tables_dir)
    batch = exports.parse_entity_lines(read_export_lines(spark, tables_dir), "properties")
    exported = staging.stage_properties(batch.drop("file_name", "line_no"))
    versions = r.properties.unionByName(exported)
    return merges.property_attribute_history(versions)


# Models ----------------------------------------------------------------------

FORECAST_AS_OF_MONTH = dt.date(2026, 7, 1)


def occupancy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast by exponential smoothing of the next three months' rate per property from mart history."""
    from nightledger.operators import models

    return models.occupancy_forecast(_r(spark, tables_dir).mart, FORECAST_AS_OF_MONTH)


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of all stays from a logistic regression on stay attributes."""
    from nightledger.operators import models

    r = _r(spark, tables_dir)
    return models.cancellation_risk_scores(models.cancellation_features(r.tenancies, r.rooms, r.properties))


def lease_expiry_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties whose availability ends in the twelve months from July 2026, with the room-nights lost."""
    r = _r(spark, tables_dir)
    return reports.lease_expiry_schedule(r.properties, r.rooms, EXPIRY_FROM, EXPIRY_TO)


def stay_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many versions each stay has among stored and exported records, and what changed between them."""
    r = _r(spark, tables_dir)
    exported = exports.parse_entity_lines(read_export_lines(spark, tables_dir), "tenancies")
    return merges.stay_revision_audit(r.tenancies, staging.stage_tenancies(exported))


def create_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset the stored raw tables to empty under their fixed schema, reporting each column and the rows before and after."""
    store = _store_with_raw(spark, tables_dir, "raw_reset")
    before = {name: store.read(name).count() for name in ENTITY_TABLES.values()}
    build.create_raw_tables(store)
    rows = [
        (ENTITY_TABLES[entity], k + 1, field.name, field.dataType.simpleString(), not field.nullable, before[ENTITY_TABLES[entity]], store.read(ENTITY_TABLES[entity]).count())
        for entity in ENTITY_TABLES for k, field in enumerate(entity_schema(entity))
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, column_type string, required boolean, rows_before long, rows_after long")


# What stands behind the figures -----------------------------------------------

def occupancy_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property months whose occupancy departs sharply from the twelve months before."""
    return insights.occupancy_anomalies(_r(spark, tables_dir).mart)


def room_activation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far rooms without a stay yet lower each monthly occupancy rate."""
    r = _r(spark, tables_dir)
    return insights.room_activation_impact(r.inventory, r.stays)


def occupancy_by_tenant_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly occupied nights divided between the largest account and other tenants."""
    r = _r(spark, tables_dir)
    return insights.occupancy_by_tenant_segment(r.inventory, r.tenant_stays, insights.largest_account(r.tenant_stays))
