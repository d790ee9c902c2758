"""Jobs that load, merge and publish tables.

Each function takes a ``TableStore`` (where tables are published) and the
inputs as DataFrames, so the same code runs against any catalog and folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.months import explode_months
from nightledger.functions.parsing import safe_ratio
from nightledger.operators import intervals, occupancy, quality, staging
from nightledger.operators.occupancy import MART_COLUMNS
from nightledger.operators.reports import months_kept
from nightledger.plans.relations import Relations
from nightledger.sources import exports
from nightledger.session import checkpoint_root
from nightledger.sources.publish import TableStore, changed_months, input_version
from nightledger.sources.tables import ENTITY_COLUMNS, ENTITY_TABLES

MART_TABLE = "mart_monthly_property_occupancy"
ARCHIVE_TABLE = "export_archive"


def build_mart(relations: Relations) -> DataFrame:
    return relations.mart.select(*MART_COLUMNS)


def publish_mart(store: TableStore, mart: DataFrame, measure: tuple[Observation, list[Column]] | None = None) -> DataFrame:
    """Replace the published mart whole: month partitions, files clustered by property."""
    store.replace(MART_TABLE, mart.select(*MART_COLUMNS), partition_by="month", cluster_by="property_id", measure=measure)
    return store.read(MART_TABLE)


def adopt_raw_tables(store: TableStore, tables_dir: str) -> None:
    """Register a folder's raw Parquet tables as the current raw versions (no copy)."""
    from nightledger.sources.tables import table_path

    for entity, name in ENTITY_TABLES.items():
        if not store.exists(name):
            store.adopt(name, table_path(tables_dir, name), ENTITY_COLUMNS[entity])


def stored_relations(store: TableStore, versions: dict[str, dict] | None = None) -> Relations:
    """The stored raw tables, as they are now or in the given versions."""
    versions = versions or store.versions(list(ENTITY_TABLES.values()))
    return Relations(*(store.read_version(versions[name]) for name in ENTITY_TABLES.values()))


def apply_retention(store: TableStore, as_of: dt.date, partition_days: int = 3650) -> DataFrame:
    """Drop the published mart's month partitions older than the retention period at ``as_of``.

    Only partition metadata (one value per month) is read on the driver; the
    kept partitions are not rewritten. Nothing here reads the wall clock.
    """
    expired = [
        m for m in store.partitions(MART_TABLE)
        if dt.date.fromisoformat(m) + dt.timedelta(days=partition_days) <= as_of
    ]
    store.drop_partitions(MART_TABLE, "month", expired)
    return store.read(MART_TABLE).where(months_kept(as_of, partition_days))


def _months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], dt.date(first.year, first.month, 1)
    while m <= last:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def _progress_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs


def mart_of_months(relations: Relations, months: list[dt.date]) -> DataFrame:
    """The mart's rows of some months, at least one; no other month is computed.

    Windows are cut to the range of the months. Spark moves the filter on months
    down to where windows and stays are divided by month, before any shuffle of these.
    """
    inside = relations.inventory.withColumns({
        "lease_start_date": F.greatest("lease_start_date", F.lit(min(months))),
        "last_available_date": F.least("last_available_date", F.last_day(F.lit(max(months)))),
    })
    return occupancy.monthly_occupancy(inside, relations.stays).where(F.col("month").isin(months)).select(*MART_COLUMNS)


def backfill_months(
    store: TableStore, relations: Relations, from_month: dt.date, to_month: dt.date, progress_dir: str
) -> DataFrame:
    """Rebuild the mart's months in a range, committing one partition at a time.

    Each month is written with a static partition overwrite and then marked in a
    journal under ``progress_dir``. The journal belongs to the input files and to
    the table that holds the months: a rerun after a stop redoes only unmarked
    months, and with other inputs or another table all of them.
    """
    spark = store.spark
    if not store.exists(MART_TABLE):
        store.replace(MART_TABLE, build_mart(relations).limit(0), partition_by="month", cluster_by="property_id")
    journal = f"{progress_dir.rstrip('/')}/{input_version(spark, *relations.raw.values())}-{store.current_version(MART_TABLE)}"
    jvm, fs = _progress_fs(spark, progress_dir)
    marker = {m: jvm.org.apache.hadoop.fs.Path(f"{journal}/month={m.isoformat()}") for m in _months_between(from_month, to_month)}
    open_months = [m for m, path in marker.items() if not fs.exists(path)]
    if open_months:
        checkpoint_root(spark)
        rows = mart_of_months(relations, open_months).checkpoint(eager=True)
        for month in open_months:
            store.overwrite_partition(MART_TABLE, rows.where(F.col("month") == F.lit(month)).sortWithinPartitions("property_id"), "month", month.isoformat())
            fs.create(marker[month], False).close()
    return store.read(MART_TABLE).where(F.col("month").between(F.lit(from_month), F.lit(to_month)))


def batch_records(lines: DataFrame) -> dict[str, DataFrame]:
    """Acceptable export records per entity, parsed once from one classification."""
    classified = exports.classify_lines(lines)
    return {e: exports.parse_entity_records(lines, e, classified) for e in ENTITY_TABLES}


def merge_batch(store: TableStore, lines: DataFrame, entities: list[str] | None = None) -> None:
    """Upsert an export batch into the stored raw tables, which all change at once."""
    from nightledger.operators.merges import merge_entity

    classified = exports.classify_lines(lines).persist()
    try:
        merged = {}
        for entity in entities or list(ENTITY_TABLES):
            name = ENTITY_TABLES[entity]
            merged[name] = merge_entity(store.read(name), exports.parse_entity_records(lines, entity, classified), entity)
        store.replace_together(merged)
    finally:
        classified.unpersist()


def refresh_changed_months(store: TableStore, new_mart: DataFrame, within: list[dt.date] | None = None) -> list[dt.date]:
    """Rewrite only the mart months whose rows changed; drop months that vanished.

    ``within`` names the months that ``new_mart`` covers, if not all.
    """
    old = store.read(MART_TABLE)
    if within is not None:
        old = old.where(F.col("month").isin(within))
    # The new mart is read three times below; a reliable checkpoint in the
    # shared checkpoint folder computes it once and survives executor loss.
    checkpoint_root(store.spark)
    new_mart = new_mart.select(*MART_COLUMNS).checkpoint(eager=True)
    months = changed_months(old, new_mart, MART_COLUMNS)
    if not months:
        return []
    present = {
        r["month"] for r in new_mart.where(F.col("month").isin(months)).select("month").distinct().collect()
    }
    rewrite = [m for m in months if m in present]
    vanished = [m for m in months if m not in present]
    if rewrite:
        store.overwrite_partitions(
            MART_TABLE, new_mart.where(F.col("month").isin(rewrite)).sortWithinPartitions("month", "property_id"),
            "month",
        )
    if vanished:
        store.drop_partitions(MART_TABLE, "month", [m.isoformat() for m in vanished])
    return months


def _moved(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that stand on one side only; ``is_new`` says on which."""
    sides = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    return sides.groupBy(*old.columns).agg(F.min("is_new").alias("is_new"), F.max("is_new").alias("last")).where("is_new = last").drop("last")


def _months_moved(moved: DataFrame, keys: list[str]) -> DataFrame:
    """Months in which the days of the old rows differ from those of the new ones, for any value of the keys."""
    days = lambda is_new: F.coalesce(F.bit_or(F.when(F.col("is_new") == is_new, F.col("mask"))), F.lit(0))
    months = explode_months(moved, "first_day", "last_day").groupBy("month", *keys).agg(days(False).alias("before"), days(True).alias("after"))
    return months.where("before <> after").select("month")


def _months_affected(old: Relations, new: Relations) -> DataFrame:
    windows = [intervals.room_windows(r.inventory) for r in (old, new)]
    stays = intervals.clip_stays_to_rooms(_moved(old.stays, new.stays), intervals.room_envelopes(windows[0].union(windows[1])), keep=["is_new"])
    # A lease has many months, so its rows are brought together before they are divided by month.
    by_room = _moved(*windows).repartition("room_id", *occupancy.GROUP_KEYS)
    return _months_moved(by_room, ["room_id", *occupancy.GROUP_KEYS]).union(_months_moved(stays, ["room_id"])).distinct()


def affected_months(old: Relations, new: Relations) -> list[dt.date]:
    """Months whose mart rows can differ between two versions of the raw tables.

    Only windows and stays that stand in one version alone are divided by month,
    and their days compared: where these are equal, so is the mart, and a lease
    made longer affects the months added. One value per month reaches the driver.
    """
    return sorted(r["month"] for r in _months_affected(old, new).collect())


def publish_stored_mart(store: TableStore) -> DataFrame:
    """Publish the mart of the stored raw tables, keeping with it which versions of them it shows."""
    versions = store.versions(list(ENTITY_TABLES.values()))
    publish_mart(store, build_mart(stored_relations(store, versions)))
    store.note_inputs(MART_TABLE, versions)
    return store.read(MART_TABLE)


def refresh_mart(store: TableStore) -> list[dt.date]:
    """Bring the published mart up to date with the stored raw tables, computing only affected months.

    These follow from the versions that the mart was computed from, so a refresh
    that was stopped is made up for by the next. A mart without such a note is
    compared whole.
    """
    versions, shown = store.versions(list(ENTITY_TABLES.values())), store.inputs(MART_TABLE)
    current = stored_relations(store, versions)
    if shown is None:
        changed = refresh_changed_months(store, build_mart(current))
    else:
        months = affected_months(stored_relations(store, shown), current)
        changed = refresh_changed_months(store, mart_of_months(current, months), months) if months else []
    store.note_inputs(MART_TABLE, versions)
    return changed


def incremental_refresh(store: TableStore, lines: DataFrame) -> DataFrame:
    """Merge a batch into the raw tables and refresh only the affected mart months."""
    if not store.exists(MART_TABLE):
        publish_stored_mart(store)
    merge_batch(store, lines)
    refresh_mart(store)
    return store.read(MART_TABLE)


def load_raw_exports(store: TableStore, lines: DataFrame) -> DataFrame:
    """Strict all-or-nothing load: replace the three raw tables, or refuse the batch.

    Every line of all three entities is validated before anything is written, and
    the tables change together once all are written.
    """
    classified = exports.classify_lines(lines).persist()
    try:
        refused = classified.where(F.col("reason").isNotNull()).limit(1).count() > 0
        if not refused:
            store.replace_together({
                name: exports.parse_entity_records(lines, entity, classified).select(*ENTITY_COLUMNS[entity]) for entity, name in ENTITY_TABLES.items()})
    finally:
        classified.unpersist()
    parts = [
        store.read(name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(not refused).alias("loaded"), "row_count"
        )
        for name in ENTITY_TABLES.values()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def create_raw_tables(store: TableStore) -> None:
    """Create the three raw tables empty, under their fixed all-string schemas."""
    from nightledger.sources.tables import entity_schema

    store.replace_together({name: store.spark.createDataFrame([], entity_schema(entity)) for entity, name in ENTITY_TABLES.items()})


def build_and_check(store: TableStore, relations: Relations) -> DataFrame:
    """Stage, publish the mart, then evaluate all 22 checks against what was published.

    The mart's rows are checked while they are written. A failing staging check
    does not stop the build; every check is reported.
    """
    staging.publish_staging_views(relations.properties, relations.rooms, relations.tenancies)
    observation, measures = Observation("mart checks"), quality.mart_measures()
    published = publish_mart(store, build_mart(relations), (observation, measures))
    schema = published.agg(*measures).schema
    found = observation.get
    measured = store.spark.createDataFrame([tuple(found[c] for c in schema.names)], schema)
    return quality.run_checks(relations.staged, published, intervals.expected_month_bounds(relations.windows), measured=measured)


def archive_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Add delivered export lines to the archive and return it, each line marked as a first or a repeated delivery.

    Every line is kept as it came, blank and defective ones too, and archived rows
    never change. A line already archived from the same place of the same file is
    not added again. Whether a text came first is found on reading, as a file that
    lands late may hold the earlier delivery.
    """
    place = ["file_name", "line_no", "checksum"]
    arrived = lines.select(
        "file_name", "line_no", F.regexp_extract("file_name", r"exports/([^/]+)/", 1).alias("batch_id"),
        exports.line_entity().alias("entity"), F.col("file_time").alias("ingested_at"), F.sha2("line", 256).alias("checksum"), "line")
    if not store.exists(ARCHIVE_TABLE):
        store.replace(ARCHIVE_TABLE, arrived.limit(0))
    store.append(ARCHIVE_TABLE, arrived.join(store.read(ARCHIVE_TABLE).select(*place), place, "left_anti"))
    archive = store.read(ARCHIVE_TABLE)
    # The first delivery of each text is joined by its place, so a text that a third of all lines share is no hot key.
    first = archive.groupBy("entity", "checksum").agg(F.min(F.struct("ingested_at", "file_name", "line_no")).alias("at"))
    first = first.select("at.file_name", "at.line_no", "checksum", F.lit(True).alias("first_delivery"))
    return archive.join(first, place, "left").select(*archive.columns, F.coalesce("first_delivery", F.lit(False)).alias("first_delivery"))


def publish_quarantine(store: TableStore, quarantined: DataFrame) -> DataFrame:
    """Write quarantined stays with their reasons to their own table."""
    store.replace("tenancy_quarantine", quarantined)
    return store.read("tenancy_quarantine")


def load_and_build(store: TableStore, lines: DataFrame) -> DataFrame:
    """Load an export batch strictly, then stage, publish and check.

    A refused batch leaves the raw tables as they were; the mart is then
    rebuilt from them, and the 22 checks are reported either way.
    """
    load_raw_exports(store, lines)
    return build_and_check(store, stored_relations(store))


def publish_staging_views(store: TableStore) -> str:
    """Lasting views of the staging relations over the stored raw tables, in a namespace of their own, which is returned.

    They hold no rows: a reloaded raw table shows in its view at once.
    """
    namespace = f"{store.namespace}_staging"
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for view, (raw, spec) in staging.STAGED_TABLES.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{view}` AS {staging.staging_sql(f'`{store.namespace}`.`{raw}`', spec)}")
    return namespace


def restatement_report(stored: Relations, lines: DataFrame) -> DataFrame:
    """Months and properties whose nights an export batch would change, with old and new figures.

    The batch is merged on trial: nothing is written, and stored tables stay as they are.
    """
    from nightledger.operators.merges import merge_entity

    records = batch_records(lines)
    merged = Relations(*(merge_entity(stored.raw[name], records[entity], entity) for entity, name in ENTITY_TABLES.items()))
    sides = []
    for side, relations in (("before", stored), ("after", merged)):
        nights = {x: F.col(f"{x}_room_nights") for x in ("available", "occupied")}
        sides.append(build_mart(relations).select("month", "property_id", *(
            (nights[x] if side == y else F.lit(0)).cast("long").alias(f"{x}_{y}") for x in nights for y in ("before", "after"))))
    columns = ["available_before", "available_after", "occupied_before", "occupied_after"]
    total = sides[0].unionByName(sides[1]).groupBy("month", "property_id").agg(*(F.sum(c).alias(c) for c in columns))
    changed = total.where("available_before <> available_after OR occupied_before <> occupied_after")
    return changed.select("*", *(safe_ratio(F.col(f"occupied_{side}"), F.col(f"available_{side}")).alias(f"rate_{side}") for side in ("before", "after")))
