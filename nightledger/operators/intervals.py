"""Availability windows, active stays and their day-grain expansion.

Leases are closed intervals ``[start, end]``; stays are half-open
``[check_in, check_out)``. A property's window ends at the earlier of its lease
end and the day before its deletion; a room is available only strictly before
its own deletion date.

The day-grain operators here (``available_room_days``, ``match_stays``,
``room_day_status``) are the auditable definition of occupancy. They expand each
room into one row per available day by exploding its own date sequence, never
by joining against a calendar (which Spark would run as a nested-loop join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.months import explode_months, mask_dates
from nightledger.functions.parsing import utc_date

ROOM_DAY_KEYS = ["calendar_date", "property_id", "property_name", "city", "room_id"]


def availability_windows(staged_properties: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One inclusive window per property row with both lease dates set.

    ``last_available_date`` is the lease end, cut to the day before the UTC
    date of the deletion when one is set. Empty windows are kept. The NULL
    filter comes first because Spark's ``least`` skips NULLs. ``extra`` names
    further staged columns to carry.
    """
    deleted_day_before = F.date_sub(utc_date("deleted_at"), 1)
    return staged_properties.where(
        F.col("lease_start_date").isNotNull() & F.col("lease_end_date").isNotNull()
    ).select(
        "property_id",
        "property_name",
        "city",
        "lease_start_date",
        F.when(F.col("deleted_at").isNull(), F.col("lease_end_date"))
        .otherwise(F.least(F.col("lease_end_date"), deleted_day_before))
        .alias("last_available_date"),
        *(extra or []),
    )


def active_stay_rows(staged_tenancies: DataFrame) -> DataFrame:
    """Staged rows that can occupy a room: active, both dates known, positive length."""
    return staged_tenancies.where(
        (F.col("status") == "active")
        & F.col("check_in_date").isNotNull()
        & F.col("check_out_date").isNotNull()
        & (F.col("check_out_date") > F.col("check_in_date"))
    )


def active_stays(staged_tenancies: DataFrame) -> DataFrame:
    """Distinct (room_id, check_in_date, check_out_date) of active stays."""
    return active_stay_rows(staged_tenancies).select("room_id", "check_in_date", "check_out_date").distinct()


def tenant_stays(staged_tenancies: DataFrame) -> DataFrame:
    """Distinct active stay tuples with their tenancy and tenant ids."""
    return (
        active_stay_rows(staged_tenancies)
        .select("tenancy_id", "tenant_id", "room_id", "check_in_date", "check_out_date")
        .distinct()
    )


def room_inventory(windows: DataFrame, staged_rooms: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each staged room with its property's window (inner join on property_id).

    ``extra`` names further staged room columns to carry, such as room_type.
    Spark sizes the two sides at run time: a small property side is broadcast,
    otherwise both sides are shuffled on property_id and adaptive execution
    splits a property holding a large share of the rooms.
    """
    extra = extra or []
    rooms = staged_rooms.where(F.col("property_id").isNotNull()).select(
        "property_id", "room_id", F.col("deleted_at").alias("room_deleted_at"), *extra
    )
    return windows.join(rooms, "property_id", "inner").select(
        "property_id",
        "property_name",
        "city",
        "lease_start_date",
        "last_available_date",
        "room_id",
        "room_deleted_at",
        *extra,
    )


def room_windows(inventory: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Inventory rows with the room's own inclusive last day; empty windows dropped.

    Output: property_id, property_name, city, room_id, first_day, last_day and
    the ``extra`` columns.
    """
    extra = extra or []
    room_last = F.when(F.col("room_deleted_at").isNull(), F.col("last_available_date")).otherwise(
        F.least(F.col("last_available_date"), F.date_sub(utc_date("room_deleted_at"), 1))
    )
    return inventory.select(
        "property_id",
        "property_name",
        "city",
        "room_id",
        *extra,
        F.col("lease_start_date").alias("first_day"),
        room_last.alias("last_day"),
    ).where(F.col("first_day") <= F.col("last_day"))


def room_envelopes(windows: DataFrame) -> DataFrame:
    """Per room, the first and last day it is available in any inventory row."""
    return windows.groupBy("room_id").agg(F.min("first_day").alias("env_first"), F.max("last_day").alias("env_last"))


def clip_stays_to_rooms(stays: DataFrame, envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Active stays as inclusive day runs inside their room's availability envelope.

    Stays of rooms with no availability drop out, as do stays wholly outside it.
    Output: room_id, first_day, last_day, plus the ``keep`` columns.
    """
    keep = ["room_id", *(c for c in keep or [] if c != "room_id")]
    return (
        stays.where(F.col("room_id").isNotNull())
        .join(envelopes, "room_id", "inner")
        .select(
            *keep,
            F.greatest(F.col("check_in_date"), F.col("env_first")).alias("first_day"),
            F.least(F.date_sub(F.col("check_out_date"), 1), F.col("env_last")).alias("last_day"),
        )
        .where(F.col("first_day") <= F.col("last_day"))
    )


def date_bounds(windows: DataFrame) -> DataFrame:
    """First and last available day over non-empty windows; one row, NULLs if none."""
    return windows.where(F.col("last_available_date") >= F.col("lease_start_date")).agg(
        F.min("lease_start_date").alias("min_date"), F.max("last_available_date").alias("max_date")
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day between the bounds, inclusive; none when they are NULL."""
    return bounds.where(F.col("min_date") <= F.col("max_date")).select(
        F.explode(F.sequence("min_date", "max_date")).alias("calendar_date")
    )


def expected_month_bounds(windows: DataFrame) -> DataFrame:
    """First and last month the mart should cover, empty windows included."""
    return windows.agg(
        F.trunc(F.min("lease_start_date"), "month").alias("expected_min_month"),
        F.trunc(F.max("last_available_date"), "month").alias("expected_max_month"),
    )


def available_room_days(inventory: DataFrame) -> DataFrame:
    """One row per inventory row and available day (a multiset).

    A room has very many days, so rooms are dealt out to all tasks first, however few files they come from.
    """
    return by_property(room_windows(inventory)).select(
        F.explode(F.sequence("first_day", "last_day")).alias("calendar_date"),
        "property_id",
        "property_name",
        "city",
        "room_id",
    )


def disjoint_windows(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Each window without the days that an earlier one of the same room and keys has, so that no day counts twice.

    Windows that begin on one day are combined first, so a room that is repeated
    very often has no more rows to put in order than days.
    """
    longest = windows.groupBy("room_id", *keys, "first_day").agg(F.max("last_day").alias("last_day"))
    earlier = Window.partitionBy("room_id", *keys).orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("first_day", F.date_add(F.max("last_day").over(earlier), 1))
    return longest.withColumn("first_day", begin).where("first_day <= last_day")


def by_property(rows: DataFrame, then: str = "room_id") -> DataFrame:
    """Rows dealt out so that those of a property lie together, and a large property fills several tasks.

    Rooms and stays are divided by month only after this, and sums per property
    and month are combined where they are made: few of them are shuffled.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, "property_id", then)


def stays_in_windows(windows: DataFrame, stays: DataFrame, keep: list[str]) -> DataFrame:
    """The days that each stay and each window of its room have in common, with the ``keep`` columns of both."""
    bounds = windows.withColumnsRenamed({"first_day": "env_first", "last_day": "env_last"})
    return clip_stays_to_rooms(stays, bounds, keep)


def months_by_room(months: DataFrame, *masks: Column) -> DataFrame:
    """One row per room: ``stayed`` gives for each month with a stay the aggregates ``masks``.

    ``months`` has room_id and month. Stays are combined per month first, so a room
    with a very long history has no more entries than months.
    """
    value = F.struct(*masks)
    combined = months.groupBy("room_id", "month").agg(value.alias("masks"))
    return combined.groupBy("room_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "masks"))).alias("stayed"))


def match_stays(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """Each available room-day with every active stay of its room covering it.

    Windows and stays meet by room, and days are unpacked only after that, so
    neither a room-month nor a room-day is shuffled. Days that no stay covers are
    what the stays leave of each month; repeated window rows each keep their days.
    """
    windows = room_windows(inventory)
    dates = ["check_in_date", "check_out_date"]
    covered = stays_in_windows(windows, stays, [*ROOM_DAY_KEYS[1:], *dates]).select(
        F.explode(F.sequence("first_day", "last_day")).alias("calendar_date"), *ROOM_DAY_KEYS[1:], *dates)
    months = explode_months(clip_stays_to_rooms(stays, room_envelopes(windows)), "first_day", "last_day")
    rooms = windows.join(months_by_room(months, F.bit_or("mask").alias("any")), "room_id", "left")
    taken = F.coalesce(F.col("stayed")[F.col("month")]["any"], F.lit(0).cast("long"))
    vacant = explode_months(rooms, "first_day", "last_day").select(
        F.explode(mask_dates(F.col("month"), F.col("mask").bitwiseAND(F.bitwise_not(taken)))).alias("calendar_date"), *ROOM_DAY_KEYS[1:])
    return covered.unionByName(vacant, allowMissingColumns=True)


def room_day_status(matched: DataFrame) -> DataFrame:
    """One occupied-or-vacant flag per distinct available room-day."""
    return matched.groupBy(*ROOM_DAY_KEYS).agg(
        (F.count_if(F.col("check_in_date").isNotNull()) > 0).alias("is_occupied")
    )


# Reference SQL (DuckDB dialect) for the interval jobs. ``INTERVAL_RELATIONS_SQL``
# extends the staged relations with the windows, inventory, stays and day-grain
# room-days; each job's SQL selects from them.
def interval_relations_sql(**raw_sources: str) -> str:
    """Staged relations plus windows, inventory, stays, day grain and the mart, as CTEs."""
    from nightledger.operators.staging import staged_relations_sql

    return f"""{staged_relations_sql(**raw_sources)},
windows AS (
    SELECT property_id, property_name, city, lease_start_date,
           CASE WHEN deleted_at IS NULL THEN lease_end_date
                ELSE least(lease_end_date, CAST(deleted_at AS DATE) - 1) END AS last_available_date
    FROM stg_properties
    WHERE lease_start_date IS NOT NULL AND lease_end_date IS NOT NULL
),
inventory AS (
    SELECT w.property_id, w.property_name, w.city, w.lease_start_date, w.last_available_date,
           r.room_id, r.deleted_at AS room_deleted_at, r.room_type
    FROM windows w JOIN stg_rooms r ON w.property_id = r.property_id
),
room_spans AS (
    SELECT property_id, property_name, city, room_id, room_type, lease_start_date AS first_day,
           CASE WHEN room_deleted_at IS NULL THEN last_available_date
                ELSE least(last_available_date, CAST(room_deleted_at AS DATE) - 1) END AS last_day
    FROM inventory
),
room_day_rows AS (
    SELECT CAST(d AS DATE) AS calendar_date, property_id, property_name, city, room_id, room_type
    FROM room_spans, generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY) t(d)
    WHERE first_day <= last_day
),
stays AS (
    SELECT DISTINCT room_id, check_in_date, check_out_date FROM stg_tenancies
    WHERE status = 'active' AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
      AND check_out_date > check_in_date
),
tenant_stays AS (
    SELECT DISTINCT tenancy_id, tenant_id, room_id, check_in_date, check_out_date FROM stg_tenancies
    WHERE status = 'active' AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
      AND check_out_date > check_in_date
),
matched AS (
    SELECT d.calendar_date, d.property_id, d.property_name, d.city, d.room_id, s.check_in_date, s.check_out_date
    FROM room_day_rows d LEFT JOIN stays s
      ON d.room_id = s.room_id AND d.calendar_date >= s.check_in_date AND d.calendar_date < s.check_out_date
),
day_status AS (
    SELECT calendar_date, property_id, property_name, city, room_id,
           bool_or(check_in_date IS NOT NULL) AS is_occupied
    FROM matched GROUP BY ALL
),
mart AS (
    SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS month, property_id, property_name, city,
           CAST(count(*) AS BIGINT) AS available_room_nights,
           CAST(count(*) FILTER (WHERE is_occupied) AS BIGINT) AS occupied_room_nights,
           CAST(count(*) FILTER (WHERE NOT is_occupied) AS BIGINT) AS vacant_room_nights,
           CAST(count(*) FILTER (WHERE is_occupied) AS DOUBLE) / count(*) AS occupancy_rate
    FROM day_status GROUP BY ALL
)"""


INTERVAL_RELATIONS_SQL = interval_relations_sql()

AVAILABILITY_WINDOWS_SQL = f"WITH {INTERVAL_RELATIONS_SQL} SELECT * FROM windows"
ACTIVE_STAYS_SQL = f"WITH {INTERVAL_RELATIONS_SQL} SELECT * FROM stays"
ROOM_INVENTORY_SQL = f"""WITH {INTERVAL_RELATIONS_SQL}
SELECT property_id, property_name, city, lease_start_date, last_available_date, room_id, room_deleted_at
FROM inventory"""
DATE_BOUNDS_SQL = f"""WITH {INTERVAL_RELATIONS_SQL}
SELECT min(lease_start_date) AS min_date, max(last_available_date) AS max_date
FROM windows WHERE last_available_date >= lease_start_date"""
DATE_SPINE_SQL = f"""WITH {INTERVAL_RELATIONS_SQL},
bounds AS (SELECT min(lease_start_date) AS min_date, max(last_available_date) AS max_date
           FROM windows WHERE last_available_date >= lease_start_date)
SELECT CAST(d AS DATE) AS calendar_date
FROM bounds, generate_series(CAST(min_date AS TIMESTAMP), CAST(max_date AS TIMESTAMP), INTERVAL 1 DAY) t(d)
WHERE min_date IS NOT NULL"""
EXPECTED_MONTH_BOUNDS_SQL = f"""WITH {INTERVAL_RELATIONS_SQL}
SELECT CAST(date_trunc('month', min(lease_start_date)) AS DATE) AS expected_min_month,
       CAST(date_trunc('month', max(last_available_date)) AS DATE) AS expected_max_month
FROM windows"""
AVAILABLE_ROOM_DAYS_SQL = f"""WITH {INTERVAL_RELATIONS_SQL}
SELECT calendar_date, property_id, property_name, city, room_id FROM room_day_rows"""
MATCH_STAYS_SQL = f"WITH {INTERVAL_RELATIONS_SQL} SELECT * FROM matched"
ROOM_DAY_STATUS_SQL = f"WITH {INTERVAL_RELATIONS_SQL} SELECT * FROM day_status"
