"""Monthly occupancy at room-month grain.

The mart's definition is day-grain: expand every room into its available days,
flag each day occupied if any active stay covers it, and count per month. Doing
that literally makes one row per room and day. Here each room's availability
and its stays are instead folded into one 64-bit day mask per room and month:

1. every inventory row gets an inclusive window (lease start to the earliest of
   lease end, the day before the property's deletion, the day before the room's
   deletion); empty windows drop out;
2. each stay is made inclusive and clipped to its room's overall availability
   envelope, so an open-ended check-out cannot explode into millennia;
3. windows of repeated rows are cut so that they share no day; stays are exploded
   by month into day masks, and ``bit_or`` per (room, month) unions overlapping
   ones;
4. windows meet their room's stays, one row per room, and only then are they
   exploded by month into day masks, where a property's rooms lie together;
5. available nights are ``bit_count(avail)`` and occupied ``bit_count(avail &
   stays)``; summing per (month, property, name, city) gives the mart.

What is shuffled are rooms, stays and sums per property and month, never a row
for each room and month, and no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.months import explode_months, last_day_bit, mask_days
from nightledger.functions.parsing import normalize_label, safe_ratio
from nightledger.operators.intervals import (
    by_property,
    clip_stays_to_rooms,
    disjoint_windows,
    months_by_room,
    room_envelopes,
    room_windows,
    stays_in_windows,
)

GROUP_KEYS = ["property_id", "property_name", "city"]
MART_KEYS = ["month", "property_id", "property_name", "city"]
MART_COLUMNS = [
    "month",
    "property_id",
    "property_name",
    "city",
    "available_room_nights",
    "occupied_room_nights",
    "vacant_room_nights",
    "occupancy_rate",
]


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (names and cities may be NULL).

    Spark plans null-safe equality as an ordinary hash or sort-merge join key.
    The output keeps the left side's key columns once.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def room_month_masks(inventory: DataFrame, stays: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Available and occupied day masks per (keys, room_id, month).

    A room that was available at two times in a month, after repeated rows, has a
    row for each, with different days. ``inventory`` is a room_inventory frame (it
    may carry extra columns named in ``keys``); ``stays`` has room_id,
    check_in_date and check_out_date.
    """
    keys = keys if keys is not None else GROUP_KEYS
    windows = room_windows(inventory, extra=[k for k in keys if k not in GROUP_KEYS])
    stayed = explode_months(clip_stays_to_rooms(stays, room_envelopes(windows)), "first_day", "last_day")
    rooms = disjoint_windows(windows, keys).join(months_by_room(stayed, F.bit_or("mask").alias("any")), "room_id", "left")
    taken = F.coalesce(F.col("stayed")[F.col("month")]["any"], F.lit(0).cast("long"))
    return explode_months(by_property(rooms), "first_day", "last_day").select(
        "month", *keys, "room_id", F.col("mask").alias("available_mask"), F.col("mask").bitwiseAND(taken).alias("occupied_mask"))


def rollup_masks(masks: DataFrame, keys: list[str]) -> DataFrame:
    """Sum available and occupied nights of room-month masks per ``keys``."""
    return masks.groupBy(*keys).agg(
        F.sum(mask_days(F.col("available_mask"))).alias("available_room_nights"),
        F.sum(mask_days(F.col("occupied_mask"))).alias("occupied_room_nights"),
    )


def monthly_occupancy(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """The mart: one row per (month, property_id, property_name, city) with available nights."""
    totals = rollup_masks(room_month_masks(inventory, stays), MART_KEYS)
    return totals.select(
        *MART_KEYS,
        "available_room_nights",
        "occupied_room_nights",
        (F.col("available_room_nights") - F.col("occupied_room_nights")).alias("vacant_room_nights"),
        safe_ratio(F.col("occupied_room_nights"), F.col("available_room_nights")).alias("occupancy_rate"),
    )


def monthly_occupancy_from_days(status: DataFrame) -> DataFrame:
    """The mart computed literally from the day grain (room_day_status); the audit path."""
    return (
        status.groupBy(F.trunc("calendar_date", "month").alias("month"), *GROUP_KEYS)
        .agg(
            F.count(F.lit(1)).alias("available_room_nights"),
            F.count_if("is_occupied").alias("occupied_room_nights"),
            F.count_if(~F.col("is_occupied")).alias("vacant_room_nights"),
        )
        .select(
            *MART_KEYS,
            "available_room_nights",
            "occupied_room_nights",
            "vacant_room_nights",
            safe_ratio(F.col("occupied_room_nights"), F.col("available_room_nights")).alias("occupancy_rate"),
        )
    )


def room_day_status_from_masks(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """The day grain (one flag per distinct available room-day) unpacked from month masks.

    Equal to grouping the matched room-days, but each room-month is built once
    from its masks: only the set bits are expanded, with no join at day grain.
    """
    masks = room_month_masks(inventory, stays)
    offsets = F.filter(
        F.sequence(F.lit(0), F.dayofmonth(F.last_day("month")) - 1),
        lambda i: F.col("available_mask").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i)) != 0,
    )
    days = masks.select(*MART_KEYS, "room_id", "occupied_mask", F.explode(offsets).alias("i"))
    return days.select(
        F.date_add("month", F.col("i")).alias("calendar_date"),
        *GROUP_KEYS,
        "room_id",
        (F.col("occupied_mask").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("i"))) != 0)
        .alias("is_occupied"),
    )


def daily_property_occupancy(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """Rooms available and occupied per property group and calendar day.

    The daily curve beneath the monthly mart. Rather than expanding every
    room-day, each (group, month) sums its rooms' mask bits day by day in one
    aggregate (31 pairs of counters, combined map-side), and only then are the
    month's days unpacked: one row per group and day with an available room.
    """
    masks = room_month_masks(inventory, stays)
    counters = []
    for d in range(31):
        bit = F.lit(1 << d).cast("long")
        counters.append(F.sum((F.col("available_mask").bitwiseAND(bit) != 0).cast("long")).alias(f"a{d}"))
        counters.append(F.sum((F.col("occupied_mask").bitwiseAND(bit) != 0).cast("long")).alias(f"o{d}"))
    per_month = masks.groupBy(*MART_KEYS).agg(*counters)
    days = F.arrays_zip(
        F.sequence(F.lit(0), F.lit(30)).alias("i"),
        F.array(*[F.col(f"a{d}") for d in range(31)]).alias("a"),
        F.array(*[F.col(f"o{d}") for d in range(31)]).alias("o"),
    )
    return (
        per_month.select(*MART_KEYS, F.explode(days).alias("d"))
        .where(F.col("d.a") > 0)
        .select(
            F.date_add("month", F.col("d.i")).alias("calendar_date"),
            *GROUP_KEYS,
            F.col("d.a").alias("rooms_available"),
            F.col("d.o").alias("rooms_occupied"),
        )
    )


def room_month_occupancy(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """Available and occupied nights per room and month, beneath the property mart."""
    return rollup_masks(room_month_masks(inventory, stays), [*MART_KEYS, "room_id"])


def occupancy_by_room_type(inventory_with_type: DataFrame, stays: DataFrame) -> DataFrame:
    """Monthly occupancy per property split by normalized room type."""
    inv = inventory_with_type.withColumn("room_type", normalize_label("room_type"))
    masks = room_month_masks(inv, stays, keys=GROUP_KEYS + ["room_type"])
    totals = rollup_masks(masks, MART_KEYS + ["room_type"])
    return totals.select(
        *MART_KEYS,
        "room_type",
        "available_room_nights",
        "occupied_room_nights",
        safe_ratio(F.col("occupied_room_nights"), F.col("available_room_nights")).alias("occupancy_rate"),
    )


def month_end_snapshot(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """Rooms available and occupied on the last day of each mart month per property."""
    masks = room_month_masks(inventory, stays)
    last = last_day_bit(F.col("month"))
    return masks.groupBy(*MART_KEYS).agg(
        F.count_if(F.col("available_mask").bitwiseAND(last) != 0).cast("long").alias("rooms_available"),
        F.count_if(F.col("occupied_mask").bitwiseAND(last) != 0).cast("long").alias("rooms_occupied"),
    )


def reconcile_mart_to_stays(inventory: DataFrame, stays: DataFrame, mart: DataFrame) -> DataFrame:
    """Occupied nights against available stay-nights counted per stay.

    ``stay_nights`` counts each distinct stay's available nights separately, so
    overlapping stays count twice; the excess over the mart's occupied nights is
    the double counting that the mart removes.
    """
    inside = by_property(stays_in_windows(disjoint_windows(room_windows(inventory), GROUP_KEYS), stays, GROUP_KEYS))
    stay_nights = explode_months(inside, "first_day", "last_day").groupBy(*MART_KEYS).agg(F.sum(mask_days(F.col("mask"))).alias("stay_nights"))
    return (
        join_on_keys(mart.select(*MART_KEYS, "occupied_room_nights"), stay_nights, MART_KEYS, "left")
        .select(
            *MART_KEYS,
            "occupied_room_nights",
            F.coalesce(F.col("stay_nights"), F.lit(0).cast("long")).alias("stay_nights"),
        )
        .withColumn("overlap_excess", F.col("stay_nights") - F.col("occupied_room_nights"))
    )


def stays_outside_availability(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """Active stays with nights outside their room's availability, with in and out counts."""
    s = stays.where(F.col("room_id").isNotNull()).select("room_id", "check_in_date", "check_out_date")
    inside = (
        stays_in_windows(disjoint_windows(room_windows(inventory), []), s, ["check_in_date", "check_out_date"])
        .groupBy("room_id", "check_in_date", "check_out_date")
        .agg(F.sum(F.datediff("last_day", "first_day") + F.lit(1).cast("long")).alias("available_nights"))
    )
    stay_nights = F.datediff("check_out_date", "check_in_date").cast("long")
    return (
        s.join(inside, ["room_id", "check_in_date", "check_out_date"], "left")
        .select(
            "room_id",
            "check_in_date",
            "check_out_date",
            stay_nights.alias("stay_nights"),
            F.coalesce(F.col("available_nights"), F.lit(0).cast("long")).alias("available_nights"),
        )
        .withColumn("outside_nights", F.col("stay_nights") - F.col("available_nights"))
        .where(F.col("outside_nights") > 0)
    )


def distinct_tenants_by_property_month(inventory: DataFrame, tenant_stay_rows: DataFrame,
                                       approximate: bool = False, sketch_lg_k: int = 14) -> DataFrame:
    """Distinct tenants covering at least one available room-night per mart row.

    A tenant's stay covers a group's months in which it has a day of the room's
    window. The exact count first reduces to distinct (group, tenant) pairs where
    a property's tenants lie together, so a corporate tenant holding many stays
    counts once before anything is shuffled by month.
    """
    windows = disjoint_windows(room_windows(inventory), GROUP_KEYS)
    tenants = tenant_stay_rows.where(F.col("tenant_id").isNotNull())
    inside = by_property(stays_in_windows(windows, tenants, [*GROUP_KEYS, "tenant_id"]), "tenant_id")
    covering = explode_months(inside, "first_day", "last_day")
    if approximate:
        # DataSketches HLL: exact while a group's set is small (list and set
        # modes), about 0.8% relative standard error at lgK=14 beyond that,
        # and mergeable, so partial sketches combine before the shuffle.
        counts = covering.groupBy(*MART_KEYS).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("tenant_id", sketch_lg_k)).cast("double").alias("approx_tenants")
        )
        out_col, zero = "approx_tenants", F.lit(0.0)
    else:
        counts = (
            covering.select(*MART_KEYS, "tenant_id")
            .distinct()
            .groupBy(*MART_KEYS)
            .agg(F.count(F.lit(1)).alias("tenants"))
        )
        out_col, zero = "tenants", F.lit(0).cast("long")
    # Every (group, month) with an available day is a mart row, so the mart's
    # keys come from the windows, most of which a property's rooms have in common.
    spans = windows.select(*GROUP_KEYS, "first_day", "last_day").distinct()
    mart_keys = explode_months(spans, "first_day", "last_day").select(*MART_KEYS).distinct()
    return join_on_keys(mart_keys, counts, MART_KEYS, "left").select(
        *MART_KEYS, F.coalesce(F.col(out_col), zero).alias(out_col)
    )


# Reference SQL (DuckDB dialect), written literally at day grain over the
# relations of ``intervals.INTERVAL_RELATIONS_SQL``. The tests hold the
# room-month mask plans above against these.
def _sql(body: str, **raw_sources: str) -> str:
    from nightledger.operators.intervals import interval_relations_sql

    return f"WITH {interval_relations_sql(**raw_sources)}{body}"


_SAME_GROUP = (
    "{a}.property_id = {b}.property_id AND {a}.property_name IS NOT DISTINCT FROM {b}.property_name "
    "AND {a}.city IS NOT DISTINCT FROM {b}.city"
)

MONTHLY_OCCUPANCY_MART_SQL = _sql(" SELECT * FROM mart")

ROOM_MONTH_OCCUPANCY_SQL = _sql("""
SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS month, property_id, property_name, city, room_id,
       CAST(count(*) AS BIGINT) AS available_room_nights,
       CAST(count(*) FILTER (WHERE is_occupied) AS BIGINT) AS occupied_room_nights
FROM day_status GROUP BY ALL""")

OCCUPANCY_BY_ROOM_TYPE_SQL = _sql(r""",
typed_days AS (
    SELECT DISTINCT calendar_date, property_id, property_name, city, room_id,
           lower(regexp_replace(room_type, '^\s+|\s+$', '', 'g')) AS room_type
    FROM room_day_rows
),
occupied_days AS (
    SELECT DISTINCT d.calendar_date, d.room_id
    FROM (SELECT DISTINCT calendar_date, room_id FROM room_day_rows) d
    JOIN stays s ON d.room_id = s.room_id AND d.calendar_date >= s.check_in_date AND d.calendar_date < s.check_out_date
)
SELECT CAST(date_trunc('month', t.calendar_date) AS DATE) AS month, t.property_id, t.property_name, t.city, t.room_type,
       CAST(count(*) AS BIGINT) AS available_room_nights,
       CAST(count(o.room_id) AS BIGINT) AS occupied_room_nights,
       CAST(count(o.room_id) AS DOUBLE) / count(*) AS occupancy_rate
FROM typed_days t LEFT JOIN occupied_days o ON t.calendar_date = o.calendar_date AND t.room_id = o.room_id
GROUP BY ALL""")

MONTH_END_SNAPSHOT_SQL = _sql(f"""
SELECT m.month, m.property_id, m.property_name, m.city,
       CAST(count(DISTINCT d.room_id) AS BIGINT) AS rooms_available,
       CAST(count(DISTINCT d.room_id) FILTER (WHERE d.is_occupied) AS BIGINT) AS rooms_occupied
FROM mart m LEFT JOIN day_status d
  ON {_SAME_GROUP.format(a='d', b='m')} AND d.calendar_date = last_day(m.month)
GROUP BY ALL""")

RECONCILE_MART_TO_STAYS_SQL = _sql(f""",
stay_rows AS (
    SELECT DISTINCT calendar_date, property_id, property_name, city, room_id, check_in_date, check_out_date
    FROM matched WHERE check_in_date IS NOT NULL
),
per_month AS (
    SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS month, property_id, property_name, city,
           count(*) AS stay_nights
    FROM stay_rows GROUP BY ALL
)
SELECT m.month, m.property_id, m.property_name, m.city, m.occupied_room_nights,
       CAST(coalesce(p.stay_nights, 0) AS BIGINT) AS stay_nights,
       CAST(coalesce(p.stay_nights, 0) - m.occupied_room_nights AS BIGINT) AS overlap_excess
FROM mart m LEFT JOIN per_month p ON m.month = p.month AND {_SAME_GROUP.format(a='m', b='p')}""")

STAYS_OUTSIDE_AVAILABILITY_SQL = _sql(""",
available_dates AS (SELECT DISTINCT room_id, calendar_date FROM room_day_rows),
s AS (SELECT * FROM stays WHERE room_id IS NOT NULL),
inside AS (
    SELECT s.room_id, s.check_in_date, s.check_out_date, count(*) AS n
    FROM s JOIN available_dates a
      ON a.room_id = s.room_id AND a.calendar_date >= s.check_in_date AND a.calendar_date < s.check_out_date
    GROUP BY ALL
)
SELECT s.room_id, s.check_in_date, s.check_out_date,
       CAST(s.check_out_date - s.check_in_date AS BIGINT) AS stay_nights,
       CAST(coalesce(i.n, 0) AS BIGINT) AS available_nights,
       CAST((s.check_out_date - s.check_in_date) - coalesce(i.n, 0) AS BIGINT) AS outside_nights
FROM s LEFT JOIN inside i
  ON s.room_id = i.room_id AND s.check_in_date = i.check_in_date AND s.check_out_date = i.check_out_date
WHERE (s.check_out_date - s.check_in_date) - coalesce(i.n, 0) > 0""")

DAILY_PROPERTY_OCCUPANCY_SQL = _sql("""
SELECT calendar_date, property_id, property_name, city,
       count(*) AS rooms_available, count(*) FILTER (WHERE is_occupied) AS rooms_occupied
FROM day_status GROUP BY ALL""")

DISTINCT_TENANTS_BY_PROPERTY_MONTH_SQL = _sql(f""",
covering AS (
    SELECT DISTINCT CAST(date_trunc('month', d.calendar_date) AS DATE) AS month,
           d.property_id, d.property_name, d.city, t.tenant_id
    FROM room_day_rows d JOIN tenant_stays t
      ON d.room_id = t.room_id AND d.calendar_date >= t.check_in_date AND d.calendar_date < t.check_out_date
    WHERE t.tenant_id IS NOT NULL
),
counted AS (SELECT month, property_id, property_name, city, count(*) AS tenants FROM covering GROUP BY ALL)
SELECT m.month, m.property_id, m.property_name, m.city, CAST(coalesce(c.tenants, 0) AS BIGINT) AS tenants
FROM mart m LEFT JOIN counted c ON m.month = c.month AND {_SAME_GROUP.format(a='m', b='c')}""")
