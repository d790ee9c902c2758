"""Reports over the mart and the staged relations.

Window functions here are always partitioned by a property (name, city)
group or a month, and ordered by a month number, so each window partition
holds at most one row per calendar month or per property.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.parsing import parse_timestamp, safe_ratio, utc_date
from nightledger.operators import intervals
from nightledger.operators.occupancy import GROUP_KEYS, MART_COLUMNS


def _month_number(c: str = "month") -> F.Column:
    return F.year(c) * 12 + F.month(c)


def mart_report(mart: DataFrame) -> DataFrame:
    """The whole mart ordered by month, then property name (NULLs first)."""
    return mart.select(*MART_COLUMNS).orderBy(
        F.col("month").asc(), F.col("property_name").asc_nulls_first(),
        F.col("property_id").asc_nulls_first(), F.col("city").asc_nulls_first(),
    )


def mart_preview(mart: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` mart rows by month and property id (a top-k, not a full sort)."""
    return mart.select(*MART_COLUMNS).orderBy(
        F.col("month").asc(), F.col("property_id").asc_nulls_first(),
        F.col("property_name").asc_nulls_first(), F.col("city").asc_nulls_first(),
    ).limit(n)


def months_kept(as_of: dt.date, partition_days: int) -> F.Column:
    """A month partition survives when month + partition_days is after ``as_of``."""
    return F.date_add(F.col("month"), partition_days) > F.lit(as_of)


def top_properties_by_month(mart: DataFrame, k: int = 10, min_available: int = 300) -> DataFrame:
    """The ``k`` best-occupied properties per month among those with enough capacity.

    Spark plans a rank filter over a window as a group limit, keeping only the
    top ``k`` rows per month before and after the shuffle.
    """
    w = Window.partitionBy("month").orderBy(
        F.col("occupancy_rate").desc(),
        F.col("property_id").asc_nulls_first(),
        F.col("property_name").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
    )
    return (
        mart.where(F.col("available_room_nights") >= min_available)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", "rank", *GROUP_KEYS, "available_room_nights", "occupancy_rate")
    )


def occupancy_rollup_sets(mart: DataFrame) -> DataFrame:
    """Totals by (city, month), by month and overall, in one grouping-sets aggregate."""
    rolled = mart.rollup("month", "city").agg(
        F.sum("available_room_nights").alias("available_room_nights"),
        F.sum("occupied_room_nights").alias("occupied_room_nights"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("city_month"))
        .when(F.col("gid") == 1, F.lit("month"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"),
        "city",
        "month",
        "available_room_nights",
        "occupied_room_nights",
        safe_ratio(F.col("occupied_room_nights"), F.col("available_room_nights")).alias("occupancy_rate"),
    )


def property_lifetime_occupancy(mart: DataFrame) -> DataFrame:
    """Whole-period totals per (property, name, city)."""
    return (
        mart.groupBy(*GROUP_KEYS)
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.sum("available_room_nights").alias("available_room_nights"),
            F.sum("occupied_room_nights").alias("occupied_room_nights"),
        )
        .withColumn(
            "occupancy_rate", safe_ratio(F.col("occupied_room_nights"), F.col("available_room_nights"))
        )
    )


def rolling_three_month_occupancy(mart: DataFrame) -> DataFrame:
    """Trailing three calendar months (m-2..m) of nights per mart row."""
    w = Window.partitionBy(*GROUP_KEYS).orderBy(_month_number()).rangeBetween(-2, 0)
    return mart.select(
        "month",
        *GROUP_KEYS,
        F.sum("available_room_nights").over(w).alias("available_3m"),
        F.sum("occupied_room_nights").over(w).alias("occupied_3m"),
    ).withColumn("rate_3m", safe_ratio(F.col("occupied_3m"), F.col("available_3m")))


def month_over_month_change(mart: DataFrame) -> DataFrame:
    """Rate change from the previous calendar month; a gap month gives NULL."""
    w = Window.partitionBy(*GROUP_KEYS).orderBy(_month_number()).rangeBetween(-1, -1)
    return (
        mart.select("month", *GROUP_KEYS, "occupancy_rate", F.max("occupancy_rate").over(w).alias("prev_rate"))
        .withColumn("rate_change", F.col("occupancy_rate") - F.col("prev_rate"))
    )


def cancelled_tenancies(staged_tenancies: DataFrame) -> DataFrame:
    """Every cancelled stay with all staged columns, by check-in date (NULLs first)."""
    return staged_tenancies.where(F.col("status") == "cancelled").orderBy(
        *[F.col(c).asc_nulls_first() for c in
          ("check_in_date", "tenancy_id", "room_id", "tenant_id", "check_out_date", "updated_at")]
    )


def soft_deleted_entities(staged_properties: DataFrame, staged_rooms: DataFrame) -> DataFrame:
    """Soft-deleted properties and rooms with their deletion instants."""
    props = staged_properties.where(F.col("deleted_at").isNotNull()).select(
        F.lit("property").alias("entity_type"), F.col("property_id").alias("entity_id"), "deleted_at"
    )
    rooms = staged_rooms.where(F.col("deleted_at").isNotNull()).select(
        F.lit("room").alias("entity_type"), F.col("room_id").alias("entity_id"), "deleted_at"
    )
    return props.unionByName(rooms)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows of a relation."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def reconcile_row_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts of several relations, listed side by side."""
    parts = [row_count(df).select(F.lit(name).alias("relation_name"), "row_count") for name, df in relations.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(staged: dict[str, DataFrame], as_of: str, max_age_hours: float = 48) -> DataFrame:
    """Latest update per raw table, its age in hours at ``as_of`` and whether it is fresh.

    ``as_of`` is an ISO timestamp string such as ``2026-07-08T00:00:00Z``.
    """
    names = {"stg_properties": "raw_properties", "stg_rooms": "raw_rooms", "stg_tenancies": "raw_tenancies"}
    as_of_ts = parse_timestamp(F.lit(as_of))
    parts = []
    for stg, raw in names.items():
        agg = staged[stg].agg(F.max("updated_at").alias("max_updated_at"))
        age = (F.unix_micros(as_of_ts) - F.unix_micros(F.col("max_updated_at"))) / F.lit(3_600_000_000.0)
        parts.append(
            agg.select(
                F.lit(raw).alias("table_name"),
                "max_updated_at",
                age.alias("age_hours"),
            ).withColumn("fresh", F.coalesce(F.col("age_hours") <= max_age_hours, F.lit(False)))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lease_expiry_schedule(staged_properties: DataFrame, staged_rooms: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Properties whose availability ends within a horizon, with the room-nights they will no longer offer in it.

    ``ended_by`` is ``lease`` where the lease itself runs out on the last
    available day, and ``deletion`` where the property is deleted before. A
    room counts up to the day before its own deletion.
    """
    group = ["property_id", "property_name", "city"]
    windows = intervals.availability_windows(staged_properties, ["lease_end_date"]).where("last_available_date >= lease_start_date")
    by_lease = (F.col("lease_end_date") == F.col("last_available_date")).cast("int")
    ending = (
        windows.groupBy(*group).agg(F.max(F.struct(F.col("last_available_date").alias("day"), by_lease.alias("lease"))).alias("last"))
        .where(F.col("last.day").between(F.lit(first_day), F.lit(last_day)))
    )
    horizon_end = F.lit(last_day)
    room_end = F.when(F.col("deleted_at").isNull(), horizon_end).otherwise(F.least(horizon_end, F.date_sub(utc_date("deleted_at"), 1)))
    # Repeated room rows cover together what the longest of them covers.
    rooms = staged_rooms.where("property_id IS NOT NULL AND room_id IS NOT NULL").groupBy("property_id", "room_id").agg(F.max(room_end).alias("room_end"))
    return (
        ending.join(rooms, "property_id", "left")
        .groupBy(*group, F.col("last.day").alias("last_available_date"), F.when(F.col("last.lease") == 1, "lease").otherwise("deletion").alias("ended_by"))
        .agg(
            F.count_if(F.col("room_end") >= F.col("last.day")).alias("rooms"),
            F.coalesce(F.sum(F.greatest(F.lit(0), F.datediff("room_end", "last.day"))), F.lit(0)).cast("long").alias("lost_room_nights"),
        )
    )


# Reference SQL (DuckDB dialect) over the day-grain mart of
# ``intervals.INTERVAL_RELATIONS_SQL``; the tests compare the jobs with it.
def _sql(body: str) -> str:
    from nightledger.operators.intervals import INTERVAL_RELATIONS_SQL

    return f"WITH {INTERVAL_RELATIONS_SQL}{body}"


_SAME_GROUP = (
    "{a}.property_id = {b}.property_id AND {a}.property_name IS NOT DISTINCT FROM {b}.property_name "
    "AND {a}.city IS NOT DISTINCT FROM {b}.city"
)

ACTUAL_MONTH_BOUNDS_SQL = _sql(" SELECT min(month) AS actual_min_month, max(month) AS actual_max_month FROM mart")
MART_REPORT_SQL = _sql(
    " SELECT * FROM mart ORDER BY month, property_name NULLS FIRST, property_id NULLS FIRST, city NULLS FIRST"
)
MART_PREVIEW_SQL = _sql(
    " SELECT * FROM mart ORDER BY month, property_id NULLS FIRST, property_name NULLS FIRST, city NULLS FIRST LIMIT 100"
)
TOP_PROPERTIES_BY_MONTH_SQL = _sql("""
SELECT month, CAST(rank AS INTEGER) AS rank, property_id, property_name, city, available_room_nights, occupancy_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY occupancy_rate DESC, property_id NULLS FIRST,
                                 property_name NULLS FIRST, city NULLS FIRST) AS rank
    FROM mart WHERE available_room_nights >= 300
) WHERE rank <= 10""")
OCCUPANCY_ROLLUP_SETS_SQL = _sql("""
SELECT CASE grouping(month, city) WHEN 0 THEN 'city_month' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       city, month,
       CAST(sum(available_room_nights) AS BIGINT) AS available_room_nights,
       CAST(sum(occupied_room_nights) AS BIGINT) AS occupied_room_nights,
       CAST(sum(occupied_room_nights) AS DOUBLE) / sum(available_room_nights) AS occupancy_rate
FROM mart GROUP BY ROLLUP (month, city)""")
PROPERTY_LIFETIME_OCCUPANCY_SQL = _sql("""
SELECT property_id, property_name, city, min(month) AS first_month, max(month) AS last_month,
       CAST(sum(available_room_nights) AS BIGINT) AS available_room_nights,
       CAST(sum(occupied_room_nights) AS BIGINT) AS occupied_room_nights,
       CAST(sum(occupied_room_nights) AS DOUBLE) / sum(available_room_nights) AS occupancy_rate
FROM mart GROUP BY ALL""")
ROLLING_THREE_MONTH_OCCUPANCY_SQL = _sql(f"""
SELECT m.month, m.property_id, m.property_name, m.city,
       CAST(sum(r.available_room_nights) AS BIGINT) AS available_3m,
       CAST(sum(r.occupied_room_nights) AS BIGINT) AS occupied_3m,
       CAST(sum(r.occupied_room_nights) AS DOUBLE) / sum(r.available_room_nights) AS rate_3m
FROM mart m JOIN mart r
  ON {_SAME_GROUP.format(a='m', b='r')}
 AND r.month BETWEEN CAST(m.month - INTERVAL 2 MONTH AS DATE) AND m.month
GROUP BY ALL""")
MONTH_OVER_MONTH_CHANGE_SQL = _sql(f"""
SELECT m.month, m.property_id, m.property_name, m.city, m.occupancy_rate,
       p.occupancy_rate AS prev_rate, m.occupancy_rate - p.occupancy_rate AS rate_change
FROM mart m LEFT JOIN mart p
  ON {_SAME_GROUP.format(a='m', b='p')} AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)""")
CANCELLED_TENANCIES_SQL = _sql(
    " SELECT * FROM stg_tenancies WHERE status = 'cancelled' ORDER BY check_in_date NULLS FIRST,"
    " tenancy_id NULLS FIRST, room_id NULLS FIRST, tenant_id NULLS FIRST, check_out_date NULLS FIRST,"
    " updated_at NULLS FIRST"
)
SOFT_DELETED_ENTITIES_SQL = _sql("""
SELECT 'property' AS entity_type, property_id AS entity_id, deleted_at FROM stg_properties WHERE deleted_at IS NOT NULL
UNION ALL
SELECT 'room' AS entity_type, room_id AS entity_id, deleted_at FROM stg_rooms WHERE deleted_at IS NOT NULL""")
RAW_ROW_COUNTS_SQL = _sql("""
SELECT 'raw_properties' AS relation_name, count(*) AS row_count FROM raw_properties UNION ALL
SELECT 'raw_rooms', count(*) FROM raw_rooms UNION ALL
SELECT 'raw_tenancies', count(*) FROM raw_tenancies UNION ALL
SELECT 'stg_properties', count(*) FROM stg_properties UNION ALL
SELECT 'stg_rooms', count(*) FROM stg_rooms UNION ALL
SELECT 'stg_tenancies', count(*) FROM stg_tenancies""")
SOURCE_FRESHNESS_SQL = _sql(""",
latest AS (
    SELECT 'raw_properties' AS table_name, max(updated_at) AS max_updated_at FROM stg_properties UNION ALL
    SELECT 'raw_rooms', max(updated_at) FROM stg_rooms UNION ALL
    SELECT 'raw_tenancies', max(updated_at) FROM stg_tenancies
)
SELECT table_name, max_updated_at,
       (epoch_us(TIMESTAMP '2026-07-08 00:00:00') - epoch_us(max_updated_at)) / 3600000000.0 AS age_hours,
       coalesce((epoch_us(TIMESTAMP '2026-07-08 00:00:00') - epoch_us(max_updated_at)) / 3600000000.0 <= 48, false)
           AS fresh
FROM latest""")
