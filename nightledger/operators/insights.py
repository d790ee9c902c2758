"""What stands behind the monthly occupancy figures: unusual months, idle new rooms, dependence on one account.

All three keep the grain of the mart, one row per month, property, name and
city, and work on day masks of rooms and months, so no room-day is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.months import day_run_mask, explode_months, mask_days
from nightledger.functions.parsing import safe_ratio
from nightledger.operators.intervals import (
    by_property,
    clip_stays_to_rooms,
    disjoint_windows,
    interval_relations_sql,
    months_by_room,
    room_envelopes,
    room_windows,
)
from nightledger.operators.occupancy import GROUP_KEYS, MART_KEYS, room_month_masks

#: Months that a rate is compared with, and how many standard deviations are unusual.
HISTORY_MONTHS = 12
UNUSUAL = 3.0


def occupancy_anomalies(mart: DataFrame) -> DataFrame:
    """Months whose rate departs sharply from the twelve months before, for properties that have all twelve.

    Where these have one and the same rate, ``deviation`` is 0, ``z_score`` is null
    and any other rate is unusual. A window holds one property's months only.
    """
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy(*GROUP_KEYS).orderBy("number").rangeBetween(-HISTORY_MONTHS, -1)
    rate = F.col("occupancy_rate")
    judged = mart.withColumn("number", number).select(
        *MART_KEYS, "occupancy_rate", F.count(rate).over(before).alias("months"), F.min(rate).over(before).alias("least"),
        F.max(rate).over(before).alias("most"), F.avg(rate).over(before).alias("mean"), F.stddev_samp(rate).over(before).alias("spread"),
    ).where(F.col("months") == HISTORY_MONTHS)
    # Equal rates have no spread; sums of them may be off by rounding.
    steady = F.col("least") == F.col("most")
    scored = judged.select(
        *MART_KEYS, "occupancy_rate", F.when(steady, F.col("least")).otherwise(F.col("mean")).alias("expected_rate"),
        F.when(steady, 0.0).otherwise(F.col("spread")).alias("deviation"))
    z_score = F.when(F.col("deviation") > 0, (rate - F.col("expected_rate")) / F.col("deviation"))
    return scored.withColumn("z_score", z_score).where((F.abs("z_score") > UNUSUAL) | (F.col("z_score").isNull() & (rate != F.col("expected_rate"))))


def room_activation_impact(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """Each mart row's rate beside the one without nights before a room's first stay.

    Rooms carry no start date and count from the start of the lease. Nights before
    a room's first stay, or all of a room that never had one, may be nights on
    which it wasn't there yet. The first stay travels with the room's windows, so
    masks are not shuffled again for it.
    """
    first = stays.where("room_id IS NOT NULL").groupBy("room_id").agg(F.min("check_in_date").alias("first_stay"))
    masks = room_month_masks(inventory.join(first, "room_id", "left"), stays, [*GROUP_KEYS, "first_stay"])
    early = (
        F.when(F.col("first_stay") <= F.col("month"), F.lit(0).cast("long"))
        .when(F.col("first_stay") <= F.last_day("month"), F.col("available_mask").bitwiseAND(day_run_mask(F.lit(1), F.dayofmonth("first_stay") - 1)))
        .otherwise(F.col("available_mask"))
    )
    total = masks.groupBy(*MART_KEYS).agg(
        F.sum(mask_days(F.col("available_mask"))).alias("available_room_nights"),
        F.sum(mask_days(F.col("occupied_mask"))).alias("occupied_room_nights"),
        F.sum(mask_days(early)).alias("unproven_nights"))
    occupied, available = F.col("occupied_room_nights"), F.col("available_room_nights")
    return total.select(
        "*", safe_ratio(occupied, available).alias("occupancy_rate"), safe_ratio(occupied, available - F.col("unproven_nights")).alias("proven_rate"))


def largest_account(tenant_stays: DataFrame) -> str | None:
    """The tenant with the most tenancies, the smallest id among equals; None if no stay names a tenant."""
    sizes = tenant_stays.where("tenant_id IS NOT NULL").select("tenant_id", "tenancy_id").distinct().groupBy("tenant_id").agg(F.count("tenancy_id").alias("n"))
    top = sizes.orderBy(F.desc("n"), "tenant_id").first()
    return top["tenant_id"] if top else None


def occupancy_by_tenant_segment(inventory: DataFrame, tenant_stays: DataFrame, account: str | None) -> DataFrame:
    """Occupied nights of each mart row that one account alone covers, that others alone do, and that both do.

    ``corporate_share`` is the part that would be vacant without the account.
    Stays that name no tenant count as others'.
    """
    windows = room_windows(inventory)
    own = F.coalesce(F.col("tenant_id") == F.lit(account), F.lit(False))
    clipped = clip_stays_to_rooms(tenant_stays.withColumn("own", own), room_envelopes(windows), keep=["own"])
    days = lambda of_account: F.coalesce(F.bit_or(F.when(F.col("own") == of_account, F.col("mask"))), F.lit(0).cast("long"))
    stayed = months_by_room(explode_months(clipped, "first_day", "last_day"), days(True).alias("account"), days(False).alias("others"))
    rooms = by_property(disjoint_windows(windows, GROUP_KEYS).join(stayed, "room_id", "left"))
    both = explode_months(rooms, "first_day", "last_day").withColumn("stayed", F.col("stayed")[F.col("month")])
    nights = lambda mask: F.coalesce(F.sum(mask_days(F.col("mask").bitwiseAND(mask))), F.lit(0).cast("long"))
    account_days, other_days = F.col("stayed.account"), F.col("stayed.others")
    split = both.groupBy(*MART_KEYS).agg(
        nights(account_days.bitwiseOR(other_days)).alias("occupied_room_nights"),
        nights(account_days.bitwiseAND(F.bitwise_not(other_days))).alias("corporate_nights"),
        nights(account_days.bitwiseAND(other_days)).alias("shared_nights"),
        nights(other_days.bitwiseAND(F.bitwise_not(account_days))).alias("other_nights"))
    return split.withColumn("corporate_share", safe_ratio(F.col("corporate_nights"), F.col("occupied_room_nights")))


# Reference SQL (DuckDB dialect), at day grain; the tests compare the jobs with it.
OCCUPANCY_ANOMALIES_SQL = f"""WITH {interval_relations_sql()},
history AS (
    SELECT m.month, m.property_id, m.property_name, m.city, m.occupancy_rate,
           CASE WHEN min(h.occupancy_rate) = max(h.occupancy_rate) THEN min(h.occupancy_rate) ELSE avg(h.occupancy_rate) END AS expected_rate,
           CASE WHEN min(h.occupancy_rate) = max(h.occupancy_rate) THEN 0 ELSE stddev_samp(h.occupancy_rate) END AS deviation
    FROM mart m JOIN mart h ON m.property_id = h.property_id AND m.property_name IS NOT DISTINCT FROM h.property_name
        AND m.city IS NOT DISTINCT FROM h.city AND h.month < m.month AND h.month >= m.month - INTERVAL 12 MONTH
    GROUP BY ALL HAVING count(*) = 12
)
SELECT *, CASE WHEN deviation > 0 THEN (occupancy_rate - expected_rate) / deviation END AS z_score FROM history
WHERE CASE WHEN deviation > 0 THEN abs((occupancy_rate - expected_rate) / deviation) > 3 ELSE occupancy_rate <> expected_rate END"""

ROOM_ACTIVATION_IMPACT_SQL = f"""WITH {interval_relations_sql()},
first_stays AS (SELECT room_id, min(check_in_date) AS first_stay FROM stays GROUP BY room_id),
counted AS (
    SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS month, property_id, property_name, city,
           count(*) AS available_room_nights, count(*) FILTER (WHERE is_occupied) AS occupied_room_nights,
           count(*) FILTER (WHERE first_stay IS NULL OR calendar_date < first_stay) AS unproven_nights
    FROM day_status LEFT JOIN first_stays USING (room_id) GROUP BY ALL
)
SELECT *, occupied_room_nights / available_room_nights AS occupancy_rate,
       occupied_room_nights / nullif(available_room_nights - unproven_nights, 0) AS proven_rate FROM counted"""

OCCUPANCY_BY_TENANT_SEGMENT_SQL = f"""WITH {interval_relations_sql()},
account AS (
    SELECT tenant_id FROM tenant_stays WHERE tenant_id IS NOT NULL
    GROUP BY tenant_id ORDER BY count(DISTINCT tenancy_id) DESC, tenant_id LIMIT 1
),
covered AS (
    SELECT d.calendar_date, d.property_id, d.property_name, d.city, d.room_id,
           coalesce(bool_or(t.tenant_id IS NOT DISTINCT FROM a.tenant_id) FILTER (WHERE t.room_id IS NOT NULL), false) AS own,
           coalesce(bool_or(t.tenant_id IS DISTINCT FROM a.tenant_id) FILTER (WHERE t.room_id IS NOT NULL), false) AS others
    FROM day_status d LEFT JOIN tenant_stays t
      ON d.room_id = t.room_id AND d.calendar_date >= t.check_in_date AND d.calendar_date < t.check_out_date
    LEFT JOIN account a ON true
    GROUP BY ALL
),
counted AS (
    SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS month, property_id, property_name, city,
           count(*) FILTER (WHERE own OR others) AS occupied_room_nights, count(*) FILTER (WHERE own AND NOT others) AS corporate_nights,
           count(*) FILTER (WHERE own AND others) AS shared_nights, count(*) FILTER (WHERE others AND NOT own) AS other_nights
    FROM covered GROUP BY ALL
)
SELECT *, corporate_nights / nullif(occupied_room_nights, 0) AS corporate_share FROM counted"""
