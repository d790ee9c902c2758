"""Maximal runs of occupied or vacant available nights per room.

A sweep over boundary events replaces the day grain: availability windows add
+1 at their first day and -1 the day after their last; stays add +1 at check-in
and -1 at check-out. Events are summed per (room group, date), then ordered per
room group, so each window partition holds one row per distinct boundary date.
Consecutive segments in the same state form one spell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.intervals import room_windows
from nightledger.operators.stays import boundary_events

SPELL_GROUP = ["property_id", "property_name", "city", "room_id"]


def room_state_segments(inventory: DataFrame, stays: DataFrame) -> DataFrame:
    """(group, seg_start, seg_end, state) with state 'occupied', 'vacant' or 'none'."""
    windows = room_windows(inventory).withColumn("day_after", F.date_add("last_day", 1))
    avail_events = windows.select(
        *SPELL_GROUP, F.explode(boundary_events("first_day", "day_after")).alias("e")
    ).select(*SPELL_GROUP, F.col("e.d").alias("d"), F.col("e.delta").alias("da"), F.lit(0).alias("ds"))
    s = stays.where(F.col("room_id").isNotNull())
    stay_events = (
        s.select("room_id", F.explode(boundary_events("check_in_date", "check_out_date")).alias("e"))
        .groupBy("room_id", F.col("e.d").alias("d"))
        .agg(F.sum("e.delta").alias("ds"))
    )
    groups = windows.select(*SPELL_GROUP).distinct()
    stay_events_g = stay_events.join(groups, "room_id", "inner").select(
        *SPELL_GROUP, "d", F.lit(0).alias("da"), "ds"
    )
    events = (
        avail_events.unionByName(stay_events_g)
        .groupBy(*SPELL_GROUP, "d")
        .agg(F.sum("da").alias("da"), F.sum("ds").alias("ds"))
    )
    w = Window.partitionBy(*[F.col(c) for c in SPELL_GROUP]).orderBy("d")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segs = events.select(
        *SPELL_GROUP,
        F.col("d").alias("seg_start"),
        F.lead("d").over(w).alias("seg_end"),
        F.sum("da").over(running).alias("avail_depth"),
        F.sum("ds").over(running).alias("stay_depth"),
    )
    state = (
        F.when((F.col("avail_depth") > 0) & (F.col("stay_depth") > 0), F.lit("occupied"))
        .when(F.col("avail_depth") > 0, F.lit("vacant"))
        .otherwise(F.lit("none"))
    )
    return segs.where(F.col("seg_end").isNotNull()).withColumn("state", state)


def spells(inventory: DataFrame, stays: DataFrame, occupied: bool) -> DataFrame:
    """Maximal runs of consecutive available nights that are all occupied (or all vacant)."""
    segs = room_state_segments(inventory, stays)
    w = Window.partitionBy(*[F.col(c) for c in SPELL_GROUP]).orderBy("seg_start")
    changed = (F.lag("state").over(w).isNull() | (F.lag("state").over(w) != F.col("state"))).cast("int")
    runs = segs.withColumn("run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wanted = "occupied" if occupied else "vacant"
    return (
        runs.where(F.col("state") == wanted)
        .groupBy(*SPELL_GROUP, "run")
        .agg(F.min("seg_start").alias("spell_start"), F.date_sub(F.max("seg_end"), 1).alias("spell_end"))
        .select(
            *SPELL_GROUP,
            "spell_start",
            "spell_end",
            (F.datediff("spell_end", "spell_start") + 1).cast("long").alias("nights"),
        )
    )


# Reference SQL (DuckDB dialect): runs found day by day over the day grain of
# ``intervals.INTERVAL_RELATIONS_SQL`` with the date-minus-row-number method.
def _spells_sql(occupied: bool) -> str:
    from nightledger.operators.intervals import INTERVAL_RELATIONS_SQL

    flag = "is_occupied" if occupied else "NOT is_occupied"
    return f"""WITH {INTERVAL_RELATIONS_SQL},
picked AS (
    SELECT property_id, property_name, city, room_id, calendar_date,
           calendar_date - CAST(row_number() OVER (PARTITION BY property_id, property_name, city, room_id
                                                   ORDER BY calendar_date) AS INTEGER) AS island
    FROM day_status WHERE {flag}
)
SELECT property_id, property_name, city, room_id, min(calendar_date) AS spell_start, max(calendar_date) AS spell_end,
       CAST(max(calendar_date) - min(calendar_date) + 1 AS BIGINT) AS nights
FROM picked GROUP BY property_id, property_name, city, room_id, island"""


OCCUPIED_SPELLS_SQL = _spells_sql(True)
VACANCY_SPELLS_SQL = _spells_sql(False)
