"""Stay and tenant analytics.

Two techniques keep hot keys (a corporate tenant with a tenth of all stays, a
room with a long history) from landing whole in one task:

* interval questions are answered by a sweep over *aggregated* boundary
  events: each stay adds +1 at its first night and -1 at its departure, events
  are summed per (key, date) map-side, and only then ordered per key. A key's
  window partition therefore holds at most one row per distinct calendar date,
  however many stays it has;
* pairwise questions (overlapping stays) are bucketed by (room, month) so only
  stays that share a month are compared, instead of all pairs of a room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Stay-length histogram buckets: (label, lowest nights, highest nights or None).
STAY_LENGTH_BUCKETS = [
    ("1-6", 1, 6),
    ("7-29", 7, 29),
    ("30-89", 30, 89),
    ("90-179", 90, 179),
    ("180-364", 180, 364),
    ("365+", 365, None),
]


def _nights() -> F.Column:
    return F.datediff("check_out_date", "check_in_date").cast("long")


def overlapping_tenancies(staged_tenancies: DataFrame) -> DataFrame:
    """Pairs of active stays in one room whose date ranges overlap, once per pair.

    No positive-length filter, so a zero-length stay strictly inside another is
    reported. Each stay is listed under the months from its check-in to its
    last possible overlap start (capped by the room's latest check-in), and a
    pair is emitted only in the month where its overlap starts, so each pair
    is found exactly once and only stays sharing a month are compared.
    """
    base = staged_tenancies.where(
        (F.col("status") == "active")
        & F.col("room_id").isNotNull()
        & F.col("check_in_date").isNotNull()
        & F.col("check_out_date").isNotNull()
    ).select("room_id", "tenancy_id", "check_in_date", "check_out_date")
    latest_in = base.groupBy("room_id").agg(F.max("check_in_date").alias("room_last_in"))
    spans = base.join(latest_in, "room_id").withColumn(
        "last_bucket_day",
        F.greatest(
            F.col("check_in_date"),
            F.least(F.date_sub(F.col("check_out_date"), 1), F.col("room_last_in")),
        ),
    )
    bucketed = spans.select(
        "room_id",
        "tenancy_id",
        "check_in_date",
        "check_out_date",
        F.explode(
            F.sequence(
                F.trunc("check_in_date", "month"), F.trunc("last_bucket_day", "month"), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("bucket"),
    )
    a = bucketed.alias("a")
    b = bucketed.alias("b")
    start = F.greatest(F.col("a.check_in_date"), F.col("b.check_in_date"))
    pairs = a.join(
        b,
        (F.col("a.room_id") == F.col("b.room_id"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.tenancy_id") < F.col("b.tenancy_id"))
        & (F.col("a.check_in_date") < F.col("b.check_out_date"))
        & (F.col("b.check_in_date") < F.col("a.check_out_date"))
        & (F.trunc(start, "month") == F.col("a.bucket")),
        "inner",
    )
    return pairs.select(
        F.col("a.room_id").alias("room_id"),
        F.col("a.tenancy_id").alias("tenancy_id_a"),
        F.col("b.tenancy_id").alias("tenancy_id_b"),
        start.alias("overlap_start"),
        F.least(F.col("a.check_out_date"), F.col("b.check_out_date")).alias("overlap_end_exclusive"),
    ).orderBy("room_id", "overlap_start", "tenancy_id_a", "tenancy_id_b", "overlap_end_exclusive")


def stay_length_distribution(stays: DataFrame) -> DataFrame:
    """Histogram of active stay lengths in fixed buckets, with each bucket's share."""
    n = _nights()
    bucket = None
    for label, lo, hi in STAY_LENGTH_BUCKETS:
        cond = (n >= lo) if hi is None else n.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    counted = stays.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("stays"))
    # At most six rows remain, so a global window over them is tiny.
    total = F.sum("stays").over(Window.partitionBy())
    return counted.where(F.col("bucket").isNotNull()).select(
        "bucket", "stays", (F.col("stays") / total).cast("double").alias("share")
    )


def room_properties(staged_rooms: DataFrame) -> DataFrame:
    """Distinct (room_id, property_id) pairs with both ids set."""
    return (
        staged_rooms.where(F.col("room_id").isNotNull() & F.col("property_id").isNotNull())
        .select("room_id", "property_id")
        .distinct()
    )


def stays_by_property(stays: DataFrame, staged_rooms: DataFrame) -> DataFrame:
    """Each distinct stay once under every property a room row names."""
    return stays.where(F.col("room_id").isNotNull()).join(room_properties(staged_rooms), "room_id", "inner")


def median_stay_length_by_property(stays: DataFrame, staged_rooms: DataFrame) -> DataFrame:
    """Exact median and mean stay length per property.

    Spark's exact ``percentile`` keeps one counter per distinct value and
    merges partial buffers, so memory follows the number of distinct lengths,
    not the number of stays in a large property.
    """
    return (
        stays_by_property(stays, staged_rooms)
        .withColumn("nights", _nights())
        .groupBy("property_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.percentile(F.col("nights"), F.lit(0.5)).cast("double").alias("median_nights"),
            F.avg("nights").cast("double").alias("mean_nights"),
        )
    )


def approx_stay_length_quantiles(stays: DataFrame, staged_rooms: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile stay length per property.

    ``percentile_approx`` returns observed values with rank error 1/accuracy.
    """
    q = F.percentile_approx(F.col("nights"), [0.5, 0.9, 0.99], accuracy)
    return (
        stays_by_property(stays, staged_rooms)
        .withColumn("nights", _nights())
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select(
            "property_id",
            "stays",
            F.col("q")[0].cast("long").alias("p50_nights"),
            F.col("q")[1].cast("long").alias("p90_nights"),
            F.col("q")[2].cast("long").alias("p99_nights"),
        )
    )


def turnover_gaps(stays: DataFrame) -> DataFrame:
    """Per room: stays, same-day turnovers, overlaps and idle nights between consecutive stays.

    Consecutive means adjacent in (check-in, check-out) order within the room.
    The order is cut into (room, check-in month) buckets: gaps inside a bucket
    come from a window over that bucket, and the gap across each bucket boundary
    from the bucket's last stay and the next non-empty bucket's first. Every
    window partition is one room-month or one room's list of months, so a room
    with a very long history never lands whole in one task.
    """
    s = stays.where(F.col("room_id").isNotNull()).withColumn("bucket", F.trunc("check_in_date", "month"))
    inside = Window.partitionBy("room_id", "bucket").orderBy("check_in_date", "check_out_date")
    within = s.select(
        "room_id",
        F.datediff(F.lead("check_in_date").over(inside), F.col("check_out_date")).alias("gap"),
    ).where(F.col("gap").isNotNull())
    ends = s.groupBy("room_id", "bucket").agg(
        F.min(F.struct("check_in_date", "check_out_date")).alias("first"),
        F.max(F.struct("check_in_date", "check_out_date")).alias("last"),
        F.count(F.lit(1)).alias("stays"),
    )
    across_buckets = Window.partitionBy("room_id").orderBy("bucket")
    across = ends.select(
        "room_id",
        F.datediff(F.lead("first.check_in_date").over(across_buckets), F.col("last.check_out_date")).alias("gap"),
    ).where(F.col("gap").isNotNull())
    gaps = within.unionByName(across).groupBy("room_id").agg(
        F.count_if(F.col("gap") == 0).cast("long").alias("same_day_turnovers"),
        F.count_if(F.col("gap") < 0).cast("long").alias("overlaps"),
        F.coalesce(F.sum(F.when(F.col("gap") > 0, F.col("gap"))), F.lit(0)).cast("long").alias("idle_nights"),
    )
    counts = ends.groupBy("room_id").agg(F.sum("stays").cast("long").alias("stays"))
    return counts.join(gaps, "room_id", "left").select(
        "room_id",
        "stays",
        F.coalesce("same_day_turnovers", F.lit(0).cast("long")).alias("same_day_turnovers"),
        F.coalesce("overlaps", F.lit(0).cast("long")).alias("overlaps"),
        F.coalesce("idle_nights", F.lit(0).cast("long")).alias("idle_nights"),
    )


def monthly_movements(stays: DataFrame, staged_rooms: DataFrame) -> DataFrame:
    """Check-ins and check-outs of active stays per property and month."""
    s = stays_by_property(stays, staged_rooms)
    moves = F.array(
        F.struct(F.trunc("check_in_date", "month").alias("month"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.trunc("check_out_date", "month").alias("month"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )
    return (
        s.select("property_id", F.explode(moves).alias("m"))
        .groupBy(F.col("m.month").alias("month"), "property_id")
        .agg(F.sum("m.i").cast("long").alias("check_ins"), F.sum("m.o").cast("long").alias("check_outs"))
    )


def tenant_stay_history(tenant_stays: DataFrame) -> DataFrame:
    """Per tenant: distinct stays, nights over distinct tuples, first check-in, last check-out."""
    return (
        tenant_stays.where(F.col("tenant_id").isNotNull())
        .groupBy("tenant_id")
        .agg(
            F.count_distinct("tenancy_id").alias("stays"),
            F.sum(_nights()).alias("nights"),
            F.min("check_in_date").alias("first_check_in"),
            F.max("check_out_date").alias("last_check_out"),
        )
    )


def boundary_events(start: str, end: str) -> F.Column:
    """The two sweep events of a half-open interval: +1 at its start, -1 at its end.

    Exploding this array reads each interval once, where a union of two
    projections would scan and de-duplicate the input twice.
    """
    return F.array(
        F.struct(F.col(start).alias("d"), F.lit(1).alias("delta")),
        F.struct(F.col(end).alias("d"), F.lit(-1).alias("delta")),
    )


def coverage_segments(intervals: DataFrame, key: str) -> DataFrame:
    """Sweep over half-open [check_in_date, check_out_date) intervals per ``key``.

    Returns (key, seg_start, seg_end, depth): consecutive segments between
    distinct boundary dates with the number of intervals covering them.
    Boundary events are summed per (key, date) before the window, so a key's
    window partition is bounded by its distinct dates.
    """
    events = (
        intervals.select(key, F.explode(boundary_events("check_in_date", "check_out_date")).alias("e"))
        .groupBy(key, F.col("e.d").alias("d"))
        .agg(F.sum("e.delta").alias("delta"))
    )
    w = Window.partitionBy(key).orderBy("d")
    return events.select(
        key,
        F.col("d").alias("seg_start"),
        F.lead("d").over(w).alias("seg_end"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("depth"),
    ).where(F.col("seg_end").isNotNull())


def tenant_concurrency(tenant_stays: DataFrame) -> DataFrame:
    """Per tenant: the most stays held on one night and the nights with two or more."""
    segs = coverage_segments(tenant_stays.where(F.col("tenant_id").isNotNull()), "tenant_id")
    length = F.datediff("seg_end", "seg_start").cast("long")
    return segs.groupBy("tenant_id").agg(
        F.max("depth").cast("long").alias("max_concurrent_stays"),
        F.coalesce(F.sum(F.when(F.col("depth") >= 2, length)), F.lit(0)).cast("long").alias("overlap_nights"),
    )


def repeat_tenants_across_properties(tenant_stays: DataFrame, staged_rooms: DataFrame) -> DataFrame:
    """Tenants whose active stays reach rooms of two or more properties."""
    t = tenant_stays.where(F.col("tenant_id").isNotNull())
    per_tenant_props = (
        t.join(room_properties(staged_rooms), "room_id", "inner")
        .select("tenant_id", "property_id")
        .distinct()
        .groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("properties"))
        .where(F.col("properties") >= 2)
    )
    stays = t.select("tenant_id", "tenancy_id").distinct().groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("stays")
    )
    return per_tenant_props.join(stays, "tenant_id", "inner").select("tenant_id", "properties", "stays")


def tenant_nights(tenant_stays: DataFrame) -> DataFrame:
    return tenant_stays.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(
        F.sum(_nights()).alias("nights")
    )


def heavy_tenants_by_nights(tenant_stays: DataFrame, share: float = 0.0075) -> DataFrame:
    """Tenants holding more than ``share`` of all stayed nights, with their nights.

    Per-tenant sums are combined map-side before the shuffle, so the reduce
    side sees one partial sum per tenant and task. The total is a one-row
    aggregate joined back by broadcast.
    """
    per_tenant = tenant_nights(tenant_stays).withColumn("__one", F.lit(1))
    # A global aggregate is exactly one row: a broadcast of proven size.
    total = per_tenant.agg(F.sum("nights").alias("w")).withColumn("__one", F.lit(1))
    return (
        per_tenant.join(F.broadcast(total), "__one", "inner")
        .where(F.col("nights") > F.col("w") * F.lit(share))
        .select("tenant_id", F.col("nights").cast("long").alias("approx_nights"))
    )


def tenancy_quarantine(staged_tenancies: DataFrame, staged_rooms: DataFrame) -> DataFrame:
    """Staged stays that cannot be trusted, each with its first failing reason."""
    known = staged_rooms.where(F.col("room_id").isNotNull()).select(F.col("room_id").alias("__known")).distinct()
    t = staged_tenancies.join(known, F.col("room_id") == F.col("__known"), "left")
    reason = (
        F.when(F.col("room_id").isNull(), F.lit("missing_room_id"))
        .when(F.col("__known").isNull(), F.lit("orphan_room"))
        .when(F.col("status").isNull() | ~F.col("status").isin("active", "cancelled"), F.lit("bad_status"))
        .when(F.col("check_in_date").isNull() | F.col("check_out_date").isNull(), F.lit("missing_dates"))
        .when(F.col("check_out_date") <= F.col("check_in_date"), F.lit("non_positive_length"))
    )
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("__known")


# Reference SQL (DuckDB dialect) over the relations of
# ``intervals.INTERVAL_RELATIONS_SQL``: brute-force statements of the same
# results (all pairs per room, day-by-day sweeps); the tests compare with them.
def _sql(body: str) -> str:
    from nightledger.operators.intervals import INTERVAL_RELATIONS_SQL

    return f"WITH {INTERVAL_RELATIONS_SQL}{body}"


_ROOM_PROPERTIES = """,
room_properties AS (
    SELECT DISTINCT room_id, property_id FROM stg_rooms WHERE room_id IS NOT NULL AND property_id IS NOT NULL
),
property_stays AS (
    SELECT s.*, rp.property_id FROM stays s JOIN room_properties rp ON s.room_id = rp.room_id
)"""

OVERLAPPING_TENANCIES_SQL = _sql(""",
active AS (
    SELECT * FROM stg_tenancies WHERE status = 'active' AND room_id IS NOT NULL
      AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
)
SELECT a.room_id, a.tenancy_id AS tenancy_id_a, b.tenancy_id AS tenancy_id_b,
       greatest(a.check_in_date, b.check_in_date) AS overlap_start,
       least(a.check_out_date, b.check_out_date) AS overlap_end_exclusive
FROM active a JOIN active b
  ON a.room_id = b.room_id AND a.tenancy_id < b.tenancy_id
 AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
ORDER BY room_id, overlap_start, tenancy_id_a, tenancy_id_b, overlap_end_exclusive""")

STAY_LENGTH_DISTRIBUTION_SQL = _sql(""",
bucketed AS (
    SELECT CASE WHEN n BETWEEN 1 AND 6 THEN '1-6' WHEN n BETWEEN 7 AND 29 THEN '7-29'
                WHEN n BETWEEN 30 AND 89 THEN '30-89' WHEN n BETWEEN 90 AND 179 THEN '90-179'
                WHEN n BETWEEN 180 AND 364 THEN '180-364' WHEN n >= 365 THEN '365+' END AS bucket
    FROM (SELECT check_out_date - check_in_date AS n FROM stays)
)
SELECT bucket, count(*) AS stays, count(*) / sum(count(*)) OVER () AS share
FROM bucketed WHERE bucket IS NOT NULL GROUP BY bucket""")

MEDIAN_STAY_LENGTH_BY_PROPERTY_SQL = _sql(_ROOM_PROPERTIES + """
SELECT property_id, count(*) AS stays,
       CAST(median(check_out_date - check_in_date) AS DOUBLE) AS median_nights,
       avg(check_out_date - check_in_date) AS mean_nights
FROM property_stays GROUP BY property_id""")

TURNOVER_GAPS_SQL = _sql(""",
ordered AS (
    SELECT room_id, check_out_date,
           lead(check_in_date) OVER (PARTITION BY room_id ORDER BY check_in_date, check_out_date) - check_out_date AS gap
    FROM stays WHERE room_id IS NOT NULL
)
SELECT room_id, count(*) AS stays,
       CAST(count(*) FILTER (WHERE gap = 0) AS BIGINT) AS same_day_turnovers,
       CAST(count(*) FILTER (WHERE gap < 0) AS BIGINT) AS overlaps,
       CAST(coalesce(sum(gap) FILTER (WHERE gap > 0), 0) AS BIGINT) AS idle_nights
FROM ordered GROUP BY room_id""")

MONTHLY_MOVEMENTS_SQL = _sql(_ROOM_PROPERTIES + """,
moves AS (
    SELECT CAST(date_trunc('month', check_in_date) AS DATE) AS month, property_id, 1 AS i, 0 AS o FROM property_stays
    UNION ALL
    SELECT CAST(date_trunc('month', check_out_date) AS DATE), property_id, 0, 1 FROM property_stays
)
SELECT month, property_id, CAST(sum(i) AS BIGINT) AS check_ins, CAST(sum(o) AS BIGINT) AS check_outs
FROM moves GROUP BY ALL""")

TENANT_STAY_HISTORY_SQL = _sql("""
SELECT tenant_id, count(DISTINCT tenancy_id) AS stays,
       CAST(sum(check_out_date - check_in_date) AS BIGINT) AS nights,
       min(check_in_date) AS first_check_in, max(check_out_date) AS last_check_out
FROM tenant_stays WHERE tenant_id IS NOT NULL GROUP BY tenant_id""")

TENANT_CONCURRENCY_SQL = _sql(""",
events AS (
    SELECT tenant_id, d, sum(delta) AS delta FROM (
        SELECT tenant_id, check_in_date AS d, 1 AS delta FROM tenant_stays WHERE tenant_id IS NOT NULL
        UNION ALL
        SELECT tenant_id, check_out_date, -1 FROM tenant_stays WHERE tenant_id IS NOT NULL
    ) GROUP BY ALL
),
segments AS (
    SELECT tenant_id, d, lead(d) OVER (PARTITION BY tenant_id ORDER BY d) AS next_d,
           sum(delta) OVER (PARTITION BY tenant_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS depth
    FROM events
)
SELECT tenant_id, CAST(max(depth) AS BIGINT) AS max_concurrent_stays,
       CAST(coalesce(sum(next_d - d) FILTER (WHERE depth >= 2), 0) AS BIGINT) AS overlap_nights
FROM segments WHERE next_d IS NOT NULL GROUP BY tenant_id""")

REPEAT_TENANTS_ACROSS_PROPERTIES_SQL = _sql(_ROOM_PROPERTIES + """
,
reach AS (
    SELECT t.tenant_id, count(DISTINCT rp.property_id) AS properties
    FROM tenant_stays t JOIN room_properties rp ON t.room_id = rp.room_id
    WHERE t.tenant_id IS NOT NULL
    GROUP BY t.tenant_id HAVING count(DISTINCT rp.property_id) >= 2
)
SELECT r.tenant_id, r.properties, count(DISTINCT t.tenancy_id) AS stays
FROM reach r JOIN tenant_stays t ON t.tenant_id = r.tenant_id
GROUP BY r.tenant_id, r.properties""")

TENANCY_QUARANTINE_SQL = _sql("""
SELECT t.*, CASE
    WHEN t.room_id IS NULL THEN 'missing_room_id'
    WHEN NOT EXISTS (SELECT 1 FROM stg_rooms r WHERE r.room_id = t.room_id) THEN 'orphan_room'
    WHEN t.status IS NULL OR t.status NOT IN ('active', 'cancelled') THEN 'bad_status'
    WHEN t.check_in_date IS NULL OR t.check_out_date IS NULL THEN 'missing_dates'
    WHEN t.check_out_date <= t.check_in_date THEN 'non_positive_length' END AS reason
FROM stg_tenancies t
WHERE t.room_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_rooms r WHERE r.room_id = t.room_id)
   OR t.status IS NULL OR t.status NOT IN ('active', 'cancelled')
   OR t.check_in_date IS NULL OR t.check_out_date IS NULL OR t.check_out_date <= t.check_in_date""")
