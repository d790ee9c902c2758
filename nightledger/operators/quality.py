"""Data-quality checks.

Each check is a DataFrame of violations: empty means the check passes. The
generic checks take column names, so they apply to any relation. ``run_checks``
reduces the project's 22 checks to one small table with a single scan per
relation for all row-level checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.occupancy import MART_COLUMNS

ACCEPTED_STATUSES = ["active", "cancelled"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts (value, n_records)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (a left anti join).

    The parent side is reduced to its distinct keys first, so it is small even
    when parent rows repeat.
    """
    parents = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("__parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-NULL values outside the accepted list, with counts (value, n_records)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def rate_out_of_range(mart: DataFrame) -> DataFrame:
    """Mart rows with a rate below 0 or above 1; a NULL rate passes."""
    return mart.where((F.col("occupancy_rate") < 0) | (F.col("occupancy_rate") > 1))


def occupied_exceeds_available(mart: DataFrame) -> DataFrame:
    """Mart rows claiming more occupied than available nights."""
    return mart.where(F.col("occupied_room_nights") > F.col("available_room_nights"))


def actual_month_bounds(mart: DataFrame) -> DataFrame:
    """First and last month present in the mart; one row, NULLs when empty."""
    return mart.agg(F.min("month").alias("actual_min_month"), F.max("month").alias("actual_max_month"))


def period_coverage(expected: DataFrame, actual: DataFrame, strict: bool = False) -> DataFrame:
    """The combined bounds row when the mart's first or last month differs from expected.

    Both inputs are single-row aggregates; they are stacked and folded into one
    row by a global aggregate, with no join. By default a comparison with NULL
    is no difference, so an empty mart passes; ``strict`` compares NULLs too.
    """
    cols = ["expected_min_month", "expected_max_month", "actual_min_month", "actual_max_month"]
    stacked = expected.select(
        "expected_min_month", "expected_max_month",
        F.lit(None).cast("date").alias("actual_min_month"), F.lit(None).cast("date").alias("actual_max_month"),
    ).unionByName(
        actual.select(
            F.lit(None).cast("date").alias("expected_min_month"), F.lit(None).cast("date").alias("expected_max_month"),
            "actual_min_month", "actual_max_month",
        )
    )
    both = stacked.agg(*[F.max(c).alias(c) for c in cols])
    if strict:
        differs = ~F.col("actual_min_month").eqNullSafe(F.col("expected_min_month")) | ~F.col(
            "actual_max_month"
        ).eqNullSafe(F.col("expected_max_month"))
    else:
        differs = (F.col("actual_min_month") != F.col("expected_min_month")) | (
            F.col("actual_max_month") != F.col("expected_max_month")
        )
    return both.where(F.coalesce(differs, F.lit(False))).select(
        "expected_min_month", "expected_max_month", "actual_min_month", "actual_max_month"
    )


def accounting_identity(mart: DataFrame) -> DataFrame:
    """Mart rows where available != occupied + vacant or the rate is out of range."""
    balance = F.col("available_room_nights") - F.col("occupied_room_nights") - F.col("vacant_room_nights")
    bad = (balance != 0) | (F.col("occupancy_rate") < 0) | (F.col("occupancy_rate") > 1)
    return (
        mart.where(F.coalesce(bad, F.lit(False)))
        .select(*[c for c in MART_COLUMNS if c != "city"], balance.alias("balance"))
        .orderBy(F.col("month"), F.col("property_id").asc_nulls_first(), F.col("property_name").asc_nulls_first())
    )


MART_REQUIRED = ["month", "property_id", "available_room_nights", "occupied_room_nights", "occupancy_rate"]


def mart_null_fields(mart: DataFrame) -> DataFrame:
    """One row per (mart row, required column that is NULL)."""
    flagged = mart.select(
        "month",
        "property_id",
        F.explode(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in MART_REQUIRED])
        ).alias("column_name"),
    )
    return flagged.where(F.col("column_name").isNotNull()).select("column_name", "month", "property_id")


# (relation, column) pairs checked for NULL in staging, in report order.
STAGING_NOT_NULL = [
    ("stg_properties", "property_id"),
    ("stg_properties", "lease_start_date"),
    ("stg_properties", "lease_end_date"),
    ("stg_rooms", "room_id"),
    ("stg_rooms", "property_id"),
    ("stg_tenancies", "tenancy_id"),
    ("stg_tenancies", "room_id"),
    ("stg_tenancies", "status"),
]
PRIMARY_KEYS = {"stg_properties": "property_id", "stg_rooms": "room_id", "stg_tenancies": "tenancy_id"}


def null_required_fields(staged: dict[str, DataFrame]) -> DataFrame:
    """One row per (staging not-null check, failing row) with the row's own id."""
    parts = []
    for relation in ("stg_properties", "stg_rooms", "stg_tenancies"):
        cols = [c for rel, c in STAGING_NOT_NULL if rel == relation]
        df = staged[relation]
        flagged = df.select(
            F.col(PRIMARY_KEYS[relation]).alias("record_id"),
            F.explode(
                F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null_{relation}_{c}")) for c in cols])
            ).alias("check_name"),
        )
        parts.append(flagged.where(F.col("check_name").isNotNull()).select("check_name", "record_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_keys(staged: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values seen in more than one staged row, per relation."""
    parts = []
    for relation, key in PRIMARY_KEYS.items():
        parts.append(
            check_unique(staged[relation], key).select(
                F.lit(relation).alias("relation"), F.col("value").alias("key_value"), "n_records"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_references(staged: dict[str, DataFrame]) -> DataFrame:
    """Rooms pointing to no property and stays pointing to no room."""
    rooms = check_relationships(staged["stg_rooms"], "property_id", staged["stg_properties"], "property_id")
    stays = check_relationships(staged["stg_tenancies"], "room_id", staged["stg_rooms"], "room_id")
    return rooms.select(
        F.lit("stg_rooms").alias("relation"), F.col("room_id").alias("record_id"),
        F.col("property_id").alias("missing_key"),
    ).unionByName(
        stays.select(
            F.lit("stg_tenancies").alias("relation"), F.col("tenancy_id").alias("record_id"),
            F.col("room_id").alias("missing_key"),
        )
    )


def unexpected_status_values(staged_tenancies: DataFrame) -> DataFrame:
    """Normalized status values other than active and cancelled, with counts."""
    return check_accepted_values(staged_tenancies, "status", ACCEPTED_STATUSES).select(
        F.col("value").alias("status"), "n_records"
    )


CHECK_NAMES = [
    "not_null_stg_properties_property_id",
    "not_null_stg_properties_lease_start_date",
    "not_null_stg_properties_lease_end_date",
    "unique_stg_properties_property_id",
    "not_null_stg_rooms_room_id",
    "unique_stg_rooms_room_id",
    "not_null_stg_rooms_property_id",
    "relationships_stg_rooms_property_id",
    "not_null_stg_tenancies_tenancy_id",
    "unique_stg_tenancies_tenancy_id",
    "not_null_stg_tenancies_room_id",
    "relationships_stg_tenancies_room_id",
    "not_null_stg_tenancies_status",
    "accepted_values_stg_tenancies_status",
    "not_null_mart_month",
    "not_null_mart_property_id",
    "not_null_mart_available_room_nights",
    "not_null_mart_occupied_room_nights",
    "not_null_mart_occupancy_rate",
    "assert_occupancy_rate_in_range",
    "assert_occupied_not_greater_than_available",
    "assert_mart_covers_availability_period",
]


def _counts_row(df: DataFrame, named: dict[str, F.Column]) -> DataFrame:
    """One scan of ``df`` giving one (check_name, failures) row per named predicate."""
    wide = df.agg(*[F.count_if(pred).cast("long").alias(name) for name, pred in named.items()])
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failures")) for n in named])
        ).alias("c")
    ).select("c.check_name", "c.failures")


def _count_of(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures"
    )


def mart_measures() -> list[Column]:
    """Aggregates of the mart that its checks need: failing rows of each check, and the first and last month."""
    failing = {f"not_null_mart_{c}": F.col(c).isNull() for c in MART_REQUIRED} | {
        "assert_occupancy_rate_in_range": (F.col("occupancy_rate") < 0) | (F.col("occupancy_rate") > 1),
        "assert_occupied_not_greater_than_available": F.col("occupied_room_nights") > F.col("available_room_nights"),
    }
    bounds = {"actual_min_month": F.min("month"), "actual_max_month": F.max("month")}
    return [F.count_if(p).cast("long").alias(n) for n, p in failing.items()] + [b.cast("string").alias(n) for n, b in bounds.items()]


def _mart_checks(measured: DataFrame, expected_bounds: DataFrame, strict: bool) -> DataFrame:
    """The mart's checks from the one row of ``mart_measures``."""
    counted = [c for c in measured.columns if not c.startswith("actual_")]
    stacked = measured.unionByName(expected_bounds.select(*(F.col(c).cast("string").alias(c) for c in expected_bounds.columns)), allowMissingColumns=True)
    both = stacked.agg(*(F.max(c).alias(c) for c in stacked.columns))
    sides = [(F.col(f"actual_{m}_month"), F.col(f"expected_{m}_month")) for m in ("min", "max")]
    differs = [~a.eqNullSafe(b) if strict else F.coalesce(a != b, F.lit(False)) for a, b in sides]
    failures = {c: F.col(c) for c in counted} | {"assert_mart_covers_availability_period": (differs[0] | differs[1]).cast("long")}
    rows = F.array(*(F.struct(F.lit(n).alias("check_name"), f.alias("failures")) for n, f in failures.items()))
    return both.select(F.inline(rows))


def run_checks(staged: dict[str, DataFrame], mart: DataFrame, expected_bounds: DataFrame, strict: bool = False,
               measured: DataFrame | None = None) -> DataFrame:
    """The 22 checks over staging and the mart: (check_name, failures, passed).

    Row-level checks share one aggregate per relation; the key, reference and
    value checks are grouped counts; the coverage check compares two one-row
    aggregates. The result is 22 rows in a fixed order. ``measured`` is the row of
    ``mart_measures`` if it was taken already; the mart is not read then.
    """
    props, rooms, stays = staged["stg_properties"], staged["stg_rooms"], staged["stg_tenancies"]
    parts = [
        _counts_row(props, {f"not_null_stg_properties_{c}": F.col(c).isNull()
                            for c in ("property_id", "lease_start_date", "lease_end_date")}),
        _count_of(check_unique(props, "property_id"), "unique_stg_properties_property_id"),
        _counts_row(rooms, {f"not_null_stg_rooms_{c}": F.col(c).isNull() for c in ("room_id", "property_id")}),
        _count_of(check_unique(rooms, "room_id"), "unique_stg_rooms_room_id"),
        _count_of(check_relationships(rooms, "property_id", props, "property_id"),
                  "relationships_stg_rooms_property_id"),
        _counts_row(stays, {f"not_null_stg_tenancies_{c}": F.col(c).isNull()
                            for c in ("tenancy_id", "room_id", "status")}),
        _count_of(check_unique(stays, "tenancy_id"), "unique_stg_tenancies_tenancy_id"),
        _count_of(check_relationships(stays, "room_id", rooms, "room_id"), "relationships_stg_tenancies_room_id"),
        _count_of(check_accepted_values(stays, "status", ACCEPTED_STATUSES), "accepted_values_stg_tenancies_status"),
        _mart_checks(mart.agg(*mart_measures()) if measured is None else measured, expected_bounds, strict),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = F.array_position(F.array(*[F.lit(n) for n in CHECK_NAMES]), F.col("check_name"))
    return (
        out.withColumn("failures", F.coalesce(F.col("failures"), F.lit(0).cast("long")))
        .withColumn("passed", F.col("failures") == 0)
        .orderBy(order)
    )


# Reference SQL (DuckDB dialect) for the checks, over the relations of
# ``intervals.INTERVAL_RELATIONS_SQL``; the tests compare the jobs with it.
def _sql(body: str) -> str:
    from nightledger.operators.intervals import INTERVAL_RELATIONS_SQL

    return f"WITH {INTERVAL_RELATIONS_SQL}{body}"


_CHECK_COUNTS = """,
expected AS (
    SELECT CAST(date_trunc('month', min(lease_start_date)) AS DATE) AS expected_min_month,
           CAST(date_trunc('month', max(last_available_date)) AS DATE) AS expected_max_month FROM windows
),
actual AS (SELECT min(month) AS actual_min_month, max(month) AS actual_max_month FROM mart),
coverage AS (
    SELECT * FROM expected, actual
    WHERE coalesce(actual_min_month <> expected_min_month OR actual_max_month <> expected_max_month, false)
),
counts(check_name, failures, pos) AS (
    SELECT 'not_null_stg_properties_property_id', count(*) FILTER (WHERE property_id IS NULL), 1 FROM stg_properties
    UNION ALL SELECT 'not_null_stg_properties_lease_start_date', count(*) FILTER (WHERE lease_start_date IS NULL), 2 FROM stg_properties
    UNION ALL SELECT 'not_null_stg_properties_lease_end_date', count(*) FILTER (WHERE lease_end_date IS NULL), 3 FROM stg_properties
    UNION ALL SELECT 'unique_stg_properties_property_id', count(*), 4 FROM
        (SELECT property_id FROM stg_properties WHERE property_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_stg_rooms_room_id', count(*) FILTER (WHERE room_id IS NULL), 5 FROM stg_rooms
    UNION ALL SELECT 'unique_stg_rooms_room_id', count(*), 6 FROM
        (SELECT room_id FROM stg_rooms WHERE room_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_stg_rooms_property_id', count(*) FILTER (WHERE property_id IS NULL), 7 FROM stg_rooms
    UNION ALL SELECT 'relationships_stg_rooms_property_id', count(*), 8 FROM stg_rooms r
        WHERE r.property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_properties p WHERE p.property_id = r.property_id)
    UNION ALL SELECT 'not_null_stg_tenancies_tenancy_id', count(*) FILTER (WHERE tenancy_id IS NULL), 9 FROM stg_tenancies
    UNION ALL SELECT 'unique_stg_tenancies_tenancy_id', count(*), 10 FROM
        (SELECT tenancy_id FROM stg_tenancies WHERE tenancy_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_stg_tenancies_room_id', count(*) FILTER (WHERE room_id IS NULL), 11 FROM stg_tenancies
    UNION ALL SELECT 'relationships_stg_tenancies_room_id', count(*), 12 FROM stg_tenancies t
        WHERE t.room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_rooms r WHERE r.room_id = t.room_id)
    UNION ALL SELECT 'not_null_stg_tenancies_status', count(*) FILTER (WHERE status IS NULL), 13 FROM stg_tenancies
    UNION ALL SELECT 'accepted_values_stg_tenancies_status', count(DISTINCT status), 14 FROM stg_tenancies
        WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled')
    UNION ALL SELECT 'not_null_mart_month', count(*) FILTER (WHERE month IS NULL), 15 FROM mart
    UNION ALL SELECT 'not_null_mart_property_id', count(*) FILTER (WHERE property_id IS NULL), 16 FROM mart
    UNION ALL SELECT 'not_null_mart_available_room_nights', count(*) FILTER (WHERE available_room_nights IS NULL), 17 FROM mart
    UNION ALL SELECT 'not_null_mart_occupied_room_nights', count(*) FILTER (WHERE occupied_room_nights IS NULL), 18 FROM mart
    UNION ALL SELECT 'not_null_mart_occupancy_rate', count(*) FILTER (WHERE occupancy_rate IS NULL), 19 FROM mart
    UNION ALL SELECT 'assert_occupancy_rate_in_range', count(*) FILTER (WHERE occupancy_rate < 0 OR occupancy_rate > 1), 20 FROM mart
    UNION ALL SELECT 'assert_occupied_not_greater_than_available',
        count(*) FILTER (WHERE occupied_room_nights > available_room_nights), 21 FROM mart
    UNION ALL SELECT 'assert_mart_covers_availability_period', CASE WHEN count(*) > 0 THEN 1 ELSE 0 END, 22 FROM coverage
)"""

RUN_CHECKS_SQL = _sql(_CHECK_COUNTS + """
SELECT check_name, CAST(coalesce(failures, 0) AS BIGINT) AS failures, coalesce(failures, 0) = 0 AS passed
FROM counts ORDER BY pos""")

NULL_REQUIRED_FIELDS_SQL = _sql("""
SELECT 'not_null_stg_properties_property_id' AS check_name, property_id AS record_id FROM stg_properties WHERE property_id IS NULL
UNION ALL SELECT 'not_null_stg_properties_lease_start_date', property_id FROM stg_properties WHERE lease_start_date IS NULL
UNION ALL SELECT 'not_null_stg_properties_lease_end_date', property_id FROM stg_properties WHERE lease_end_date IS NULL
UNION ALL SELECT 'not_null_stg_rooms_room_id', room_id FROM stg_rooms WHERE room_id IS NULL
UNION ALL SELECT 'not_null_stg_rooms_property_id', room_id FROM stg_rooms WHERE property_id IS NULL
UNION ALL SELECT 'not_null_stg_tenancies_tenancy_id', tenancy_id FROM stg_tenancies WHERE tenancy_id IS NULL
UNION ALL SELECT 'not_null_stg_tenancies_room_id', tenancy_id FROM stg_tenancies WHERE room_id IS NULL
UNION ALL SELECT 'not_null_stg_tenancies_status', tenancy_id FROM stg_tenancies WHERE status IS NULL""")

DUPLICATE_KEYS_SQL = _sql("""
SELECT 'stg_properties' AS relation, property_id AS key_value, count(*) AS n_records FROM stg_properties
    WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1
UNION ALL SELECT 'stg_rooms', room_id, count(*) FROM stg_rooms WHERE room_id IS NOT NULL GROUP BY room_id HAVING count(*) > 1
UNION ALL SELECT 'stg_tenancies', tenancy_id, count(*) FROM stg_tenancies
    WHERE tenancy_id IS NOT NULL GROUP BY tenancy_id HAVING count(*) > 1""")

ORPHAN_REFERENCES_SQL = _sql("""
SELECT 'stg_rooms' AS relation, room_id AS record_id, property_id AS missing_key FROM stg_rooms r
    WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_properties p WHERE p.property_id = r.property_id)
UNION ALL SELECT 'stg_tenancies', tenancy_id, room_id FROM stg_tenancies t
    WHERE room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_rooms r WHERE r.room_id = t.room_id)""")

UNEXPECTED_STATUS_VALUES_SQL = _sql("""
SELECT status, count(*) AS n_records FROM stg_tenancies
WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled') GROUP BY status""")

RATE_OUT_OF_RANGE_SQL = _sql(" SELECT * FROM mart WHERE occupancy_rate < 0 OR occupancy_rate > 1")
OCCUPIED_EXCEEDS_AVAILABLE_SQL = _sql(" SELECT * FROM mart WHERE occupied_room_nights > available_room_nights")
PERIOD_COVERAGE_SQL = _sql(_CHECK_COUNTS + " SELECT * FROM coverage")
ACCOUNTING_IDENTITY_SQL = _sql("""
SELECT month, property_id, property_name, available_room_nights, occupied_room_nights, vacant_room_nights,
       occupancy_rate, available_room_nights - occupied_room_nights - vacant_room_nights AS balance
FROM mart
WHERE coalesce(available_room_nights <> occupied_room_nights + vacant_room_nights
               OR occupancy_rate < 0 OR occupancy_rate > 1, false)
ORDER BY month, property_id NULLS FIRST, property_name NULLS FIRST""")
MART_NULL_FIELDS_SQL = _sql("""
SELECT c.column_name, m.month, m.property_id
FROM mart m, (VALUES ('month'), ('property_id'), ('available_room_nights'), ('occupied_room_nights'),
                     ('occupancy_rate')) c(column_name)
WHERE (c.column_name = 'month' AND m.month IS NULL) OR (c.column_name = 'property_id' AND m.property_id IS NULL)
   OR (c.column_name = 'available_room_nights' AND m.available_room_nights IS NULL)
   OR (c.column_name = 'occupied_room_nights' AND m.occupied_room_nights IS NULL)
   OR (c.column_name = 'occupancy_rate' AND m.occupancy_rate IS NULL)""")
