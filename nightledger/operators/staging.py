"""Staging: rename raw columns and type them tolerantly.

A staged relation has one row per raw row. Nothing is filtered, merged or
deduplicated here; bad values simply become NULL. Each function is a single
projection, so Catalyst fuses it into whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.parsing import DATE_PATTERN, TIMESTAMP_PATTERN, UNICODE_WHITESPACE, normalize_label, parse_date, parse_timestamp
from nightledger.sources.publish import sql_text

TENANCY_STAGE_COLUMNS = [
    "tenancy_id", "room_id", "tenant_id", "check_in_date", "check_out_date", "status", "updated_at",
]


# Typing rules of ``coerce_columns``: how a raw string becomes a staged value.
RULES = {
    "string": lambda c: F.col(c).cast("string"),
    "date": parse_date,
    "timestamp": parse_timestamp,
    "label": normalize_label,
}

# (raw column, staged column, rule) per entity, in staged column order.
PROPERTY_SPEC = [
    ("_id", "property_id", "string"),
    ("name", "property_name", "string"),
    ("city", "city", "string"),
    ("lease_start_date", "lease_start_date", "date"),
    ("lease_end_date", "lease_end_date", "date"),
    ("updatedAt", "updated_at", "timestamp"),
    ("deletedAt", "deleted_at", "timestamp"),
]
ROOM_SPEC = [
    ("_id", "room_id", "string"),
    ("propertyId", "property_id", "string"),
    ("room_number", "room_number", "string"),
    ("type", "room_type", "string"),
    ("updatedAt", "updated_at", "timestamp"),
    ("deletedAt", "deleted_at", "timestamp"),
]
TENANCY_SPEC = [
    ("_id", "tenancy_id", "string"),
    ("roomId", "room_id", "string"),
    ("tenant_id", "tenant_id", "string"),
    ("checkInDate", "check_in_date", "date"),
    ("checkOutDate", "check_out_date", "date"),
    ("status", "status", "label"),
    ("updatedAt", "updated_at", "timestamp"),
]


STAGED_TABLES = {
    "stg_properties": ("raw_properties", PROPERTY_SPEC),
    "stg_rooms": ("raw_rooms", ROOM_SPEC),
    "stg_tenancies": ("raw_tenancies", TENANCY_SPEC),
}


def staging_sql(source: str, spec: list[tuple[str, str, str]]) -> str:
    """``coerce_columns`` as a statement, for views that outlast a session."""
    typed = "CASE WHEN rlike({c}, {pattern}) AND NOT startswith({c}, '0000-') THEN try_cast({c} AS {rule}) END"
    rules = {
        "string": "CAST({c} AS STRING)",
        "date": typed.replace("{pattern}", sql_text(DATE_PATTERN)).replace("{rule}", "DATE"),
        "timestamp": typed.replace("{pattern}", sql_text(TIMESTAMP_PATTERN)).replace("{rule}", "TIMESTAMP"),
        "label": f"lower(btrim({{c}}, {sql_text(UNICODE_WHITESPACE)}))",
    }
    return f"SELECT {', '.join(rules[rule].replace('{c}', f'`{raw}`') + f' AS `{name}`' for raw, name, rule in spec)} FROM {source}"


def coerce_columns(raw: DataFrame, spec: list[tuple[str, str, str]]) -> DataFrame:
    """Rename and tolerantly type a whole table in one projection.

    ``spec`` lists (raw column, staged column, rule) with rule one of
    ``string``, ``date``, ``timestamp`` or ``label``. A value that does not fit
    its rule becomes NULL; no row is dropped.
    """
    return raw.select(*[RULES[rule](source).alias(target) for source, target, rule in spec])


def stage_properties(raw: DataFrame) -> DataFrame:
    """Properties with typed lease dates and change/deletion instants."""
    return coerce_columns(raw, PROPERTY_SPEC)


def stage_rooms(raw: DataFrame) -> DataFrame:
    """Rooms with typed change/deletion instants; strings kept exactly."""
    return coerce_columns(raw, ROOM_SPEC)


def stage_tenancies(raw: DataFrame) -> DataFrame:
    """Stays with typed dates, a normalized status and a typed change instant."""
    return coerce_columns(raw, TENANCY_SPEC)


def publish_staging_views(properties: DataFrame, rooms: DataFrame, tenancies: DataFrame) -> None:
    """Expose the staged relations as session views stg_properties, stg_rooms, stg_tenancies."""
    properties.createOrReplaceTempView("stg_properties")
    rooms.createOrReplaceTempView("stg_rooms")
    tenancies.createOrReplaceTempView("stg_tenancies")


# Raw columns that staging types, with the staged column each becomes.
TYPED_COLUMNS = [
    ("raw_properties", "lease_start_date", "lease_start_date"),
    ("raw_properties", "lease_end_date", "lease_end_date"),
    ("raw_properties", "updatedAt", "updated_at"),
    ("raw_properties", "deletedAt", "deleted_at"),
    ("raw_rooms", "updatedAt", "updated_at"),
    ("raw_rooms", "deletedAt", "deleted_at"),
    ("raw_tenancies", "checkInDate", "check_in_date"),
    ("raw_tenancies", "checkOutDate", "check_out_date"),
    ("raw_tenancies", "updatedAt", "updated_at"),
]

_PARSERS = {
    "lease_start_date": parse_date,
    "lease_end_date": parse_date,
    "check_in_date": parse_date,
    "check_out_date": parse_date,
    "updated_at": parse_timestamp,
    "deleted_at": parse_timestamp,
}


def unparsed_values_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per typed raw column: values present, and present values nulled by typing.

    One pass per table: each table is scanned once with one aggregate holding a
    pair of conditional counts per typed column, then the wide row is unpivoted.
    """
    parts = []
    for relation in ("raw_properties", "raw_rooms", "raw_tenancies"):
        cols = [(raw_col, staged) for rel, raw_col, staged in TYPED_COLUMNS if rel == relation]
        aggs = []
        for raw_col, staged in cols:
            present = F.col(raw_col).isNotNull()
            aggs.append(F.count_if(present).alias(f"{raw_col}__present"))
            aggs.append(F.count_if(present & _PARSERS[staged](raw_col).isNull()).alias(f"{raw_col}__unparsed"))
        wide = raw_tables[relation].agg(*aggs)
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(raw_col).alias("column_name"),
                        F.col(f"{raw_col}__present").alias("present"),
                        F.col(f"{raw_col}__unparsed").alias("unparsed"),
                    )
                    for raw_col, _ in cols
                ]
            )
        )
        parts.append(
            wide.select(F.lit(relation).alias("relation"), stack.alias("s")).select(
                "relation",
                F.col("s.column_name").alias("column_name"),
                F.col("s.present").cast("long").alias("present"),
                F.col("s.unparsed").cast("long").alias("unparsed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_tenancy_versions(staged_tenancies: DataFrame) -> DataFrame:
    """One staged row per tenancy id: the latest by update time.

    Ties fall to the greater check-in, check-out, status, room and tenant, with
    NULL lowest. A ``max_by`` over an ordered struct is an ordinary hash
    aggregate with map-side combining, so a tenancy id repeated many times is
    reduced before the shuffle instead of being sorted as one group.
    """
    order_key = F.struct(
        *[
            F.struct(F.col(c).isNotNull().alias("present"), F.col(c).alias("value"))
            for c in ("updated_at", "check_in_date", "check_out_date", "status", "room_id", "tenant_id")
        ]
    )
    row = F.struct(*[F.col(c) for c in TENANCY_STAGE_COLUMNS if c != "tenancy_id"])
    return (
        staged_tenancies.where(F.col("tenancy_id").isNotNull())
        .groupBy("tenancy_id")
        .agg(F.max_by(row, order_key).alias("r"))
        .select("tenancy_id", *[F.col(f"r.{c}").alias(c) for c in TENANCY_STAGE_COLUMNS if c != "tenancy_id"])
    )


# Reference SQL (DuckDB dialect) for the three staged relations, as common table
# expressions over the raw tables. It states the same typing rules in plain SQL
# and is used by the tests as an independent oracle.
_SQL_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "AND NOT starts_with({c}, '0000-') THEN try_cast({c} AS DATE) END"
)
_SQL_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}"
    "([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?') "
    "AND NOT starts_with({c}, '0000-') THEN "
    "try_cast(replace(regexp_replace({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', ''), 'T', ' ') AS TIMESTAMP) "
    "- CASE WHEN regexp_matches({c}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
    "(CASE WHEN substr({c}, -6, 1) = '+' THEN 1 ELSE -1 END) * "
    "(to_hours(CAST(substr({c}, -5, 2) AS INTEGER)) + to_minutes(CAST(substr({c}, -2, 2) AS INTEGER))) "
    "ELSE INTERVAL 0 MINUTE END END"
)

def staged_relations_sql(
    properties: str = "raw_properties", rooms: str = "raw_rooms", tenancies: str = "raw_tenancies"
) -> str:
    """The three staged relations as CTEs over the named raw relations."""
    return f"""
stg_properties AS (
    SELECT _id AS property_id, name AS property_name, city,
           {_SQL_DATE.format(c='lease_start_date')} AS lease_start_date,
           {_SQL_DATE.format(c='lease_end_date')} AS lease_end_date,
           {_SQL_TS.format(c='updatedAt')} AS updated_at,
           {_SQL_TS.format(c='deletedAt')} AS deleted_at
    FROM {properties}
),
stg_rooms AS (
    SELECT _id AS room_id, propertyId AS property_id, room_number, type AS room_type,
           {_SQL_TS.format(c='updatedAt')} AS updated_at,
           {_SQL_TS.format(c='deletedAt')} AS deleted_at
    FROM {rooms}
),
stg_tenancies AS (
    SELECT _id AS tenancy_id, roomId AS room_id, tenant_id,
           {_SQL_DATE.format(c='checkInDate')} AS check_in_date,
           {_SQL_DATE.format(c='checkOutDate')} AS check_out_date,
           lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,
           {_SQL_TS.format(c='updatedAt')} AS updated_at
    FROM {tenancies}
)"""


STAGED_RELATIONS_SQL = staged_relations_sql()

STAGE_PROPERTIES_SQL = f"WITH {STAGED_RELATIONS_SQL} SELECT * FROM stg_properties"
STAGE_ROOMS_SQL = f"WITH {STAGED_RELATIONS_SQL} SELECT * FROM stg_rooms"
STAGE_TENANCIES_SQL = f"WITH {STAGED_RELATIONS_SQL} SELECT * FROM stg_tenancies"

UNPARSED_VALUES_REPORT_SQL = f"""SELECT 'raw_properties' AS relation, 'lease_start_date' AS column_name,
       count(lease_start_date) AS present,
       count(*) FILTER (WHERE lease_start_date IS NOT NULL AND {_SQL_DATE.format(c='lease_start_date')} IS NULL) AS unparsed
FROM raw_properties
UNION ALL SELECT 'raw_properties', 'lease_end_date', count(lease_end_date),
       count(*) FILTER (WHERE lease_end_date IS NOT NULL AND {_SQL_DATE.format(c='lease_end_date')} IS NULL) FROM raw_properties
UNION ALL SELECT 'raw_properties', 'updatedAt', count(updatedAt),
       count(*) FILTER (WHERE updatedAt IS NOT NULL AND ({_SQL_TS.format(c='updatedAt')}) IS NULL) FROM raw_properties
UNION ALL SELECT 'raw_properties', 'deletedAt', count(deletedAt),
       count(*) FILTER (WHERE deletedAt IS NOT NULL AND ({_SQL_TS.format(c='deletedAt')}) IS NULL) FROM raw_properties
UNION ALL SELECT 'raw_rooms', 'updatedAt', count(updatedAt),
       count(*) FILTER (WHERE updatedAt IS NOT NULL AND ({_SQL_TS.format(c='updatedAt')}) IS NULL) FROM raw_rooms
UNION ALL SELECT 'raw_rooms', 'deletedAt', count(deletedAt),
       count(*) FILTER (WHERE deletedAt IS NOT NULL AND ({_SQL_TS.format(c='deletedAt')}) IS NULL) FROM raw_rooms
UNION ALL SELECT 'raw_tenancies', 'checkInDate', count(checkInDate),
       count(*) FILTER (WHERE checkInDate IS NOT NULL AND {_SQL_DATE.format(c='checkInDate')} IS NULL) FROM raw_tenancies
UNION ALL SELECT 'raw_tenancies', 'checkOutDate', count(checkOutDate),
       count(*) FILTER (WHERE checkOutDate IS NOT NULL AND {_SQL_DATE.format(c='checkOutDate')} IS NULL) FROM raw_tenancies
UNION ALL SELECT 'raw_tenancies', 'updatedAt', count(updatedAt),
       count(*) FILTER (WHERE updatedAt IS NOT NULL AND ({_SQL_TS.format(c='updatedAt')}) IS NULL) FROM raw_tenancies"""

LATEST_TENANCY_VERSIONS_SQL = f"""WITH {STAGED_RELATIONS_SQL}
SELECT tenancy_id, room_id, tenant_id, check_in_date, check_out_date, status, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tenancy_id ORDER BY updated_at DESC NULLS LAST,
        check_in_date DESC NULLS LAST, check_out_date DESC NULLS LAST, status DESC NULLS LAST,
        room_id DESC NULLS LAST, tenant_id DESC NULLS LAST) AS rn
    FROM stg_tenancies
) WHERE rn = 1"""
