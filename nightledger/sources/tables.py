"""Raw table schemas and readers.

Each raw table keeps every exported value as an unparsed string; only ``_id``
is required. The column lists are fixed and explicit, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw column names of each exported entity, in table order.
PROPERTY_COLUMNS = ["_id", "name", "city", "lease_start_date", "lease_end_date", "updatedAt", "deletedAt"]
ROOM_COLUMNS = ["_id", "propertyId", "room_number", "type", "updatedAt", "deletedAt"]
TENANCY_COLUMNS = ["_id", "roomId", "tenant_id", "checkInDate", "checkOutDate", "status", "updatedAt"]

# Export file stem -> raw table name and its columns.
ENTITY_TABLES = {
    "properties": "raw_properties",
    "rooms": "raw_rooms",
    "tenancies": "raw_tenancies",
}
ENTITY_COLUMNS = {
    "properties": PROPERTY_COLUMNS,
    "rooms": ROOM_COLUMNS,
    "tenancies": TENANCY_COLUMNS,
}



def raw_schema(columns: list[str]) -> T.StructType:
    """All-string schema; ``_id`` is the one required field."""
    return T.StructType([T.StructField(c, T.StringType(), c != "_id") for c in columns])


def entity_schema(entity: str) -> T.StructType:
    return raw_schema(ENTITY_COLUMNS[entity])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """A raw entity table with exactly its declared string columns, in order."""
    df = read_table(spark, tables_dir, ENTITY_TABLES[entity])
    return df.select(*[df[c].cast("string").alias(c) for c in ENTITY_COLUMNS[entity]])


def read_raw_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(properties, rooms, tenancies) raw tables of a folder."""
    return (
        read_raw(spark, tables_dir, "properties"),
        read_raw(spark, tables_dir, "rooms"),
        read_raw(spark, tables_dir, "tenancies"),
    )


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines; a zone-less landing time is read as a UTC instant."""
    df = read_table(spark, tables_dir, "export_lines")
    return df.select(
        "file_name", df["line_no"].cast("long").alias("line_no"), "line", df["file_time"].cast("timestamp").alias("file_time")
    )
