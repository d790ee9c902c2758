"""Export lines: strict validation and parsing of newline-delimited JSON exports.

Each export file holds one flat JSON object per line for one entity, named
by the file stem (``properties``, ``rooms`` or ``tenancies``). A strict load
must refuse a line that is malformed, not an object, has an unknown or a
nested field, or lacks a document id. Spark's JSON reader is lenient on all
of these (it ignores unknown keys, flattens arrays into rows and stringifies
nested objects), so lines are classified explicitly: each line is parsed
once into a VARIANT and every check is a built-in expression over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.sources.tables import ENTITY_COLUMNS

_BLANK = r"(?U)^\s*$"
_EXPORT_DAY = r"exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def line_entity(file_name: Column | str = "file_name") -> Column:
    """Entity of an export file: its stem (base name) up to the first '-'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(F.element_at(F.split(c, "/"), -1), "-", 1)


def export_day(file_name: Column | str = "file_name") -> Column:
    """Export day: the date folder of ``exports/YYYY-MM-DD/...``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, _EXPORT_DAY, 1).try_cast("date")


def is_blank(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(_BLANK)


def parse_json_line(line: Column | str = "line") -> Column:
    """The line's single JSON value as a VARIANT, NULL if the line is anything else.

    The variant parser stops after the first complete value. So the line is
    parsed inside an array before a checksum of it, which no line can hold of
    itself: only if nothing else stands on the line does that come second and last.
    """
    c = F.col(line) if isinstance(line, str) else line
    end = F.sha2(c, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), end, F.lit('"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == end) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def _known_keys(entity: Column) -> Column:
    pairs = []
    for name, cols in ENTITY_COLUMNS.items():
        pairs += [F.lit(name), F.array(*[F.lit(c) for c in cols])]
    return F.coalesce(F.element_at(F.create_map(*pairs), entity), F.array().cast("array<string>"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-blank export lines with their entity, parsed value and violation reason.

    Output: file_name, line_no, line, file_time, entity, doc (VARIANT or NULL),
    is_object, keys, reason (NULL when the line is acceptable), record_id (the
    ``_id`` when it is a string).
    """
    parsed = lines.where(~is_blank("line")).select(
        "file_name", "line_no", "line", "file_time", line_entity().alias("entity"),
        parse_json_line().alias("doc"),
    )
    kind = F.schema_of_variant("doc")
    is_object = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    shaped = parsed.withColumn("is_object", is_object).withColumn(
        "fields", F.when(F.col("is_object"), F.expr("try_variant_get(doc, '$', 'map<string,variant>')"))
    )
    keys = F.map_keys("fields")
    nested = F.exists(
        F.map_values("fields"),
        lambda x: F.schema_of_variant(x).startswith("OBJECT") | F.schema_of_variant(x).startswith("ARRAY"),
    )
    id_value = F.try_element_at(F.col("fields"), F.lit("_id"))
    missing_id = id_value.isNull() | F.is_variant_null(id_value)
    reason = (
        F.when(F.col("doc").isNull(), F.lit("malformed_json"))
        .when(~F.col("is_object"), F.lit("not_an_object"))
        .when(F.size(F.array_except(keys, _known_keys(F.col("entity")))) > 0, F.lit("unknown_field"))
        .when(nested, F.lit("nested_value"))
        .when(missing_id, F.lit("missing_id"))
    )
    record_id = F.when(
        F.col("is_object") & (F.schema_of_variant(id_value) == "STRING"), id_value.cast("string")
    )
    return shaped.select(
        "file_name", "line_no", "line", "file_time", "entity", "doc", "is_object",
        keys.alias("keys"), reason.alias("reason"), record_id.alias("record_id"),
    )


def contract_violations(lines: DataFrame) -> DataFrame:
    """Every non-blank line that must make a strict load fail, with its first reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "entity", "reason"
    )


def parse_entity_lines(lines: DataFrame, entity: str, classified: DataFrame | None = None) -> DataFrame:
    """Acceptable lines of one entity as raw records under its all-string schema.

    Each column is the decoded string value of that key; absent keys and JSON
    nulls are NULL. ``file_name`` and ``line_no`` identify the source line.
    """
    c = classified if classified is not None else classify_lines(lines)
    ok = c.where((F.col("entity") == entity) & F.col("reason").isNull())
    cols = [F.expr(f"try_variant_get(doc, '$.{k}', 'string')").alias(k) for k in ENTITY_COLUMNS[entity]]
    return ok.select("file_name", "line_no", *cols)


def parse_entity_records(lines: DataFrame, entity: str, classified: DataFrame | None = None) -> DataFrame:
    """Parsed records with the landing metadata needed to order versions."""
    c = classified if classified is not None else classify_lines(lines)
    ok = c.where((F.col("entity") == entity) & F.col("reason").isNull())
    cols = [F.expr(f"try_variant_get(doc, '$.{k}', 'string')").alias(k) for k in ENTITY_COLUMNS[entity]]
    return ok.select("file_name", "line_no", "file_time", *cols)


def export_key_drift(lines: DataFrame) -> DataFrame:
    """Every top-level key seen per entity, in how many object lines, and whether it is known."""
    c = classify_lines(lines).where(F.col("is_object"))
    keyed = c.select("entity", F.explode(F.array_distinct("keys")).alias("key_name"))
    counted = keyed.groupBy("entity", "key_name").agg(F.count(F.lit(1)).alias("lines"))
    return counted.withColumn("known", F.array_contains(_known_keys(F.col("entity")), F.col("key_name")))


def export_arrival_report(lines: DataFrame) -> DataFrame:
    """Files, lines and landing times per (entity, export day), flagging late files."""
    tagged = lines.select(
        line_entity().alias("entity"),
        export_day().alias("export_day"),
        "file_name",
        "file_time",
        (~is_blank("line")).alias("counted"),
    )
    late_file = F.when(F.to_date("file_time") > F.col("export_day"), F.col("file_name"))
    return tagged.groupBy("entity", "export_day").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_if("counted").cast("long").alias("lines"),
        F.min("file_time").alias("first_landed"),
        F.max("file_time").alias("last_landed"),
        F.count_distinct(late_file).alias("late_files"),
    )


def file_lines(reader, path: str) -> DataFrame:
    """Unparsed lines of the text files under ``path``, each with its file and the start of its file split.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Large files are read by
    several tasks. A file's landing time is its modification time.
    """
    lines = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(path)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Export lines from ``file_lines``, numbered from 1 in each file.

    A line's number is its place in its split plus the lines of the splits before
    it, so only one count per split is brought together. ``file_name`` is the path
    from its ``exports/`` folder on. Counting reads the files a second time; should
    they be split differently then, the job fails rather than number them wrongly.
    """
    split = ["path", "split_start", "task"]
    placed = lines.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place"))
    counted = placed.groupBy(*split).agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    numbered = placed.join(counted.select(*split, (before - F.col("first_place") + 1).alias("shift")), split, "left")
    name = F.regexp_extract("path", r"(exports/.*)$", 1)
    return numbered.select(
        F.when(name != "", name).otherwise(F.col("path")).alias("file_name"),
        F.coalesce(F.col("place") + F.col("shift"), F.raise_error(F.lit("export files were split differently while their lines were counted")).cast("long")).alias("line_no"),
        "line",
        "file_time",
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited JSON export files under ``path`` as export lines.

    Lines stay unparsed text: validation and typing are ``classify_lines`` and
    ``parse_entity_lines``, never the lenient JSON reader.
    """
    return number_lines(file_lines(spark.read, path))


# Reference SQL (DuckDB dialect) over the ``export_lines`` table, using DuckDB's
# own JSON functions; the tests compare the Spark jobs with it.
def _known_keys_sql() -> str:
    cases = " ".join(
        f"WHEN '{e}' THEN [{', '.join(repr(c) for c in cols)}]" for e, cols in ENTITY_COLUMNS.items()
    )
    return f"CASE entity {cases} ELSE CAST([] AS VARCHAR[]) END"


EXPORT_LINE_RELATIONS_SQL = rf"""
lines AS (
    SELECT file_name, line_no, line, file_time,
           split_part(regexp_extract(file_name, '[^/]*$'), '-', 1) AS entity
    FROM export_lines WHERE NOT regexp_full_match(line, '\s*')
),
shaped AS (
    SELECT *, json_valid(line) AS valid,
           CASE WHEN json_valid(line) THEN json_type(line) END AS kind
    FROM lines
),
object_keys AS (
    SELECT file_name, line_no, entity, k,
           json_type(line, '$."' || k || '"') AS t
    FROM (SELECT file_name, line_no, entity, line, unnest(json_keys(line)) AS k FROM shaped WHERE kind = 'OBJECT')
),
key_flags AS (
    SELECT file_name, line_no,
           bool_or(NOT list_contains({_known_keys_sql()}, k)) AS unknown,
           bool_or(t IN ('OBJECT', 'ARRAY')) AS nested
    FROM object_keys GROUP BY ALL
),
classified AS (
    SELECT s.file_name, s.line_no, s.line, s.file_time, s.entity, CASE
        WHEN NOT s.valid THEN 'malformed_json'
        WHEN s.kind <> 'OBJECT' THEN 'not_an_object'
        WHEN coalesce(k.unknown, false) THEN 'unknown_field'
        WHEN coalesce(k.nested, false) THEN 'nested_value'
        WHEN coalesce(json_type(s.line, '$._id'), 'NULL') = 'NULL' THEN 'missing_id' END AS reason
    FROM shaped s LEFT JOIN key_flags k ON s.file_name = k.file_name AND s.line_no = k.line_no
)"""


def parsed_lines_cte(entity: str, with_landing: bool = False) -> str:
    cols = ", ".join(f"json_extract_string(line, '$.{c}') AS \"{c}\"" for c in ENTITY_COLUMNS[entity])
    landing = "file_time, " if with_landing else ""
    return (
        f"SELECT file_name, line_no, {landing}{cols} FROM classified "
        f"WHERE entity = '{entity}' AND reason IS NULL"
    )


EXPORT_CONTRACT_VIOLATIONS_SQL = (
    f"WITH {EXPORT_LINE_RELATIONS_SQL} SELECT file_name, line_no, entity, reason FROM classified WHERE reason IS NOT NULL"
)
PARSE_PROPERTY_LINES_SQL = f"WITH {EXPORT_LINE_RELATIONS_SQL} {parsed_lines_cte('properties')}"
PARSE_ROOM_LINES_SQL = f"WITH {EXPORT_LINE_RELATIONS_SQL} {parsed_lines_cte('rooms')}"
PARSE_TENANCY_LINES_SQL = f"WITH {EXPORT_LINE_RELATIONS_SQL} {parsed_lines_cte('tenancies')}"
EXPORT_KEY_DRIFT_SQL = f"""WITH {EXPORT_LINE_RELATIONS_SQL}
SELECT entity, k AS key_name, count(*) AS lines, list_contains({_known_keys_sql()}, k) AS known
FROM (SELECT DISTINCT file_name, line_no, entity, k FROM object_keys)
GROUP BY ALL"""
ARCHIVE_EXPORT_BATCHES_SQL = r"""
SELECT file_name, line_no, regexp_extract(file_name, 'exports/([^/]+)/', 1) AS batch_id, entity, file_time AS ingested_at, sha256(line) AS checksum,
       row_number() OVER (PARTITION BY entity, line ORDER BY file_time, file_name, line_no) = 1 AS first_delivery
FROM (SELECT *, split_part(regexp_extract(file_name, '[^/]*$'), '-', 1) AS entity FROM export_lines)"""
EXPORT_ARRIVAL_REPORT_SQL = r"""
SELECT split_part(regexp_extract(file_name, '[^/]*$'), '-', 1) AS entity,
       CAST(regexp_extract(file_name, 'exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS export_day,
       count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE NOT regexp_full_match(line, '\s*')) AS lines,
       min(file_time) AS first_landed, max(file_time) AS last_landed,
       count(DISTINCT file_name) FILTER (
           WHERE CAST(file_time AS DATE) >
                 CAST(regexp_extract(file_name, 'exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)) AS late_files
FROM export_lines GROUP BY ALL"""
