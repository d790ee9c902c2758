"""Secret scans over an incremental ledger of text versions.

Every version of a text is addressed by the SHA-256 of its content. The ledger
records, for each content, which rule versions have read it and what they found.
A scan reads only contents and rule versions that the ledger doesn't pair yet,
and findings are joined back to every path that holds the content.

All work is done by DataFrame functions; a null text counts as empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A content can be held by any number of paths. Its findings are dealt to so many tasks.
SPREAD = 16

FINDINGS = "array<struct<start: bigint, kind: int, end: bigint, rule: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the matches of ``pattern``, leftmost and non-overlapping, whose ``group`` has ``least`` characters.

    Each match holds one of ``hints``, if there are any; texts with none of them aren't searched.
    """

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0
    hints: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Listed in the order in which spans with the same start are given.
BASE_RULES = (
    SecretRule("assign", 1, r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, group=2, hints=("=", ":")),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 16, hints=("AKIA",)),
    SecretRule("hex", 1, r"[0-9a-f]{32,}+", 32),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27, hints=("PRIVATE KEY-----",)),
    SecretRule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 24, hints=(".eyJ",)),
    SecretRule("hub_token", 1, r"gh[opusr]_[A-Za-z0-9]{36,}", 40, hints=("gho_", "ghp_", "ghu_", "ghs_", "ghr_")),
)


def _matches(text: Column, rule: SecretRule, order: int) -> Column:
    """The rule's findings in a text, with spans in code points."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # What stands between the matches gives their places.
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(f"CAST(array() AS {FINDINGS})").alias("out"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        size = F.length(F.regexp_extract(x["match"], rule.pattern, rule.group)) if rule.group else F.length(x["match"])
        one = F.array(F.struct(begin.alias("start"), F.lit(order).alias("kind"), end.alias("end"), F.lit(rule.name).alias("rule")))
        return F.struct(end.alias("at"), F.when(size >= rule.least, F.concat(state["out"], one)).otherwise(state["out"]).alias("out"))

    hinted = reduce(or_, (text.contains(hint) for hint in rule.hints)) if rule.hints else F.lit(True)
    searched = hinted & text.rlike(rule.pattern)
    return F.when(searched, F.aggregate(steps, start, step, lambda state: state["out"])).otherwise(F.expr(f"CAST(array() AS {FINDINGS})"))


def scan_contents(contents: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Run each rule that a content hasn't met. Takes blob_id, text, rules and findings so far; returns the last two brought up to date."""
    found = F.col("findings")
    for order, rule in enumerate(rules):
        fresh = F.when(~F.array_contains("rules", rule.name), _matches(F.col("text"), rule, order))
        found = F.concat(found, F.coalesce(fresh, F.expr(f"CAST(array() AS {FINDINGS})")))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    return contents.select("blob_id", F.array_union("rules", names).alias("rules"), found.alias("findings"))


def read_ledger(spark, folder: str) -> DataFrame:
    """The ledger's entries, one per content: the rule versions that have read it, and all their findings."""
    schema = f"blob_id string, rules array<string>, findings {FINDINGS}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    entries = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    # A content has an entry for each scan that read it with new rules; the one with most rules holds the others.
    return entries.groupBy("blob_id").agg(F.max_by(F.struct("rules", "findings"), F.size("rules")).alias("x")).select("blob_id", "x.*")


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES, path: str = "path", column: str = "text") -> DataFrame:
    """Bring the ledger up to date with all versions, and return the findings of each path.

    ``ledger`` is a folder in shared storage; it grows by the entries of this
    scan and nothing in it is changed. A scan that is stopped leaves either no
    entries or whole ones, so it can be run again.

    The result has a row for each row of ``versions``: the path, the content's
    address and its findings under ``rules``, by start and then in the rules' order.
    Rows with equal texts share one scan. A null text is scanned as an empty one.
    """
    spark = versions.sparkSession
    named = versions.select(F.col(path).alias("path"), F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")).withColumn("blob_id", F.sha2("text", 256))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    contents = named.groupBy("blob_id").agg(F.first("text").alias("text"))
    known = read_ledger(spark, ledger)
    pending = (
        contents.join(known, "blob_id", "left")
        .withColumns({"rules": F.coalesce("rules", F.expr("CAST(array() AS array<string>)")), "findings": F.coalesce("findings", F.expr(f"CAST(array() AS {FINDINGS})"))})
        .where(F.size(F.array_except(names, "rules")) > 0)
    )
    scan_contents(pending, rules).write.parquet(f"{ledger.rstrip('/')}/scan-{uuid.uuid4().hex}")

    order = {rule.name: k for k, rule in enumerate(rules)}
    current = F.filter("findings", lambda x: x["rule"].isin(list(order)))
    found = read_ledger(spark, ledger).select("blob_id", F.array_sort(current).alias("findings")).where(F.size("findings") > 0)
    found = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    paths = named.select("path", "blob_id", F.pmod(F.xxhash64("path"), F.lit(SPREAD)).cast("int").alias("part"))
    return paths.join(found, ["blob_id", "part"], "left").select(
        F.col("path").alias(path), "blob_id", F.coalesce("findings", F.expr(f"CAST(array() AS {FINDINGS})")).alias("findings"))


def spans_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", F.substring_index(x["rule"], "@", 1), x["start"].cast("string"), x["end"].cast("string"))), ",")
