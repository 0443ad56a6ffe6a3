"""Secret scans with a ledger: each distinct text is read once per version of a rule, whatever paths hold it.

The ledger is a Parquet table with a row per scanned text, named by its SHA-256 digest. A scan looks up which pairs of
text and rule version are missing, reads only those, appends what it found and joins the findings to every path. A row
is complete in itself: after a stopped run, the next one scans what is not there yet.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINDINGS = "array<struct<rule:string,start:int,end:int>>"
LEDGER = f"blob binary, rules array<string>, findings {FINDINGS}"
_FOUND = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """Names the rule by what it does, so a changed pattern is a new version."""
        return f"{self.kind}@{hashlib.sha256(repr((self.pattern, self.least, self.group)).encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def _scanner(rules: tuple[Rule, ...]) -> Column:
    @F.arrow_udf(FINDINGS)
    def scan(texts: pa.Array, missing: pa.Array) -> pa.Array:
        compiled = {r.version: (r, re.compile(r.pattern, re.ASCII)) for r in rules}
        found = []
        for text, names in zip(texts, missing, strict=True):
            text, own = text.as_py(), []
            for name in names.as_py():
                rule, pattern = compiled[name]
                own += [(name, *m.span()) for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]
            found.append([dict(zip(("rule", "start", "end"), x, strict=True)) for x in own])
        return pa.array(found, _FOUND)

    return scan


def scan_versions(versions: DataFrame, ledger: str, *, text: str = "text", rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Every row of `versions` without its text, with its findings: kind and span (code points, end exclusive), by start.

    `versions` holds any number of versions of any number of paths. `ledger` is a folder that is made if it is missing
    and only ever appended to. A null text is an empty one. A column already called `into` is replaced.
    """
    spark = versions.sparkSession
    wanted = [r.version for r in rules]
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    whole = F.coalesce(F.col(text), F.lit(""))
    blob = F.unhex(F.sha2(whole.cast("binary"), 256))

    known = spark.read.schema(LEDGER).parquet(ledger)
    seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    texts = versions.select(blob.alias("blob"), whole.alias("text")).dropDuplicates(["blob"])
    missing = F.array_except(F.array(*map(F.lit, wanted)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = texts.join(seen, "blob", "left").select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)
    unseen.select("blob", "rules", _scanner(rules)("text", "rules").alias("findings")).write.mode("append").parquet(ledger)

    rank = F.array(*map(F.lit, wanted))
    hits = spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("findings").alias("f")).where(F.col("f.rule").isin(wanted))
    span = F.struct(F.col("f.start").alias("start"), F.array_position(rank, F.col("f.rule")).alias("rank"), F.substring_index("f.rule", "@", 1).alias("kind"), F.col("f.end").alias("end"))
    hits = hits.groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("__found")).withColumnRenamed("blob", "__key")
    paths = versions.withColumn("__blob", blob).drop(text, into)
    found = F.transform(F.coalesce("__found", F.array()), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return paths.join(hits, F.col("__blob") == F.col("__key"), "left").withColumn(into, found).drop("__blob", "__key", "__found")
