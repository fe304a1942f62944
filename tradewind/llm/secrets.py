"""Secret scans that read each content once, kept in a ledger.

Every version of a document is a blob, named by the SHA-256 of its text.  The
ledger has a row for each blob and rule version that was scanned, with what was
found.  A scan reads only blobs that lack a current rule and adds their rows; the
ledger then gives the findings of every document with that content.  A changed
rule gets a new version by itself, so that all blobs are scanned for it again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.storage import read_table
from tradewind.llm.wordhash import slices
from tradewind.session import work_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the given group must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:12]}"

    @cached_property
    def _compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end, in code points, of matches that are long enough."""
        return [m.span() for m in self._compiled.finditer(text) if len(m[self.group]) >= self.least]


#: Assigned passwords and keys, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
_LEDGER = "blob string, rule string, spans array<struct<start: int, end: int>>"


def _scan(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in slices(batches):
            rows = []
            for blob, text, known in zip(*(batch.column(c).to_pylist() for c in ("blob", "text", "known"))):
                if blob not in seen:
                    seen.add(blob)
                    rows += [(blob, r.version, [{"start": a, "end": b} for a, b in r.spans(text)]) for r in rules if r.version not in (known or ())]
            blobs, names, spans = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(blobs, pa.string()), pa.array(names, pa.string()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["blob", "rule", "spans"])
    return run


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows at ``path``, or None if no scan has written there yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, blob, findings`` for every row of ``docs(doc_id, text)``, after
    adding to ``ledger`` what no earlier scan has covered.

    ``findings`` are structs of ``kind, start, end`` by start, then in the order of
    ``rules``.  A null text counts as empty.  Rows with equal texts get equal
    findings, whatever their ids.  Within the run that first meets a text, tasks
    that hold copies of it scan it once each; the ledger is read as if once.
    """
    spark = docs.sparkSession
    versions = [r.version for r in rules]
    blobs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    known = read_ledger(spark, ledger)
    if known is None:
        unseen = blobs.select("blob", "text", F.lit(None).cast("array<string>").alias("known"))
    else:
        done = known.filter(F.col("rule").isin(versions)).groupBy("blob").agg(F.collect_set("rule").alias("known"))
        unseen = blobs.join(done, "blob", "left").filter(F.coalesce(F.size("known"), F.lit(0)) < len(rules)).select("blob", "text", "known")
    unseen.mapInArrow(_scan(rules), _LEDGER).write.mode("append").parquet(ledger)

    order = F.array_position(F.array(*map(F.lit, versions)), F.col("rule")).alias("place")
    kind = F.substring_index("rule", "@", 1).alias("kind")
    found = (read_ledger(spark, ledger).filter(F.col("rule").isin(versions) & (F.size("spans") > 0))
             .select("blob", order, kind, F.explode("spans").alias("span")).distinct()
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("span.start", "place", "kind", "span.end"))).alias("findings")))
    plain = F.transform(F.coalesce("findings", F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")),
                        lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return blobs.select("doc_id", "blob").join(found, "blob", "left").select("doc_id", "blob", plain.alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in each document, with a checksum of the places."""
    found = scan(read_table(spark, data_dir, "documents"), work_path(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("findings", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
