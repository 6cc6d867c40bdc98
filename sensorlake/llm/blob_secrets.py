"""Secret scan with an incremental ledger of text versions.

Texts are addressed by content: each distinct text (a blob) is scanned once per version of the
rules, however many documents or snapshots hold it.  The ledger is a table of blob digest, rule
version and findings; a run scans only the pairs it lacks, appends them, and joins the findings
back to every document.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import map_columns, read_columns
from sensorlake.session import run_dir

#: Kind -> pattern, group that must be long enough, and its least length.  Matches are leftmost
#: and don't overlap within a kind; too short ones are passed over.  Change VERSION with any rule.
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
}
VERSION = 1
LEDGER = "blob binary, rule_version int, kinds array<string>, starts array<int>, ends array<int>"


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each finding, by start, then in the order of the rules."""
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        _, group, least = RULES[kind]
        found += [
            (m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least
        ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


# A run of hex digits too short to report can't hold a longer one, so the least length can go into the pattern.
PATTERNS = {
    kind: re.compile(pattern.replace("[0-9a-f]+", "[0-9a-f]{32,}") if kind == "hex" else pattern)
    for kind, (pattern, _, _) in RULES.items()
}


def blob_of(text: str = "text") -> F.Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def scan_new_blobs(docs: DataFrame, ledger: DataFrame, version: int = VERSION) -> DataFrame:
    """Ledger rows for the texts of ``docs(doc_id, text)`` that ``ledger`` lacks under ``version``.

    One document represents each blob, chosen on keys alone, so a text held by a billion
    documents is neither moved nor scanned for each of them.
    """
    keyed = docs.select("text", blob_of().alias("blob"), F.xxhash64("doc_id").alias("at"))
    known = ledger.where(F.col("rule_version") == version).select("blob")
    first = keyed.groupBy("blob").agg(F.min("at").alias("at")).join(known, "blob", "left_anti")
    unseen = keyed.join(first.hint("shuffle_hash"), ["blob", "at"], "left_semi")

    def scan(batch: pa.RecordBatch) -> dict:
        found = [find_secrets(t.as_py() or "") for t in batch["text"]]
        return {
            "blob": batch["blob"], "rule_version": [version] * len(found),
            "kinds": [[k for _, _, k in x] for x in found], "starts": [[s for s, _, _ in x] for x in found],
            "ends": [[e for _, e, _ in x] for x in found],
        }

    # whole rows that are repeated give the same findings twice
    return map_columns(unseen.select("blob", "text"), scan, LEDGER).dropDuplicates(["blob"])


def update_ledger(docs: DataFrame, path: str, version: int = VERSION) -> DataFrame:
    """Scans what the ledger at ``path`` lacks, appends it, and returns the ledger.

    A run that dies before its append is committed leaves the ledger as it was.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)  # a first run starts with an empty one
    ledger = spark.read.schema(LEDGER).parquet(path)
    scan_new_blobs(docs, ledger, version).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(docs: DataFrame, ledger: DataFrame, version: int = VERSION) -> DataFrame:
    """``doc_id`` with the ``kinds``, ``starts`` and ``ends`` of its text's secrets, in code points.

    One row per row of ``docs``; null and empty texts have none.
    """
    seen = ledger.where((F.col("rule_version") == version) & (F.size("kinds") > 0)).drop("rule_version")
    empty = {c: F.coalesce(F.col(c), F.array().cast(t)) for c, t in (
        ("kinds", "array<string>"), ("starts", "array<int>"), ("ends", "array<int>")
    )}
    return docs.select("doc_id", blob_of().alias("blob")).join(seen, "blob", "left").select(
        "doc_id", *(c.alias(name) for name, c in empty.items())
    )


def secret_spans(found: DataFrame) -> DataFrame:
    """Per document: findings by kind, their spans as text, and a digest of the basic kinds' spans."""

    def digest(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"n_assign": [], "n_access": [], "n_hex": [], "base_sha256": [], "spans": []}
        for kinds, starts, ends in zip(*(batch[c].to_pylist() for c in ("kinds", "starts", "ends"))):
            spans = [f"{k}:{s}:{e}" for k, s, e in zip(kinds, starts, ends)]
            base = ",".join(x for x, k in zip(spans, kinds) if k != "private_key")
            for kind in ("assign", "access", "hex"):
                out[f"n_{kind}"].append(kinds.count(kind))
            out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
            out["spans"].append(",".join(spans))
        return {"doc_id": batch["doc_id"], **out}

    return map_columns(
        found, digest, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys or long hexadecimal secrets."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    return secret_spans(findings(docs, update_ledger(docs, run_dir(spark, "blob_ledger"))))
