"""Near-duplicate texts by SimHash, linked by a binary trie joined with itself.

Distinct fingerprints form a trie over their bits.  The join walks pairs of nodes downwards
together and adds up the bits in which their paths differ; a pair beyond the allowed distance
is dropped with all that lies below it.  The top levels of the trie are the unit of work: each
subtree is one group of rows, which also gets the fingerprints of the subtrees whose paths lie
within the distance.

Equal fingerprints are one entry, so exact copies, however many, add nothing; near copies of a
text differ in few bits and so have a bounded number of distinct fingerprints.  A group returns a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import map_columns, read_columns, stored
from sensorlake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CHUNK = 1 << 18


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A bit is set if it is set in over half of the shingles' XXH64 values.  Letters A to Z count
    as lower case; a text of fewer words than a shingle is one shingle.
    """
    import xxhash

    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):  # a window of the text at a time bounds memory
        part = tokens[at : at + CHUNK + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > n, bitorder="little")
    return int(bits.view("<u8")[0])


def roots(parent: np.ndarray, of: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[of], of):
        of = up
    return of


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of ``a[i]`` and ``b[i]``; the lower root becomes the common one."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(parent, a, b)


def trie_forest(values: np.ndarray, starts: list[tuple[int, int, int, int, int]], depth: int, limit: int) -> np.ndarray:
    """For sorted distinct ``values``, the lowest place linked to each by distances up to ``limit``.

    ``starts`` are node pairs at ``depth`` as ranges of ``values`` with the bits that already
    differ: ``(a_from, a_to, b_from, b_to, differing)``.  Wide levels are cut into chunks that are
    finished one after another, so memory stays bounded.
    """
    parent = np.arange(len(values))
    todo = [(depth, np.array(starts, np.int64).reshape(-1, 5))]
    while todo:
        depth, pairs = todo.pop()
        if len(pairs) > CHUNK:
            todo += [(depth, half) for half in np.array_split(pairs, 2)]
            continue
        a0, a1, b0, b1, _ = pairs.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        a, b = a0[single], b0[single]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= limit)
        unite(parent, a[near], b[near])
        pairs = pairs[~single]
        if not len(pairs):
            continue
        a0, a1, b0, b1, differing = pairs.T
        bit = np.uint64(63 - depth)
        a_mid, b_mid = (
            np.clip(np.searchsorted(values, (values[lo] >> bit | np.uint64(1)) << bit), lo, hi) for lo, hi in ((a0, a1), (b0, b1))
        )
        same = a0 == b0
        children = np.concatenate([
            np.stack([a0, a_mid, b0, b_mid, differing], 1), np.stack([a_mid, a1, b_mid, b1, differing], 1),
            np.stack([a0, a_mid, b_mid, b1, differing + 1], 1), np.stack([a_mid, a1, b0, b_mid, differing + 1], 1)[~same],
        ])
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= limit)
        todo.append((depth + 1, children[alive]))
    return roots(parent, np.arange(len(values)))


def fingerprint_links(fingerprints: DataFrame, limit: int = MAX_BITS) -> DataFrame:
    """Edges ``u, v`` that connect all of the distinct ``fingerprints(fp)`` within ``limit`` bits, directly or
    through others."""
    # subtrees of about half a million fingerprints, and enough of them for the cluster
    depth = max(8, math.ceil(math.log2(max(1, fingerprints.count()) / (1 << 19))))
    masks = [sum(1 << i for i in bits) for k in range(limit + 1) for bits in combinations(range(depth), k)]
    top = F.shiftrightunsigned("fp", 64 - depth)
    near = F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: top.bitwiseXOR(m.cast("long")))).alias("subtree")
    visits = fingerprints.select("fp", top.alias("own"), near).where("subtree <= own").select("subtree", "fp")

    def link(key: tuple, table: pa.Table) -> pa.Table:
        own = key[0].as_py()
        values = np.sort(table["fp"].to_numpy().view(np.uint64))
        tops = values >> np.uint64(64 - depth)
        nodes, first = np.unique(tops, return_index=True)
        last = np.append(first[1:], len(values))
        starts = [
            (int(first[0]), int(last[0]), int(lo), int(hi), (int(node) ^ own).bit_count())
            for node, lo, hi in zip(nodes, first, last)
        ] if len(nodes) and int(nodes[0]) == own else []  # guests lie above the subtree itself
        forest = trie_forest(values, starts, depth, limit)
        linked = forest != np.arange(len(values))
        signed = values.view(np.int64)
        return pa.table({"u": signed[linked], "v": signed[forest[linked]]})

    return visits.groupBy("subtree").applyInArrow(link, "u bigint, v bigint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", words: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` (lowest key reachable over links) per row of ``docs``.

    Fingerprints link at ``limit`` or fewer differing bits.  Null, empty and blank texts have
    fingerprint 0.  A null key never names a component unless all its keys are null.
    """

    def hashed(batch: pa.RecordBatch) -> dict:
        prints = [fingerprint(t.as_py() or "", words) for t in batch["text"]]
        return {"key": batch["key"], "fp": np.array(prints, np.uint64).view(np.int64)}

    source = docs.select(F.col(key).cast("long").alias("key"), "text")
    prints = stored(map_columns(source, hashed, "key bigint, fp bigint"), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("key").alias("low"))
    roots_of = connected_components(fingerprint_links(distinct.select("fp"), limit))
    classes = distinct.join(roots_of, distinct.fp == roots_of.node, "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root")
    )
    lowest = classes.groupBy("root").agg(F.min("low").alias("component"))
    named = classes.join(lowest, "root").select("fp", "component")
    return prints.join(named, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: each one's fingerprint and group."""
    return near_duplicate_groups(read_columns(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
