"""Byte-level BPE with a segment tree over byte positions.

A text is split by the vocabulary's pattern; each piece is merged on its own.  The tree's leaf i
holds the rank of the pair that starts at byte i, and every inner node the leftmost minimum of
its leaves, so the next merge is at the root.  A merge changes three leaves (the merged pair and
its live neighbours), each in logarithmic time: a piece of n bytes takes n log n steps, also one
without any space.
"""

from __future__ import annotations

import base64
import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.common import map_columns, read_columns, tokenizer_file

#: The pattern that this family of vocabularies was made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_KEPT = 300_000
LONGEST_KEPT = 64
NO_PAIR = 1 << 40


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always the lowest-ranked pair next, the leftmost of equals."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    none = (1 << 62) + size
    after = list(range(1, n + 1))  # where the token that starts here ends
    before = list(range(-1, n))  # where the live token left of it starts
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i  # rank first, then place
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(i: int, value: int) -> None:
        node = size + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            low = value if value < other else other
            if tree[node] == low:
                return
            tree[node] = value = low

    def pair(i: int) -> int:
        middle = after[i]
        rank = ranks.get(piece[i : after[middle]]) if middle < n else None
        return none if rank is None else rank * size + i

    while tree[1] < none:
        i = tree[1] % size
        gone = after[i]
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        put(gone, none)
        put(i, pair(i))
        if before[i] >= 0:
            put(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PairTable:
    """Merges many short pieces at once: the same trees as :func:`merge`, one per row of an array."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:i]] << 32) + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.single = np.array([ranks.get(bytes([b]), 0) for b in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens, or ``NO_PAIR``."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], NO_PAIR)

    def merge_all(self, pieces: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Token ids of each piece; ``width`` is a power of two that none is longer than."""
        n, length = len(pieces), np.array([len(p) for p in pieces])
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        token, place = self.single[text], np.arange(width)
        alive = place < length[:, None]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR * width)
        first = self.rank(token[:, :-1], token[:, 1:]) * width + place[:-1]
        tree[:, width:-1] = np.where(alive[:, 1:], first, NO_PAIR * width)
        node = width // 2
        while node:
            tree[:, node : 2 * node] = np.minimum(tree[:, 2 * node : 4 * node : 2], tree[:, 2 * node + 1 : 4 * node : 2])
            node //= 2

        def put(rows: np.ndarray, at: np.ndarray, rank: np.ndarray | int) -> None:
            node = at + width
            tree[rows, node] = rank * width + at
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] < NO_PAIR * width]):
            rank, i = np.divmod(tree[rows, 1], width)
            gone = after[rows, i]
            right = after[rows, gone]
            token[rows, i], after[rows, i], before[rows, right], alive[rows, gone] = rank, right, i, False
            put(rows, gone, NO_PAIR)
            inside = right < length[rows]
            put(rows, i, np.where(inside, self.rank(rank, token[rows, np.where(inside, right, 0)]), NO_PAIR))
            left = before[rows, i]
            some = left >= 0
            if some.any():
                put(rows[some], left[some], self.rank(token[rows[some], left[some]], rank[some]))
        ids = token[alive].tolist()
        ends = np.cumsum(alive.sum(1)).tolist()
        return [tuple(ids[lo:hi]) for lo, hi in zip([0, *ends], ends)]


class ByteCodec:
    """Encodes and decodes texts; pieces are merged once and remembered, up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks, self.pairs = ranks, PairTable(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.numerals = list(map(str, range(len(self.tokens))))
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        if len(self.known) > PIECES_KEPT:
            self.known.clear()
        split = [self.split(text) for text in texts]
        by_width: dict[int, list[str]] = {}
        long: dict[str, tuple[int, ...]] = {}
        for piece in {p for pieces in split for p in pieces}.difference(self.known):
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = (self.ranks[data],)
            elif len(data) > LONGEST_KEPT:
                long[piece] = tuple(merge(data, self.ranks))
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append(piece)
        for width, pieces in by_width.items():
            self.known.update(zip(pieces, self.pairs.merge_all([p.encode() for p in pieces], width)))
        self.known.update(long)
        ids = [list(chain.from_iterable(map(self.known.__getitem__, pieces))) for pieces in split]
        for piece in long:
            del self.known[piece]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, rank_file: bytes, with_ids: bool = True) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the token ``ids``, their number, and SHA-256 digests of
    the ids (decimal, joined by a space) and of the bytes they decode to.

    A null or empty text has no ids.  Texts are encoded whole, where they are read; nothing is
    shuffled.  Other columns are not read.  ``with_ids=False`` leaves out the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)  # a fixed vocabulary, about 1 MB
    codec: list[ByteCodec] = []

    def encode(batch: pa.RecordBatch) -> dict:
        if not codec:
            codec.append(ByteCodec(read_ranks(shared.value)))
        out: dict[str, list] = {"ids": [], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for ids in codec[0].encode([t or "" for t in batch["text"].to_pylist()]):
            if with_ids:
                out["ids"].append(ids)
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(" ".join(map(codec[0].numerals.__getitem__, ids)).encode()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(codec[0].decode(ids)).hexdigest())
        return {"doc_id": batch["doc_id"], **out}

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_columns(docs.select("doc_id", "text"), encode, schema)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document under the byte-level vocabulary, to verify a
    tokenised corpus against its texts."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        return encode_texts(docs, f.read(), with_ids=False)
