"""A token-id store: Simple-8b word-aligned coding of whole documents.

Every 64-bit word holds a 4-bit selector and 60 payload bits.  The selector says how many ids
the word packs and how wide each is, so runs of small ids take little room.  Selector 0 is an
escape: its payload is a slot in the document's list of ids that need more than 60 bits.
Documents are coded in blocks of ``BLOCK`` ids; ``block_offsets`` holds the word at which each
block starts, so that a reader can decode any block, or all words at once with numpy.

The store is a Parquet table in ascending document order, one row per document, written by
Spark's committer: a lost executor leaves no half-written file.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import in_order, map_columns, part_offsets, read_columns, stored, tokenizer_file

#: Ids per word and bits per id, for selectors 1 to 15; selector 0 is the escape.
PACKINGS = [
    (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
    (3, 20), (2, 30), (1, 60),
]
COUNTS = np.array([1] + [c for c, _ in PACKINGS], dtype=np.int64)
BLOCK = 4096
END_ID = 2
WORDS_KEPT = 500_000
STORE_SCHEMA = "doc_id bigint, n_tokens bigint, words binary, escapes binary, block_offsets array<int>, part int, pos bigint"


def pack(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes ``ids``; no word crosses a position in ``ends`` (ascending, the last is the length).

    Returns the words and the position of each word's first id.
    """
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ids = ids.astype(np.uint64)
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    excess = np.zeros(n, np.uint8)  # how many of the widths, narrow ones first, are too small for the id
    for _, width in PACKINGS:
        wider = ids >= np.uint64(1 << width)
        if not wider.any():
            break
        excess += wider
    selector = np.zeros(n, np.int8)
    step = np.ones(n, np.uint8)
    for s in range(len(PACKINGS), 0, -1):  # from wide ids to narrow ones: the last that fits packs most
        count = PACKINGS[s - 1][0]
        fits = excess < s
        reach = 1  # fits[i] tells whether the next ``reach`` ids are narrow enough
        while reach < count:
            more = min(reach, count - reach)
            fits = fits[: len(fits) - more] & fits[more:]
            reach += more
        fits &= room[: len(fits)] >= count
        if not fits.any():
            break  # then more and narrower ids fit nowhere either
        np.putmask(selector[: len(fits)], fits, s)
        np.putmask(step[: len(fits)], fits, count)
    starts, i, steps = [], 0, step.tobytes()
    while i < n:
        starts.append(i)
        i += steps[i]
    first = np.array(starts, np.int64)
    chosen = selector[first]
    words = np.zeros(len(first), np.uint64)
    for s in np.unique(chosen):
        if s:
            count, width = PACKINGS[s - 1]
            rows = np.flatnonzero(chosen == s)
            word = np.full(len(rows), int(s) << 60, np.uint64)
            for k in range(count if width else 0):
                word |= ids[first[rows] + k] << np.uint64(k * width)
            words[rows] = word
    return words, first


def encode_documents(ids: np.ndarray, lengths: np.ndarray) -> list[tuple[bytes, bytes, np.ndarray]]:
    """Words, escapes and block offsets of each document; ``ids`` holds all their ids in a row."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    blocks = [np.arange(a, b, BLOCK) for a, b in zip(starts, ends)]
    cuts = np.unique(np.concatenate([*(b[1:] for b in blocks if len(b)), ends[lengths > 0], np.zeros(0, np.int64)]))
    words, first = pack(ids, cuts.astype(np.int64))
    out = []
    for block, lo, hi in zip(blocks, np.searchsorted(first, starts), np.searchsorted(first, ends)):
        own = words[lo:hi].copy()
        escaped = np.flatnonzero(own >> np.uint64(60) == 0)
        own[escaped] = np.arange(len(escaped), dtype=np.uint64)
        out.append((
            own.astype("<u8").tobytes(),
            ids[first[lo:hi][escaped]].astype("<u8").tobytes(),
            (np.searchsorted(first, block) - lo).astype(np.int32),
        ))
    return out


def decode_documents(words: list[bytes], escapes: list[bytes]) -> list[np.ndarray]:
    """The ids of each run of words, all decoded together.

    A run is a document, or any part of one from a block offset on, with its document's escapes.
    """
    w = np.frombuffer(b"".join(words), "<u8")
    n_words = np.array([len(x) // 8 for x in words], np.int64)
    selector = (w >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    after = np.cumsum(counts)
    first = after - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    payload = w & np.uint64((1 << 60) - 1)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        if s == 0:
            n_escapes = np.array([len(x) // 8 for x in escapes], np.int64)
            base = np.repeat(np.cumsum(n_escapes) - n_escapes, n_words)[rows]
            out[first[rows]] = np.frombuffer(b"".join(escapes), "<u8")[payload[rows].astype(np.int64) + base]
            continue
        count, width = PACKINGS[s - 1]
        for k in range(count if width else 0):
            out[first[rows] + k] = (payload[rows] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return np.split(out, np.append(0, after)[np.cumsum(n_words)[:-1]])


class WordTokenizer:
    """Token ids of many texts, each distinct word encoded once by the ``tokenizers`` library.

    The tokenizer must ignore case, treat white space as a border that leaves no token, and split
    punctuation from letters, as word-end BPE vocabularies do; a text's ids are then those of its
    words in a row.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        suffix = json.loads(definition)["model"].get("end_of_word_suffix") or "</w>"
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.flat, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words.  Those of letters only go as one text, which costs half as much; the
        tokens that end a word tell them apart again."""
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._encode([" ".join(letters)])])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(letters):  # a letter whose lower case isn't one
            letters, others, ids, ends = [], words, ids[:0], ends[:0]
        each = self._encode(others)
        self.slots.update(zip(chain(letters, others), range(len(self.slots), len(self.slots) + len(words))))
        self.length = np.concatenate([self.length, np.diff(ends, prepend=0), np.fromiter(map(len, each), np.int64, len(each))])
        self.flat = np.concatenate([self.flat, ids, *each])
        self.start = np.cumsum(self.length) - self.length

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if len(self.slots) > WORDS_KEPT:
            self._forget()
        # words without their case and the marks behind them: fewer forms, and the same tokens
        plain = pc.ascii_lower(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "))
        split = pc.split_pattern(pc.replace_substring_regex(plain, r"([a-zÀ-ÖØ-öø-ÿ])([!#$%&*,.:;?])", r"\1 \2"), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        self._learn([w for w in words if w not in self.slots])
        slots = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        lengths = self.length[slots]
        ends = np.cumsum(lengths)
        flat = self.flat[np.repeat(self.start[slots] - (ends - lengths), lengths) + np.arange(ends[-1])]
        last = np.cumsum(pc.list_value_length(split).to_numpy())  # a text has one word at least, which may be empty
        return flat, np.diff(ends[last - 1], prepend=0)


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its words for the worker's next tasks."""
    return WordTokenizer(definition)


def write_tokens(docs: DataFrame, tokenizer_json: str, name: str = "token_store") -> DataFrame:
    """Tokenises ``docs(doc_id, text)``, writes the store in document order and returns it.

    A null or empty text has the end id alone.  Repeated rows are stored as often as they
    occur; a null ``doc_id`` comes first.  Columns other than these two are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a fixed vocabulary, a few MB

    def encode(batch: pa.RecordBatch) -> dict:
        flat, lengths = worker_tokenizer(shared.value)(batch["text"])
        ids = np.insert(flat, np.cumsum(lengths), END_ID)
        coded = encode_documents(ids, lengths + 1)
        return {
            "doc_id": batch["doc_id"], "n_tokens": lengths + 1, "words": [c[0] for c in coded],
            "escapes": [c[1] for c in coded], "block_offsets": [c[2] for c in coded],
            "part": batch["part"], "pos": batch["pos"],
        }

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    ordered = in_order(rows, "doc_id", within=["text_hash"]).select("doc_id", "text", "part", "pos")
    return stored(map_columns(ordered, encode, STORE_SCHEMA, slice_bytes=4 << 20), name)


def token_digests(store: DataFrame) -> DataFrame:
    """Decodes a stored table: per document its place among all ids, length and CRC-32."""

    def digest(batch: pa.RecordBatch) -> dict:
        ids = decode_documents(batch["words"].to_pylist(), batch["escapes"].to_pylist())
        return {
            "doc_id": batch["doc_id"], "n_tokens": [len(x) for x in ids],
            "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids],
            "part": batch["part"], "pos": batch["pos"],
        }

    read = map_columns(
        store.select("doc_id", "words", "escapes", "part", "pos"), digest,
        "doc_id bigint, n_tokens bigint, ids_crc32 bigint, part int, pos bigint",
    )
    earlier = Window.partitionBy("part").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    in_part = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    offsets = part_offsets(store.select("part", "n_tokens"), "sum(n_tokens)")
    return read.withColumn("in_part", in_part).join(offsets, "part").select(
        "doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to a store and reads back where each document lies in
    the id stream, so that a trainer can address it, with a checksum of its ids."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return token_digests(write_tokens(docs, f.read()))
