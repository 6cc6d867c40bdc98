"""Token counts of whole texts, for budgets and context limits, without storing any token.

The pieces of such a vocabulary hold a space only in front, so no token reaches over the border
between two words, and a text's count is the sum of its words' counts.  Lookup has two tiers, both
on the worker that reads the text, so no word is ever shuffled:

* a hash table of the corpus's most frequent words and their counts, sent to every worker.  A
  heavy-hitter sketch over all documents finds the words; it has a fixed size, whatever the corpus.
* a cache per worker for the rest: a word that neither tier knows is encoded once, then kept.

The table only saves work.  Counts are exact whichever words it holds.

A null or empty text has no tokens.  Repeated rows are counted each on their own, an empty table
gives an empty one, and a very long text or word is taken whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import add_columns, read_columns, tokenizer_file

FREQUENT_WORDS = 10_000
#: Words the sketch follows; more of them make its choice of the most frequent ones more exact.
SKETCH_WORDS = 40_000
#: Sketches merged by one task of the first of two levels.
SKETCHES_PER_TASK = 256
WORDS_KEPT = 500_000
#: Longer words rarely come back, and would fill a worker's cache.
LONGEST_KEPT = 64
CONTEXT_LIMIT = 4096
SPACE_MARK = "\u2581"  # what the vocabulary writes for a space


def frequent_words(docs: DataFrame, k: int = FREQUENT_WORDS) -> list[str]:
    """About the ``k`` most frequent words of ``docs.text``, parted by spaces and line ends."""
    words = docs.select(F.floor(F.spark_partition_id() / SKETCHES_PER_TASK).alias("tasks"), F.explode(F.split("text", "[ \n]")).alias("word"))
    sketches = words.groupBy("tasks").agg(F.expr(f"approx_top_k_accumulate(word, {SKETCH_WORDS})").alias("sketch"))
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_WORDS})").alias("sketch"))
    found = merged.select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top")).select("top.item").first()
    return [w for w in found.item if w] if found and found.item else []


class WordCounts:
    """Counts tokens with a table of known words and a cache of the others."""

    def __init__(self, model: bytes, known: dict[str, int] | None = None):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = known or {}
        self.words = pa.array(list(known), pa.string())
        self.lengths = np.array([*known.values(), 0], np.int64)
        self.cache: dict[str, int] = {}

    def check(self) -> None:
        """Fails if a piece reaches over the end of a word or line."""
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in pieces):
            raise ValueError("the vocabulary has pieces that reach over the end of a word")

    def encode(self, words: list[str]) -> list[int]:
        """Tokens of each word with the space in front of it, which one behind a line end lacks."""
        return [len(ids) - w.startswith("\n") for w, ids in zip(words, self.model.encode(words, num_threads=1))]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.cache]
        fresh = dict(zip(new, self.encode(new)))
        counts = [fresh[w] if w in fresh else self.cache[w] for w in distinct]
        if len(self.cache) > WORDS_KEPT:
            self.cache = {}
        self.cache.update((w, n) for w, n in fresh.items() if len(w) <= LONGEST_KEPT)
        return np.array(counts, np.int64)[coded.indices.to_numpy()]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        texts = pc.fill_null(texts, "")
        # A zero character ends each word.  One in the text becomes another control character: both are single tokens.
        # Of several spaces the first ends the word before, and the others belong to the word behind.
        ended = pc.replace_substring_regex(pc.replace_substring(texts, "\0", "\1"), f"([^ {SPACE_MARK}])[ {SPACE_MARK}]", "\\1\0")
        words = pc.split_pattern(pc.replace_substring(ended, "\n", "\0\n"), "\0")
        flat = words.flatten()
        at = pc.index_in(flat, value_set=self.words)
        counts = self.lengths[pc.fill_null(at, len(self.words)).to_numpy()]
        missed = at.is_null()
        where = np.flatnonzero(missed.to_numpy(zero_copy_only=False))
        if len(where):
            bare = pc.equal(flat.filter(missed), "").to_numpy(zero_copy_only=False)
            counts[where[bare]] = 1  # a space that no word follows
            counts[where[~bare]] = self._look_up(flat.take(pa.array(where[~bare])))
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        totals = np.diff(np.append(0, np.cumsum(counts))[ends], prepend=0)
        return np.where(pc.binary_length(texts).to_numpy() > 0, totals, 0)


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of ``text``; a column of that name is replaced."""
    counter = WordCounts(model)
    counter.check()
    words = frequent_words(docs)
    table = docs.sparkSession.sparkContext.broadcast((model, dict(zip(words, counter.encode(words)))))
    workers: list[WordCounts] = []

    def count(batch: pa.RecordBatch) -> dict:
        if not workers:
            workers.append(WordCounts(*table.value))
        return {"n_tokens": workers[0](batch["text"])}

    return add_columns(docs, count, "n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one context window."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        counted = count_tokens(read_columns(spark, folder, "documents", "doc_id", "text"), f.read())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )
