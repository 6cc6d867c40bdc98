"""Benchmark decontamination: one Aho-Corasick automaton over all test questions and answers.

Items and documents are normalised to words; every window of ten item words is a pattern over
word numbers.  A text runs through the automaton once, whatever the number of items, and the
words found are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import add_columns, read_columns, stored

WINDOW = 10
#: Item words in one automaton (about 100 MB); more items are matched in several passes.
BLOCK_WORDS = 200_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of words: digits, letters in lower case, and all that isn't ASCII; the rest is space.
NORMAL = bytes(
    b if chr(b).isdigit() or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(NORMAL).split()


class Matcher:
    """Finds the windows of a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], window: int = WINDOW):
        import ahocorasick

        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(found) - window + 1) if found else 0):
                owners.setdefault(tuple(found[i : i + window]), set()).add(item)
        self.owners = list(owners.items())
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for k, (key, _) in enumerate(self.owners):
            self.automaton.add_word(key, k)
        if self.owners:
            self.automaton.make_automaton()

    def __call__(self, words: list[bytes]) -> tuple[set[int], set[int]]:
        """Places of the words inside any window, and the items whose windows occur."""
        hit: set[int] = set()
        items: set[int] = set()
        if self.owners and words:
            number = self.numbers.get
            for end, k in self.automaton.iter(tuple([number(w, 0) for w in words])):
                key, owners = self.owners[k]
                hit.update(range(end - len(key) + 1, end + 1))
                items |= owners
        return hit, items


def blocks_of(items: DataFrame, most: int = BLOCK_WORDS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of at most ``most`` words (or one longer item), read one at a time."""
    block, size = [], 0
    for item, text in items.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        n = len(words_of(text))
        if block and size + n > most:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += n
    yield block


def mark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (places of words inside an item's window) and ``hit_items``.

    An item shorter than a window is one window; one without words, a null text or a null id
    matches nothing.  A document without words has no hits.  Repeated rows are treated alike.
    Texts are read whole and not shuffled; only one block's automaton is in memory at a time.
    """
    marked = docs.withColumns({"hit_words": F.array().cast("array<int>"), "hit_items": F.array().cast("array<bigint>")})
    for k, block in enumerate(blocks_of(items, block_words)):
        if k:
            marked = stored(marked, "benchmark_pass")
        marked = _match_block(marked, block, window)
    return marked


def _match_block(docs: DataFrame, block: list[tuple[int, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)  # bounded by the block's size
    matcher: list[Matcher] = []

    def match(batch: pa.RecordBatch) -> dict:
        if not matcher:
            matcher.append(Matcher(shared.value, window))
        out: dict[str, list] = {"n_words": [], "hit_words": [], "hit_items": []}
        for text, hit, items in zip(batch["text"], batch["hit_words"].to_pylist(), batch["hit_items"].to_pylist()):
            words = words_of(text.as_py() or "")
            more, others = matcher[0](words)
            out["n_words"].append(len(words))
            out["hit_words"].append(sorted(more.union(hit)))
            out["hit_items"].append(sorted(others.union(items)))
        return out

    return add_columns(docs, match, "n_words bigint, hit_words array<int>, hit_items array<bigint>")


def original_spans(text: str, hit_words: list[int]) -> list[tuple[int, int]]:
    """Offsets in ``text`` (code points, end exclusive) of each run of hit words."""
    places = [(m.start(), m.end()) for m in WORD.finditer(text)]
    spans: list[tuple[int, int]] = []
    last = None
    for k in hit_words:
        start = spans.pop()[0] if last is not None and k == last + 1 else places[k][0]
        spans.append((start, places[k][1]))
        last = k
    return spans


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document quotes benchmark items, and which ones."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    marked = mark_overlap(docs, read_columns(spark, folder, "benchmark", "item_id", "text"))
    ids = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )
