from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import byte_bpe, token_store
from sensorlake.llm.common import tokenizer_file
from tests.llm.helpers import documents, odd_texts


def test_packed_ids_decode_to_themselves():
    rng = np.random.default_rng(1)
    docs = [
        np.zeros(0, np.uint64), np.zeros(1000, np.uint64), np.ones(61, np.uint64), np.array([2**64 - 1, 0, 2**60, 2**60 - 1], np.uint64),
        *(rng.integers(0, 2 ** int(rng.integers(1, 63)), int(rng.integers(1, 9000)), dtype=np.uint64) for _ in range(30)),
    ]
    lengths = np.array([len(d) for d in docs])
    coded = token_store.encode_documents(np.concatenate(docs), lengths)
    together = token_store.decode_documents([c[0] for c in coded], [c[1] for c in coded])
    assert all(map(np.array_equal, together, docs))
    for ids, (words, escapes, offsets) in zip(docs, coded):
        assert np.array_equal(token_store.decode_documents([words], [escapes])[0], ids)
        assert len(offsets) == -(-len(ids) // token_store.BLOCK)
        for k, at in enumerate(offsets):  # any block can be read alone
            block = token_store.decode_documents([words[8 * at :]], [escapes])[0][: token_store.BLOCK]
            assert np.array_equal(block, ids[k * token_store.BLOCK :][: len(block)])


def test_small_ids_take_little_room():
    (words, _, _), = token_store.encode_documents(np.full(3000, 3, np.uint64), np.array([3000]))
    assert len(words) == 8 * 100


def test_store_holds_the_ids_of_whole_texts_in_document_order(spark):
    from tokenizers import Tokenizer

    texts = odd_texts()
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = documents(spark, texts, n_tokens=F.lit("a clash")).orderBy(F.desc("doc_id"))
    with open(path, encoding="utf-8") as f:
        store = token_store.write_tokens(docs, f.read())
    got = {r.doc_id: r for r in token_store.token_digests(store).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(got) == len(texts)


def test_an_empty_table_gives_an_empty_store(spark):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        assert token_store.token_digests(token_store.write_tokens(documents(spark, ["x"]).limit(0), f.read())).count() == 0


@pytest.fixture(scope="module")
def rank_file():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_byte_ids_equal_those_of_tiktoken(spark, rank_file):
    import tiktoken

    ranks = byte_bpe.read_ranks(rank_file)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = [*odd_texts(), *("".join(rng.choices("abcder 's\n\t1é中", k=rng.randint(1, 300))) for _ in range(200))]
    for row in byte_bpe.encode_texts(documents(spark, texts), rank_file).collect():
        text = texts[row.doc_id] or ""
        ids = reference.encode_ordinary(text)
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_long_piece_without_spaces_is_merged_like_a_short_one(rank_file):
    ranks = byte_bpe.read_ranks(rank_file)
    piece = bytes(random.Random(5).choices(b"etaoin", k=20_000))
    ids = byte_bpe.merge(piece, ranks)
    assert byte_bpe.ByteCodec(ranks).decode(ids) == piece

    def plain(parts: list[bytes]) -> list[int]:
        while True:
            pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
            if not pairs:
                return [ranks[p] for p in parts]
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    short = piece[:400]
    assert byte_bpe.merge(short, ranks) == plain([short[i : i + 1] for i in range(len(short))])
