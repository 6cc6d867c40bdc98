"""Token counts, centroid clusters and spelling variants against plain brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
import sentencepiece

from sensorlake.llm import centroids as C
from sensorlake.llm import spelling as S
from sensorlake.llm.common import tokenizer_file
from sensorlake.llm.token_counts import WordCounts, count_tokens, document_token_counts, frequent_words
from tests.llm.helpers import documents, odd_texts

# ---------------------------------------------------------------- token counts

# Spaces, line ends and marks in every position, made up to break the split into words.
SPACED = [
    " ", "  ", "\n", "\n\n", " \n ", "a  b", " a", "a ", "a   \n\n  b ", "▁a▁▁b", "a ▁b", "\0", "a\0 b\0\0", "\1 \2",
    "a\tb\r\nc", "<s> </s> <unk> <0x0A>", "ﬁ 　x é é", "a\n b", "\n a", "...  !!", "x" * 5000 + " " * 40,
]


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return f.read()


def library_counts(model, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [len(library.encode(t or "")) for t in texts]


def test_token_counts_equal_the_library(spark, model):
    texts = [*odd_texts(), *SPACED]
    docs = documents(spark, texts).unionByName(documents(spark, texts[:9])).selectExpr("*", "'x' as n_tokens", "1 as word")
    got = count_tokens(docs, model)
    assert sorted(got.columns) == ["doc_id", "n_tokens", "text", "word"]
    want = library_counts(model, texts)
    expected = Counter(enumerate(want)) + Counter(enumerate(want[:9]))
    assert Counter((r.doc_id, r.n_tokens) for r in got.collect()) == expected


def test_token_counts_do_not_depend_on_the_table_of_frequent_words(model):
    import pyarrow as pa

    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "of", " ", " ", "\n", "▁", "é", "\0", ".", "the"]) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    plain = WordCounts(model)
    known = {w: n for w, n in zip(["the", "of", "\na", "a  "], plain.encode(["the", "of", "\na", "a  "]))}
    want = library_counts(model, texts)
    for counter in (plain, WordCounts(model, known)):
        assert counter(pa.array(texts)).tolist() == want
        assert counter(pa.array(texts)).tolist() == want  # again, from the cache


def test_frequent_words_lead_and_an_empty_table_has_none(spark):
    docs = documents(spark, ["the river\nthe hills"] * 40 + ["rare"] + [None, ""])
    assert sorted(frequent_words(docs, 3)) == ["hills", "river", "the"]
    assert frequent_words(docs.limit(0)) == []


def test_document_token_counts_of_an_empty_table(spark, tmp_path):
    documents(spark, ["a"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    got = document_token_counts(spark, str(tmp_path))
    assert got.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    assert got.count() == 0


# ---------------------------------------------------------------- centroids


def plain_clusters(rows, clusters, rounds, dims, scale):
    """The same clustering by comparing every vector with every centroid, in Python's whole numbers."""
    def whole(v):
        return v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)

    kept = [(i, [int(np.floor(scale * float(np.float32(x)))) for x in v]) for i, v in rows if whole(v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centres[k] = [sum(column) // len(members) for column in zip(*members)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centres


@pytest.mark.parametrize("spread", [0.02, 1.0, 300.0])
def test_clusters_equal_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(i % 3, spread, 6).astype(np.float32)]) for i in range(300)]
    rows += [(900, rows[0][1])] * 60 + rows[:5]  # repeated vectors and rows
    rows += [(1000, None), (1001, []), (1002, [0.5] * 5), (1003, [0.5] * 5 + [None]), (1004, [float("nan")] * 6),
             (1005, [float("inf")] + [0.0] * 5), (None, [0.25] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "'x' as cluster", "0 as point")
    got, centres = C.cluster_vectors(vectors.repartition(5), clusters=7, rounds=3, dims=6, scale=64)
    want, want_centres = plain_clusters(rows, 7, 3, 6, 64)
    assert centres.tolist() == want_centres
    assert Counter((r.vec_id, r.cluster, r.distance) for r in got.collect()) == Counter(want)


def test_ties_go_to_the_lowest_number_and_few_vectors_give_few_clusters(spark):
    search = C.NearestCentroid(np.array([[2, 0], [0, 2], [-2, 0], [2, 0], [0, -2]]))
    cluster, distance = search(np.array([[0, 0], [2, 0], [0, -1], [1, 1]]))
    assert cluster.tolist() == [0, 0, 4, 0] and distance.tolist() == [4, 0, 1, 2]
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id bigint, embedding array<float>")
    got, centres = C.cluster_vectors(two, clusters=5, dims=2)
    assert len(centres) == 2 and sorted(r.distance for r in got.collect()) == [0, 0]


def test_clusters_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = C.embedding_clusters(spark, str(tmp_path))
    assert got.count() == 0 and got.columns[:3] == ["vec_id", "cluster", "distance"]


# ---------------------------------------------------------------- spelling variants


def one_edit(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    return (edits | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def plain_variants(words, min_letters, min_count, ratio):
    n = {w: k for w, k in Counter(words).items() if k >= min_count and len(w) >= min_letters}
    alphabet = "".join(sorted({c for w in n for c in w}))
    near = {w: one_edit(w, alphabet) & set(n) for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(11)
    bases = ["hello", "helllo", "banana", "aaaa", "aaa", "über", "ÀÉxyz", "colour", "abcab", "bcaba"]
    words = []
    for base in bases:
        for _ in range(25):
            w = base
            for _ in range(rng.randint(0, 3)):
                w = rng.choice(sorted(one_edit(w, "abelé")))
            words += [w] * rng.choice([1, 2, 3, 12, 70])
    got = S.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), 3, 2, 5)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_variants(words, 3, 2, 5)
    assert any(form and root != form for _, form, root, *_ in rows)  # a chain of forms


def test_words_are_runs_of_letters_in_lower_case(spark):
    texts = [None, "", "It's ABC-déf ÀB 12x", "日本 naïve\nEND", "a" * 70_000]
    got = Counter((r.doc_id, r.word) for r in S.words_in(documents(spark, texts)).collect())
    lower = str.maketrans(ascii_lowercase.upper(), ascii_lowercase)
    assert got == Counter((i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall(S.LETTERS, t or ""))


def test_spelling_variants_of_no_words(spark):
    assert S.spelling_variants(S.words_in(documents(spark, [None, ""]))).count() == 0
    with pytest.raises(ValueError):
        S.spelling_variants(S.words_in(documents(spark, ["a"])), ratio=1)


def test_vocabulary_folder_is_set():
    assert os.path.exists(tokenizer_file("piece_bpe_32k.model"))
