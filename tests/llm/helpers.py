"""Small made-up documents for the corpus operators' tests."""

from __future__ import annotations

import random

WORDS = "the river of stone under green hills carries old light past quiet mills and über naïve 42 towns".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts(seed: int = 7) -> list[str | None]:
    """Null, empty, blank, repeated, very long and strangely spaced texts (made up for the tests)."""
    rng = random.Random(seed)
    long = sentence(rng, 30_000)
    return [
        None, "", " \n\t ", "one", "one two", "a b c \x1c d\x85e", "x" * 3000, long, long, "\n".join([sentence(rng, 12)] * 4),
        "ABC abc ÀÉ àé ßſK", "日本語の文 text 😀😀 é", "<|endoftext|> it's we'll", *(sentence(rng, rng.randint(1, 60)) for _ in range(25)),
    ]


def documents(spark, texts, **extra):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    for name, value in extra.items():
        df = df.withColumn(name, value)
    return df
