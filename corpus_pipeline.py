"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the columns of
the ``documents`` table; the last one returns token ids.  ``run`` stores every stage's result in the
shared folder before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.benchmark_overlap import mark_overlap
from sensorlake.llm.byte_bpe import encode_texts
from sensorlake.llm.common import read_columns, stored, tokenizer_file
from sensorlake.llm.quality_trees import ACCEPT, score_quality, train
from sensorlake.llm.simhash_trie import near_duplicate_groups
from sensorlake.llm.site_lines import remove_shared_lines


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    trees = train(docs, read_columns(spark, folder, "labels", "doc_id", "quality"))
    return score_quality(docs, trees).where(F.col("score") >= ACCEPT).select(docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that many sources share; all documents stay."""
    return remove_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    copies = near_duplicate_groups(numbered, key="_row").where("_row <> component").select("_row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that quote a test item."""
    marked = mark_overlap(docs, read_columns(spark, folder, "benchmark", "item_id", "text"))
    return marked.where(F.size("hit_words") == 0).select(docs.columns)


def encode_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with checksums of the ids and of the text they decode to."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        return encode_texts(docs, f.read())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level encoding", encode_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
