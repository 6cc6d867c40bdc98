from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from sensorlake.llm import hilbert_shards, rule_ledger, site_lines
from tests.llm.helpers import documents, odd_texts


def test_neighbours_on_the_curve_are_neighbours_in_space(spark):
    for dims, bits in ((2, 3), (3, 2)):
        axes = [f"a{i}" for i in range(dims)]
        cells = spark.createDataFrame(list(product(range(2**bits), repeat=dims)), ", ".join(f"{a} bigint" for a in axes))
        kept = cells.withColumns({f"k{a}": F.col(a) for a in axes})
        rows = hilbert_shards.hilbert_index(kept, axes, bits, "h").orderBy("h").collect()
        assert [r.h for r in rows] == list(range(2 ** (bits * dims)))
        for p, q in zip(rows, rows[1:]):
            assert sum(abs(p[f"k{a}"] - q[f"k{a}"]) for a in axes) == 1


def test_shards_have_equal_counts_and_gapless_slots(spark):
    # four of five rows share one cell
    rows = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id")).alias("size"),
        F.when(F.col("id") % 7 > 0, F.lit("web")).alias("site"),
    )
    rows = hilbert_shards.with_text_rank(rows, "site", "site_rank")
    dims = {"size": F.col("size"), "site": F.col("site_rank")}
    got = hilbert_shards.assign_shards(rows, dims, ["doc_id"], n_shards=10).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(10)) and sum(map(len, slots.values())) == 1003
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {100, 101}
    assert hilbert_shards.assign_shards(rows.limit(0), dims, ["doc_id"]).count() == 0


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    )


def test_ledger_measures_what_a_plain_count_does(spark):
    texts = [*odd_texts(), "a b c d e a b c d e f", "a a a a a a a a", "x\n\nx\n \n \ny\nx", "##| 1 < 2 &&"]
    got = rule_ledger.rule_ledger(documents(spark, texts, failed=F.lit("a clash"))).collect()
    assert len(got) == len(texts)
    for r in got:
        n, chars, symbols, lines, repeated = want = measures(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert (r.failed & rule_ledger.mask("too_short", "repeated_words") > 0) == (n < 10 or 100 * repeated > 20 * n)


def test_ablation_counts_what_each_rule_decides(spark):
    short, symbols = (rule_ledger.mask(r) for r in ("too_short", "symbols"))
    ledger = spark.createDataFrame([(0,), (short,), (short,), (short | symbols,), (symbols,)], "failed bigint")
    got = {r.rule: (r.n_failed, r.n_only_this) for r in rule_ledger.ablation(ledger, "web-1").collect()}
    assert got["too_short"] == (3, 2) and got["symbols"] == (2, 1) and got["shouting"] == (0, 0)
    assert ledger.where(rule_ledger.passes("base-1")).count() == 2


def test_lines_of_many_sites_go_except_where_they_came_first(spark):
    shared = "all rights reserved by the quiet mills"
    rows = [(i, f"own line number {i} of this text\n{shared}\n{shared} ", f"site{i % 4}") for i in range(40)]
    rows += [(100 + i, "two sites only have this very line", f"site{i % 2}") for i in range(50)]
    rows += [(200, None, "site1"), (201, "", "site1"), (202, shared, None), (202, shared, None), (203, "short line", "site9")]
    rows += [(300 + i, "short line", f"site{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("place", F.lit("a clash"))
    got = defaultdict(list)
    for r in site_lines.remove_shared_lines(docs).collect():
        got[r.doc_id].append((r.text, r.removed_lines, r.place))
    assert sum(map(len, got.values())) == len(rows)
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip() != shared or doc_id == 0]
        want = text if len(kept) == len(lines) else "\n".join(kept)
        assert set(got[doc_id]) == {(want, len(lines) - len(kept), "a clash")}


def test_texts_with_a_common_start_get_their_own_ranks(spark):
    sources = ["https://www.b.example", None, "https://www.a.example", "https://www.b.example", "https://www.a.example/x"]
    rows = spark.createDataFrame(list(enumerate(sources)), "doc_id bigint, source string")
    got = {r.doc_id: r.rank for r in hilbert_shards.with_text_rank(rows, "source", "rank").collect()}
    assert got == {0: 3, 1: 0, 2: 1, 3: 3, 4: 2}


def test_short_lines_go_where_very_many_sites_share_them(spark):
    rows = [(i, f"All rights reserved.\n\nown {i}" + "\nThe." * (i < 11), f"site{i}") for i in range(12)]
    got = site_lines.remove_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {
        i: text if i == 0 else text.removeprefix("All rights reserved.\n") for i, text, _ in rows
    }


def test_long_passages_go_from_two_sites_on(spark):
    long, shorter = (" ".join(f"word{i}" for i in range(n)) for n in (51, 50))
    rows = [(i, f"own {i}\n{long}\n{shorter}", f"site{i}") for i in range(2)] + [(2, "twice " + long, "site0"), (3, "twice " + long, "site0")]
    got = site_lines.remove_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: text for i, text, _ in rows} | {1: f"own 1\n{shorter}"}


def test_lines_near_the_threshold_are_counted_exactly(spark):
    rows = [(f"line{n}", f"site{s}", s) for n in (180, 199, 200, 201, 230) for s in range(n)]
    lines = spark.createDataFrame(rows, "line string, site string, doc_id bigint").withColumn("line_hash", F.xxhash64("line"))
    names = {r.line_hash: r.line for r in lines.select("line", "line_hash").distinct().collect()}
    got = site_lines.boilerplate(lines, min_sites=200).collect()
    assert {names[r.line_hash] for r in got} == {"line200", "line201", "line230"}
