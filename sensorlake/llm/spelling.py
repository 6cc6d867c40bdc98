"""Groups spelling variants of a corpus's words under their most frequent form.

Two words are near if one inserted, deleted or replaced letter parts them.  Near words are found with
permuterm rotations: a word gets an end mark and is turned so that the edited letter comes last.  What
stands before it is then the same for both words, so near words lie side by side once the rotations are
sorted:

* ``colour`` and ``color`` meet at ``r|colo``, where ``colour`` leaves out its ``u``;
* ``center`` and ``centre`` are two edits apart and never meet.

Words that share such a beginning differ in one letter at most, so a group holds no more words than
the alphabet has letters, plus one.  No group grows with the corpus, and words are compared only with
those they are near to.

Null texts have no words.  Repeated rows count each.  Words of equal frequency are taken in code-point
order, and an empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read_columns, stored

LETTERS = "[A-Za-z\u00C0-\u00FF]+"
MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as frequent as a variant its form is.
FORM_RATIO = 5
END = "\0"


def words_in(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters in ``docs.text``, with A to Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    lower = F.when(plain, F.lower("run")).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
    return runs.select("doc_id", lower.alias("word"))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough."""
    long = words.where(F.char_length("word") >= min_letters)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def rotations(counted: DataFrame) -> DataFrame:
    """Every rotation of every word as ``beginning`` and the letter left out behind it.

    ``letter`` is null where nothing is left out: there a longer word may have one more.  ``drops`` is
    true if leaving the letter out gives a shorter word not given by the letter before it already
    (either l of ``hello`` gives ``helo``)."""
    place = F.col("place")
    letter = F.substring("word", place + 1, F.lit(1))
    turned = counted.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("place"))
    before = F.substring("word", F.lit(1), place)
    whole = F.struct(
        F.concat(F.substring("word", place + 1, F.char_length("word")), F.lit(END), before).alias("beginning"),
        F.lit(None).cast("string").alias("letter"), F.lit(False).alias("drops"),
    )
    without = F.struct(
        F.concat(F.substring("word", place + 2, F.char_length("word")), F.lit(END), before).alias("beginning"),
        letter.alias("letter"), ((place == 0) | (letter != F.substring("word", place, F.lit(1)))).alias("drops"),
    )
    both = F.when(place < F.char_length("word"), F.array(whole, without)).otherwise(F.array(whole))
    return turned.select("word", "n", F.inline(both))


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: each word of ``counted(word, n)`` with every word one edit away, once."""
    together = Window.partitionBy("beginning")
    group = F.collect_list(F.struct("word", "n", "letter", "drops")).over(together)
    letter, drops = F.col("letter"), F.col("drops")

    def near(other):
        replaced = letter.isNotNull() & other["letter"].isNotNull() & (other["word"] != F.col("word"))
        return replaced | (letter.isNull() & other["drops"]) | (other["letter"].isNull() & drops)

    grouped = rotations(counted).withColumn("group", group).where(F.size("group") > 1)
    found = grouped.select("word", F.explode(F.filter("group", near)).alias("other"))
    return found.select("word", F.col("other.word").alias("near"), F.col("other.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for every word of ``forms(word, form)``: its form, that one's form and so on.

    Forms grow in frequency at every step, so there is no circle, and every pass doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling_links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.select("word", "root").join(onward, "root", "left"), "spelling_links")
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return links


def spelling_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """One row per frequent word among the occurrences ``words(word)``.

    ``form`` is its most frequent near word if that is ``ratio`` (above 1) times as frequent, ``root``
    the end of the chain of forms, ``n_near`` the number of near words."""
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    counted = stored(count_words(words, min_letters, min_count), "counted_words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    nearest = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = F.col("best.near_n") >= ratio * F.col("n")
    formed = stored(counted.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, F.col("best.near_n")).alias("form_n"),
    ), "spelling_forms")
    roots = last_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(words_in(read_columns(spark, folder, "documents", "doc_id", "text")))
