"""Grouping of spelling variants: words one edit apart, found through a reduced alphabet.

Comparing every word with every other grows with the square of the vocabulary, and so many
one-letter changes exist that listing them for each word costs a lot. So letters are first
hashed to a few symbols. All strings one edit from a reduced word are listed and joined with
the reduced vocabulary: what is one edit apart in full is one edit apart or equal when
reduced. The pairs found are then compared in full. The number of symbols follows from the
size of the vocabulary, so that few unrelated words share a reduced form at any size.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edi_spark.plans.materialize import discard, materialize

#: A word is a run of these: Latin letters of the first 256 characters.
WORD = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = _UPPER.lower() + "".join(map(chr, range(0xC0, 0x100)))
_SYMBOLS = "0123456789" + _UPPER + _UPPER.lower()


def words_of(text: Column) -> Column:
    """The words of a text in order, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(WORD), F.lit(0))


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of some length and frequency."""
    return (
        docs.select(F.explode(words_of(F.col(text_col))).alias("word")).where(F.char_length("word") >= least_length)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    )


def _one_edit(word: Column, symbols: str) -> Column:
    """The string itself and all that are one inserted, deleted or replaced symbol away."""
    cuts = F.sequence(F.lit(0), F.char_length(word))
    every = F.array(*map(F.lit, symbols))

    def at(i: Column) -> Column:
        head, tail, rest = F.substr(word, F.lit(1), i), F.substr(word, i + 1), F.substr(word, i + 2)
        return F.concat(F.array(F.concat(head, rest)), F.transform(every, lambda s: F.concat(head, s, tail)), F.transform(every, lambda s: F.concat(head, s, rest)))

    return F.array_distinct(F.concat(F.array(word), F.flatten(F.transform(cuts, at))))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``word``, ``near``) one edit apart, both ways round, with the count ``near_n`` of the second.

    ``words`` holds distinct words and their counts ``n``.
    """
    # Words of six letters then have as many reduced forms as there are words.
    size = min(max(4, round(words.count() ** (1 / 6)) + 1), len(_SYMBOLS))
    symbols = _SYMBOLS[:size]
    reduced = F.translate("word", _LETTERS, "".join(symbols[crc32(c.encode()) % size] for c in _LETTERS))
    # Few bytes become many rows here, so the words are dealt out first: Spark would leave them to one task.
    dealt = words.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    asked = dealt.select("word", F.explode(_one_edit(reduced, symbols)).alias("key"))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), reduced.alias("key"))
    # A word has one reduced form, so no pair comes twice.
    return asked.join(known, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Each word with its likely correct form, the near word that is most frequent.

    ``words`` holds distinct words and their counts ``n``. Returns ``word``; ``form``, null unless it
    is at least ``factor`` times as frequent (ties go to the first in code-point order);
    ``root``, the last form reached from form to form, or the word itself; ``n``; ``n_near``, how many
    words are one edit away; and ``form_n``.
    """
    words = materialize(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("loss"), "near")).alias("best"))
    good = -F.col("best.loss") >= factor * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(good, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, -F.col("best.loss")).alias("form_n")
    ))
    # Every round doubles the steps taken. Counts grow at each step, so chains are short and have an end.
    steps = materialize(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        discard(steps)
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
