"""Spelling variants of words: for every word, the far more frequent one that differs in a single character.

A word and an end mark are written as a ring and turned until the edited character comes last. Words that
differ in that one character then agree in all the rest, which is a range in the sorted rotations; the word
that lacks the character is the range's own beginning. A range holds one word for each character
that can stand in the gap, so it stays small however many words there are, and it says for each of its words
how many others there are and which is the most frequent one. Pairs of words are never written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docscan.llm.windows import write_and_read

RUN = "[A-Za-zÀ-ÿ]+"
END_MARK = "$"  # never part of a word
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of some length and frequency.

    Words are maximal runs of the letters in ``RUN``; only A-Z are lower-cased. Null texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({RUN})"))).alias("run")).where(F.length("run") >= least_length)
    # Counted as written first, so that each spelling is lower-cased once.
    written = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return written.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _rotations(word: Column) -> Column:
    """Each range that a word is in: its common part, and the word's own character in the gap (empty: it has none)."""
    length = F.length(word)
    turned = lambda start, left: F.concat(F.substring(word, start, length), F.lit(END_MARK), F.substring(word, F.lit(1), left))
    edited = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(turned(i + 1, i - 1).alias("range"), F.substring(word, i, F.lit(1)).alias("gap")))
    whole = F.transform(F.sequence(F.lit(1), length + 1), lambda i: F.struct(turned(i, i - 1).alias("range"), F.lit("").alias("gap")))
    return F.concat(edited, whole)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, best``: how many others are one inserted, deleted or replaced character away, and the best of them.

    ``best`` has ``n`` and ``word`` of the most frequent one, ties by code point. Words without any have no row.
    ``words`` has distinct, non-null ``word`` and its ``n``.
    """
    turned = words.select("word", "n", F.explode(_rotations(F.col("word"))).alias("turned")).select("word", "n", "turned.*")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "gap")))
    ranges = turned.groupBy("range").agg(ranked.alias("held")).where(F.size("held") > 1)
    # A letter missing from a run of equal ones could be any of them; only the first one is counted.
    before = F.substring("range", -1, 1)
    longer = F.size(F.filter("held", lambda w: w["gap"] != ""))
    others = F.size(F.filter("held", lambda w: (w["gap"] != "") & (w["gap"] != before)))
    shorter = F.exists("held", lambda w: w["gap"] == "")
    scanned = ranges.select("held", before.alias("before"), longer.alias("longer"), others.alias("others"), shorter.alias("shorter"), F.explode("held").alias("own"))
    first, second = F.col("held")[0], F.col("held")[1]
    found = scanned.select(
        "own.word", (-F.col("own.less")).alias("n"),
        F.when(F.col("own.gap") == "", F.col("others")).otherwise(F.col("longer") - 1 + (F.col("shorter") & (F.col("own.gap") != F.col("before"))).cast("int")).alias("near"),
        F.when(first["word"] == F.col("own.word"), second).otherwise(first).alias("best"),
    )
    best = F.min(F.struct("best.less", "best.word"))
    return found.groupBy("word", "n").agg(F.sum("near").cast("long").alias("n_near"), F.struct((-best["less"]).alias("n"), best["word"].alias("word")).alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to, for each ``word`` with a ``form``.

    Each round doubles how far a word looks, so a chain of any length takes few rounds.
    """
    roots = write_and_read(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = write_and_read(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word with the ``form`` it is probably a variant of: ``word, form, root, n, n_near, form_n``.

    The form is the most frequent word that one edited character away, if it is at least ``times`` as
    frequent; else it is null. ``root`` follows forms to the last one and is the word itself without any.
    An empty table, or one of null texts, has no words.
    """
    words = write_and_read(count_words(docs, least_length, least_count), "words")
    near = near_words(words).select("word", "n_near", "best")
    is_variant = F.col("best.n") >= times * F.col("n")
    rated = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_variant, F.col("best.word")).alias("form"), F.when(is_variant, F.col("best.n")).alias("form_n"),
    )
    rated = write_and_read(rated, "spellings")
    roots = follow(rated.where("form is not null"))
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
