"""Terms of recognised pages that no record has, with the record term that each probably misreads.

Two terms within two edits of each other share a key, so candidates come from an equi-join on keys
and not from comparing all terms with each other:

- Short terms: what is left of both after at most two characters are deleted from each.
- Long terms, which would have too many of those: one of the known term's thirds stands unchanged in
  the other term, at most two places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docscan.session import store

LONG = 12  # an unknown term of more characters is looked up by thirds
EDITS = 2


def allowed_distance(term: str) -> Column:
    """How many edits a misread term of this length may have: none up to 2 characters, 1 up to 5, else 2."""
    return F.when(F.length(term) <= 2, 0).when(F.length(term) <= 5, 1).otherwise(EDITS)


def _deletions(term: Column) -> Column:
    """The term without each one of its characters; it has at least one."""
    return F.transform(F.sequence(F.lit(1), F.length(term)), lambda i: F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term))))


def _deletion_keys(term: Column, deletions: Column) -> Column:
    """The term and what is left of it after one deletion or, where ``deletions`` is 2, up to two."""
    one = _deletions(term)
    two = F.when(deletions == 2, F.flatten(F.transform(one, _deletions))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(term), one, two))


def _third(term: Column, length: Column, number: int, shift: int) -> Column:
    """Key of what stands where a term of ``length`` characters has its third ``number``, ``shift`` places on."""
    start, end = F.floor(length * number / 3).cast("int"), F.floor(length * (number + 1) / 3).cast("int")
    return F.concat_ws(" ", length, F.lit(number), F.substring(term, start + shift + 1, end - start))


def suggest_terms(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Every row of ``unknown`` (``term, pages``) with ``suggestion`` and its ``distance``.

    The suggestion is the term of ``known`` (``term, df``) with the fewest edits within
    :func:`allowed_distance`; then the greater ``df`` wins, then the first by code point. Without
    one near enough, both are null.
    """
    unknown = store(unknown, "unknown-terms")
    term, length = F.col("term"), F.length("term")
    shifts = range(-EDITS, EDITS + 1)
    none = F.array().cast("array<string>")
    known_keys = F.concat(
        F.when(length <= LONG + EDITS, _deletion_keys(term, F.when(length > 3, 2).otherwise(1))).otherwise(none),
        F.when(length > LONG - EDITS, F.array(*(_third(term, length, n, 0) for n in range(3)))).otherwise(none),
    )
    asked_keys = F.when(length <= LONG, _deletion_keys(term, allowed_distance("term"))).otherwise(
        F.array(*(_third(term, length + more, n, shift) for more in shifts for n in range(3) for shift in shifts))
    )
    # explode_outer, because explode would compute the keys a second time to filter on their number.
    index = known.filter(length >= 2).select(F.col("term").alias("suggestion"), "df", F.explode_outer(known_keys).alias("key"))
    asked = unknown.filter(length > 2).select("term", F.explode_outer(asked_keys).alias("key"))
    near = asked.join(index, "key").withColumn("distance", F.levenshtein("term", "suggestion", EDITS))
    near = near.filter(F.col("distance").between(0, allowed_distance("term")))
    best = near.groupBy("term").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "suggestion")).alias("best"))
    return unknown.join(best, "term", "left").select("term", "pages", "best.suggestion", "best.distance")
