"""Phrase search against a plain scan of every record's tokens."""

import os

import pyarrow.parquet as pq
import pytest
import regex

from docscan.operators import phrases
from docscan.operators.phrases import match_phrases, term_positions


def tokens(text):
    return [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text or "")]


def scan(records, queries):
    """``(query, record) -> occurrences`` by comparing the phrase at every place."""
    found = {}
    fields = {key: [tokens(t) for t in texts] for key, texts in records}
    for query, text in queries:
        phrase = tokens(text)
        for key, lists in fields.items() if phrase else ():
            n = sum(words[i : i + len(phrase)] == phrase for words in lists for i in range(len(words)))
            if n:
                found[query, key] = n
    return found


def test_places_are_those_of_a_plain_scan(spark):
    records = [(1, "the heart, the HEART the", "heart"), (2, "heart the", "the heart"), (3, None, "the"), (4, "", "hearts; the-lung"), (5, "the the the", None)]
    queries = [(1, '"The heart"'), (2, "the the"), (3, "heart the heart"), (4, "the"), (5, "the spleen"), (6, None), (7, " ?"), (8, "THE HEART"), (9, "the lung")]
    docs = spark.createDataFrame(records, "id long, a string, b string")
    found = match_phrases(term_positions(docs, "id", ["a", "b"]), spark.createDataFrame(queries, "query_id long, query string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len({r[:2] for r in rows})
    assert {r[:2]: r[2] for r in rows} == scan([(i, t) for i, *t in records], queries)


def test_possible_starts_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_POSITIONS", 50)  # documents in several blocks
    records = [(i, "a b " * (i % 5) + "c", "b a") for i in range(60)]
    queries = [(q, text) for q, text in enumerate(["a b", "b a", "a b a b c", "c b", "c", "b c", "a", "d a", "a b"])]
    docs = spark.createDataFrame(records, "id long, a string, b string")
    found = match_phrases(term_positions(docs, "id", ["a", "b"]), spark.createDataFrame(queries, "query_id long, query string"))
    assert {tuple(r)[:2]: r[2] for r in found.collect()} == scan([(i, t) for i, *t in records], queries)
    # The only join after the blocks is that with the numbers of the searches.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "FlatMapCoGroupsInArrow" in plan
