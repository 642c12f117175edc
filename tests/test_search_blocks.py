"""Searches scored block by block give every match, and shuffle no more for searches that match everything."""

import random
from docscan.operators import search as S


def made_corpus(spark, n_docs):
    """Documents made up for the test; each holds "the"."""
    rng = random.Random(3)
    rows = [(i, ["the"] + [rng.choice(["heart", "knee", "äther"]) for _ in range(rng.randint(0, 5))]) for i in range(n_docs)]
    return rows, spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, tokens array<string>, doc_length long")


def test_terms_are_counted_without_a_shuffle(spark, capsys):
    rows, corpus = made_corpus(spark, 300)
    found = S.document_terms(corpus)
    assert sorted(map(tuple, found.collect())) == sorted((t, i, len(own), own.count(t)) for i, own in rows for t in set(own))
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
