"""Best hits from blocks of postings equal a ranking of all scored matches, and leave most matches unscored."""

import random

from docscan.operators import best_hits as B
from docscan.operators import search as S


def made_postings(rng, n_docs, terms):
    """Postings made up for the test; some terms are in nearly every document."""
    rows = []
    for doc in range(n_docs):
        length = rng.randint(1, 400)
        for i, term in enumerate(terms):
            if rng.random() < 1 / (i + 1) ** 2:
                rows.append((term, doc, min(length, int(rng.paretovariate(1.2))), length))
    return rows


def test_same_hits_as_a_ranking_of_all_matches(spark):
    rng, terms = random.Random(6), ["the", "heart", "knee", "naïve", "x9"]
    asked = [(q, rng.choice(terms)) for q in range(40) for _ in range(rng.randint(1, 3))] + [(99, "nowhere"), (100, "the"), (101, "the")]
    qterms = spark.createDataFrame(asked, "query_id long, term string").distinct()
    for n_docs, k in ((3000, 10), (12, 10), (300, 1)):
        postings = spark.createDataFrame(made_postings(rng, n_docs, terms), "term string, doc_id long, tf long, doc_length long").repartition(3)
        blocked = B.in_blocks(postings)
        found = B.best_hits(blocked, B.describe_blocks(blocked), qterms, n_docs, k).select("query_id", "doc_id", "score", "rank")
        want = S.top_hits(S.score_postings(postings, qterms, n_docs), k).select("query_id", "doc_id", "score", "rank")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_most_postings_of_a_frequent_term_are_skipped(spark):
    postings = spark.createDataFrame(made_postings(random.Random(7), 5000, ["the", "heart"]), "term string, doc_id long, tf long, doc_length long")
    blocked = B.in_blocks(postings)
    blocks = B.describe_blocks(blocked)
    searches = spark.createDataFrame([("the", "the"), ("heart the", "heart"), ("heart the", "the")], "search string, term string")
    left = B.candidates(blocked, blocks, B.needed_impacts(searches, blocks, 5000, 10)).groupBy("search").count().collect()
    assert blocked.where("term = 'the'").count() == 5000
    assert all(10 <= r["count"] < 1000 for r in left) and len(left) == 2


def test_what_is_stored_does_not_grow_with_searches_times_documents(spark, monkeypatch):
    stored, store = {}, B.store

    def measured(df, purpose):
        kept = store(df, purpose)
        stored[purpose] = kept.count()
        return kept

    monkeypatch.setattr(B, "store", measured)
    # Equal documents: none of them can be left out for any search.
    postings = spark.createDataFrame([(t, doc, 1, 4) for doc in range(500) for t in "abcd"], "term string, doc_id long, tf long, doc_length long")
    sets = ["a", "b", "c", "d", "ab", "ac", "ad", "bc", "bd", "cd", "abc", "abd", "acd", "bcd", "abcd"]
    qterms = spark.createDataFrame([(q, t) for q, terms in enumerate(sets) for t in terms], "query_id long, term string")
    blocked = B.in_blocks(postings)
    found = B.best_hits(blocked, B.describe_blocks(blocked), qterms, 500, 10).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id) for r in found) == [(q, i + 1, i) for q in range(len(sets)) for i in range(10)]
    assert max(stored.values()) <= 500
