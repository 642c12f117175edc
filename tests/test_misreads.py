"""Suggestions for misread terms, against a comparison of all terms with each other."""

import random

from docscan.operators.misreads import suggest_terms


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng, term, letters):
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(term))
        term = rng.choice([term[:at] + rng.choice(letters) + term[at:], term[:at] + term[at + 1 :], term[:at] + rng.choice(letters) + term[at + 1 :]])
    return term


def test_suggestions_match_a_comparison_of_all_terms(spark):
    rng = random.Random(8)
    letters = "abcé𝒳語"
    known = {"".join(rng.choices(letters, k=rng.choice([1, 2, 3, 4, 5, 6, 8, 10, 11, 12, 13, 14, 15, 16, 40]))): rng.randint(1, 3) for _ in range(250)}
    unknown = {edited(rng, term, letters) for term in known for _ in range(2)} - set(known) - {""}
    unknown |= {"z" * 5000, "zz"}
    expected = set()
    for term in unknown:
        most = 0 if len(term) <= 2 else 1 if len(term) <= 5 else 2
        near = [(distance(term, k), -df, k) for k, df in known.items() if abs(len(k) - len(term)) <= most]
        found = min((n for n in near if 0 < n[0] <= most), default=(None, None, None))
        expected.add((term, 7, found[2], found[0]))
    found = suggest_terms(
        spark.createDataFrame([(t, 7) for t in unknown], "term string, pages long"), spark.createDataFrame(list(known.items()), "term string, df long")
    )
    assert set(map(tuple, found.collect())) == expected
    assert {d for *_, d in expected} == {None, 1, 2}
