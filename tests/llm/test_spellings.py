"""Spelling variants against a comparison of all words with each other, on made-up texts."""

import random
import re
from collections import Counter

from docscan.llm import spellings


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(texts, least_length, least_count, times):
    lower = str.maketrans(spellings.UPPER, spellings.LOWER)
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}
    found = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return found


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("aabÉé÷×", k=rng.randint(3, 6))) for _ in range(400)}
    texts = [" ".join([w] * int(rng.paretovariate(0.7))) for w in words if rng.random() < 0.9]
    # A chain of forms, each far more frequent than the one before.
    texts += ["colour " * 1300, "color " * 260, "Colr-" * 50, "COL3colr " * 1, "colrr " * 10, None, "", "x" * 9000, " - "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(4)
    for settings in ((3, 1, 5), (4, 2, 2)):
        found = [tuple(r) for r in spellings.group_spellings(docs, *settings).collect()]
        assert len(found) == len(set(found)) and set(found) == plain(texts, *settings)


def test_empty_table(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
