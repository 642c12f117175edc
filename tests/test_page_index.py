"""The stored page index equals a rebuild from all lines, whatever order, replay or restart they come in."""

import json
import random

import pytest

from docscan.operators import search as S
from docscan.operators.page_index import PageIndex
from docscan.operators.page_records import current_page_texts, parse_page_records

WORDS = ["heart", "Lung", "knee", "scan", "naïve", "3mm", "--", "\f"]


def made_lines(n, seed):
    """Recognition output made up for the test: repeated names, equal times, missing members, broken lines."""
    rng = random.Random(seed)
    lines = []
    for _ in range(n):
        page = {"image_name": f"p{rng.randrange(12)}.jpg", "timestamp": f"2024-01-0{rng.randint(1, 3)} 10:00:00", "image_text": " ".join(rng.choices(WORDS, k=rng.randint(0, 6)))}
        for gone in rng.sample([*page], rng.choice([0, 0, 0, 1])):
            del page[gone]
        line = json.dumps(page)
        lines.append((f"part-{rng.randrange(2)}", line if rng.random() < 0.9 else line[:-5]))
    return lines


def rebuild(spark, lines):
    pages = current_page_texts(parse_page_records(lines))
    postings = S.count_terms(S.corpus_words(S.corpus(pages, "image_name", ["ocr_text"])))
    return pages, {(r.term, r.doc_id, r.tf, r.doc_length) for r in postings.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_replay_equals_a_rebuild(spark, tmp_path, seed):
    rng, lines = random.Random(seed), made_lines(60, seed)
    table = lambda rows: spark.createDataFrame(rows, "file string, line string")
    pages, want = rebuild(spark, table(lines))
    rng.shuffle(lines)
    batches = [lines[i : i + 15] for i in range(0, 60, 15)]
    batches.insert(3, batches[1])
    index = PageIndex(str(tmp_path / "index"))
    assert index.postings(spark).count() == 0
    for batch in batches:
        index.add(table(batch))
    found = [tuple(r) for r in index.postings(spark).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert len(index._catalogue(spark)["segments"]) <= 3
    # Searches read the index alone and score as a search over the texts does.
    asked = spark.createDataFrame([(1, "heart knee"), (2, "NAÏVE 3mm"), (3, "nothing")], "query_id long, query string")
    terms = S.query_terms(asked)
    scored = S.score_matches(S.corpus(pages, "image_name", ["ocr_text"]), terms, pages.count())
    order = lambda df: sorted(map(tuple, df.select("query_id", "doc_id", "score").collect()))
    assert order(index.search(spark, terms)) == order(scored)


def test_attempt_without_catalogue_row_leaves_no_trace(spark, tmp_path, monkeypatch):
    table = spark.createDataFrame(made_lines(20, 3), "file string, line string")
    index = PageIndex(str(tmp_path / "index"))
    with monkeypatch.context() as broken:
        broken.setattr(PageIndex, "_publish", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            index.add(table)
    assert index.postings(spark).count() == 0
    index.add(table)
    assert {tuple(r) for r in index.postings(spark).collect()} == rebuild(spark, table)[1]
