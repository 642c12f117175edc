"""Keywords, line wrap and pagination, gap-free ids, search scoring against a plain implementation."""

import json
import math
import re
from collections import Counter

from docscan.operators import keywords as K
from docscan.operators import pages as P
from docscan.operators import search as S
from docscan.operators.ids import assign_ids
from docscan.plans.keywords import keyword_dictionary

KW_SCHEMA = "record_id long, medical_specialty string, keywords string"


def test_keyword_cut_split_and_pairs(spark):
    # Keyword strings made up for the test.
    rows = [
        (1, " A", "a / b, c,, c"),
        (2, " A", "a, b,NOTE x NOTE"),
        (3, " A", "NOTE x"),
        (4, " B", "DENOTES"),
        (5, " B", "a note"),
        (6, " B", None),
        (7, " B", "  spaced  key , x/ y "),
    ]
    df = spark.createDataFrame(rows, KW_SCHEMA)
    cleaned = {r.record_id: r.keywords for r in K.clean_keywords(df).collect()}
    assert cleaned == {1: "a / b, c,, c", 2: "a, b,", 3: "", 4: "DE", 5: "a note", 6: None, 7: "  spaced  key , x/ y "}
    split = [(r.record_id, r.position, r.keyword) for r in K.split_keywords(df).orderBy("record_id", "position").collect()]
    assert split == [
        (1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, "c"),
        (2, 1, "a"), (2, 2, "b"),
        (4, 1, "DE"),
        (5, 1, "a note"),
        (7, 1, "spaced  key"), (7, 2, "x"), (7, 3, "y"),
    ]
    lists = {r.medical_specialty: (r.keywords, r.n) for r in K.keyword_lists(K.distinct_keywords(df)).collect()}
    assert lists == {" A": (["a", "b", "c"], 3), " B": (["DE", "a note", "spaced  key", "x", "y"], 5)}
    preview = {r.record_id: (r.old_keywords, r.new_keywords) for r in K.changed_keywords(df).collect()}
    assert preview == {2: ("a, b,NOTE x NOTE", "a, b,"), 3: ("NOTE x", ""), 4: ("DENOTES", "DE")}


def test_dictionary_file_has_a_line_for_each_specialty(spark, tmp_path):
    # Specialties and keywords made up for the test.
    rows = [(i, f" S{i % 40:02}\n\"é", f"b{i}, a") for i in range(200)]
    spark.createDataFrame(rows, KW_SCHEMA).write.parquet(f"{tmp_path}/records.parquet")
    members = keyword_dictionary(spark, str(tmp_path), f"{tmp_path}/dictionary").collect()
    (file,) = (tmp_path / "dictionary").glob("part-*")
    text = file.read_text("utf-8")
    expected = dict(sorted(m for r in members for m in json.loads(r.keyword_json).items()))
    assert list(json.loads(text).items()) == list(expected.items()) and len(expected) == 40
    assert len(text.splitlines()) == 41
    none = K.dictionary_lines(K.keyword_dictionary(spark.createDataFrame([], KW_SCHEMA)))
    assert [r.line for r in none.collect()] == ["{}"]


def test_ignore_case_dictionary_does_not_depend_on_case(spark):
    # Specialties and keywords made up for the test.
    rows = [(1, " Surgery", "Knee, NOTE tail"), (2, " SURGERY", "knee/Hip note x"), (3, " surgery ", "HIP")]
    upper = [(i, s.upper(), k.upper()) for i, s, k in rows]
    a = sorted(map(tuple, K.keyword_dictionary(spark.createDataFrame(rows, KW_SCHEMA), ignore_case=True).collect()))
    b = sorted(map(tuple, K.keyword_dictionary(spark.createDataFrame(upper, KW_SCHEMA), ignore_case=True).collect()))
    assert a == b
    assert (" surgery", '{" surgery":["hip","knee"]}') in a


def greedy_wrap(text, width=60):
    words = re.sub(r"[ \t\n\x0b\f\r]+", " ", text or "").strip().split(" ")
    lines, cur = [], ""
    for w in [w for w in words if w]:
        if not cur:
            cur = w
        elif len(cur) + 1 + len(w) <= width:
            cur += " " + w
        else:
            lines.append(cur)
            cur = w
    if cur:
        lines.append(cur)
    return lines or [""]


def test_wrap_and_paginate(spark):
    long_word = "x" * 75
    texts = [
        (1, ""),
        (2, None),
        (3, "a" * 60 + " b"),
        (4, f"short {long_word} tail\n\tmore\r\nwords"),
        (5, " ".join(["word%d" % i for i in range(700)])),
        (6, "\f".join(["ab cd"] * 40)),
    ]
    df = spark.createDataFrame(texts, "record_id long, transcription string")
    lines = P.text_lines(df).collect()
    by_record = {}
    for r in sorted(lines, key=lambda r: (r.record_id, r.page_index, r.line_index)):
        by_record.setdefault(r.record_id, []).append(r)
    for rid, text in texts:
        want = greedy_wrap(text)
        got = [r.line for r in by_record[rid]]
        assert got == want, rid
        assert all(r.page_index * 28 + r.line_index == i for i, r in enumerate(by_record[rid]))
        # Joining the lines gives back the folded text: no word is lost.
        assert " ".join(got) == re.sub(r"[ \t\n\x0b\f\r]+", " ", text or "").strip()
    named = P.name_pages(P.paginate_text(P.name_documents(
        spark.createDataFrame([(9, " Heart / Lung", 3, "w " * 10), (10, " Ob-Gyn.", 4, "w " * 1200)],
                              "record_id long, medical_specialty string, specialty_code int, transcription string"))))
    pages = {(r.record_id, r.page_index): (r.image_name, r.page_count, r.page_text.count("\n") + 1) for r in named.collect()}
    assert pages[(9, 0)] == ("HeartLung_9_3.jpg", 1, 1)
    n10 = math.ceil(math.ceil(2400 / 60) / 28)
    assert pages[(10, 0)][0] == "ObGyn_10_4-0.jpg" and pages[(10, 0)][1] == n10 and pages[(10, 0)][2] == 28


def test_gap_free_ids_across_buckets(spark):
    keys = [7, 3, 1000, -5, 42, 8, 9, 10, 11, 12, 500, 501, 77, 78, 79, 80, 81, 2, 1, 0]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = {r.k: r.id for r in assign_ids(df, "k", partitions=7).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}
    names = ["b", "a", "ä", "Z", "aa", "b-1", "", "z"]
    sdf = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.id for r in assign_ids(sdf, "n", partitions=4).collect()}
    assert got == {n: i for i, n in enumerate(sorted(names, key=lambda s: s.encode()))}


def plain_scores(docs, queries):
    toks = {d: re.findall(r"[^\W_]+", t.lower()) for d, t in docs.items()}
    n = len(docs)
    df = Counter(t for ts in toks.values() for t in set(ts))
    out = {}
    for qid, q in queries:
        terms = set(re.findall(r"[^\W_]+", (q or "").lower()))
        for d, ts in toks.items():
            tf = Counter(ts)
            hit = [t for t in sorted(terms) if tf[t]]
            if hit:
                out[(qid, d)] = round(sum(math.sqrt(tf[t]) * (1 + math.log(n / (df[t] + 1))) / math.sqrt(len(ts)) for t in hit), 6)
    return out


def test_scores_match_plain_implementation_and_partitioning(spark):
    # Documents and searches made up for the test.
    docs = {1: "Heart heart lung", 2: "The heart", 3: "lung LUNG lung knee", 4: "nothing here", 5: "knee: heart; Lung!"}
    queries = [(1, "heart"), (2, "Lung knee?"), (3, None), (4, "   "), (5, "absent"), (6, "heart"), (7, "HEART lung knee")]
    want = plain_scores(docs, queries)
    qdf = spark.createDataFrame(queries, "query_id long, query string")
    for parts in (1, 3):
        ddf = spark.createDataFrame(list(docs.items()), "id long, text string").repartition(parts)
        corpus = S.corpus(ddf, "id", ["text"])
        got = {(r.query_id, r.doc_id): r.score for r in S.score_matches(corpus, S.query_terms(qdf), len(docs)).collect()}
        assert got == want
    top = S.top_hits(S.score_matches(corpus, S.query_terms(qdf), len(docs)), 2).collect()
    assert {(r.query_id, r.rank) for r in top} == {(1, 1), (1, 2), (2, 1), (2, 2), (6, 1), (6, 2), (7, 1), (7, 2)}
    summary = {r.query_id: (r.total, r.max_score) for r in S.search_summary(S.score_matches(corpus, S.query_terms(qdf), len(docs)), qdf).collect()}
    assert summary[3] == (0, None) and summary[4] == (0, None) and summary[5] == (0, None)
    assert summary[1][0] == 3


def test_distinct_records_agree_with_one_shuffle(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c")] + [(4, "hot")] * 50
    df = spark.createDataFrame(rows, "record_id long, text string").repartition(4)
    by_repeated_ids = sorted(map(tuple, S.distinct_records(df).collect()))
    by_shuffle = sorted(map(tuple, S.shuffled_distinct_records(df).collect()))
    assert by_repeated_ids == by_shuffle == [(1, "a"), (2, "b"), (3, "c"), (4, "hot")]


def test_wrap_matches_greedy_on_random_texts(spark):
    import random

    rng = random.Random(11)
    alphabet = ["a", "bb", "ccc", "é", "ß", "语", "x" * 59, "y" * 60, "z" * 61, "w" * 130, ".", "-"]
    spaces = [" ", "  ", "\t", "\n", "\r\n", "\f", "\x0b"]
    texts = []
    for i in range(200):
        words = [rng.choice(alphabet) * rng.randint(1, 3) for _ in range(rng.randint(0, 120))]
        text = "".join(w + rng.choice(spaces) for w in words)
        texts.append((i, rng.choice(spaces) + text if i % 3 == 0 else text))
    df = spark.createDataFrame(texts, "record_id long, transcription string")
    got = {}
    for r in P.text_lines(df).collect():
        got.setdefault(r.record_id, []).append((r.page_index, r.line_index, r.line))
    for rid, text in texts:
        lines = [line for _, _, line in sorted(got[rid])]
        assert lines == greedy_wrap(text), rid
        assert all(len(line) <= 60 or " " not in line for line in lines)
