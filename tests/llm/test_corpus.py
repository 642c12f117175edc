"""Deduplication, similarity joins and toxicity on small made-up tables, against plain versions."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docscan.llm import exact, graph, jaccard, passages, toxicity, vectors, windows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def closure(ids, links):
    """The smallest id that each id reaches."""
    label = {i: i for i in ids}
    while True:
        new = dict(label)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == label:
            return label
        label = new


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    draw = lambda n: [rng.choice("abcdefghijkl") + rng.choice("é日mnopq") + rng.choice("rstuvwxyz") for _ in range(n)]
    passage, base, made = draw(20), draw(90), []
    for i in range(60):
        changed = rng.choice([0.0, 0.01, 0.1])
        near = [draw(1)[0] if rng.random() < changed else w for w in base]
        made.append(" ".join([near, draw(40), draw(15) + passage + draw(15), draw(rng.randint(0, 6))][i % 4]))
    return [*made, None, "", " \t\n", "A B", "a  b", "a b", made[0], made[0].replace(" ", "\n"), " ".join(draw(1) * 3000), "x" * 50_000]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(windows, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(windows, "FRAGMENT_KEYS", 1000)


@pytest.fixture(scope="module")
def docs(spark, texts):
    ids = random.Random(1).sample(range(1000), len(texts))
    rows = [(i, t, "x", 1) for i, t in zip(ids, texts)]
    rows.append(rows[3])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, block string, n long"), rows


def test_passages(docs, small_blocks):
    frame, rows = docs
    first = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    expected = Counter()
    for i, text, *_ in rows:
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        # White space and words by turns; what stands between two words that go, goes too.
        parts = re.split(r"([^\x20\x09-\x0D]+)", text or "")
        stays = [k // 2 not in gone if k % 2 else not {k // 2 - 1, k // 2} <= gone for k in range(len(parts))]
        left = None if text is None else "".join(p for p, s in zip(parts, stays) if s)
        expected[i, left, len(w), len(gone), "x"] += 1
    found = passages.remove_repeats(frame).select("doc_id", "text", "n_words", "n_removed", "other.block")
    assert Counter(map(tuple, found.collect())) == expected
    assert any(gone for *_, gone, _ in expected)
    assert passages.remove_repeats(frame.limit(0)).count() == 0


def test_texts_without_repeats_leave_the_passage_stage_unchanged(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = [
        (1, f"def f():\n\treturn  1\n\n{passage}\n", "en", 7), (2, " a\tb \r\n\n  c ", "en", None), (3, None, "en", None), (4, " \n", "en", 2),
        (5, f"  x\n\n{passage}\n\ty  z\n", "en", 99), (6, passage, "en", 99),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [*rows[:4], (5, "  x\n\n\n\ty  z\n", "en", 12)]


def test_near_copies(docs, small_blocks, monkeypatch):
    frame, rows = docs
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = closure(sets, links)
    found = jaccard.link_documents(frame).collect()
    assert Counter(map(tuple, found)) == Counter((i, len(sets[i]), group[i]) for i, *_ in rows)
    assert len({b for _, b in links}) >= 5
    monkeypatch.setattr(jaccard, "PART_GRAMS", 300)  # families in several parts
    assert sorted(jaccard.link_documents(frame).collect()) == sorted(found)
    assert jaccard.link_documents(frame.limit(0)).count() == 0


def test_a_family_of_many_groups_takes_little_time():
    # Pairs of near copies that one common n-gram holds together.
    sets = [np.append(0, np.arange(20) + 1 + 20 * (i // 2)) for i in range(6000)]
    start = time.process_time()
    assert jaccard.join_family(np.arange(6000), sets, 80).tolist() == [i // 2 * 2 for i in range(6000)]
    assert time.process_time() - start < 30


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.length(text).cast("string")], ids=["sha256", "colliding"])
def test_exact_copies(docs, digest):
    frame, rows = docs
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    group = defaultdict(list)
    for i, text, *_ in rows:
        group[plain(text)].append(i)
    found = exact.find_copies(frame, digest=digest).select("row.doc_id", "row.text", "keep_id", "group_size", "kept").collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter((i, t, min(group[plain(t)]), len(group[plain(t)])) for i, t, *_ in rows)
    assert Counter(plain(r.text) for r in found if r.kept) == Counter(group.keys())
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert exact.find_copies(frame.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)] + [(None, 5)]
    found = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [e for e in edges if None not in e and e[0] != e[1]]
    assert dict(map(tuple, found)) == closure({v for e in real for v in e}, real)


def test_vectors(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.15 * rng.standard_normal(16)).tolist(), i % 2 or None if i % 7 == 0 else 1) for i in range(150)]
    rows += [(200 + i, rows[1][1], 1) for i in range(5)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [None] * 16, 1), (303, [float("nan")] * 16, 1), (304, [float("inf")] * 16, 1), (305, [1.0], 1), (306, [], 1)]
    usable = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 300 and k is not None}
    links = [(a, b) for a in usable for b in usable if a < b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.link_vectors(frame).collect()}
    n = Counter(v for e in links for v in e)
    assert len(found) == len(rows) and all(found[i].n_links <= n[i] for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.9 * sum(n.values()) > 0
    group = closure(found, links)
    assert sum(r.component_id == group[i] for i, r in found.items()) >= 0.9 * len(rows)
    monkeypatch.setattr(vectors, "PART_ROWS", 4)  # buckets in several parts
    monkeypatch.setattr(vectors, "COMPARED", 3)
    assert {r.vec_id: r for r in vectors.link_vectors(frame).collect()} == found
    assert vectors.link_vectors(frame.limit(0)).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(8)
    sizes = {0: 1, 1: 4, 2: 9, 3: 16}  # one vector of length 1, two of length 4, many of the others
    rows = [(0, [1.0], 1)]
    for k, n in ((1, 2), (2, 30), (3, 150)):
        centre = rng.standard_normal(sizes[k])
        rows += [(1000 * k + i, (centre + 0.01 * rng.standard_normal(sizes[k])).tolist(), 1) for i in range(n)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found} == {i: i // 1000 * 1000 for i, *_ in rows}
    links = {k: {r.n_links for r in found if r.vec_id // 1000 == k} for k in sizes}
    assert (links[0], links[1], links[2]) == ({0}, {1}, {29}) and min(links[3]) > 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for insults; half of them share a beginning and aren't in the training texts.
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    insults = ["zzgrim" + "".join(rng.choices("abcdefgh", k=3)) for _ in range(40)]

    def text(toxic, pool):
        out = rng.choices(plain, k=rng.randint(5, 150))
        return " ".join([*out[:60], *(rng.choices(pool, k=2) if toxic else []), *out[60:]])

    network = toxicity.Network().train([text(i % 2, insults[:20]) for i in range(400)], np.arange(400) % 2)
    rows = [(i, text(i % 2, insults[20:]), "x") for i in range(200)] + [(200, None, "x"), (202, " ", "x")]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), network).select("row.doc_id", "score").collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == r.doc_id % 2 for r in scored) >= 0.95 * len(rows)


def test_every_word_is_in_a_window():
    counts = np.array([0, 1, 23, 24, 25, 100])
    spans, text = toxicity.text_windows(counts)
    for i, n in enumerate(counts):
        first = counts[:i].sum()
        assert set(spans[text == i].ravel()) == set(range(first, first + n))


def test_words_are_cut_at_ascii_white_space_only():
    texts = ["a\x0bb\x1cc\xa0d", "", "  x ", "y", "y\n"]
    _, _, counts = windows.text_windows(pa.array(texts), 5)
    assert counts.tolist() == [len(words(t)) for t in texts]


def test_counted_keys_travel_in_six_bytes_and_add_up(spark):
    blocks = [np.unique(np.random.default_rng(i).integers(0, 1 << 63, 5000, np.uint64) * np.uint64(2)) for i in range(3)]
    blocks[2] = np.unique(np.append(blocks[2], blocks[0][::7]))
    uses = [np.arange(len(b)) % 3 + 1 for b in blocks]
    sent = [windows.send_uses(b, u, i, 2) for i, (b, u) in enumerate(zip(blocks, uses))]
    assert all(sum(len(v.as_py()) for c in ("keys", "uses") for v in s[c]) == 6 * len(b) for s, b in zip(sent, blocks))
    totals = windows.total_uses(spark.createDataFrame([tuple(r.values()) for s in sent for r in s.to_pylist()], windows.COUNTED)).toArrow()
    real = Counter()
    for b, u in zip(blocks, uses):
        real.update(dict(zip(b.tolist(), u.tolist())))
    for i, b in enumerate(blocks):
        mine = totals.filter(pa.compute.equal(totals["block"], i))
        assert windows.read_uses(mine, b, 2).tolist() == [real[k] for k in b.tolist()]
