"""Packing of whole documents: nothing lost or cut, few sequences, and islands that beat best fit alone."""

import os

import numpy as np
from tokenizers import Tokenizer

from docscan.llm import best_fit
from docscan.llm.word_bpe import load_word_bpe

# Made-up texts, odd ones included.
TEXTS = ["", None, "It's 12 o'clock", "Ça va, l'été\x85à\xa0Paris", "日本 語 a1²", "x<|endoftext|>y", "ΑΣ\x1cΣ İ", "word " * 700, "Long " * 1500, "same", "same", " \n\t "]


def rows_by_sequence(rows):
    by = {}
    for row in rows:
        by.setdefault(row.sequence_id, []).append(row)
    return by


def check_places(rows, size):
    for held in rows_by_sequence(rows).values():
        at = 0
        for row in sorted(held, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= size


def test_ids_are_those_of_the_library():
    bpe = load_word_bpe()
    rng = np.random.default_rng(5)
    parts = ["a", "'", "s", "re", "é", "É", "İ", " ", "\xa0", "1", "²", "ß", "!", "\n", "\x1f", "\x85", "the", "ª", "\x00", "Ǆ", "ll", "́", "日"]
    for text in [*filter(None, TEXTS), *("".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000))]:
        assert bpe.encode(text).tolist() == bpe.library.encode(text, add_special_tokens=False).ids


def test_documents_are_cut_only_when_too_long_and_lose_nothing(spark):
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, offset string").repartition(3)
    packed = best_fit.pack_pieces(best_fit.cut_documents(docs, size=1024), size=1024)
    rows = packed.collect()
    check_places(rows, 1024)
    found = {}
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == row.piece * 1024 and row.length * 4 == len(row.ids)
        found[row.doc_id] = found.get(row.doc_id, b"") + row.ids
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[None if i == 3 else i], "<u4").tolist() == ids


def test_no_packing_needs_fewer_than_the_bound():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(4, 40))
        lengths = rng.integers(1, size, rng.integers(1, 9))
        best = len(lengths)

        def place(i, room):  # every packing, by brute force
            nonlocal best
            if len(room) >= best and i < len(lengths):
                return
            if i == len(lengths):
                best = min(best, len(room))
                return
            for b in range(len(room)):
                if room[b] >= lengths[i]:
                    place(i + 1, [*room[:b], room[b] - lengths[i], *room[b + 1 :]])
            place(i + 1, [*room, size - lengths[i]])

        place(0, [])
        assert best_fit.fewest(lengths, size) <= best
        assert best_fit.pack_in_order(np.argsort(-lengths), lengths, size).max() + 1 >= best


def triples(count, size, rng):
    """Lengths that fill ``count`` sequences exactly, three to each."""
    a = rng.integers(size * 4 // 10, size // 2, count)
    b = rng.integers(size // 4, (size - a) // 2 + 1)
    return np.concatenate([a, b, size - a - b])


def test_breeding_beats_best_fit():
    rng = np.random.default_rng(2)
    lengths = triples(60, 1000, rng)
    first = best_fit.pack_in_order(np.argsort(-lengths, kind="stable"), lengths, 1000)
    bred = [first, *(best_fit.pack_in_order(rng.permutation(180), lengths, 1000) for _ in range(5))]
    for turn in range(6):
        bred = best_fit.breed(bred, lengths, 1000, 60, np.random.default_rng(turn))
    assert np.bincount(bred[0], lengths).max() <= 1000
    assert np.array_equal(np.bincount(bred[0]) > 0, np.ones(bred[0].max() + 1, bool))
    assert first.max() + 1 >= 69 and bred[0].max() + 1 <= 63


def test_groups_that_stay_open_keep_every_piece(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "GROUP_PIECES", 100)
    lengths = [*triples(80, 1000, np.random.default_rng(3)).tolist(), 1000, 1000]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = best_fit.pack_pieces(pieces, size=1000).collect()
    check_places(rows, 1000)
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    assert len(rows_by_sequence(rows)) <= 88


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack_pieces(best_fit.cut_documents(docs)).count() == 0
