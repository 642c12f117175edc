"""Token counts, encoding and packing, held against the tokenizers library on made-up texts."""

import random
import re
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from docscan.llm import lexicon, packing, token_counts
from docscan.llm.bpe import WHITE, _ranges, tokenizer_file, word_pattern

PARTS = ["a", "aaa", "b", " ", "  ", "\n", "'", "re", "'ll", "the", "é", "ß", "日", "<|endoftext|>", "<|end", "1", "23", "!!!!", "\t", "ing", "😀", "''", "ve", "'s", "²"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(300)]
    return [*made, "", None, " " * 3000, "word " * 5000, "x" * 3000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like the operators' own must not matter.
    rows = [(None if i == 3 else i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids string").repartition(3)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_words_are_those_of_the_plain_pattern():
    letter, digit = _ranges("L"), _ranges("N")
    plain = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{digit}]+| ?[^{WHITE}{letter}{digit}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
    rng = random.Random(3)
    kinds = [*PARTS, "x", "7", "!", "'", "\x7f", "\xa0", "\u0301"]
    for _ in range(20_000):
        text = "".join(chr(rng.randrange(rng.choice((128, 2_000, 0xD800, sys.maxunicode)))) if rng.random() < 0.2 else rng.choice(kinds) for _ in range(rng.randint(0, 12)))
        assert word_pattern().findall(text) == plain.findall(text)


def test_every_prefix_has_its_exact_count(library, texts):
    counter = token_counts.PrefixCounter(token_counts.load_bpe(tokenizer_file()))
    for text in texts[:300]:
        assert counter.text(text).tolist() == [len(ids_of(library, text[: i + 1])) for i in range(len(text))]


def test_counts_and_budgets(library, docs, texts):
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, budget=5, keep_prefixes=True).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row, text = rows[None if i == 3 else i], text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(ids_of(library, text)))
        assert row.budget_chars == max((n + 1 for n, c in enumerate(row.prefix_tokens) if c <= 5), default=0)


@pytest.mark.parametrize("words", [0, 50])
def test_encoding_and_decoding(library, docs, texts, words):
    rows = {r.doc_id: r for r in lexicon.decode_ids(lexicon.encode_texts(docs, words=words)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row = rows[None if i == 3 else i]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids_of(library, text)
        assert row.text == (text or "")


def test_transducer_shares_endings_and_finds_its_words_only():
    words = sorted({a + b for a in (b"w", b"st", b"r") for b in (b"ing", b"ings", b"ed")})
    table = lexicon.build_transducer(words, [np.array([i]) for i in range(len(words))])
    found = lexicon.Transducer(table)
    assert found.find([w.decode() for w in words]).tolist() == list(range(len(words)))
    assert found.find(["", "w", "wingss", "xing"]).tolist() == [-1] * 4
    assert table[1] < 10  # states; without shared endings there would be over twenty


def test_packing_keeps_every_token_once_and_pads_nothing(library, docs, texts):
    rows = packing.pack_documents(docs, size=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[None if i == 3 else i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*ids_of(library, text), 0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0


def test_costs_are_balanced():
    lengths = np.array([200] * 40 + [50] * 160)
    cost = {}
    for _, _, length, sequence, _ in packing.assign(lengths, 400):
        cost[sequence] = cost.get(sequence, 0) + packing.attention_cost(length, 400)
    assert max(cost.values()) <= 1.2 * min(cost.values())


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none).count() == 0
    assert lexicon.decode_ids(lexicon.encode_texts(none)).count() == 0
    assert packing.pack_documents(none).count() == 0
