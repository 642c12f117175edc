"""What the toxicity network reads, and how it learns. All words, insults included, are made up for the test."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from docscan.llm import toxicity


def test_words_and_punctuation_are_cut_apart_and_long_runs_into_pieces():
    texts = ["ab (cd)!", "", " \t", "x" * 40, "é日 a-b\n", "end", "next"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    start, end, counts = toxicity.word_spans(np.frombuffer(data, np.uint8), offsets)
    expected = []
    for text, at in zip(texts, offsets):
        runs = re.finditer(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x20\x09-\x0d]+", text.encode())
        expected.append([(at + i, at + m.end()) for m in runs for i in range(m.start(), m.end(), toxicity.LONGEST)])
    assert list(zip(start, end)) == sum(expected, [])
    assert counts.tolist() == [len(e) for e in expected]


def test_empty_input():
    inputs, which, counts = toxicity.word_inputs(pa.array([], pa.string()))
    assert len(inputs) == len(which) == len(counts) == 0
    assert toxicity.Network().score(pa.array(["", " "])).tolist() == [0, 0]


@pytest.fixture(scope="module")
def network():
    rng = random.Random(6)
    draw = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n)]
    plain, insults = draw(300), ["zogrim", "wuxtol", "kuvvip"]

    def text(toxic, form="{}"):
        out = rng.choices(plain, k=rng.randint(5, 150))
        return " ".join([*out[:60], *([form.format(rng.choice(insults))] if toxic else []), *out[60:]])

    return toxicity.Network().train([text(i % 3 == 0) for i in range(600)], (np.arange(600) % 3 == 0).astype(int)), text


@pytest.mark.parametrize("form", ["{}", "({})", '"{}!"', "abc{}fed", "日本語の文{}日本語の文がここに続いています"])
def test_insults_are_caught_wherever_they_stand(network, form):
    trained, text = network
    assert (trained.score(pa.array([text(True, form) for _ in range(50)])) >= toxicity.THRESHOLD).mean() >= 0.9
    assert (trained.score(pa.array([text(False) for _ in range(50)])) >= toxicity.THRESHOLD).mean() <= 0.1


def test_gradients_match_small_changes_of_the_loss():
    network = toxicity.Network(3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    network.weights["table"] *= 10
    inputs, which, counts = toxicity.word_inputs(pa.array(["some words (of a text) to learn from", "and another one"]))
    words, text = toxicity.text_windows(counts)
    target = (text == 0).astype(np.float64)

    def loss():
        z = network.logits(inputs, which, words).astype(np.float64)
        return (np.logaddexp(0, z) - target * z).sum()

    found = network.gradients(inputs, which[words], target)
    for name in ("output", "offset", "attention", "input", "bias", "state"):
        weights = network.weights[name]
        for place in list(np.ndindex(weights.shape))[:: max(weights.size // 5, 1)]:
            before, losses = weights[place], []
            for step in (0.01, -0.01):
                weights[place] = before + step
                losses.append(loss())
            weights[place] = before
            assert found[name][place] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=2e-3)


def test_a_new_network_takes_little_more_memory_than_its_table():
    tracemalloc.start()
    table = toxicity.Network().weights["table"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * table.nbytes
