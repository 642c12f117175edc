"""Toxicity scores from a bidirectional gated recurrent network with attention, trained in numpy.

Texts are cut into words and runs of punctuation. Each enters as the sum of learned vectors for the
whole word, its beginnings and the short runs of characters anywhere in it, so that a known insult
also shows in brackets and inside longer words. The network reads windows of words in both directions
and pools them by attention. A text is as toxic as its worst window, both in training and in scoring.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm import windows

WINDOW, STRIDE = 24, 16  # words; successive windows overlap
BUCKETS, WIDTH, HIDDEN = 1 << 17, 12, 8
GRAMS = (4, 5)  # bytes in the runs of characters
STARTS = (5, 6, 7, 8)  # bytes in the beginnings that longer words are known by
TABLES = 1 + len(STARTS) + len(GRAMS)
LONGEST = 16  # bytes in a word at most; longer ones, such as sentences without spaces, are several words
# White space, letters with digits and all that isn't ASCII, and punctuation.
KINDS = np.array([0 if chr(b) in " \t\n\v\f\r" else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)])
SAMPLE = 1000  # labelled documents of each class that the network is trained on at most
BATCH_WINDOWS = 2048
TABLE_RATE = 0.01  # how fast the table learns against the rest; a fast one learns single texts by heart
SCORED_ROWS = 500  # texts whose words are held at once
THRESHOLD = 0.3


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts, where the run of characters that it is from ends, and the words of each text."""
    kind = KINDS[data]
    edge = np.append(True, kind[1:] != kind[:-1])[: len(kind)]
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(edge)
    end = np.append(start[1:], len(data))[: len(start)]
    start, end = start[kind[start] > 0], end[kind[start] > 0]
    pieces = -(-(end - start) // LONGEST)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + number * LONGEST
    return start, np.repeat(end, pieces), np.diff(np.searchsorted(start, offsets))


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words as rows of the table of learned vectors, the number of each word among them, and the words of each text.

    Row 0 of the table stands for nothing: short words have fewer runs of characters than long ones.
    """
    codes = windows.BYTE_CODES[windows.LOWER]
    inputs, which, counts, known = [np.zeros((0, 1 + len(STARTS) + LONGEST * len(GRAMS)), np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for data, offsets in windows.text_chunks(texts):
        start, end, n = word_spans(data, offsets)
        code = windows.SpanCodes(data, codes)
        # Runs of characters reach over the cuts in long words, so a word is known by what they can reach.
        whole = code(start, np.minimum(end, start + LONGEST + max(GRAMS) - 1))
        distinct, first, own = np.unique(whole, return_index=True, return_inverse=True)
        start, end, rows = start[first], end[first], [distinct[:, None] % np.uint64(BUCKETS) + np.uint64(1)]
        for i, size in enumerate(STARTS + GRAMS, 1):
            at = start[:, None] + np.arange(LONGEST if i > len(STARTS) else 1)
            inside = at + size + (i <= len(STARTS)) <= end[:, None]
            row = np.zeros(at.shape, np.uint64)
            row[inside] = code(at[inside], at[inside] + size) % np.uint64(BUCKETS) + np.uint64(1 + i * BUCKETS)
            rows.append(row)
        inputs.append(np.concatenate(rows, axis=1).astype(np.int32))
        which.append(own + known)
        counts.append(n)
        known += len(distinct)
    return np.concatenate(inputs), np.concatenate(which), np.concatenate(counts)


def text_windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers in every window, and the text each window is from.

    The last window ends with the text. A text shorter than a window is read again from its start.
    """
    n_windows = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), n_windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    start = np.maximum(np.minimum(number * STRIDE, counts[text] - WINDOW), 0)
    words = (start[:, None] + np.arange(WINDOW)) % np.maximum(counts[text], 1)[:, None]
    return words + (np.cumsum(counts) - counts)[text][:, None], text


def evidence(inputs: np.ndarray, which: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each row of the table, how surely it stands in more toxic than other texts; 0 if that can be chance.

    That is the root of the likelihood ratio, less what the most unusual of so many rows reaches by chance.
    """
    found, bad = np.zeros((2, 1 + BUCKETS * TABLES), np.int64)
    for side, words in zip(toxic, np.split(which, np.cumsum(counts)[:-1])):
        seen = np.unique(inputs[np.unique(words)])
        found[seen] += 1
        bad[seen] += side == 1
    share = (toxic == 1).mean()
    ratio = sum(n * np.log(np.maximum(n, 1e-9) / (found * part + 1e-9)) for n, part in ((bad, share), (found - bad, 1 - share)))
    sure = np.sqrt(2 * np.maximum(ratio, 0)) - np.sqrt(2 * np.log(max((found > 0).sum(), 1)))
    return np.where(bad > found * share, np.log1p(np.maximum(sure, 0)) / 2, 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The network's weights, its scores and its training."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        # Drawn part by part, so that the large table is never held in double precision.
        table = np.concatenate([draw(BUCKETS, WIDTH, scale=0.01) for _ in range(TABLES)] + [draw(1, WIDTH, scale=0.01)])
        self.weights = {
            "table": table,
            "input": draw(2, WIDTH, 3 * HIDDEN, scale=WIDTH**-0.5),
            "bias": np.zeros((2, 3 * HIDDEN), np.float32),
            "state": draw(2, HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
            "attention": draw(2 * HIDDEN, scale=0.1),
            "output": draw(2 * HIDDEN, scale=0.5),
            "offset": np.full(1, -1, np.float32),
        }
        self.weights["table"][0] = 0

    def _embed(self, inputs: np.ndarray) -> np.ndarray:
        table = self.weights["table"]
        x = table[inputs[:, 0]]
        for i in range(1, inputs.shape[1]):
            x += table[inputs[:, i]]
        return np.tanh(x)

    def _run(self, gates: np.ndarray, way: int, steps: list | None = None) -> np.ndarray:
        """The states after each word, for input parts of shape (word, window, gate)."""
        h, u = np.zeros((gates.shape[1], HIDDEN), np.float32), self.weights["state"][way]
        states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
        for t in range(WINDOW) if way == 0 else reversed(range(WINDOW)):
            own = h @ u
            zr = _sigmoid(gates[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(gates[t, :, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            if steps is not None:
                steps.append((t, h, z, r, n, own[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        raw = states @ w["attention"]
        share = np.exp(raw - raw.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ w["output"] + w["offset"][0], share, pooled

    def logits(self, inputs: np.ndarray, which: np.ndarray, words: np.ndarray) -> np.ndarray:
        """A score for each window; ``words`` are the numbers of its words in ``which``, as :func:`word_inputs` gives it."""
        w, out = self.weights, np.empty(len(words), np.float32)
        x = self._embed(inputs)
        gates = [x @ w["input"][way] + w["bias"][way] for way in (0, 1)]
        for a in range(0, len(words), BATCH_WINDOWS):
            at = which[words[a : a + BATCH_WINDOWS].T]
            states = [self._run(gates[way][at], way) for way in (0, 1)]
            out[a : a + BATCH_WINDOWS] = self._pool(np.concatenate(states, axis=2))[0]
        return out

    def gradients(self, inputs: np.ndarray, words: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss, summed over windows; ``table`` has one row for each word in ``words.T``, whose numbers are rows of ``inputs``."""
        w, size = self.weights, words.shape
        x = self._embed(inputs[words.T.ravel()]).reshape(size[1], size[0], WIDTH)
        steps: tuple[list, list] = ([], [])
        states = np.concatenate([self._run(x @ w["input"][k] + w["bias"][k], k, steps[k]) for k in (0, 1)], axis=2)
        logit, share, pooled = self._pool(states)
        error = _sigmoid(logit) - target
        d_pooled = error[:, None] * w["output"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_raw = share * (d_share - (share * d_share).sum(axis=0))
        d_states = share[:, :, None] * d_pooled + d_raw[:, :, None] * w["attention"]
        out = {"output": error @ pooled, "offset": error.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", d_raw, states)}
        d_x, out["input"], out["bias"], out["state"] = np.zeros_like(x), np.zeros_like(w["input"]), np.zeros_like(w["bias"]), np.zeros_like(w["state"])
        for k in (0, 1):
            d_h = np.zeros((size[0], HIDDEN), np.float32)
            for t, before, z, r, n, own in reversed(steps[k]):
                d_h = d_h + d_states[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                d_n = d_h * (1 - z) * (1 - n * n)
                d_z = d_h * (before - n) * z * (1 - z)
                d_r = d_n * own * r * (1 - r)
                d_gates = np.concatenate([d_z, d_r, d_n], axis=1)
                d_own = np.concatenate([d_z, d_r, d_n * r], axis=1)
                out["input"][k] += x[t].T @ d_gates
                out["bias"][k] += d_gates.sum(axis=0)
                out["state"][k] += before.T @ d_own
                d_x[t] += d_gates @ w["input"][k].T
                d_h = d_h * z + d_own @ w["state"][k].T
        out["table"] = (d_x * (1 - x * x)).reshape(-1, WIDTH)
        return out

    def train(self, texts: list[str], toxic: np.ndarray, share: float | None = None, steps: int = 250, batch: int = 64, rate: float = 0.02) -> Network:
        """Learn from whole texts: in each round, every text teaches with the window that scores highest.

        The table starts with what each row's frequencies tell, which also chooses the windows of the first round.
        ``share`` is the share of toxic texts that scores are meant for, if not that among ``texts``.
        """
        inputs, which, counts = word_inputs(pa.array(texts, pa.string()))
        words, text = text_windows(counts)
        if not len(words):
            return self
        rng = np.random.default_rng(2)
        met = np.unique(inputs)  # the only rows of the table that learn
        moments = {k: np.zeros((2, *(v[: len(met)] if k == "table" else v).shape), np.float32) for k, v in self.weights.items()}
        self.weights["table"][:, 0] = evidence(inputs, which, counts, toxic)
        scores = self._embed(inputs)[which, 0][words].max(axis=1)
        step = 0
        while step < steps:
            order = np.lexsort((-(self.logits(inputs, which, words) if step else scores), text))
            worst = order[np.append(True, text[order][1:] != text[order][:-1])]
            rng.shuffle(worst)
            for a in range(0, len(worst), batch):
                some = worst[a : a + batch]
                own = which[words[some]]
                found = self.gradients(inputs, own, toxic[text[some]].astype(np.float32))
                rows = inputs[own.T.ravel()]
                step += 1
                for name, gradient in found.items():
                    if name == "table":
                        used, place = np.unique(rows, return_inverse=True)
                        summed = np.zeros((len(used), WIDTH), np.float32)
                        np.add.at(summed, place.ravel(), np.repeat(gradient, rows.shape[1], axis=0))
                        gradient = summed * (used > 0)[:, None]
                        at = np.searchsorted(met, used)
                    else:
                        used = at = slice(None)
                    first, second = moments[name]
                    gradient = gradient / len(some)
                    first[at] = 0.9 * first[at] + 0.1 * gradient
                    second[at] = 0.99 * second[at] + 0.01 * gradient**2
                    scale = rate * (TABLE_RATE if name == "table" else 1) * max(1 - step / steps, 0) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[name][used] -= scale * first[at] / (np.sqrt(second[at]) + 1e-6)
        if share and 0 < share < 1 and 0 < toxic.mean() < 1:
            self.weights["offset"] += np.float32(np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean())))
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest score among all windows of each text; a text without words scores 0."""
        inputs, which, counts = word_inputs(texts)
        words, text = text_windows(counts)
        best = np.full(len(counts), -np.inf, np.float32)
        np.maximum.at(best, text, self.logits(inputs, which, words))
        return _sigmoid(best.astype(np.float64))


def is_held_out(key) -> F.Column:
    """Whether a document's label is kept for evaluation: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Network:
    """Train on at most ``sample`` labelled documents of each class, chosen by the hash of their ids.

    ``labels`` has ``key`` and ``toxic`` (0 or 1); held-out ids and null labels aren't used.
    """
    known = labels.where(~is_held_out(key)).select(F.col(key).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").distinct()
    share = known.agg(F.avg("toxic")).first()[0]
    toxic = {r.id: value for value in (0, 1) for r in known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(sample).collect()}
    rows = docs.where(F.col(key).isin(list(toxic)) & F.col(text).isNotNull()).select(key, text).distinct().collect() if toxic else []
    rows.sort(key=tuple)
    return Network().train([r[1] for r in rows], np.array([toxic[r[0]] for r in rows]), share)


def score_toxicity(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """All rows of ``docs`` as columns ``row``, a struct of what came in, and ``score`` from 0 to 1.

    All overlapping windows of the whole text count. Null and blank texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        for batch in batches:
            for first in range(0, len(batch), SCORED_ROWS):
                part = batch.slice(first, SCORED_ROWS)
                texts = pc.fill_null(pc.struct_field(part["row"], place), "")
                yield pa.RecordBatch.from_pydict({"row": part["row"], "score": shared.value.score(texts)})

    # The text is sent once, inside its row.
    place = docs.columns.index(text)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
