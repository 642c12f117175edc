"""BPE encoding through a minimal acyclic transducer of frequent words, and decoding.

The frequent words of a corpus are compiled into an automaton whose states share prefixes and
suffixes. Its arcs carry numbers that add up to the number of the word, under which its token ids
are stored. The arrays go to every executor as one file, which its workers map into memory, so
they share one copy. Words that are not in it are merged exactly, all of a batch at once.
"""

from __future__ import annotations

import functools
import itertools
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm.bpe import ByteBpe, load_bpe, tokenizer_file, word_pattern

# Words that the transducer holds. It only decides how a word is encoded, never the result.
LEXICON_WORDS = 100_000
# Distinct words that a counting task holds before it passes their counts on.
COUNTED_WORDS = 200_000
# Texts whose words a task holds at once.
ENCODED_ROWS = 1500


class MergeTable:
    """Merges the tokens of many words at once."""

    def __init__(self, bpe: ByteBpe):
        pairs = sorted((a << 32 | b, t) for (a, b), t in bpe.merges.items())
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.byte_ids = np.array([bpe.ids[bytes([b])] for b in range(256)], np.int64)

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word: in every round, each word merges its pair of lowest rank."""
        if not words:
            return []
        data = [w.encode() for w in words]
        ids = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        word = np.repeat(np.arange(len(data)), [len(d) for d in data])
        done_ids, done_words, none = [], [], np.int64(1) << 40
        while len(ids):
            key = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merged = np.where((self.pairs[at] == key) & (word[:-1] == word[1:]), self.merged[at], none)
            merged = np.append(merged, none)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(merged, first), np.diff(first, append=len(word)))
            done = best == none
            if done.any():
                done_ids.append(ids[done])
                done_words.append(word[done])
            take = (merged == best) & ~done
            # Of overlapping equal pairs, as in "aaa", every other one merges, from the left.
            index = np.arange(len(take))
            run = np.maximum.accumulate(np.where(take & ~np.append(False, take[:-1]), index, 0))
            take &= (index - run) % 2 == 0
            ids = np.where(take, merged, ids)
            keep = ~np.append(False, take[:-1]) & ~done
            ids, word = ids[keep], word[keep]
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        ids = ids[np.argsort(word, kind="stable")].astype("<u4")
        return np.split(ids, np.cumsum(np.bincount(word, minlength=len(data)))[:-1])


def build_transducer(words: list[bytes], ids: list[np.ndarray]) -> np.ndarray:
    """The transducer of sorted, distinct words as one integer array.

    States that accept the same endings are one state. The layout is: the number of arcs, words
    and ids; then for each arc its key (state and byte), its target and its number; for each state
    whether a word ends there; and where each word's ids start, and the ids.
    """
    registry: dict[tuple, int] = {}
    states: list[tuple] = []  # (a word ends here, ((byte, target), ...))
    path: list[tuple[bool, list]] = [(False, [])]

    def close(depth: int, word: bytes) -> None:
        """Finish the open states below ``depth`` on the path of ``word``, reusing equal ones."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in registry:
                registry[state] = len(states)
                states.append(state)
            path[-1][1].append((word[len(path) - 1], registry[state]))

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared, last)
        path.extend((False, []) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    states.append((path[0][0], tuple(path[0][1])))
    below: list[int] = []  # words that can still end from a state on; targets come before their sources
    keys, targets, numbers = [], [], []
    for state, (final, arcs) in enumerate(states):
        number = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            numbers.append(number)
            number += below[target]
        below.append(number)
    starts = np.cumsum([0, *map(len, ids)])
    return np.concatenate([[len(keys), len(states), len(words), starts[-1]], keys, targets, numbers, [s[0] for s in states], starts, *ids]).astype(np.int64)


class Transducer:
    """Looks words up in the array of :func:`build_transducer`."""

    def __init__(self, data: np.ndarray):
        arcs, states, words, ids = (int(x) for x in data[:4])
        self.keys, self.targets, self.numbers, self.final, self.starts, self.ids = np.split(data[4:], np.cumsum([arcs, arcs, arcs, states, words + 1]))
        self.root = states - 1

    def find(self, words: list[str]) -> np.ndarray:
        """The number of each word, -1 if it isn't held. All words take their next step together."""
        data = [w.encode() for w in words]
        size = np.array([len(d) for d in data], np.int64)
        text, start = np.frombuffer(b"".join(data), np.uint8), np.cumsum(size) - size
        number, state = np.zeros(len(data), np.int64), np.full(len(data), self.root)
        if not len(self.keys):
            return number - 1
        active, step = np.flatnonzero(size), 0
        while len(active):
            key = state[active] << 8 | text[start[active] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            held = self.keys[at] == key
            state[active[~held]] = -1
            active, at = active[held], at[held]
            number[active] += self.numbers[at]
            state[active] = self.targets[at]
            step += 1
            active = active[size[active] > step]
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)


def frequent_words(docs: DataFrame, text: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent blank-separated words over all texts, with their leading space."""

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update(value.as_py().split(" "))
                if len(seen) > COUNTED_WORDS:
                    yield _counts(seen)
                    seen = Counter()
        yield _counts(seen)

    rows = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    counts = rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [" " + r.word for r in counts.orderBy(F.desc("n"), "word").limit(limit).select("word").toLocalIterator()]


def _counts(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})


def ship_transducer(docs: DataFrame, path: str, text: str = "text", limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of ``docs`` and send the file to all executors; returns its name."""
    split = word_pattern().findall
    words = sorted({part.encode() for word in frequent_words(docs, text, limit) for part in split(word)})
    ids = MergeTable(load_bpe(path)).encode([w.decode() for w in words])
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    # The file stays for the life of the session: executors that start later fetch it too.
    file = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(file, build_transducer(words, ids))
    docs.sparkSession.sparkContext.addFile(file)
    return name


@functools.lru_cache(4)
def _transducer(name: str) -> Transducer:
    return Transducer(np.load(SparkFiles.get(name), mmap_mode="r"))


@functools.cache
def _merge_table(path: str) -> MergeTable:
    return MergeTable(load_bpe(path))


class Encoder:
    """Encodes batches of texts."""

    def __init__(self, bpe: ByteBpe, transducer: Transducer, merges: MergeTable):
        self.special, self.transducer, self.merges = bpe.special, transducer, merges
        self.special_pattern, self.split = bpe.special_pattern, word_pattern().findall

    def words(self, text: str) -> list[str]:
        """The words of a text; special strings are words of their own."""
        out, at = [], 0
        for special in self.special_pattern.finditer(text):
            out += [*self.split(text[at : special.start()]), special[0]]
            at = special.end()
        return out + self.split(text[at:]) if at else self.split(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers. Each distinct word is looked up once."""
        split = [self.words(t) for t in texts]
        words = [w for w in dict.fromkeys(itertools.chain.from_iterable(split)) if w not in self.special]
        number = self.transducer.find(words)
        starts, ids = self.transducer.starts, self.transducer.ids.astype("<u4").tobytes()
        found = {w: ids[4 * a : 4 * b] for w, a, b in zip(words, starts[number].tolist(), starts[number + 1].tolist())}
        unseen = [words[i] for i in np.flatnonzero(number < 0)]
        found.update(zip(unseen, (x.tobytes() for x in self.merges.encode(unseen))))
        found.update((w, i.to_bytes(4, "little")) for w, i in self.special.items())
        return [b"".join(map(found.__getitem__, s)) for s in split]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, ENCODED_ROWS) for batch in batches for first in range(0, len(batch), ENCODED_ROWS))


def encode_texts(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", words: int = LEXICON_WORDS) -> DataFrame:
    """One row per input row: ``key`` and ``ids``, the token ids as little-endian 32-bit integers.

    Special strings inside a text become their own token. A null text counts as empty; null keys
    and repeated rows are kept. Other columns of ``docs`` are not read.
    """
    path = tokenizer_file(tokenizer)
    lexicon = ship_transducer(docs, path, text, words)

    def encode(batches):
        encoder = Encoder(load_bpe(path), _transducer(lexicon), _merge_table(path))
        for part in _slices(batches):
            ids = encoder.encode(part["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({key: part["key"], "ids": pa.array(ids, pa.binary())})

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"{key} {docs.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None, key: str = "doc_id") -> DataFrame:
    """Adds ``text`` to the result of :func:`encode_texts`; special tokens give their strings.

    Ids that together aren't valid UTF-8, as after a cut inside a character, give U+FFFD there.
    """
    path = tokenizer_file(tokenizer)

    def decode(batches):
        piece = load_bpe(path).bytes.__getitem__
        for part in _slices(batches):
            texts = [b"".join(map(piece, np.frombuffer(i.as_buffer(), "<u4").tolist())).decode(errors="replace") for i in part["ids"]]
            yield pa.RecordBatch.from_pydict({key: part[key], "ids": part["ids"], "text": pa.array(texts, pa.string())})

    return encoded.select(key, "ids").mapInArrow(decode, f"{key} {encoded.schema[key].dataType.simpleString()}, ids binary, text string")
