"""Phrase search: records that hold a search's words side by side, in the order typed.

Postings carry positions. Those of a block of documents meet all phrases in one task. A phrase's rarest
term tells where it can start; only there are its other terms looked up. So what is shuffled grows
with the postings and the phrases, not with the places where a phrase could start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.functions.text import tokens
from docscan.session import store

BLOCK_POSITIONS = 1_000_000  # positions of searched terms in a block of documents


def term_positions(docs: DataFrame, id_col: str, text_cols) -> DataFrame:
    """``doc_id, field, position, term`` for each token; positions count from 0 within each text column."""
    fields = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.array(*map(tokens, text_cols))).alias("field", "tokens"))
    return fields.select("doc_id", "field", F.posexplode("tokens").alias("position", "term"))


def _match_block(positions: pa.Table, phrases: pa.Table) -> pa.Table:
    """``number, doc_id, occurrences`` of each phrase (``number, phrase``) in each document of a block."""
    docs, terms = (positions[c].unique() for c in ("doc_id", "term"))
    doc, term = pc.index_in(positions["doc_id"], docs).to_numpy(), pc.index_in(positions["term"], terms).to_numpy()
    position = positions["position"].to_numpy().astype(np.int64)
    _, text = np.unique(doc.astype(np.int64) << 32 | positions["field"].to_numpy(), return_inverse=True)
    # All texts in one row, with a gap after each that no phrase can cross.
    sizes = np.zeros(text.max() + 1, np.int64)
    np.maximum.at(sizes, text, position + 2)
    at = (np.cumsum(sizes) - sizes)[text] + position
    codes = pc.fill_null(pc.index_in(pc.list_flatten(phrases["phrase"].combine_chunks()), terms), -2).to_numpy()
    lengths = pc.list_value_length(phrases["phrase"].combine_chunks()).to_numpy()
    row, owner = np.full(sizes.sum() + lengths.max(), -1, np.int32), np.zeros(sizes.sum(), np.int32)
    row[at], owner[at] = term, doc
    at = at[np.argsort(term, kind="stable")]
    edges = np.append(0, np.cumsum(np.bincount(term, minlength=len(terms))))
    numbers, found, counts = [], [], []
    for number, phrase in zip(phrases["number"].to_pylist(), np.split(codes, np.cumsum(lengths)[:-1])):
        if phrase.min() < 0:
            continue  # no document here has all its terms
        rarest = np.argmin(edges[phrase + 1] - edges[phrase])
        start = at[edges[phrase[rarest]] : edges[phrase[rarest] + 1]] - rarest
        start = start[start >= 0]
        for place, code in enumerate(phrase):
            start = start[row[start + place] == code]
        held, n = np.unique(owner[start], return_counts=True)
        numbers.append(np.full(len(held), number, np.int64))
        found.append(held)
        counts.append(n)
    joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return pa.table({"number": joined(numbers), "doc_id": docs.take(pa.array(joined(found))), "occurrences": joined(counts)})


def match_phrases(positions: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, doc_id, occurrences``: how often each document holds the tokens of ``query`` in direct succession.

    Occurrences may overlap but never span two text columns. Equal phrases are looked up once. Queries
    without tokens match nothing.
    """
    asked = store(queries.select("query_id", tokens("query").alias("phrase")).where(F.size("phrase") > 0), "phrases")
    phrases = store(asked.select("phrase").distinct().withColumn("number", F.monotonically_increasing_id()), "distinct-phrases")
    terms = store(phrases.select(F.explode("phrase").alias("term")).distinct(), "phrase-terms")
    found = store(positions.join(terms, "term", "left_semi").select("doc_id", "field", "position", "term"), "phrase-positions")
    blocks = found.count() // BLOCK_POSITIONS + 1
    dealt = found.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    everywhere = phrases.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def match(some: pa.Table, wanted: pa.Table) -> pa.Table:
        if len(some) and len(wanted):
            return _match_block(some, wanted)
        return pa.table({"number": pa.array([], pa.int64()), "doc_id": some["doc_id"][:0], "occurrences": pa.array([], pa.int64())})

    kind = positions.schema["doc_id"].dataType.simpleString()
    matched = dealt.groupBy("block").cogroup(everywhere.groupBy("block")).applyInArrow(match, f"number long, doc_id {kind}, occurrences long")
    numbered = store(asked.join(phrases, "phrase").select("query_id", "number"), "phrase-numbers")
    return numbered.join(matched, "number").select("query_id", "doc_id", "occurrences")
