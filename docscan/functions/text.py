"""Text column expressions: search tokens, whitespace folding, ASCII cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Characters that never belong to a token.
NON_TOKEN_PATTERN = r"[^\p{L}\p{N}]"
# Whitespace that page layout folds into one space: space, tab, LF, VT, FF, CR.
LAYOUT_SPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Lower-cased maximal runs of letters and digits, in text order; null text gives []."""
    runs = F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)
    # Lower-casing comes second: it can add characters that end a run.
    return F.coalesce(F.transform(runs, F.lower), F.array().cast("array<string>"))


def tokens_of(*texts) -> Column:
    """Tokens of several text columns together, in column order; null columns add nothing."""
    parts = [tokens(t) for t in texts]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def word_term(text) -> Column:
    """A recognised word as a search term: lower-cased, every non letter or digit removed."""
    return F.regexp_replace(F.lower(_col(text)), NON_TOKEN_PATTERN, "")


def fold_layout_space(text) -> Column:
    """Each run of layout whitespace made one space, then trimmed; null counts as ''."""
    return F.trim(F.regexp_replace(F.coalesce(_col(text), F.lit("")), LAYOUT_SPACE_PATTERN, " "))


def ascii_clean(text) -> Column:
    """Characters above U+007F removed, then U+0009-U+000D and U+001C-U+0020 stripped at both ends."""
    ascii_only = F.regexp_replace(_col(text), r"[^\x00-\x7F]", "")
    return F.regexp_replace(ascii_only, r"^[\x09-\x0D\x1C-\x20]+|[\x09-\x0D\x1C-\x20]+$", "")


def is_blank(text) -> Column:
    """True for null text or text of white space only."""
    return _col(text).isNull() | (F.regexp_replace(_col(text), r"\s+", "") == "")
