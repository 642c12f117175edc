"""URL filtering by pattern rules that are indexed by their rarest literal token.

The rules stand in the plan as a small hash table from token to rules. Each URL looks its own
tokens up there, and only the rules found that way run their regular expression. Rows are judged
where they are: there is no join and no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"
DOMAIN_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
RULE_TYPE = "struct<token:string,rule:string,pattern:string,verdict:string>"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower-case ASCII; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_pattern(rule: str) -> str:
    """The expression for host and path joined: the rule's host or a subdomain, and a path that starts with the rule's.

    ``*`` in a rule stands for any characters.
    """
    return r"(?s)\A(?:[^/]*\.)?" + ".*".join(re.sub(r"([^0-9A-Za-z])", r"\\\1", part) if part.isascii() else re.escape(part) for part in rule.split("*"))


def literal_tokens(rule: str) -> list[str]:
    """The tokens that every URL the rule fits has whole: those not at an open end or beside a ``*``."""
    return [m[0] for m in re.finditer(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])", rule)]


def rule_index(rules: Sequence[tuple[str, str]]) -> list[list[tuple]]:
    """Slots of rules: slot 0 holds those without a whole literal token, the others go by a token's checksum."""
    uses = Counter(t for _, rule in rules for t in set(literal_tokens(rule)))
    slots: list[list[tuple]] = [[] for _ in range(2 * len(rules) + 1)]
    for verdict, rule in dict.fromkeys(rules):
        token = min(literal_tokens(rule), key=lambda t: (uses[t], -len(t), t), default=None)
        slot = 0 if token is None else 1 + zlib.crc32(token.encode()) % (len(slots) - 1)
        slots[slot].append((token or "", rule, rule_pattern(rule), verdict))
    return slots


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = DOMAIN_RULES, url: str = "url", key: str = "page_id") -> DataFrame:
    """One row per input row: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are pairs of a verdict and a pattern such as ``example.com/en/``. The longest one that
    fits decides; of equally long ones the first in alphabetical order. Without one, ``rule`` is
    null and the URL is allowed. A null URL, or one without ``://``, has an empty host and path.
    Repeated rows and null keys are kept; other columns aren't read.
    """
    index = F.array(*(
        F.array(*(F.struct(*map(F.lit, r)) for r in slot)).cast(f"array<{RULE_TYPE}>") for slot in rule_index(rules)
    ))
    slots = 2 * len(rules)

    def candidates(token: Column) -> Column:
        slot = F.element_at(index, (F.crc32(token) % F.lit(max(slots, 1)) + 2).cast("int"))
        return F.filter(slot, lambda r: r["token"] == token)

    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.regexp_extract_all(address, F.lit("[0-9A-Za-z]+"), F.lit(0)))
    found = F.concat(index[0], F.flatten(F.transform(tokens, candidates))) if slots else index[0]
    fitting = F.filter(found, lambda r: F.regexp_like(address, r["pattern"]))
    best = F.array_min(F.transform(fitting, lambda r: F.struct((-F.length(r["rule"])).alias("size"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return parts.withColumn("best", best).select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")
    )
