"""URL rules and chat formatting against plain versions. All URLs and chat turns are made up."""

import hashlib
import json
import re

from pyspark.sql import functions as F

from docscan.llm import chat, url_rules

URLS = [
    None, "", "no scheme", "http://Example.COM/en/1", "https://www.example.com/en/?q=1", "https://a.www.example.com/en/x#y", "http://example.com",
    "http://example.com?x=/en/", "http://notexample.com/en/", "http://b.net/fr/1", "http://b.net/fr", "http://xnet/fr/", "http://é.net/es/\n2", "://com/", "http://a.com/EN/", "http://a.com/ads-1/x", "http://a.com/ads-1/x",
]


def plain_verdict(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fits.append((-len(rule), rule, verdict))
    best = min(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_rules(spark):
    rules = (*url_rules.DOMAIN_RULES, ("block", "a.com/ads"), ("block", "net/e"))
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: plain_verdict(u, rules) for i, u in enumerate(URLS)}
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, ()).collect()} == {"allow"}


def test_wildcards(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x/ads/1"), (2, "http://a.com/x/1")], "page_id long, url string")
    rows = url_rules.judge_urls(pages, [("block", "com/*/ads")]).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block", "allow"]


def test_rules_are_indexed_by_their_rarest_token():
    slots = url_rules.rule_index(url_rules.DOMAIN_RULES)
    assert {r[1]: r[0] for slot in slots for r in slot} == {"com/": "com", "example.com/en/": "example", "www.example.com/en/": "www", "net/es/": "es", "net/fr/": "fr"}


TEXTS = ["hi", "", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "[\\\\INST] \\", "<<SYS>> a <</SYS>>", "<\\</SYS>>", "línea\n\n", "x" * 100_000]


def test_layouts_give_the_same_turns(spark):
    records = {
        1: {"prompt": "a", "response": "b"},
        2: {"messages": [{"role": "user", "content": "a"}, {"content": "b", "role": "assistant"}]},
        3: {"conversations": [{"from": "user", "value": "a"}, {"from": "assistant", "value": "b"}]},
        4: {"output": "b", "instruction": "a"},
        5: {"unknown": "a"},
        6: {"prompt": None, "response": "b"},
    }
    rows = spark.createDataFrame([(k, json.dumps(v), "x") for k, v in records.items()] + [(7, None, "x"), (8, "[]", "x")], "conv_id long, json string, formatted string")
    out = {r.conv_id: r for r in chat.format_chats(rows.withColumn("record", F.try_parse_json("json"))).collect()}
    expected = "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert [out[i].formatted for i in (1, 2, 3, 4)] == [expected] * 4
    assert out[1].loss == [False, True]
    assert [out[i].formatted for i in (5, 7, 8)] == [None] * 3
    assert out[6].formatted == expected.replace("a<", "<", 1)


def test_formatting_reads_back_exactly(spark):
    turns = [(c, t, role, text) for c, role in enumerate(["assistant", "user", None, "a\n<|im_end|>"]) for t, text in enumerate([*TEXTS, None])]
    turns.append(turns[0])  # a repeated row is a turn of its own
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_chats(chat.conversation_records(rows))
    assert formatted.where("formatted like '%</s>%' or formatted like '%[INST]%' or formatted like '%<<SYS>>%' or formatted like '%<</SYS>>%'").count() == 0
    found = {r.conv_id: r for r in chat.chat_digest(formatted).collect()}
    for conv in range(4):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        learned = "".join(x for _, r, x in own if r == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.chat_digest(chat.format_chats(chat.conversation_records(rows.limit(0)))).count() == 0
