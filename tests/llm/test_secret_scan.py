"""Secret rules against plain searches with Python's regular expressions. All secrets here are made up."""

import random
import re

from telemetron.llm.secret_scan import RULES, Rule, find_secrets, trigram_query

TEXTS = [
    None, "", "nothing here", "password: hunter22", "PassWord = 'abc'", "token=token:abcdef token=abcdef1", "api_key='xyz123' APIKEY:zz.zz/zz",
    "a" * 24 + "g" + "0" * 23, "AKIA" + "B" * 15 + " AKIA" + "C" * 16, "AKIAAKIA" + "9" * 12, "🙂 é secret=🙂 secret=abcdefgh" + "f" * 30,
    "secret==abcdef", "passwd\"  :  \"q1w2e3r4", "token=" + "x" * 200_000, "token=short " * 300 + "token=longenough", "tokeNK = abcdefg",
    "-----BEGIN RSA PRIVATE KEY-----", "x ghp_" + "a1" * 18, "password=" + "deadbeef" * 4,
]


def plain(text):
    found = []
    for place, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), place, rule.kind, m.end()))
    return sorted(found)


def test_spans(spark):
    rng = random.Random(5)
    parts = ["token", "=", ":", " ", "'", "abcdef", "AKIA", "password", "0a" * 12, "Z" * 16, "é", "secret", "api_key", "-", "\n"]
    texts = TEXTS + ["".join(rng.choices(parts, k=40)) for _ in range(150)]
    rows = [*enumerate(texts), (3, "password: hunter22"), (4, "secret: other99"), (None, "secret: other99")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as mark", "3 as spans")
    got = sorted(str((r.id, [tuple(s) for s in r.spans])) for r in find_secrets(docs).collect())
    assert got == sorted(str((i, plain(t))) for i, t in rows)
    assert find_secrets(docs.limit(0)).count() == 0


def test_mandatory_trigrams():
    assert trigram_query("[0-9a-f]+") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert trigram_query("(foo|barn)x?[0-9]*tail") == [
        [frozenset({"bar", "arn"}), frozenset({"foo"})],
        [frozenset({"tai", "ail"})],
    ]
    for rule in RULES:
        for text in filter(None, TEXTS):
            if re.search(rule.pattern, text, re.ASCII):
                low = text.lower()
                assert all(any(all(t in low for t in a) for a in clause) for clause in trigram_query(rule.pattern))


def test_only_open_or_only_bound_rules(spark):
    docs = spark.createDataFrame([(1, "abc 123 abc")], "doc_id long, text string")
    assert [s.start for s in find_secrets(docs, (Rule("digits", "[0-9]+"),)).first().spans] == [4]
    assert [s.start for s in find_secrets(docs, (Rule("word", "abc"),)).first().spans] == [0, 8]
