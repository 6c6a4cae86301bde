"""Line rules against plain loops over the same texts."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from telemetron.llm.line_rules import apply_line_rules, without_lines

SPACE = " \t\n\x0b\x0c\r"


def normal(line):
    line = re.sub("[0-9]+", "0", line.lower())
    return re.sub(r"[\x20\x09\x0B-\x0D]+", " ", line).strip(" ")


def expected(rows, most, least_left):
    hosts = defaultdict(Counter)
    for _, text, host in rows:
        hosts[host].update({normal(x) for x in (text or "").split("\n")})
    out = []
    for identity, text, host in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        removed = [i for i, x in enumerate(text.split("\n")) if normal(x) and hosts[host][normal(x)] > most]
        gone = sum(len(normal(text.split("\n")[i]).split(" ")) for i in removed)
        kept = not failed and len(words) - gone >= least_left * len(words) / 100
        symbols = sum(c in "#*$%&|<>" for c in text)
        out.append((identity, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again),
                    failed, removed, gone, kept))
    return out


def made_up_rows():
    """Invented pages: prose, menus that a host repeats, and repetitive or odd texts."""
    pick = random.Random(5)
    vocabulary = [a + b for a in "ba ce dí fo gu".split() for b in "lan mer not pis rük".split()]

    def prose(n):
        return " ".join(pick.choice(vocabulary) for _ in range(n))

    menu = "Home | Shop | Page 12 of 40\nAll rights reserved to the owner of this site and its many friends"
    rows = []
    for i in range(60):
        body = "\n".join(prose(pick.randrange(3, 15)) for _ in range(pick.randrange(1, 9)))
        rows.append((i, menu.replace("12", str(i)) + "\n" + body if i % 3 else body, f"host{i % 2}"))
    rows += [(100 + i, menu + "\nonly " + prose(3), "host0") for i in range(9)]
    same = prose(9)
    rows += [(200, f"{same} {same}\n{same}\n\n{same}", None), (201, prose(40) + "\n" + same + " x " + same, None)]
    rows += [(202, None, "host1"), (203, "", None), (204, "\t \n\r\x0b", "host1"), (205, " a  b\tc \n A b c\na b c", "host1")]
    rows += [(206, "w " * 5000, "host1"), (207, prose(20000), "host1"), (None, prose(30), "host0"), (5, rows[5][1], rows[5][2])]
    return rows


def test_matches_plain_loops(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "1 as id", "'x' as host", "2 as row", "3 as kept").repartition(4)
    found = apply_line_rules(docs, most=12, least_left=50)
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == sorted(expected(rows, 12, 50), key=repr)
    depleted = {r[0] for r in got if not r[6] and not r[9]}
    assert depleted >= {100, 108} and not depleted & set(range(0, 60, 3))


def test_lines_are_taken_out(spark):
    docs = spark.createDataFrame([("a\nb\n\nc\n", [1, 3]), ("one", [0]), ("", []), ("x\ny", [])], "text string, removed array<int>")
    got = docs.select(without_lines(F.col("text"), F.col("removed"))).collect()
    assert [r[0] for r in got] == ["a\n\n", "", "", "x\ny"]


def test_empty_table(spark):
    assert apply_line_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
