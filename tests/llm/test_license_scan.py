"""License notices against comparing every window of words."""

import random
import re

from telemetron.llm.license_scan import find_licenses
from telemetron.llm.notices import NOTICES as ALL

NOTICES = {
    name: ALL[name][0]
    for name in (
        "MIT", "MIT permission notice", "Apache-2.0", "Apache-2.0 file header", "GPL-3.0",
        "GPL file header", "CC-BY-NC-4.0", "BSD redistribution notice",
    )
}


def parts(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def test_notices_in_texts(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join(f"w{rng.randrange(999)}" for _ in range(n))
    rows, want = [(0, None), (1, ""), (2, "the MIT License"), (3, filler(3000))], set()
    for i, (name, text) in enumerate(NOTICES.items()):
        for offset in range(12):
            rows.append((100 * i + 10 + offset, f"{filler(offset * 7)} {text.upper() if offset % 2 else text} {filler(50)}"))
            want.add((rows[-1][0], name))
    long = NOTICES["GPL file header"].split()
    long[-1] = "changed"
    rows += [(5000, " ".join(long)), (5000, " ".join(long)), (5001, " ".join(long[:12]) + filler(20)), (5002, "\n".join(NOTICES.values()) * 20)]
    want |= {(5000, "GPL file header"), *((5002, name) for name in NOTICES)}
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as shingle", "3 as words")
    found = find_licenses(docs, {name: [text] for name, text in NOTICES.items()}).collect()
    assert {(r.id, r.license) for r in found} == want and len(found) == len(want)
    texts = dict(rows)
    for r in found:
        notice = set(parts(NOTICES[r.license]))
        held = notice & set(parts(texts[r.id])[r.first_word : r.last_word - 3])
        assert abs(len(held) / len(notice) - r.contained) < 1e-9 and r.contained >= 0.8
    assert find_licenses(docs.limit(0)).count() == 0


def test_common_licenses(spark):
    said = {
        "This package is licensed under the MIT License": {"MIT"},
        "It is distributed under the terms of the GNU Lesser General Public License v2.1 or later": {"LGPL-2.1"},
        "released under the GNU Affero General Public License, version 3": {"AGPL-3.0"},
        "Licensed under the GNU General Public License": {"GPL"},
        "subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
        "The code is available under the ISC license": {"ISC"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
        "SPDX-License-Identifier: MIT": {"MIT"},
        "# spdx-license-identifier:isc\n": {"ISC"},
        "SPDX-License-Identifier: MIT\nReleased under the MIT License": {"MIT"},
        "SPDX-License-Identifier: MIT-0": set(),
        "The MIT license and the GNU General Public License version 3 differ": set(),
    }
    rows = [(text, f"Some words before. {text}. And some after it.") for text in said]
    texts = {name: wordings[0] for name, wordings in ALL.items() if name.endswith(" text")}
    rows += [(name, f"Copyright of somebody\n{text}\nmore words") for name, text in texts.items()]
    rows.append(("both", texts["AGPL-3.0 text"] + texts["GPL-3.0 text"] + texts["MIT text"]))
    rows += [(None, "licensed under the MIT License"), (None, "no notice")]
    found = {text: set() for text, _ in rows}
    for r in find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        found[r.id].add(r.license)
    assert {text: found[text] for text in said} == said
    for name in texts:
        assert {x for x in found[name] if x.endswith(" text")} == {name}
    assert {x for x in found["both"] if x.endswith(" text")} == {"AGPL-3.0 text", "GPL-3.0 text", "MIT text"}
    assert found[None] == {"MIT"}


def test_place_of_a_short_tag(spark):
    text = "one two\n// SPDX-License-Identifier: MIT\nx SPDX-License-Identifier: ISC, SPDX-License-Identifier: MIT"
    found = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "ISC", 7, 10, 1.0), (1, "MIT", 2, 5, 1.0)]
