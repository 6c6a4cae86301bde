"""Find license notices in texts by MinHash over windows of shingles.

A notice's shingles of five words are known in advance. In a text, only positions
whose shingle belongs to some notice matter: nothing else can raise a window's
likeness to a notice. Windows that overlap by half are as long as two notices of
their size class, so a notice lies wholly in one of them; they hold the shingles of
that class only. A window and a notice
that share a band (a smallest hash under one of several orders) are candidates,
and counting the notice's own shingles decides.

A window that holds four fifths of a notice has a Jaccard similarity of at least
0.19 with it, for it can hold four times as many known shingles as the notice at
most. With 40 bands of one row the chance to miss it is below 0.0003, and a
window with nothing but the notice can't be missed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.notices import NOTICES

SHINGLE = 5
BANDS = 40
TAG = "SPDX-License-Identifier"


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; words are letters and digits in lower case."""

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(words) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))

    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # As the one element of an array the words are split once, not once for each shingle.
    return F.flatten(F.transform(F.array(words), hashed))


def short_tags(docs: DataFrame, licenses: list[str]) -> DataFrame:
    """Tags such as ``SPDX-License-Identifier: MIT``, whose four words are too few for a shingle.

    Only names of a single word are looked for; longer ones have wordings of their own.
    Returns the first tag of each license in a text of ``(id, text)``, like :func:`find_licenses`.
    """
    single = [re.escape(name) for name in licenses if re.fullmatch(r"[^\W_]+", name)]
    tag = rf"(?i)\b{TAG}:[ \t]*({'|'.join(single) or '(?!)'})(?![\w+-]|\.\w)"
    # Case matters to no reader of these tags; the name is given as in ``licenses``.
    names = F.create_map(*[F.lit(x) for name in licenses for x in (name.lower(), name)]) if licenses else F.create_map()
    rows = docs.where(F.col("text").rlike(tag))
    found = F.posexplode(F.regexp_extract_all("text", F.lit(tag), F.lit(1))).alias("nth", "name")
    rows = rows.select("id", F.split("text", tag).alias("between"), found)
    # Each earlier tag adds its four words to those between the tags.
    before = F.array_join(F.slice("between", 1, F.col("nth") + 1), " ")
    words = F.size(F.array_remove(F.split(before, r"[^\p{L}\p{N}]+"), "")) + 4 * F.col("nth")
    rows = rows.select("id", F.element_at(names, F.lower("name")).alias("license"), words.alias("first_word"))
    first = rows.groupBy("id", "license").agg(F.min("first_word").alias("first_word"))
    return first.select("id", "license", "first_word", (F.col("first_word") + 3).alias("last_word"), F.lit(1.0).alias("contained"))


def _explained(held: dict[int, set[int]], similarity: float) -> list[tuple[int, list[tuple[int, float]]]]:
    """For each wording the others that hold at least ``similarity`` of its shingles, with that share."""
    holders = defaultdict(list)
    for wording, parts in held.items():
        for part in parts:
            holders[part].append(wording)
    found = []
    for wording, parts in held.items():
        common = Counter(other for part in parts for other in holders[part] if other != wording)
        shares = [(other, n / len(parts)) for other, n in common.items() if n / len(parts) >= similarity]
        found.append((wording, shares))
    return found


def find_licenses(
    docs: DataFrame,
    notices: dict[str, list[str]] = NOTICES,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, license, first_word, last_word, contained)`` for every notice found in a whole text.

    ``notices`` gives each notice's wordings; the best one counts. ``contained`` is the
    share of the wording's shingles that a window holds, at least ``similarity``; the
    words are those of the window's first and last shingle of the wording, counted from
    0, for the first best window. Wordings need five words; only tags of the form
    ``SPDX-License-Identifier: MIT`` are found with four. Null and empty texts hold
    none. Rows that repeat an id are taken together as one text's copies, so they give
    one row per notice; so are all rows with a null id.

    Some licenses share most of their words, and long notices hold short ones. A notice
    is left out where a better or longer one at the same place has all that was found of it.
    """
    spark = docs.sparkSession
    hashed = shingles(F.col("text"))
    wordings = [(license, text) for license, texts in notices.items() for text in texts]
    known = spark.createDataFrame([(i, *w) for i, w in enumerate(wordings)], "wording int, license string, text string")
    known = known.select("wording", "license", F.array_distinct(hashed).alias("shingles")).where(F.size("shingles") > 0)
    # The least power of two that holds the wording.
    span = F.pow(2, F.ceil(F.log2(F.size("shingles")))).cast("int").alias("span")
    parts = known.select("wording", "license", F.size("shingles").alias("length"), span, "shingles").collect()
    explained = spark.createDataFrame(
        _explained({r["wording"]: set(r["shingles"]) for r in parts}, similarity),
        "wording int, others array<struct<wording: int, share: double>>",
    )
    # Some ten thousand rows, whatever the corpus.
    known = spark.createDataFrame(parts, "wording int, license string, length int, span int, shingles array<bigint>")
    known = known.select("wording", "license", "length", "span", F.explode("shingles").alias("shingle"))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("id", F.posexplode(hashed).alias("at", "shingle"))
    rows = rows.join(F.broadcast(known.select("shingle", "span").distinct()), "shingle")
    window = F.floor(F.col("at") / F.col("span"))
    rows = rows.select("id", "at", "shingle", "span", F.explode(F.array(window, window - 1)).alias("window"))

    def bands(frame: DataFrame, *key: str) -> DataFrame:
        least = [F.expr(f"min(xxhash64(shingle, {band})) AS band{band}") for band in range(BANDS)]
        listed = F.expr("array(" + ", ".join(f"struct({b} AS band, band{b} AS value)" for b in range(BANDS)) + ")")
        return frame.groupBy(*key).agg(*least).select(*key, F.explode(listed).alias("b")).select(*key, "b.*")

    place = ["id", "span", "window"]
    of_wording = bands(known, "wording", "license", "span", "length")
    paired = bands(rows, *place).join(F.broadcast(of_wording), ["span", "band", "value"])
    paired = paired.select(*place, "wording", "license", "length").distinct()
    theirs = paired.withColumnsRenamed({c: f"its_{c}" for c in place})
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("span") == F.col("its_span")) & (F.col("window") == F.col("its_window"))
    held = rows.join(theirs, same).join(F.broadcast(known.select("wording", "shingle")), ["wording", "shingle"])
    held = held.groupBy(*place, "wording", "license", "length").agg(
        (F.count_distinct("shingle") / F.first("length")).alias("contained"),
        F.min("at").alias("first_word"),
        (F.max("at") + SHINGLE - 1).alias("last_word"),
    )
    best = F.min(F.struct((-F.col("contained")).alias("missed"), "first_word", "last_word", (-F.col("length")).alias("shorter"), "wording")).alias("best")
    found = held.where(F.col("contained") >= similarity).groupBy("id", "license").agg(best)
    found = found.select("id", "license", "best.*").join(F.broadcast(explained), "wording")
    fields = ["license", "first_word", "last_word", "missed", "shorter", "wording", "others"]
    found = found.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("all"))

    def told_by_other(one: Column) -> Column:
        def tells(other: Column) -> Column:
            better = F.struct(other["missed"], other["shorter"], other["wording"]) < F.struct(one["missed"], one["shorter"], one["wording"])
            meet = (other["first_word"] <= one["last_word"]) & (one["first_word"] <= other["last_word"])
            has_all = F.exists(one["others"], lambda o: (o["wording"] == other["wording"]) & (o["share"] >= -one["missed"]))
            return better & meet & has_all

        return F.exists("all", tells)

    found = found.select("id", F.explode(F.filter("all", lambda one: ~told_by_other(one))).alias("one"))
    found = found.select("id", "one.license", "one.first_word", "one.last_word", (-F.col("one.missed")).alias("contained"))
    tagged = short_tags(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), list(notices))
    theirs = found.select(F.col("id").alias("its_id"), F.col("license").alias("its_license"))
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("license") == F.col("its_license"))
    return found.unionByName(tagged.join(theirs, same, "left_anti"))
