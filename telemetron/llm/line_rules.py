"""Quality rules for documents, led by lines that many documents of a host share.

Menus, notices and other boilerplate are good text line by line; what gives them
away is that a host repeats them across its documents. Lines are normalised and
hashed, the distinct documents of each host that hold a line are counted, and lines
above the limit are taken out. A document of which too little is left is rejected.
Simple counts within a document reject the rest: too short, or repetitive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.session import checkpoint_frame

#: White space between words; a word is a run of anything else.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window of the repetition rule, a power of two.
WINDOW = 8
#: Tasks that share a line which very many documents hold.
SPREAD = 16


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def window_hashes(words: Column) -> Column:
    """A hash of each run of ``WINDOW`` words, in order; none for shorter texts.

    Hashes of one word are put together to those of two, four and eight.
    """

    def doubled(width: int) -> Callable[[Column], Column]:
        def pairs(hashes: Column) -> Column:
            left = F.slice(hashes, 1, F.greatest(F.size(hashes) - width, F.lit(0)))
            longer = F.transform(left, lambda h, i: F.xxhash64(h, F.get(hashes, i + width)))
            return longer if 2 * width == WINDOW else _with(longer, doubled(2 * width))

        return pairs

    return _with(F.transform(words, lambda w: F.xxhash64(w)), doubled(1))


def words_in_repeats(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs more than once.

    Windows are sorted by hash, so equal ones are neighbours; each repeated window
    then adds the words that the next one doesn't cover.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def again(ordered: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            return F.coalesce(one["hash"] == other["hash"], F.lit(False))

        repeated = F.filter(ordered, lambda w, k: same(w, F.get(ordered, k - 1)) | same(w, F.get(ordered, k + 1)))
        return F.array_sort(F.transform(repeated, lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)

    found = _with(_with(placed, again), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(F.lit(0).cast("long"))


def hashed_lines(text: Column) -> Column:
    """``(at, hash, words)`` of each line with a word; ``at`` is the line's number from 0.

    Lines are compared in lower case, with runs of digits as one 0 and white space as one blank.
    """
    low = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    low = F.regexp_replace(low, r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " ")
    numbered = F.transform(F.split(low, "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line")))

    def entry(one: Column) -> Column:
        gaps = F.length(one["line"]) - F.length(F.replace(one["line"], F.lit(" "), F.lit("")))
        return F.struct(one["at"].alias("at"), F.xxhash64(one["line"]).alias("hash"), (gaps + 1).alias("words"))

    return F.transform(F.filter(numbered, lambda one: one["line"] != ""), entry)


def measure(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """``id``, ``host``, the counts of every row's text, and its hashed lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("text"))
    # What a generator returns is computed once, not again for each of its uses.
    split = F.struct(words_of(F.col("text")).alias("words"), F.col("text"))
    rows = rows.select("id", "host", F.inline(F.array(split)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _with(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        window_hashes(F.col("words")).alias("windows"),
        hashed_lines(F.col("text")).alias("lines"),
    )
    rows = rows.select("id", "host", F.inline(F.array(counted)))
    return rows.withColumn("n_repeat_words", words_in_repeats(F.col("windows"))).drop("windows")


def frequent_lines(measured: DataFrame, most: int) -> DataFrame:
    """``(host, hash)`` of lines that more than ``most`` documents of a host hold."""
    held = F.explode(F.array_distinct(F.transform("lines", lambda line: line["hash"])))
    counts = measured.select("host", held.alias("hash")).groupBy("host", "hash").agg(F.count("*").alias("documents"))
    return counts.where(F.col("documents") > most).select("host", "hash")


def apply_line_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    most: int = 50,
    least_left: int = 30,
    least_words: int = 20,
    most_repeated: int = 30,
) -> DataFrame:
    """One row per input row with its counts, the lines to take out and the verdict.

    ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``: words, the
    characters in them, symbols, lines equal to an earlier one, and words in windows
    of eight that occur again in the text. ``base_failed``: fewer than
    ``least_words`` words, or more than ``most_repeated`` percent of them in such windows.
    ``removed`` numbers the lines (from 0) that more than ``most`` documents of the
    same host hold, ``removed_words`` counts their words; :func:`without_lines`
    takes them out of a text. ``kept`` is false where ``base_failed``, or where less than
    ``least_left`` percent of the words are left.

    A null text is an empty one and fails. Null hosts are one host. Rows count as
    documents one by one, also where an id is repeated or null. An empty table
    gives no rows.
    """
    measured = measure(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id())
    measured = checkpoint_frame(measured, "measured")
    # A line in a third of all documents is dealt to several tasks with each row's
    # own share; frequent lines are fewer than 1 in ``most``, so copying them is cheap.
    shares = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    frequent = frequent_lines(measured, most).select(F.col("host").alias("its_host"), F.col("hash").alias("its_hash"), shares.alias("its_share"))
    lines = measured.select("row", "host", (F.col("row") % SPREAD).cast("int").alias("share"), F.inline("lines"))
    shared = F.col("host").eqNullSafe(F.col("its_host")) & (F.col("hash") == F.col("its_hash")) & (F.col("share") == F.col("its_share"))
    removed = lines.join(frequent, shared, "left_semi").groupBy(F.col("row").alias("its_row")).agg(
        F.array_sort(F.collect_list("at")).alias("removed"), F.sum("words").alias("removed_words")
    )
    judged = measured.join(removed, F.col("row") == F.col("its_row"), "left")
    n, gone = F.col("n_words"), F.coalesce("removed_words", F.lit(0).cast("long"))
    failed = (n < least_words) | (100 * F.col("n_repeat_words") > most_repeated * n)
    return judged.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        gone.alias("removed_words"),
        (~failed & (100 * (n - gone) >= least_left * n)).alias("kept"),
    )


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines of these numbers."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    left = F.filter(lines, lambda one: ~F.array_contains(removed, one["at"]))
    return F.array_join(F.transform(left, lambda one: one["line"]), "\n")
