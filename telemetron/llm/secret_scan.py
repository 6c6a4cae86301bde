"""Find secrets in texts by rules, with a trigram index to narrow down where to look.

Each rule is a regular expression. What it can't match without gives a Boolean
query over trigrams: every clause needs one of its alternatives, and an
alternative needs all of its trigrams. The index lists the documents of each such
trigram; only documents that satisfy a rule's query are searched for it. Rules
that any text could match, such as long runs of hexadecimal digits, are searched
for everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.session import checkpoint_frame

#: More alternatives than this end an enumerated part of a pattern.
ALTERNATIVES = 64
#: Matches that are gathered at a time.
SLICE = 500
SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` (0: all of it) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Spans that start at the same place come in this order.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The clauses that every match satisfies, in lower case; none if nothing is mandatory."""
    clauses: list[list[frozenset[str]]] = []

    def close(texts: set[str]) -> None:
        needs = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
        if needs and all(needs):  # an alternative that asks for more than another adds nothing
            clauses.append(sorted((n for n in needs if not any(m < n for m in needs)), key=sorted))

    texts = {""}
    for node in _flat(_parser.parse(pattern)):
        options = _texts(*node)
        if options is None or len(texts) * len(options) > ALTERNATIVES:
            close(texts)
            texts = {""} if options is None else options
        else:
            texts = {a + b for a in texts for b in options}
    close(texts)
    return clauses


def _flat(nodes) -> list:
    """The parts of a pattern in a row, with groups that aren't enumerable opened."""
    out = []
    for op, arg in nodes:
        opened = op is kinds.SUBPATTERN and _texts(op, arg) is None
        out += _flat(arg[-1]) if opened else [(op, arg)]
    return out


def _texts(op, arg) -> set[str] | None:
    """All texts that a part of a pattern matches, in lower case, if they are few."""
    if op is kinds.LITERAL:
        return {chr(arg).lower()}
    if op is kinds.IN and all(kind is kinds.LITERAL for kind, _ in arg):
        return {chr(code).lower() for _, code in arg}
    if op is kinds.SUBPATTERN:
        return _row(arg[-1])
    if op is kinds.BRANCH:
        options = [_row(branch) for branch in arg[1]]
        return None if None in options else set().union(*options)
    if op is kinds.MAX_REPEAT and arg[1] == 1:
        options = _row(arg[2])
        return None if options is None else options | ({""} if arg[0] == 0 else set())
    return None


def _row(nodes) -> set[str] | None:
    texts = {""}
    for op, arg in nodes:
        options = _texts(op, arg)
        if options is None or len(texts) * len(options) > ALTERNATIVES:
            return None
        texts = {a + b for a in texts for b in options}
    return texts


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, id, mark)`` for each document of ``(id, mark, text)`` that holds one of the trigrams in any case."""
    low = F.lower("text")
    found = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("id", "mark", F.explode(found).alias("trigram")).select("trigram", "id", "mark")


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(id, mark, kinds)``: the documents whose trigrams satisfy the query of at least one rule."""
    held = F.collect_set("trigram").alias("held")
    names = []
    for rule in rules:
        clauses = [
            reduce(Column.__or__, (F.size(F.array_except(F.array(*map(F.lit, sorted(a))), "held")) == 0 for a in clause))
            for clause in trigram_query(rule.pattern)
        ]
        names.append(F.when(reduce(Column.__and__, clauses), F.lit(rule.kind)))
    rows = index.groupBy("id", "mark").agg(held).select("id", "mark", F.array_compact(F.array(*names)).alias("kinds"))
    return rows.where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches from left to right as an array of (start, place, kind, end) in characters.

    What lies between the matches gives their positions.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    found = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
        gaps.alias("gap"),
    )
    none = F.array().cast(SPANS)

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        end = start + F.length(match["whole"])
        one = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        long = F.length(match["part"]) >= rule.least
        return F.struct(end.alias("at"), F.when(long, F.concat(done["spans"], F.array(one))).otherwise(done["spans"]).alias("spans"))

    def add_slice(done: Column, matches: Column) -> Column:
        walked = F.aggregate(matches, F.struct(done["at"].alias("at"), none.alias("spans")), add)
        return F.transform(
            F.array(walked), lambda w: F.struct(w["at"].alias("at"), F.concat(done["slices"], F.array(w["spans"])).alias("slices"))
        )[0]

    matches = F.filter(found, lambda m: m["whole"].isNotNull())  # there is one gap more than matches
    # Adding to an array copies it, so spans are gathered in slices.
    starts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(SLICE))
    slices = F.transform(F.array(matches), lambda all_: F.transform(starts, lambda at: F.slice(all_, at, SLICE)))[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("slices"))
    walked = F.aggregate(slices, start, add_slice, lambda done: F.flatten(done["slices"]))
    return F.when(F.regexp_like(text, pattern), walked).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row: what each rule finds in the whole text.

    ``spans`` is an array of (start, place, kind, end), sorted; ``end`` is exclusive
    and ``place`` is the rule's place in ``rules``. Texts without secrets, empty and
    null texts have an empty array. Rows are searched one by one, so repeated ids or
    texts give repeated results; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    open_rules = [r for r in rules if not queries[r]]
    searched = F.concat(*[spans(F.col("text"), r, rules.index(r)) for r in open_rules]) if open_rules else None
    everywhere = rows.select("id", "mark", *([searched.alias("spans")] if open_rules else []))
    bound = [r for r in rules if queries[r]]
    if bound:
        trigrams = sorted({t for r in bound for clause in queries[r] for needs in clause for t in needs})
        index = checkpoint_frame(trigram_index(rows, trigrams), "trigrams")
        found = checkpoint_frame(candidates(index, bound), "candidates")
        theirs = found.select(F.col("id").alias("its_id"), F.col("mark").alias("its_mark"), "kinds")
        same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("mark") == F.col("its_mark"))
        narrowed = F.concat(
            *[
                F.when(F.array_contains("kinds", r.kind), spans(F.col("text"), r, rules.index(r))).otherwise(F.array())
                for r in bound
            ]
        )
        more = rows.join(theirs, same).select("its_id", "its_mark", narrowed.alias("more"))
        more = checkpoint_frame(more.where(F.size("more") > 0).distinct(), "found")
        everywhere = everywhere.join(more, same, "left")
        empty = F.array().cast(more.schema["more"].dataType)
        parts = [F.coalesce("more", empty), *([F.col("spans")] if open_rules else [])]
        everywhere = everywhere.select("id", F.concat(*parts).alias("spans"))
    return everywhere.select("id", F.array_sort("spans").alias("spans"))


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
