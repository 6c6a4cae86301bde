"""Which members and JSON types messages contain, at any depth."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.devices import is_address
from telemetron.functions.json import array_items, object_map
from telemetron.operators.records import MALFORMED, NULL_VALUE, parse_records
from telemetron.schemas import RECORD_KEY
from telemetron.session import checkpoint_frame

#: Levels of a message that are opened in one pass over it; few messages are deeper.
LEVELS = 6
_ENTRY = "struct<path:string,type:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _unpacked(nodes: Column) -> Column:
    """Each node's path with its ``members`` or ``elements``, and its type."""

    def unpack(node: Column) -> Column:
        value = node["value"]
        return F.struct(
            node["path"].alias("path"), value.alias("value"),
            object_map(value).alias("members"), array_items(value).alias("elements"),
        )

    def typed(node: Column) -> Column:
        kind = _bound(F.schema_of_variant(node["value"]), lambda name: (
            F.when(name.isNull() | (name == "VOID"), "null").when(name == "BOOLEAN", "boolean")
            .when(name.isin("STRING"), "string").otherwise("number")
        ))
        name = F.when(node["members"].isNotNull(), "object").when(node["elements"].isNotNull(), "array").otherwise(kind)
        return F.struct(node["path"].alias("path"), name.alias("type"), node["members"].alias("members"), node["elements"].alias("elements"))

    return F.transform(F.transform(nodes, unpack), typed)


def _children(node: Column) -> Column:
    """``(path, value)`` of what an unpacked object or array directly contains."""

    def member(entry: Column) -> Column:
        name = F.when(is_address(entry["key"]), F.lit("{mac}")).otherwise(entry["key"])
        return F.struct(F.concat(node["path"], F.lit("/"), name).alias("path"), entry["value"].alias("value"))

    members = F.transform(F.map_entries(node["members"]), member)
    elements = _bound(F.concat(node["path"], F.lit("[]")), lambda path: F.transform(
        node["elements"], lambda value: F.struct(path.alias("path"), value.alias("value"))
    ))
    return F.coalesce(members, elements, F.array().cast("array<struct<path:string,value:variant>>"))


def _counted(entries: Column) -> Column:
    """``(path, type, n)`` of each different entry: sorted, equal ones are neighbours."""

    def firsts(ordered: Column) -> Column:
        at = F.transform(ordered, lambda e, i: F.struct(i.alias("at"), e.alias("entry")))
        return F.filter(at, lambda e: ~e["entry"].eqNullSafe(F.get(ordered, e["at"] - 1)))

    def counts(both: Column) -> Column:
        end = F.size(both["ordered"])
        return F.transform(
            both["firsts"],
            lambda e, i: F.struct(
                e["entry"]["path"].alias("path"),
                e["entry"]["type"].alias("type"),
                (F.coalesce(F.get(both["firsts"], i + 1)["at"], end) - e["at"]).cast("long").alias("n"),
            ),
        )

    ordered = F.transform(F.array(F.array_sort(entries)), lambda a: F.struct(a.alias("ordered"), firsts(a).alias("firsts")))
    return F.transform(ordered, counts)[0]


def _opened(rows: DataFrame) -> DataFrame:
    """Open ``nodes`` for ``LEVELS`` levels: the ``entries`` found, and ``left``, what is still closed, as JSON text."""
    kept = [c for c in rows.columns if c != "nodes"]
    level = rows.withColumn("entries", F.array().cast(f"array<{_ENTRY}>"))
    below = F.col("nodes")
    for _ in range(LEVELS):
        # What a generator returns is computed once, not again for each of its uses.
        unpacked = F.struct(_unpacked(below).alias("nodes"))
        level = level.select(*kept, F.col("entries").alias("above"), F.inline(F.array(unpacked)))
        inside = F.filter("nodes", lambda node: node["path"] != "")  # the message itself isn't a member
        found = F.transform(inside, lambda node: F.struct(node["path"].alias("path"), node["type"].alias("type")))
        level = level.select(*kept, "nodes", F.concat("above", found).alias("entries"))
        below = F.flatten(F.transform("nodes", _children))
    left = F.transform(below, lambda node: F.struct(node["path"].alias("path"), F.to_json(node["value"]).alias("json")))
    return level.select(*kept, _counted(F.col("entries")).alias("entries"), left.alias("left"))


def payload_schema_inventory(records: DataFrame) -> DataFrame:
    """One row per topic, path and JSON type of the values inside messages, with first and last sight.

    Each message is opened level by level within its own row and summarised there,
    so copies are removed from short summaries instead of raw messages. Only what lies
    deeper than ``LEVELS`` is written out and opened in a further pass.
    """
    parsed = parse_records(records).where(~F.col("status").isin(NULL_VALUE, MALFORMED))
    rows = parsed.select(*RECORD_KEY, "timestamp", F.array(F.struct(F.lit("").alias("path"), F.col("doc").alias("value"))).alias("nodes"))
    passes = []
    while True:
        opened = checkpoint_frame(_opened(rows), "inventory")
        passes.append(opened.select(*RECORD_KEY, "timestamp", "entries").distinct())
        deeper = opened.where(F.size("left") > 0)
        if deeper.isEmpty():
            break
        nodes = F.transform("left", lambda node: F.struct(node["path"].alias("path"), F.parse_json(node["json"]).alias("value")))
        rows = deeper.select(*RECORD_KEY, "timestamp", nodes.alias("nodes"))
    found = reduce(DataFrame.unionByName, passes).select(*RECORD_KEY, "timestamp", F.inline("entries"))
    return found.groupBy("topic", "path", "type").agg(
        F.count("*").alias("records"),
        F.sum("n").alias("occurrences"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
