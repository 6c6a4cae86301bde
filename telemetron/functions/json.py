"""Column expressions for open-ended JSON payloads.

Everything here is a built-in Spark expression (variant parsing, higher-order
functions, regular expressions), so it runs inside the JVM and keeps whole-stage
code generation around it. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names reported by schema_of_variant for JSON numbers.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def parse_document(text: Column) -> Column:
    """Variant of ``text`` when it holds exactly one JSON document, else NULL.

    ``try_parse_json`` alone accepts text after a complete document and rejects
    repeated member names. Two wrappers make the "exactly one document" test exact:

    * ``[text]`` must be an array of length 1: any trailing text that does not
      start with ``]`` either breaks the array or adds elements;
    * ``{"k":text}`` must parse: trailing text starting with ``]`` breaks it.

    The document itself is taken from the second wrapper, so the payload is
    parsed into a variant once; the array check is a streaming token scan.
    Surrounding JSON white space is allowed by both wrappers.
    """
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.when(single, F.try_variant_get(wrapped, "$.k", "variant"))


def json_kind_of_text(js: Column) -> Column:
    """JSON type name from compact JSON text as written by ``to_json``."""
    c = F.substring(js, 1, 1)
    return (
        F.when(js.isNull(), F.lit(None).cast("string"))
        .when(c == "{", "object")
        .when(c == "[", "array")
        .when(c == '"', "string")
        .when(js.isin("true", "false"), "boolean")
        .when(js == "null", "null")
        .otherwise("number")
    )


def _scalar_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    s = _scalar_type(v)
    return s.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | s.startswith("DECIMAL")


def variant_string(v: Column) -> Column:
    """The string held by a variant; NULL when absent, JSON null or not a string."""
    return F.when(_scalar_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_double(v: Column) -> Column:
    """A JSON number as a double; NULL for anything that is not a number."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def variant_boolean(v: Column) -> Column:
    return F.when(_scalar_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def variant_integral(v: Column, sql_type: str = "bigint") -> Column:
    """A JSON number with an integral value as ``sql_type``; NULL when mistyped.

    Fractional numbers, strings and booleans give NULL rather than a silently
    truncated or converted value. Values out of range also give NULL.
    """
    d = variant_double(v)
    return F.when(
        d.isNotNull() & (d == F.floor(d)),
        F.try_variant_get(v, "$", "decimal(38,0)").try_cast(sql_type),
    )


def variant_json_integer(v: Column) -> Column:
    """A JSON number written without fraction or exponent, as a bigint; else NULL."""
    s = _scalar_type(v)
    return F.when(
        s.isin(*_INTEGER_TYPES) | s.rlike(r"^DECIMAL\(\d+,0\)$"),
        F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint"),
    )


def object_map(v: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>``; NULL for non-objects."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def array_items(v: Column, path: str = "$") -> Column:
    """The elements of a JSON array at ``path`` as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(v, path, "array<variant>")


# Tokens of compact JSON text: a whole string literal, a number, or a run of
# other characters (punctuation and the literals true, false, null).
# Possessive repeats keep long strings from filling the stack.
_JSON_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+)'


def legacy_json_text(js: Column) -> Column:
    """Old stored text form of compact JSON: every number printed as a JVM double.

    ``-59`` becomes ``-59.0``, ``10000000`` becomes ``1.0E7`` and integers beyond
    2^53 are rounded to the nearest double, the way the original writers rendered
    every parsed number. Strings, punctuation and literals are kept as they are.
    """
    tokens = F.regexp_extract_all(js, F.lit(_JSON_TOKEN), 1)
    as_double = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike("^-?[0-9]"), t.try_cast("double").cast("string")
        ).otherwise(t),
    )
    return F.when(js.isNotNull(), F.array_join(as_double, ""))


def comparable_json_text(js: Column) -> Column:
    """Compact JSON text in which equal values are written alike.

    Numbers are equal by value: ``123.0`` and ``1.23E2`` become ``123``, integers of
    any size stay exact, other numbers are written as the double they denote.
    """
    tokens = F.regexp_extract_all(js, F.lit(_JSON_TOKEN), 1)

    def number(t: Column) -> Column:
        d = t.try_cast("double")
        whole = F.when((d == F.floor(d)) & (F.abs(d) < 1e37), d.try_cast("decimal(38,0)").cast("string"))
        return F.when(t.rlike(r"^-?[0-9]+\z") & (t != "-0"), t).otherwise(F.coalesce(whole, d.cast("string")))

    same = F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), number(t)).otherwise(t))
    return F.when(js.isNotNull(), F.array_join(same, ""))


def json_text_by_doubles(js: Column) -> Column:
    """Compact JSON text in which numbers that are equal as doubles are written alike."""
    tokens = F.regexp_extract_all(js, F.lit(_JSON_TOKEN), 1)

    def number(t: Column) -> Column:
        d = t.try_cast("double")
        return F.when(d == 0, "0").otherwise(d.cast("string"))  # also for -0

    same = F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), number(t)).otherwise(t))
    return F.when(js.isNotNull(), F.array_join(same, ""))
