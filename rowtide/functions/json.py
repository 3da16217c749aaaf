"""JSON columns: strict validity, field text and field kinds.

Values travel as UTF-8 bytes.  They are parsed once into a VARIANT column, and
fields are read from it by exact, case-sensitive name.  Spark's parser accepts
trailing text after the first JSON value (``{"a":1} x``), so ``strict_json``
also checks that the text holds exactly one JSON value.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON text cut into strings, marks, and bare words (numbers, true, false, null).
JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|[^ \t\n\r{}\[\],:"]++'


def accept_repeated_names(spark: SparkSession) -> None:
    """Let objects that name a field twice count as JSON; the last value holds."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """Text as a VARIANT, null where it is not JSON."""
    accept_repeated_names(SparkSession.active())
    return F.try_parse_json(text)


def single_json_text(text: Column) -> Column:
    """True when ``text`` (already known to parse) holds exactly one JSON value.

    Spark's JSON readers stop after the first complete value, so the text is
    parsed again inside two wrappers.  ``[text]`` must be an array of exactly
    one element: trailing text that does not start with ``]`` breaks the array
    or adds elements.  ``{"k":text}`` must be an object with one key: trailing
    text that starts with ``]`` (or ``,``) breaks the object or adds keys; it
    is only needed when the text holds a ``]`` at all.  The checks run in the
    JVM and cost about one extra parse each.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))))
    no_close = F.instr(text, "]") == 0
    return F.coalesce((as_array == 1) & (no_close | (as_object == 1)), F.lit(False))


def value_text(value: Column) -> Column:
    """The bytes of a value as text (no conversion; validity is checked apart)."""
    return value.cast("string")


def strict_json(value: Column) -> Column:
    """Parse UTF-8 JSON bytes into a VARIANT; null unless the bytes are valid
    UTF-8 holding exactly one complete JSON text (white space around it allowed).

    A literal ``null`` parses to a variant null, which is not a SQL null.
    """
    text = value_text(value)
    parsed = parse(text)
    ok = F.is_valid_utf8(text) & parsed.isNotNull() & single_json_text(text)
    return F.when(ok, parsed)


def bad_json_reason(value: Column) -> Column:
    """``not_utf8`` or ``not_json`` for a non-null value that cannot flow on, else null."""
    text = value_text(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(parse(text).isNull() | ~single_json_text(text), F.lit("not_json"))
    )


def variant_kind(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object, array; SQL null stays null."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def is_json_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.schema_of_variant(v).startswith("OBJECT")


def json_field(v: Column, field: str) -> Column:
    """The top-level field ``field`` of an object variant (exact name), or null."""
    return F.try_variant_get(v, f"$.{field}", "variant") if _plain(field) else \
        F.try_variant_get(v, f"$['{field}']", "variant")


def _plain(field: str) -> bool:
    return field.replace("_", "a").isalnum()


def field_kind(v: Column, field: str) -> Column:
    """Kind of a top-level field, as used for dedup names.

    ``null_value`` when the whole value is the JSON literal null, ``missing``
    when the field is absent (or the value is not an object), else the JSON type
    of the field.
    """
    f = json_field(v, field)
    return F.when(F.is_variant_null(v), F.lit("null_value")).otherwise(
        F.coalesce(variant_kind(f), F.lit("missing")))


def member_token(text: Column, field: str) -> Column:
    """The first token of the top-level field ``field`` as written in the JSON object ``text``.

    That is the whole value for numbers.  A VARIANT and Spark's JSON readers
    give ``1.50`` as ``1.5``; this walks the tokens instead, which costs more, so
    callers ask for it only where a number is at stake.  Of a repeated field the
    last one counts.
    """
    plain = json.dumps(field, ensure_ascii=False)

    def step(state: Column, token: Column) -> Column:
        name = state["name"]
        named = (name == plain) | (name.contains("\\") & F.coalesce(
            F.get_json_object(F.concat(F.lit('{"k":'), name, F.lit("}")), "$.k") == field, F.lit(False)))
        found = (state["depth"] == 1) & (state["last"] == ":") & named
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct(depth.alias("depth"), state["last"].alias("name"), token.alias("last"),
                        F.when(found, token).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("name"), F.lit("").alias("last"),
                     F.lit(None).cast("string").alias("found"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(JSON_TOKEN), F.lit(0)), start, step,
                       lambda state: state["found"])


def field_text(v: Column, field: str, text: Column | None = None) -> Column:
    """Text of a top-level field, never null.

    A string gives its text unchanged; a number or boolean its JSON text; JSON
    null the text ``null``; a missing field, object, array or a literal-null
    value gives the empty string.  With the value's ``text``, numbers are given
    as written there (``1.50``), else in their shortest form.
    """
    f = json_field(v, field)
    kind = variant_kind(f)
    out = F.when(kind == "string", F.try_variant_get(f, "$", "string"))
    if text is not None:
        out = out.when(kind == "number", member_token(text, field))
    return (
        out
        .when(kind.isin("number", "boolean"), F.to_json(f))
        .when(kind == "null", F.lit("null"))
        .otherwise(F.lit(""))
    )


def field_text_or_null(v: Column, field: str, text: Column | None = None) -> Column:
    """Text of a field for typed columns: string text, other JSON as compact text,
    null for JSON null or a missing field.

    A VARIANT keeps object keys sorted; when the value's ``text`` is given,
    objects and arrays are rendered from it instead, keeping their key order, and
    numbers are given as written.
    """
    f = json_field(v, field)
    kind = variant_kind(f)
    container = number = F.to_json(f)
    if text is not None:
        path = f"$.{field}" if _plain(field) else f"$['{field}']"
        container = F.coalesce(F.get_json_object(text, path), F.to_json(f))
        number = member_token(text, field)
    return (
        F.when(kind == "string", F.try_variant_get(f, "$", "string"))
        .when(kind.isNull() | (kind == "null"), F.lit(None).cast("string"))
        .when(kind.isin("object", "array"), container)
        .when(kind == "number", number)
        .otherwise(F.to_json(f))
    )


def field_integer(v: Column, field: str, text: Column, cast: str = "bigint") -> Column:
    """A field that is a JSON integer, else null; ``7.0`` is none, though it equals one.

    Only values whose ``text`` may hold such a number in the field are read token by token.
    """
    f = json_field(v, field)
    schema = F.schema_of_variant(f)
    is_int = schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | schema.rlike("^DECIMAL\\([0-9]+,0\\)$")
    fraction = re.escape(json.dumps(field, ensure_ascii=False)) + r"[ \t\n\r]*:[ \t\n\r]*-?[0-9]+[.eE]"
    written = F.when(text.rlike(fraction) | text.contains("\\u"), member_token(text, field))
    return F.when(is_int & (written.isNull() | written.rlike("^-?[0-9]+$")), F.try_variant_get(f, "$", cast))
