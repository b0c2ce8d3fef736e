"""Open JSON app logs: validity, typed members, and stamping.

``from_json`` parses only the members the jobs use. Every other member, however
long, is skipped by the tokenizer, which still checks its syntax. Uploads also have
their top-level keys listed, since a repeated key makes them unfit.

Text members are read as strings, which keeps a JSON string as is and any other
value as its JSON text (a number as its digits). Members whose JSON type
matters are read as VARIANTs: ``mid`` must be a JSON string, ``ts`` and the page
and item numbers JSON integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON integer types as ``schema_of_variant`` names them.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Reject reasons for topic records, in the order they are tested.
BAD_JSON = "bad_json"
NO_MID = "no_mid"
BAD_TS = "bad_ts"
# For jobs that store records by day: an integer ts outside the years 1 to 9999.
UNDATABLE_TS = "undatable_ts"

# Members whose JSON type is checked; the others are read as text.
TYPED_MEMBERS = ("mid", "ts", "pgid", "npgid", "itemid")

# The parser takes single quotes, NaN and Infinity for JSON unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON text's tokens: strings, structural characters, and runs of anything else.
TOKENS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{}:,]|[^\[\]{}:,"]++'

# Kinds of JSON values, by the first character of their text; numbers start with a digit or a minus.
KINDS = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
# The same kinds as ``schema_of_variant`` names them, where its name isn't a number's.
VARIANT_KINDS = {"STRING": "string", "OBJECT": "object", "ARRAY": "array", "BOOLEAN": "boolean", "VOID": "null"}

# Members of a log the jobs read.
LOG_MEMBERS = (
    "type",
    "mid",
    "uid",
    "appid",
    "area",
    "os",
    "ch",
    "vs",
    "evid",
    "pgid",
    "npgid",
    "itemid",
    "ts",
)


def pinned(expr: Column) -> Column:
    """``expr`` pinned to the projection that defines it.

    Catalyst pushes a filter below the projections it reads, copying each
    deterministic expression into the filter; a filter on a parsed member
    would then parse every log twice. The always-true nondeterministic guard
    keeps the projection in place, so each log is parsed once and later
    filters read the parsed column.
    """
    return F.when(F.spark_partition_id() >= 0, expr)


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object text, repeats included; NULL when the
    text is not a well-formed JSON object."""
    return pinned(F.json_object_keys(text))


def no_repeats(keys: Column) -> Column:
    """True when keys are known and none is repeated."""
    return F.coalesce(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(False))


def members(text: Column, names: Sequence[str] = LOG_MEMBERS, typed: Sequence[str] = TYPED_MEMBERS) -> Column:
    """Struct of the named top-level members: ``typed`` ones as VARIANTs, the
    rest as text; SQL NULL when absent. NULL unless the text is one JSON object.

    The parser stops after the first value and is lenient with quotes by default.
    Inside an array, with an empty object behind it, the text can neither end early nor
    hold more than one value without changing the array's length.
    """
    schema = ", ".join(f"`{n}` {'variant' if n in typed else 'string'}" for n in names)
    array = F.concat(F.lit("["), text, F.lit(",{}]"))
    parsed = pinned(F.from_json(array, f"array<struct<{schema}>>".replace("` ", "`: "), STRICT))
    # Named twice in a condition, the parser would run twice.
    single = F.filter(F.array(parsed), lambda found: F.size(found) == 2)
    return F.when(text.rlike(r"^\s*\{"), F.get(F.get(single, F.lit(0)), F.lit(0)))


def field(log: Column, key: str) -> Column:
    """Member ``key`` of a parsed log (a variant for typed members)."""
    return log.getField(key)


def member_text(log: Column, key: str, typed: Sequence[str] = TYPED_MEMBERS) -> Column:
    """Member ``key`` as text: a string as is, anything else as its JSON text,
    NULL for JSON null or a missing key."""
    return text(field(log, key)) if key in typed else field(log, key)


def kind(v: Column) -> Column:
    """JSON type name of a variant (``STRING``, ``BIGINT``, ``VOID``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(v)


def is_string(f: Column) -> Column:
    return F.coalesce(kind(f) == "STRING", F.lit(False))


def is_integer(f: Column) -> Column:
    return F.coalesce(kind(f).isin(*INTEGER_TYPES), F.lit(False))


def text(f: Column) -> Column:
    """Member value as text: a string as is, a number as its digits, true/false,
    objects and arrays as JSON text; NULL for JSON null or a missing key."""
    return (
        F.when(is_string(f), F.variant_get(f, "$", "string"))
        .when(f.isNull() | (kind(f) == "VOID"), F.lit(None).cast("string"))
        .otherwise(F.to_json(f))
    )


def string_or_null(f: Column) -> Column:
    """Member value when it is a JSON string, else NULL."""
    return F.when(is_string(f), F.variant_get(f, "$", "string"))


def integer(f: Column, sql_type: str = "bigint") -> Column:
    """Member value when it is a JSON integer that fits ``sql_type``, else NULL."""
    return F.when(is_integer(f), F.try_variant_get(f, "$", sql_type))


def reject_reason(log: Column) -> Column:
    """Why a log cannot become a typed row, or NULL when it can.

    ``bad_json`` when it is not a JSON object, ``no_mid``
    when ``mid`` is not a non-empty string, ``bad_ts`` when ``ts`` is not a
    JSON integer.
    """
    mid = field(log, "mid")
    ts = field(log, "ts")
    mid_ok = is_string(mid) & (F.variant_get(mid, "$", "string") != "")
    return (
        F.when(log.isNull(), F.lit(BAD_JSON))
        .when(~F.coalesce(mid_ok, F.lit(False)), F.lit(NO_MID))
        .when(~is_integer(ts), F.lit(BAD_TS))
    )


def _value_places(tokens: Column) -> Column:
    """Where the values of an object's own members stand: how many ``tokens`` come before each (``starts``), and
    the place, from 1, of the token after it (``ends``)."""

    def step(at: Column, token: Column) -> Column:
        outer = at["depth"] == 1
        added = lambda name, here: F.when(outer & here, F.concat(at[name], F.array(at["place"]))).otherwise(at[name])
        depth = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct(
            (at["depth"] + depth).alias("depth"),
            (at["place"] + 1).alias("place"),
            added("starts", token == ":").alias("starts"),
            added("ends", token.isin(",", "}")).alias("ends"),
        )

    none = F.array().cast("array<int>")
    start = F.struct(F.lit(0).alias("depth"), F.lit(1).alias("place"), none.alias("starts"), none.alias("ends"))
    return F.aggregate(tokens, start, step)


def _on_tokens(text: Column, use) -> Column:
    """``use(tokens, places)`` of a JSON object's text, which is cut and searched once."""
    tokens = F.regexp_extract_all(text, F.lit(TOKENS), F.lit(0))
    both = F.transform(F.array(tokens), lambda t: F.struct(t.alias("tokens"), _value_places(t).alias("places")))
    return F.transform(both, lambda found: use(found["tokens"], found["places"]))[0]


def with_member(text: Column, keys: Column, key: str, value_json: Column) -> Column:
    """JSON text of a valid log with member ``key`` set to the JSON ``value_json``.

    ``keys`` are the log's top-level keys in order, none repeated. When the log has no ``key``, the member
    is spliced in after the opening brace; otherwise its value is replaced where it stands. Either way the
    rest stays as it is, but for line breaks between members, which become spaces.
    """
    rest = F.regexp_replace(text, r"^\s*\{", "")
    sep = F.when(F.size(keys) > 0, F.lit(",")).otherwise(F.lit(""))
    spliced = F.concat(F.lit(f'{{"{key}":'), value_json, sep, rest)
    member = F.array_position(keys, key).cast("int") - 1

    def edited(tokens: Column, places: Column) -> Column:
        start, end = F.get(places["starts"], member), F.get(places["ends"], member)
        joined = lambda first, count: F.array_join(F.slice(tokens, first, count), "")
        space = F.regexp_extract(F.get(tokens, start), r"^\s*", 0)
        return F.concat(joined(F.lit(1), start), space, value_json, joined(end, F.size(tokens) - end + 1))

    stamped = F.when(F.array_contains(keys, key), _on_tokens(text, edited)).otherwise(spliced)
    # Whole-text searches; ``translate`` would look up each character.
    return F.replace(F.replace(stamped, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def member_kinds(text: Column, keys: Column) -> Column:
    """Each top-level key of a valid log with its value's kind: ``array<struct<key, kind>>``.

    ``keys`` are the log's top-level keys in order, none repeated.
    """
    name = lambda v: F.regexp_extract(kind(v), "^[A-Z]+", 0)
    named = lambda kinds, of: F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in kinds.items() for x in pair)), of), F.lit("number"))
    parsed = F.map_entries(F.from_json(text, "map<string,variant>", STRICT))
    quick = F.transform(parsed, lambda e: F.struct(e["key"].alias("key"), named(VARIANT_KINDS, name(e["value"])).alias("kind")))

    def searched(tokens: Column, places: Column) -> Column:
        first = lambda start: F.left(F.ltrim(F.array_join(F.slice(tokens, start + 1, 2), "")), F.lit(1))
        kinds = F.transform(places["starts"], lambda start: named(KINDS, first(start)))
        return F.zip_with(keys, kinds, lambda key, kind: F.struct(key.alias("key"), kind.alias("kind")))

    # Variants refuse nested objects that repeat a key.
    return F.coalesce(quick, _on_tokens(text, searched))
