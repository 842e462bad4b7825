"""Strict JSON payload parsing with typed field extraction.

A payload is valid when it is UTF-8 text holding exactly one JSON object in
strict JSON syntax, except that the bare token ``NaN`` is accepted as a number.
Spark's Variant parser is strict (no single quotes, leading zeros, comments or
non-numeric tokens), so a payload is parsed once into a Variant and every field
is read from it together with its JSON type.  That keeps string ``"12.5"``
apart from number ``12.5`` and an absent field apart from JSON ``null``.

Payloads that fail only because of bare ``NaN`` tokens are parsed a second
time with each such token replaced by a stand-in number, which is mapped back
to NaN when fields are read.

Most payloads are flat objects that hold every wanted field in its own JSON type.  Those are
read by one regular expression (``attach_flat``), in a fraction of the time a Variant takes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import with_evaluated

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# A bare NaN token as a whole value; strings before it are skipped, so text keeps its NaN.
NAN_TOKEN_PATTERN = (
    r'\G((?:[^"N]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|N(?!aN))*+)NaN(?=[ \t\n\r]*+(?:[,\]}]|$))'
)
# The exact double that stands in for a NaN token during the second parse.
NAN_STAND_IN = -1.2345678901234567e-300

_SPACE = r"[ \t\n\r]*+"
# Characters of a string without escapes.  Excluded ones are listed singly, which Java looks up at once.
# Java reads them quicker without a possessive quantifier, and a quote must follow anyway.
_PLAIN = r'[^"\\' + "".join(f"\\x{code:02x}" for code in range(32)) + "]*"
_STRING = f'"{_PLAIN}"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
# What a field of a Spark type looks like in a flat object.  Text keeps its opening quote, so that it
# is never empty.  A negative zero and integers that may not fit are left to the Variant.
FLAT_VALUES = {
    "string": f'("{_PLAIN})"',
    "double": rf"((?!-[0.]++[^0-9]){_NUMBER})",
    "bigint": r"(0|-?+[1-9][0-9]{0,17}+)(?![0-9.eE])",
    "boolean": r"(true|false)",
}

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def attach_payload(df: DataFrame, text_column: str, *, allow_nan: bool = True) -> DataFrame:
    """Add ``_payload`` (the parsed Variant) and ``_nan_patched`` to ``df``.

    ``_payload`` is null unless the text is valid UTF-8 holding one JSON value
    with nothing but white space around it.  With ``allow_nan``, text that fails
    to parse and contains ``NaN`` is parsed again with the NaN tokens replaced by
    the stand-in; ``_nan_patched`` marks the texts where a stand-in may appear.
    The parse runs once per row (see :mod:`sensorlake.functions.columns`).
    """
    text = F.col(text_column)
    # The parser ignores what follows the first value.  As the first element of an array whose
    # second is a marker no text can know, a value with anything behind it does not count.
    marker = uuid.uuid4().hex

    def parsed(value: Column) -> Column:
        return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{marker}"]')))

    has_nan = F.coalesce(text.contains("NaN"), F.lit(False)) if allow_nan else F.lit(False)
    variant = parsed(text)
    if allow_nan:
        patched = F.regexp_replace(text, NAN_TOKEN_PATTERN, "$1" + repr(NAN_STAND_IN))
        variant = F.coalesce(variant, F.when(has_nan, parsed(patched)))
    staged = with_evaluated(df, {"_array": F.when(F.is_valid_utf8(text), variant), "_nan_patched": has_nan})
    alone = F.try_variant_get("_array", "$[1]", "string") == marker
    payload = F.when(alone, F.variant_get("_array", "$[0]", "variant"))
    return with_evaluated(staged, {"_payload": payload}, keep=[*df.columns, "_nan_patched"])


def flat_object_pattern(types: dict[str, str]) -> str:
    """Matches strict JSON objects without nesting or escapes whose fields ``types`` have their types.

    Objects that begin with the fields in the order of ``types``, each once, are matched quickest.
    Group n is then the value of the nth field.  In others that is group n + len(types), with the
    last value, as the last of repeated keys counts.
    """
    typed = [f'"{name}"{_SPACE}:{_SPACE}{FLAT_VALUES[kind]}' for name, kind in types.items()]
    other = f'(?!"(?:{"|".join(types)})"){_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null)'
    in_order = rf"{f'{_SPACE},{_SPACE}'.join(typed)}{_SPACE}(?:,{_SPACE}{other}{_SPACE})*+(?=\}})"
    pair = f"(?:{'|'.join([*typed, other])}){_SPACE}"
    any_order = rf'(?:{pair}(?:,{_SPACE}(?=")|(?=\}})))*+'
    return rf"\A{_SPACE}\{{{_SPACE}(?:{in_order}|{any_order})\}}{_SPACE}\z"


def attach_flat(df: DataFrame, text_column: str, types: dict[str, str]) -> DataFrame:
    """Add ``_flat`` to ``df``: the fields ``types`` (name to Spark type) of a flat object as texts.

    It is null for every other payload, valid or not, and where a field is missing or of
    another type; these need ``attach_payload``.  ``flat_field`` reads the fields.
    """
    # No payload can know the marker, so only a match begins with it.
    marker, text = uuid.uuid4().hex, F.col(text_column)
    found = "\x01".join([marker, *(f"${n}${n + len(types)}" for n in range(1, len(types) + 1))])
    parts = F.split(F.regexp_replace(text, flat_object_pattern(types), found), "\x01")
    staged = with_evaluated(df, {"_parts": F.when(F.is_valid_utf8(text), parts)})
    complete = (F.col("_parts")[0] == marker) & ~F.array_contains("_parts", "")
    return with_evaluated(staged, {"_flat": F.when(complete, F.col("_parts"))}, keep=df.columns)


def flat_field(types: dict[str, str], name: str) -> Column:
    """The field ``name`` of ``_flat`` in its type; null where ``_flat`` is."""
    text = F.col("_flat")[list(types).index(name) + 1]
    return F.substring(text, 2, 2**31 - 1) if types[name] == "string" else text.cast(types[name])


def is_object(variant: Column, text: Column) -> Column:
    """True when a parsed payload is a JSON object (false for null input)."""
    trimmed = F.ltrim(text, F.lit(JSON_WHITESPACE))
    return F.coalesce(variant.isNotNull() & trimmed.startswith("{"), F.lit(False))


def field(variant: Column, name: str) -> Column:
    """The sub-value at key ``name`` as a Variant; SQL null when the key is absent."""
    return F.variant_get(variant, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Spark's type name for a Variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<...>, ARRAY<...> or VOID (JSON null)."""
    return F.schema_of_variant(value)


def is_number_type(type_name: Column) -> Column:
    return type_name.isin(*NUMBER_TYPES) | type_name.startswith("DECIMAL")


def is_integer_type(type_name: Column) -> Column:
    return type_name.isin(*INTEGER_TYPES)


def _is_stand_in(value: Column, type_name: Column, nan_patched: Column) -> Column:
    return nan_patched & (type_name == "DOUBLE") & (
        F.try_variant_get(value, "$", "double") == F.lit(NAN_STAND_IN)
    )


def as_number(value: Column, type_name: Column, nan_patched: Column) -> Column:
    """A JSON number as a double, NaN for the token NaN; other JSON types give null."""
    return F.when(_is_stand_in(value, type_name, nan_patched), F.lit(float("nan"))).when(
        is_number_type(type_name), F.try_variant_get(value, "$", "double")
    )


def as_integer(value: Column, type_name: Column) -> Column:
    """A JSON integer as a bigint; fractions, exponents, strings and others give null."""
    return F.when(is_integer_type(type_name), F.try_variant_get(value, "$", "bigint"))


def as_boolean(value: Column, type_name: Column) -> Column:
    """A JSON boolean; every other JSON type gives null."""
    return F.when(type_name == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def as_text(value: Column, type_name: Column, nan_patched: Column) -> Column:
    """A JSON string as text, or the text of a JSON number; null for other JSON types."""
    return F.when(_is_stand_in(value, type_name, nan_patched), F.lit("NaN")).when(
        (type_name == "STRING") | is_number_type(type_name), F.try_variant_get(value, "$", "string")
    )


def number_field(variant: Column, name: str, nan_patched: Column) -> Column:
    value = field(variant, name)
    return as_number(value, json_type(value), nan_patched)


def integer_field(variant: Column, name: str) -> Column:
    value = field(variant, name)
    return as_integer(value, json_type(value))


def text_field(variant: Column, name: str, nan_patched: Column) -> Column:
    value = field(variant, name)
    return as_text(value, json_type(value), nan_patched)


def string_only_field(variant: Column, name: str) -> Column:
    """A JSON string as text; every other JSON type gives null."""
    value = field(variant, name)
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))
