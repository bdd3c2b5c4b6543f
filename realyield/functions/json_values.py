"""Strict parsing of JSON bodies and their fields. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?"
_EXPONENT = "[eE][+-]?[0-9]+"

_MAX_EXACT_CHARS = 38
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_NUMBER = f"[-+.0-9eE]{{1,{_MAX_EXACT_CHARS}}}+(?![-+.0-9eE])"
_UP_TO_LONG_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++|{_SHORT_NUMBER})*+)({_DIGITS}(?:{_EXPONENT})?)(?=\s*+[,\]}}])'
_ESCAPED_LONG_NUMBER = rf'\["long number","([-+.0-9eE]{{{_MAX_EXACT_CHARS + 1},}})"\]'


def _escape_long_numbers(body: Column) -> Column:
    """Replace each long number with ``["long number", "<literal>"]``, which cannot be mistaken for a string or object.

    Spark rounds numbers with more than 38 digits to a double, and rejects the whole body if one has more than 1,000.
    """
    return F.regexp_replace(body, _UP_TO_LONG_NUMBER, '$1["long number","$2"]')


def parse_with_checksum(body: Column) -> Column:
    """Wrap the body as ``[body, checksum, "ñ"]`` and parse it into a variant.

    Spark's JSON parsers stop after the first value and ignore trailing content. The checksum is the second element
    only if the body is exactly one complete value. `encoding_safe_elements` uses the non-ASCII sentinel to detect
    charset corruption.
    """
    checksum = F.xxhash64(body).cast("string")
    return F.try_parse_json(
        F.concat(
            F.lit("["), _escape_long_numbers(body), F.lit(","), checksum, F.lit(',"ñ"]')
        )
    )


def array_elements(wrapped_body: Column, body: Column, element_type: str) -> Column:
    """Return the array elements of `wrapped_body`, or null unless the body is exactly one complete JSON array.

    Elements that cannot be cast to `element_type` become null.
    """
    is_complete = F.try_variant_get(wrapped_body, "$[1]", "bigint") == F.xxhash64(body)
    return F.when(
        is_complete, F.try_variant_get(wrapped_body, "$[0]", f"array<{element_type}>")
    )


def element_json(wrapped_body: Column, index: Column) -> Column:
    """Return the array element at `index` in `wrapped_body` as a JSON string."""
    element = F.try_variant_get(
        wrapped_body,
        F.concat(F.lit("$[0]["), index.cast("string"), F.lit("]")),
        "variant",
    )
    return F.regexp_replace(F.to_json(element), _ESCAPED_LONG_NUMBER, "$1")


def encoding_safe_elements(
    wrapped_body: Column, body: Column, text_fields: Sequence[str]
) -> Column:
    """Return each element's ``json`` and `text_fields` if variant decoding corrupts strings, otherwise null.

    Spark decodes variant strings with the JVM's default charset. On an executor without a UTF-8 locale this
    silently corrupts accented characters, so the body is reparsed with ``from_json`` there.
    """

    def reparse_element(element: Column) -> Column:
        text_columns = (
            F.from_json(element, f"{name} string")[name].alias(name)
            for name in text_fields
        )
        return F.struct(element.alias("json"), *text_columns)

    is_corrupted = F.try_variant_get(wrapped_body, "$[2]", "string") != "ñ"
    return F.when(
        is_corrupted,
        F.transform(
            F.from_json(_escape_long_numbers(body), "array<string>"), reparse_element
        ),
    )


def text_value(value: Column, name: str, encoding_safe_record: Column) -> Column:
    """Return field `name` if its `value` is a JSON string, otherwise null. A plain cast would also stringify numbers."""
    return F.when(
        F.schema_of_variant(value) == "STRING",
        F.coalesce(encoding_safe_record[name], value.cast("string")),
    )


def extract_number_text(json: Column) -> Column:
    """Extract a quoted or unquoted number from a value's `json` text, as a string ready for casting.

    Quoted scientific notation is cast to double first, because a decimal cast would expand ``1e-999999999`` in full.
    """
    quoted = F.regexp_replace(json, _ESCAPED_LONG_NUMBER, '"$1"')
    unquoted = F.btrim(quoted, F.lit('"'))
    return (
        F.when(F.ascii(json).between(ord("-"), ord("9")), json)
        .when(quoted.rlike(rf'\A"{_DIGITS}"\z'), unquoted)
        .when(
            quoted.rlike(rf'\A"{_DIGITS}{_EXPONENT}"\z'),
            unquoted.try_cast("double").cast("string"),
        )
    )


def parse_date(text: Column, separator: str = "-") -> Column:
    """Parse a strict ``yyyy-MM-dd`` date with the given `separator`, returning null if it is invalid."""
    matches_format = text.rlike(
        rf"\A(?!0000)[0-9]{{4}}{separator}[0-9]{{2}}{separator}[0-9]{{2}}\z"
    )
    return F.when(
        matches_format, F.replace(text, F.lit(separator), F.lit("-")).try_cast("date")
    )
