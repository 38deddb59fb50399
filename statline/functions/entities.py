"""Decode HTML character entities with native Spark SQL expressions."""

import sys
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, get, lit

_ENTITY_OR_TEXT = "[^&]+|&(?:(?:#[0-9]++|#[xX][0-9A-Fa-f]++|[0-9A-Za-z]++);?+)?+"
_SURROGATES = (0xD800, 0xDFFF)

# Code points 128 to 159 are control characters, but HTML interprets them as Windows-1252.
_WINDOWS_1252_CODES = range(0x80, 0xA0)
_WINDOWS_1252_CHARACTERS = "".join(
    unescape(f"&#{code};") for code in _WINDOWS_1252_CODES
)

# Legacy entities that do not require a semicolon, longest first.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)

# Each named entity followed by its decoded text and a space, sorted by code point so common
# entities come first. One string is much faster to ship to tasks than a 2,000-entry map.
_NAMED_ENTITY_LOOKUP = "".join(
    f"&{name}{text} "
    for name, text in sorted(html5.items(), key=lambda entity: entity[1])
    if name.endswith(";")
)

# These are SQL lambdas because they are built for every extracted field, and Spark parses one
# string much faster than Python makes the equivalent sixty Column API calls.
_DECODE_NUMERIC_ENTITY = f"""code -> CASE
    WHEN code IS NULL OR code NOT BETWEEN 1 AND {sys.maxunicode}
        OR code BETWEEN {_SURROGATES[0]} AND {_SURROGATES[1]} THEN '\N{REPLACEMENT CHARACTER}'
    WHEN code BETWEEN {_WINDOWS_1252_CODES[0]} AND {_WINDOWS_1252_CODES[-1]}
    THEN substr('{_WINDOWS_1252_CHARACTERS}', int(code) - {_WINDOWS_1252_CODES[0] - 1}, 1)
    WHEN code < 32 AND code NOT IN (9, 10, 12, 13) OR code = 127
        OR code BETWEEN {0xFDD0} AND {0xFDEF} OR code % {0x10000} >= {0xFFFE} THEN ''
    WHEN code = {0xFEFF} THEN '\N{ZERO WIDTH NO-BREAK SPACE}'
    ELSE decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32')
END"""
_DECODE_NAMED_ENTITY = """name -> if(
    name = '',
    piece,
    substring_index(
        substr(named, instr(named, name || ';') + length(name) + 1, 2), ' ', 1
    ) || if(piece = name || ';', '', substr(piece, length(name) + 1))
)"""
_DECODE_TOKEN = f"""piece -> CASE
    WHEN NOT startswith(piece, '&') THEN piece
    WHEN startswith(piece, '&#') THEN transform(
        array(try_cast(
            if(
                piece RLIKE '^&#[xX]',
                conv(left(regexp_extract(piece, '^&#[xX]0*([^;]+)'), 7), 16, 10),
                btrim(piece, '&#;')
            ) AS bigint
        )),
        {_DECODE_NUMERIC_ENTITY}
    )[0]
    ELSE transform(
        array(if(
            endswith(piece, ';') AND contains(named, piece),
            btrim(piece, ';'),
            regexp_extract(piece, '^&(?:{_LEGACY_ENTITY_NAMES})', 0)
        )),
        {_DECODE_NAMED_ENTITY}
    )[0]
END"""
_DECODE_TEXT = f"""(text, named) -> if(
    contains(text, '&'),
    array_join(transform(regexp_extract_all(text, '{_ENTITY_OR_TEXT}', 0), {_DECODE_TOKEN}), ''),
    text
)"""


def decode_entities(text: Column) -> Column:
    """Decode numeric and named entities in a single pass, exactly as `html.unescape` does."""
    args = [array(text), array(lit(_NAMED_ENTITY_LOOKUP)), expr(_DECODE_TEXT)]
    return get(call_function("zip_with", *args), 0)
