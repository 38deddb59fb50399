"""DuckDB SQL versions of the value parsers, for the reference queries used to test the jobs."""


def whole(text: str) -> str:
    """Return SQL that parses a non-negative integer, yielding null if invalid."""
    is_valid = f"regexp_full_match({text}, '[0-9]{{1,10}}')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS BIGINT) END"


def count(text: str) -> str:
    """Return SQL that parses an optionally abbreviated count, yielding null if invalid."""
    is_valid = rf"regexp_full_match({text}, '[0-9]{{1,10}}(\.[0-9]+)?[千万]?')"
    return f"""CASE WHEN {is_valid} THEN CAST(trunc(
        TRY_CAST(regexp_extract({text}, '[0-9.]+') AS DOUBLE)
        * CASE right({text}, 1) WHEN '千' THEN 1000 WHEN '万' THEN 10000 ELSE 1 END
    ) AS BIGINT) END"""


def parse_strict_timestamp(text: str) -> str:
    """Return SQL that strictly parses `yyyy-MM-dd HH:mm:ss`, yielding null if invalid."""
    fmt = "'%Y-%m-%d %H:%M:%S'"
    parsed = f"try_strptime({text}, {fmt})"
    return f"CASE WHEN strftime({parsed}, {fmt}) = {text} AND {text} >= '0001' THEN {parsed} END"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"timezone('UTC', {timestamp})"


def trim_whitespace(text: str) -> str:
    """Return SQL that removes leading and trailing Unicode whitespace."""
    whitespace = r"[\s\p{Z}\x0b\x85]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def extract_first_group(text: str, pattern: str) -> str:
    """Return SQL that extracts group 1 of the first match, yielding null if nothing matches."""
    return f"regexp_extract_all({text}, '{pattern}', 1)[1]"


def decode_entities(text: str) -> str:
    """Return SQL that decodes numeric and common named HTML entities."""
    return f"""array_to_string([
        CASE
            WHEN piece LIKE '&#x%;' THEN chr(TRY_CAST('0' || piece[3:-2] AS INTEGER))
            WHEN piece LIKE '&#%;' THEN chr(TRY_CAST(piece[3:-2] AS INTEGER))
            WHEN piece = '&amp;' THEN '&' WHEN piece = '&quot;' THEN '"'
            WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
            WHEN piece = '&nbsp;' THEN chr(160) WHEN piece = '&hellip;' THEN '…'
            ELSE piece
        END FOR piece IN regexp_extract_all({text}, '&#?[0-9A-Za-z]+;|&|[^&]+')
    ], '')"""
