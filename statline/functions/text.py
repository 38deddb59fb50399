"""Text cleaning and token extraction for posts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    translate,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Patterns put the literal prefix before the lookbehind, which is much faster to match.
_HASHTAG = r"#([\p{L}\p{Nd}_]++)"
_MENTION = r"@(?<!\w@)(\w++)"
_WORD = r"(\p{L}[\p{L}']+\p{L})"
_NON_PROSE = r"[#@][\p{L}\p{Nd}_]++|(?<!\S)[^\s/@]*+[/@]\S*+"

# Detection pattern for each attachment type.
_ATTACHMENT_PATTERNS = {
    "picture": r"pic\.(?<!\wpic\.)\w",
    "link": "https?://",
    "mention": _MENTION,
    "hashtag": _HASHTAG,
}


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def one_line(text: Column) -> Column:
    """Trim the text and replace each line feed with a space."""
    return replace(trim(text), lit("\n"), lit(" "))


def first_line(text: Column) -> Column:
    """Return the text before the first line feed."""
    return substring_index(text, "\n", 1)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Unlike `nullif`, this evaluates a costly input only once."""
    return get(array_remove(array(text), ""), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match, or null (not an empty string) if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def hashtags(text: Column) -> Column:
    """Extract distinct hashtags, lowercased and without the `#`."""
    return _extract_prefixed_tokens(text, "#", _HASHTAG)


def mentions(text: Column) -> Column:
    """Extract distinct mentioned handles, lowercased. Email addresses are ignored."""
    return _extract_prefixed_tokens(text, "@", _MENTION)


def detect_attachments(text: Column) -> Column:
    """Return the attachment types present, in the order picture, link, mention, hashtag."""
    detected = [
        when(text.rlike(pattern), name)
        for name, pattern in _ATTACHMENT_PATTERNS.items()
    ]
    return array_compact(array(*detected))


def words(text: Column) -> Column:
    """Extract distinct lowercased words of 3+ letters, skipping URLs, emails, mentions and tags."""
    matches = regexp_extract_all(lower(text), lit(f"{_NON_PROSE}|{_WORD}"), 1)
    return array_distinct(array_remove(matches, ""))


def _extract_prefixed_tokens(text: Column, prefix: str, pattern: str) -> Column:
    """Extract distinct lowercased tokens. Most texts lack `prefix` and skip the regex scan."""
    search_text = when(~text.contains(prefix), "").otherwise(text)
    matches = regexp_extract_all(search_text, lit(pattern), 1)
    return array_distinct(transform(matches, lambda token: lower(token)))
