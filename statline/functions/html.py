"""Extract values from raw HTML with Spark's regex functions.

Spark's `xpath` functions require well-formed XML, which real pages are not. These patterns accept
attributes in any order and quoting style, skip nested elements and tolerate unclosed ones. Their
outer quantifiers are possessive to avoid backtracking and stack overflows on long pages.

Call `clean_html` once per page, split the result with `items`, then extract each item's fields.
`clean_html` scans the page tag by tag, lowercasing tag names and escaping `<` inside tags. All
other patterns can therefore start with a literal prefix, which the regex engine finds quickly.
A depth counter locates the end tags of arbitrarily nested elements.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    when,
)

from statline.functions.entities import decode_entities
from statline.functions.text import empty_to_null

# Void elements have no content. Non-nesting elements end at the next tag with the same name.
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_NON_NESTING_TAGS = {"a", "button", "h1", "p"}

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*"|'[^']*+'|[^\s>]*+)"""
_TAG_REST = rf"(?:[^>=]+|=\s*+{_ATTRIBUTE_VALUE})*+>"
_ANY_TAG = rf"</?[a-z]{_TAG_REST}"
_TEXT = r"(?:[^<]+|<(?![a-z/!]))++"
_TAG_OR_TEXT = f"{_TEXT}|{_ANY_TAG}|<[^<>]*+>?+"

# A page splits into already normalized markup, hidden markup, and tags that need normalizing.
_RAW_TEXT_TAGS = "script|style"
_PLAIN_ATTRIBUTE_VALUE = r"""(?:"[^"<]*"|'[^'<]*+'|(?!["'])[^\s<>]*+)"""
_PLAIN_TAG = (
    rf"<(?!(?:{_RAW_TEXT_TAGS}){_NAME_END})/?+[a-z][a-z0-9]*+(?![A-Z])"
    rf"(?:[^<>=]+|=\s*+{_PLAIN_ATTRIBUTE_VALUE})*+>"
)
_PLAIN_MARKUP = f"(?:[^<]+|{_PLAIN_TAG}|<(?!/?[A-Za-z]|!--))"
_HIDDEN_MARKUP = (
    r"<!--(?:[^-]++|-(?!->))*+(?:-->)?"
    rf"|(?i:<({_RAW_TEXT_TAGS}){_NAME_END}(?:{_TAG_REST})?+(?:[^<]+|<(?!/\1))*+(?:</\1[^>]*+>)?)"
)
_PAGE_PART = f"{_PLAIN_MARKUP}++|{_HIDDEN_MARKUP}|</?[A-Za-z](?:{_TAG_REST}|(?s:.*))"
_TAG_OPENING = "^</?[A-Za-z0-9]*"

# The steps below are SQL lambdas because Spark parses one string much faster than Python builds
# the equivalent expression. This one aggregates segments that each start with a tag that may open
# or close an element, summing their lengths until the first element is closed. A `</li>` counts
# only outside nested lists.
_SCAN_TO_END_TAG = """(at, piece) -> CASE
    WHEN at.chars > 0 AND at.depth = 0 THEN at
    WHEN NOT startswith(piece, '</') THEN (at.depth + 1 AS depth, at.chars + length(piece) AS chars)
    WHEN at.depth = 1 THEN (0 AS depth, at.chars AS chars)
    ELSE (at.depth - int(NOT startswith(piece, '</li')) AS depth, at.chars + length(piece) AS chars)
END"""

# Aggregates the tokens after a start tag, collecting in `own` the positions of the text nodes and
# start tags that are its direct children. `name` is the tag name of the child being skipped.
_COLLECT_OWN_POSITIONS = """(at, token) -> CASE
    WHEN at.depth < 0 THEN at
    WHEN at.depth > 0 THEN (
        at.depth + if(token.name = at.name, token.step, 0) AS depth, at.name AS name, at.own AS own
    )
    ELSE (
        token.step AS depth,
        token.name AS name,
        if(token.wanted, array_append(at.own, token.place), at.own) AS own
    )
END"""
_PARSE_TOKEN = rf"""(token, place) -> (
    place,
    regexp_extract(token, r'^</?([a-z][^\s/>]*)') AS name,
    CASE
        WHEN token RLIKE r'^</?(?:{_VOID_TAGS}){_NAME_END}' OR token NOT RLIKE '^</?[a-z]' THEN 0
        ELSE if(startswith(token, '</'), -1, 1)
    END AS step,
    {{}} AS wanted
)"""


@dataclass(frozen=True)
class ElementSelector:
    """Selects elements by tag name and at most one attribute condition."""

    tag: str
    attribute: str = "class"
    equals: str | None = None
    contains: str | None = None

    @property
    def start(self) -> str:
        """Pattern for the `<` and tag name of a matching start tag."""
        return f"<{self._name}"

    @property
    def flat(self) -> str:
        """Pattern for a matching element, up to its end tag or a nested tag of the same name."""
        return f"{self.start}{_TAG_REST}{_same_level_pattern(self.tag)}"

    @property
    def stretch(self) -> str:
        """Pattern for the markup from one matching start tag up to the next."""
        return f"{self.start}{_TAG_REST}(?:[^<]+|<(?!{self._name}))*+"

    @property
    def _name(self) -> str:
        name = self.tag + _NAME_END
        if self.equals is not None:
            value = re.escape(self.equals)
            value_pattern = rf"""(?:"{value}"|'{value}'|{value}[\s>])"""
        elif self.contains is not None:
            value_pattern = r"""(?:"[^"]*?|'[^']*?|[^\s>"']*?)""" + re.escape(
                self.contains
            )
        else:
            return name
        return f"{name}(?={_attribute_prefix_pattern(self.attribute)}{value_pattern})"


def _attribute_prefix_pattern(name: str) -> str:
    """Build a pattern for a start tag's attributes, up to the value of attribute `name`."""
    other_attribute = (
        rf"\s*+(?!(?i:{name})[\s=>])[^\s=>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    )
    return rf"(?:{other_attribute})*+\s*+(?i:{name})\s*+=\s*+"


def _excluding_tags_pattern(tag_names: str) -> str:
    """Build a pattern for a markup fragment other than a start or end tag in `tag_names`."""
    return f"[^<]+|<(?!/?(?:{tag_names}){_NAME_END})"


def _same_level_pattern(tag: str) -> str:
    """Build a pattern for markup up to the next tag that may change the nesting depth of `tag`."""
    if tag != "li":
        return f"(?:{_excluding_tags_pattern(tag)})*+"
    non_list = _excluding_tags_pattern("[ou]l|li")
    return rf"(?:{non_list}|<li(?:{non_list})*+(?:</li\s*+>)?+)*+"


def _truncate_at_end_tags(fragments: Column, selector: ElementSelector) -> Column:
    """Truncate each fragment at the end tag of the matching element it starts with."""

    def truncate(fragment: Column) -> Column:
        segments = regexp_extract_all(
            fragment, lit(f"<{_same_level_pattern(selector.tag)}"), 0
        )
        initial_state = expr("(0 AS depth, 0 AS chars)")
        state = call_function(
            "aggregate", segments, initial_state, expr(_SCAN_TO_END_TAG)
        )
        return substring(fragment, 1, state["chars"])

    return transform(fragments, truncate)


def _with_own_token_positions(
    content: Column, predicate_sql: str, callback: Callable[[Column, Column], Column]
) -> Column:
    """Tokenize `content` and pass `callback` the tokens and matching direct-child positions."""

    def scan_tokens(tokens: Column) -> Column:
        parsed = call_function(
            "transform", tokens, expr(_PARSE_TOKEN.format(predicate_sql))
        )
        initial_state = expr("(0 AS depth, '' AS name, array()::array<int> AS own)")
        state = call_function(
            "aggregate", parsed, initial_state, expr(_COLLECT_OWN_POSITIONS)
        )
        return callback(tokens, state["own"])

    return transform(
        array(regexp_extract_all(content, lit(_TAG_OR_TEXT), 0)), scan_tokens
    )[0]


def clean_html(page: Column) -> Column:
    """Blank out comments, scripts and styles, lowercase tag names and escape `<` within tags."""

    def normalize(part: Column) -> Column:
        tag_prefix = lower(regexp_extract(part, _TAG_OPENING, 0))
        rest = replace(regexp_replace(part, _TAG_OPENING, ""), lit("<"), lit("&lt;"))
        return (
            when(part.rlike(f"^{_PLAIN_MARKUP}"), part)
            .when(part.rlike(f"^(?:{_HIDDEN_MARKUP})"), "<wbr>")
            .otherwise(concat(tag_prefix, rest))
        )

    parts = regexp_extract_all(page, lit(_PAGE_PART), 0)
    return array_join(transform(parts, normalize), "")


def contains(markup: Column, selector: ElementSelector) -> Column:
    """Check whether the markup contains a matching element."""
    return markup.rlike(selector.start + _TAG_REST)


def items(markup: Column, selector: ElementSelector) -> Column:
    """Return the markup of all matching elements, in document order.

    An unclosed element ends where the next match starts, so it never includes later matches.
    """
    if selector.tag in _NON_NESTING_TAGS:
        return regexp_extract_all(markup, lit(selector.flat), 0)
    return _truncate_at_end_tags(
        regexp_extract_all(markup, lit(selector.stretch), 0), selector
    )


def first_item(markup: Column, selector: ElementSelector) -> Column:
    """Return the first result of `items`, or an empty string if there is none."""
    return first(regexp_extract(markup, selector.stretch, 0), selector)


def first(markup: Column, selector: ElementSelector) -> Column:
    """Return the markup of the first matching element, or an empty string if there is none."""
    if selector.tag in _NON_NESTING_TAGS:
        return regexp_extract(markup, selector.flat, 0)
    # The remaining markup is needed only if a nested start tag precedes the end tag.
    pattern = f"{selector.flat}(?:<(?!/)(?s:.*))?+"
    return _truncate_at_end_tags(array(regexp_extract(markup, pattern, 0)), selector)[0]


def children(parent: Column, selector: ElementSelector) -> Column:
    """Return the markup of the matching direct children of `parent`, a single element."""

    def extract_children(tokens: Column, positions: Column) -> Column:
        def extract_child(position: Column) -> Column:
            return first(
                array_join(F.slice(tokens, position + 1, size(tokens)), ""), selector
            )

        return transform(
            F.filter(positions, lambda i: tokens[i].rlike(selector.start)),
            extract_child,
        )

    content = regexp_replace(parent, rf"\A{_ANY_TAG}", "")
    return _with_own_token_positions(
        content, f"startswith(token, '<{selector.tag}')", extract_children
    )


def attribute(markup: Column, selector: ElementSelector, name: str) -> Column:
    """Return an attribute of the first matching element, or null if it is missing or empty."""
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    raw_value = regexp_extract(
        markup,
        f"{selector.start}(?:{_attribute_prefix_pattern(name)}{value_pattern})?+",
        1,
    )
    return empty_to_null(decode_entities(raw_value))


def first_text(markup: Column, selector: ElementSelector) -> Column:
    """Return the first direct text node of the first matching element, or null if there is none."""

    def extract_direct_text(content: Column) -> Column:
        text_after_children = _with_own_token_positions(
            content,
            "token NOT RLIKE '^<[a-z/!]'",
            lambda tokens, positions: get(tokens, get(positions, 0)),
        )
        return when(content.rlike("^<[a-z!]"), text_after_children).otherwise(content)

    # Text usually follows the start tag. The remaining markup is needed only if a child is first.
    pattern = f"{selector.start}{_TAG_REST}({_TEXT}|<[a-z!](?s:.*)|)"
    raw_text = transform(
        array(regexp_extract(markup, pattern, 1)), extract_direct_text
    )[0]
    return empty_to_null(decode_entities(raw_text))


def extract_all_text(markup: Column, selector: ElementSelector) -> Column:
    """Concatenate the text of all matching elements in order, without tags or separators."""
    return decode_entities(
        regexp_replace(array_join(items(markup, selector), ""), _ANY_TAG, "")
    )
