"""Page filtering with URL allow and block rules.

Site rules take precedence and are matched literally. A URL that matches no site rule is
canonicalized and matched against glob patterns. Both rule types are compiled into bit-parallel
automata that are serialized with the tasks, so URLs are evaluated map-side, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from statline.llm.columns import sanitize_text
from statline.llm.globs import GlobAutomaton, escape
from statline.shipping import ship_package

ALLOW, BLOCK = "allow", "block"


class SiteRule(NamedTuple):
    """Allows or blocks URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


class GlobRule(NamedTuple):
    """Allows or blocks URLs whose canonical form `host/path?query` matches a glob pattern."""

    verdict: str
    pattern: str


# Hostname keywords that indicate gambling, adult, pharma, advertising and spam sites.
_BLOCKED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino*",
    "pills",
    "poker",
    "porn*",
    "spam",
    "viagra",
    "xxx",
)
# Directories and file types that contain no prose.
_BLOCKED_FOLDERS = ("cart", "cgi-bin", "checkout", "login", "wp-admin")
_BLOCKED_FILE_TYPES = ("apk", "css", "exe", "gif", "jpg", "mp3", "mp4", "png", "zip")

DEFAULT_GLOBS = tuple(
    GlobRule(BLOCK, template.format(word))
    for words, templates in [
        (_BLOCKED_HOST_WORDS, ("{}[.-]*/**", "*[.-]{}[.-]*/**")),
        (_BLOCKED_FOLDERS, ("**/{}", "**/{}[/?]**")),
        (_BLOCKED_FILE_TYPES, ("*/**.{}", r"*/**.{}\?**")),
    ]
    for word in words
    for template in templates
)

_URL_PARTS_PATTERN = r"(?s)://(?P<host>[^/?#]*)(?P<path>[^?#]*)(?P<query>[^#]*)"
_USER_OR_PORT = re.compile(r"^.*@|:[0-9]*\Z", re.DOTALL)
_VERDICT_FIELDS = ("host", "path", "rule", "verdict", "canonical_url", "pattern")


def evaluate_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = DEFAULT_GLOBS,
) -> DataFrame:
    """Return `page_id` and the fields of `apply_url_rules` for each row of `pages`.

    Null ids and duplicate rows are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    ship_package(pages.sparkSession)
    evaluated = pages.select(
        "page_id", apply_url_rules(col("url"), site_rules, glob_rules).alias("found")
    )
    return evaluated.select("page_id", "found.*")


def filter_allowed_pages(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = DEFAULT_GLOBS,
) -> DataFrame:
    """Return the rows of `pages` whose `url` is allowed, preserving all columns."""
    ship_package(pages.sparkSession)
    return pages.filter(
        apply_url_rules(col("url"), site_rules, glob_rules)["verdict"] == ALLOW
    )


def apply_url_rules(
    url: Column, site_rules: Sequence[SiteRule], glob_rules: Sequence[GlobRule]
) -> Column:
    """Return a struct of `host`, `path`, `rule`, `verdict`, `canonical_url` and `pattern`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the
    path continues to the next `?` or `#`. The longest matching site rule sets the verdict and is
    returned as `rule`. If none matches, the first match in `glob_rules` sets it and is returned as
    `pattern`. Other URLs are allowed, except null URLs and those with no host, which are blocked.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in (*site_rules, *glob_rules)):
        raise ValueError(f"a verdict is either {ALLOW!r} or {BLOCK!r}")
    if any(not rule.path.startswith("/") for rule in site_rules):
        raise ValueError("the path of a site rule starts with a slash")

    # Block rules take precedence over allow rules of the same length.
    site_rules = sorted(
        site_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
    )
    site_prefixes = [rule.host.lower() + rule.path for rule in site_rules]
    site_automaton = GlobAutomaton(
        [
            f"{subdomain}{escape(prefix)}**"
            for prefix in site_prefixes
            for subdomain in ("", "*.")
        ]
    )
    glob_rules = [GlobRule(BLOCK, "/**"), *glob_rules]
    glob_automaton = GlobAutomaton([rule.pattern for rule in glob_rules])

    @arrow_udf(", ".join(f"{name} string" for name in _VERDICT_FIELDS))
    def evaluate_batch(urls: pa.Array) -> pa.Array:
        parts = pc.extract_regex(urls.cast(pa.string()), _URL_PARTS_PATTERN)
        host, path, query = (part.fill_null("") for part in parts.flatten())
        host = pc.ascii_lower(host)
        site_indices = (
            site_automaton.first_match(pc.binary_join_element_wise(host, path, "")) // 2
        )
        raw_parts = zip(
            host.to_pylist(), path.to_pylist(), query.to_pylist(), strict=True
        )
        canonical = pa.array(
            [canonical_url(*url_parts) for url_parts in raw_parts], pa.string()
        )
        glob_indices = np.where(
            site_indices < 0, glob_automaton.first_match(canonical), -1
        )
        verdict = pc.coalesce(
            _take_or_null([rule.verdict for rule in site_rules], site_indices),
            _take_or_null([rule.verdict for rule in glob_rules], glob_indices),
            ALLOW,
        )
        pattern = _take_or_null([rule.pattern for rule in glob_rules], glob_indices)
        fields = [
            host,
            path,
            _take_or_null(site_prefixes, site_indices),
            verdict,
            canonical,
            pattern,
        ]
        return pa.StructArray.from_arrays(fields, _VERDICT_FIELDS)

    return evaluate_batch(sanitize_text(url))


def canonical_url(host: str, path: str, query: str) -> str:
    """Canonicalize a URL so that equivalent forms cannot bypass a pattern.

    Lowercases the URL, decodes percent-escapes, and removes user info, the port, trailing dots in
    the host, repeated slashes and dot segments.
    """
    segments: list[str] = []
    raw_segments = unquote(path).split("/")
    for segment in raw_segments:
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    if raw_segments[-1] in ("", ".", ".."):
        segments.append("")
    hostname = unquote(_USER_OR_PORT.sub("", host)).rstrip(".")
    return f"{hostname}/{'/'.join(segments)}{unquote(query)}".lower()


def _take_or_null(values: Sequence[str], indices: np.ndarray) -> pa.Array:
    return pa.array(values, pa.string()).take(pa.array(indices, mask=indices < 0))
