"""Allow or block URLs using glob rules, compiled into one automaton that scans each URL in a single pass.

Rules match the canonical form of a URL: a dot, the lowercase host and the path, as in
``.www.example.org/Docs/``. The leading dot lets ``*.example.org/**`` match a host and its subdomains.
Unmatched URLs are normalised as a server would resolve them and matched again, so that ports,
percent-encoding and dot segments cannot bypass the rules.
"""

import posixpath
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit, regexp_extract

from leaguetally.llm.corpus import ascii_lower
from leaguetally.llm.globs import compile_globs, escape, find_first_matches

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

_PORT = re.compile(r":\d*\Z")


class UrlRule(NamedTuple):
    """A glob pattern for canonical URLs, its verdict and an optional name for reporting."""

    pattern: str
    verdict: str
    name: str | None = None


def build_site_rules(verdicts: Mapping[str, str]) -> list[UrlRule]:
    """Build rules for sites such as ``example.org/docs/``, matching the path prefix on the host and its subdomains.

    Rules are ordered so that the longest site takes precedence, with ties broken by input order.
    """
    rules = []
    for site in sorted(verdicts, key=len, reverse=True):
        host, _, path = site.partition("/")
        rules.append(
            UrlRule(f"*.{escape(host.lower())}/{escape(path)}**", verdicts[site], site)
        )
    return rules


def build_host_word_rules(words: Sequence[str], verdict: str = BLOCK) -> list[UrlRule]:
    """Build rules for hostname keywords delimited by dots or hyphens, so ``ads`` does not match ``roads.example``."""
    return [
        UrlRule(f"*{left}{escape(word)}{right}**", verdict)
        for word in words
        for left in ".-"
        for right in ".-"
    ]


def apply_url_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the ``rule``, ``verdict`` and ``pattern`` of its first match.

    If no rule matches, the verdict is ``default`` and ``rule`` and ``pattern`` are null. ``rule`` is also null
    if the URL only matches after `normalise_url`. A null URL, or one without ``://``, has an empty host and
    path. Rows are evaluated independently, and existing columns with these names are overwritten.
    """
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    match = _match_first_rule(concat(lit("."), "host", "path"), rules)
    return pages_df.withColumns({"host": ascii_lower(host), "path": path}).withColumns(
        {
            "rule": match["name"],
            "verdict": coalesce(match["verdict"], lit(default)),
            "pattern": match["pattern"],
        }
    )


def normalise_url(canonical_url: str) -> str:
    """Percent-decode and drop userinfo, port, trailing dot, dot segments and repeated slashes. Default path: ``/``."""
    authority, _, encoded_path = canonical_url[1:].partition("/")
    host = unquote(_PORT.sub("", authority.rpartition("@")[2])).lower().rstrip(".")
    path = "/" + unquote(encoded_path).lstrip("/")
    trailing_slash = "/" if path.endswith(("/", "/.", "/..")) else ""
    return f".{host}{posixpath.normpath(path).rstrip('/')}{trailing_slash}"


def _match_first_rule(canonical_url: Column, rules: Sequence[UrlRule]) -> Column:
    automaton = compile_globs([rule.pattern for rule in rules])
    unnamed_rules = [rule._replace(name=None) for rule in rules]
    rule_lookup = pa.array(
        map(tuple, [*rules, *unnamed_rules]),
        pa.struct(dict.fromkeys(UrlRule._fields, pa.string())),
    )

    @arrow_udf("pattern string, verdict string, name string")
    def match_urls(urls: pa.Array) -> pa.Array:
        raw_urls = urls.to_pylist()
        indices = find_first_matches(automaton, raw_urls)
        retry_urls = {
            i: url
            for i in np.flatnonzero(indices < 0)
            if (url := normalise_url(raw_urls[i])) != raw_urls[i]
        }
        retry_indices = find_first_matches(automaton, list(retry_urls.values()))
        indices[list(retry_urls)] = np.where(
            retry_indices < 0, retry_indices, retry_indices + len(rules)
        )
        return rule_lookup.take(pa.array(indices, mask=indices < 0))

    return match_urls(canonical_url)
