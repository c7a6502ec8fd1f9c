"""Test the glob automaton against regular expressions, and URL rules against hand-written cases."""

import random
import re

import pytest

from leaguetally.llm import globs
from leaguetally.llm.globs import compile_globs, escape, find_first_matches
from leaguetally.llm.queries import SITE_VERDICTS
from leaguetally.llm.url_filter import (
    build_host_word_rules,
    apply_url_rules,
    normalise_url,
    build_site_rules,
)
from tests.helpers import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

GLOB_TO_REGEX = {
    "**": ".*",
    "*a": "[^/]*a",
    "*/": "[^/]*/",
    "?": "[^/]",
    r"\*": r"\*",
    "a": "a",
    "é": "é",
    "/": "/",
}


def test_globs_match_regexes_across_many_state_words(monkeypatch):
    monkeypatch.setattr(globs, "STATE_WORDS_PER_BATCH", 5_000)
    rng = random.Random(0)
    patterns = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randrange(4, 10)) for _ in range(150)
    ] + [[]]
    texts = [
        "".join(rng.choices("aaé/*⚓\n", k=rng.randrange(14))) for _ in range(2_000)
    ]
    automaton = compile_globs(["".join(parts) for parts in patterns])
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, parts)), re.DOTALL)
        for parts in patterns
    ]
    expected = [
        next(
            (index for index, regex in enumerate(regexes) if regex.fullmatch(text)), -1
        )
        for text in texts
    ]
    assert len(automaton.start) > 10 and len(set(expected)) > 30
    assert find_first_matches(automaton, texts).tolist() == expected


def test_escaped_pattern_spanning_state_words_matches_literally():
    text = r"a*b?c\d" * 40
    automaton = compile_globs([escape(text)])
    assert find_first_matches(
        automaton, [text, text[:-1], text.replace("?", "x")]
    ).tolist() == [0, -1, -1]


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 30_000
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://anexample.net/en/", "anexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "block"),
        ("http://planet/x.net/", "planet", "/x.net/", None, "allow"),
        (
            "http://É.example.com/de/\n",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("http://big-ads.example.com/", "big-ads.example.com", "/", None, "block"),
        ("http://ads.example.org/fr/", "ads.example.org", "/fr/", "org/fr/", "allow"),
        (
            "http://roads.example.com/-ads-",
            "roads.example.com",
            "/-ads-",
            None,
            "allow",
        ),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *((url, "", "", None, "allow") for url in ("example.net/", "", None, None)),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    )
    result_df = apply_url_rules(
        pages_df, [*build_site_rules(SITE_VERDICTS), *build_host_word_rules(["ads"])]
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert apply_url_rules(pages_df.limit(0), build_site_rules(SITE_VERDICTS)).isEmpty()
    assert_same_rows(
        apply_url_rules(pages_df.limit(1), [], "block").select("rule", "verdict"),
        [(None, "block")],
    )


@pytest.mark.parametrize(
    "spelt, expected",
    [
        (".a.org", ".a.org/"),
        (".a.org/B/", ".a.org/B/"),
        (".guest@a.org.:80//b/./c/../%44", ".a.org/b/D"),
        (".%41.org/../../b/c/%2e%2e", ".a.org/b/"),
        (".[::1]:/100%", ".[::1]/100%"),
    ],
)
def test_normalise_url_returns_canonical_form(spelt, expected):
    assert normalise_url(spelt) == expected


def test_non_canonical_urls_do_not_bypass_rules(spark):
    blocked_urls = [
        "example.com:443/de/",
        "guest@example.com./de/",
        "example.com/%64e/",
        "example.com//x/../de/a",
    ]
    expected = [
        *(
            (f"https://{url}", None, "block", "*.example.com/de/**")
            for url in blocked_urls
        ),
        ("https://example.net:443/en/", None, "allow", "*.example.net/en/**"),
        ("https://example.com@other.com/de/", None, "allow", None),
        ("https://example.com:443/de/../es/", None, "allow", None),
    ]
    result_df = apply_url_rules(
        spark.createDataFrame([row[:1] for row in expected], "url string"),
        build_site_rules(SITE_VERDICTS),
    )
    assert_same_rows(result_df.select("url", "rule", "verdict", "pattern"), expected)
