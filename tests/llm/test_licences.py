"""Test licence detection in whole files, paragraphs and sentences, and check that size pruning drops no matches."""

import itertools
import random
import re
import textwrap

import pytest

from leaguetally.llm.licence_templates import TEMPLATES
from leaguetally.llm.licences import scan_licences
from leaguetally.llm.queries import document_licences
from tests.llm.made_up import documents, generate_text


def scan_texts(spark, texts, **options) -> list[list]:
    scanned_df = scan_licences(
        documents(spark, [(None, text) for text in texts]), **options
    )
    return [row.licences for row in scanned_df.select("licences").collect()]


def test_detects_notices_and_full_licence_files(spark):
    rng = random.Random(0)
    full_mit_text = max(
        (text for licence, text in TEMPLATES if licence == "MIT"), key=len
    )
    expected = {
        "Copyright 2020 Nobody\n\n"
        + textwrap.indent(textwrap.fill(full_mit_text.upper(), 40), "# "): ["MIT"],
        f"{generate_text(rng, 40_000)}.\nThis software is distributed under the MIT licence.": [
            "MIT"
        ],
        f"{generate_text(rng, 50)}. Licensed under CC BY-SA 4.0. {generate_text(rng, 50)}": [
            "CC-BY-SA-4.0"
        ],
        "Licensed under CC BY 4.0\nLicensed under CC BY 4.0": ["CC-BY-4.0"],
        "Released under GPLv2. All rights reserved.": [
            "GPL-2.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "Licensed under the Imaginary License.": [],
        "She studied at MIT under the best of teachers, and all rights were hers.": [],
        "MIT": [],
        "": [],
        None: [],
    }
    assert [
        [match.licence for match in matches] for matches in scan_texts(spark, expected)
    ] == list(expected.values())
    assert scan_texts(spark, []) == []


def test_dice_coefficients_match_brute_force(spark):
    rng = random.Random(0)
    samples = [
        " ".join(rng.choices("bcdefg", k=rng.randrange(1, 30))) for _ in range(320)
    ]
    templates = [
        (f"L{n:02d}", text) for n, text in enumerate(samples[:20] + samples[:2])
    ]
    texts = samples[10:] * 2

    def find_best_match(text: str) -> list:
        text_bigrams, *template_bigrams = (
            set(itertools.pairwise(sample.split()))
            for sample in (text, *dict(templates).values())
        )
        scores = [
            2 * len(text_bigrams & bigrams) / max(len(text_bigrams) + len(bigrams), 1)
            for bigrams in template_bigrams
        ]
        return (
            [(templates[scores.index(max(scores))][0], pytest.approx(max(scores)))]
            if max(scores) >= 0.55
            else []
        )

    actual = [
        list(map(tuple, matches))
        for matches in scan_texts(spark, texts, templates=templates, threshold=0.55)
    ]
    assert actual == list(map(find_best_match, texts))
    assert 0.2 < sum(map(len, actual)) / len(texts) < 0.8


def test_flags_exactly_the_documents_with_notices_without_udfs_or_joins(
    spark, given_data
):
    scanned_df = document_licences(spark, str(given_data / "sf0.01"))
    results = scanned_df.join(
        spark.read.parquet(str(given_data / "sf0.01" / "documents.parquet")), "doc_id"
    ).toPandas()
    assert (
        results.licence.notna()
        == results.text.str.contains("[Ll]icense|rights reserved")
    ).all()
    assert not re.search(
        "Python|Arrow|Join", scanned_df._jdf.queryExecution().executedPlan().toString()
    )
