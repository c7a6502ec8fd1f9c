"""Test that each pipeline stage drops exactly the documents injected to trigger it."""

import random

import corpus_pipeline
from tests.llm.made_up import documents, apply_random_edits, generate_text, with_insults


def write_tables(
    spark,
    data_dir,
    rows: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = enumerate(["aa", "bb"] * 100)
    clean_rows = [
        (doc_id, generate_text(rng, 100, lang), lang, rng.choice(["x", "y", None]))
        for doc_id, lang in languages
    ]
    clean_rows += [
        clean_rows[9],
        (None, generate_text(rng, 100), None, "x"),
        (200, generate_text(rng, 20_000), "aa", "x"),
    ]
    question = generate_text(rng, 25)
    dropped_by_stage = {
        "language_id": [(300, None), (301, ""), (302, "404 ---")],
        # The insult is made up for the test.
        "toxicity": [
            (doc_id, with_insults(rng, generate_text(rng, 100), ["zorp", "Z0RP"]))
            for doc_id in range(400, 420)
        ],
        "near_duplicates": [
            (500, clean_rows[0][1]),
            (501, apply_random_edits(rng, clean_rows[2][1], 1)),
        ],
        "decontamination": [(600, f"{generate_text(rng, 80)} {question}")],
    }
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    labels = [(doc_id, 0) for doc_id in range(200)] + [
        (doc_id, 1) for doc_id in range(400, 415)
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, question)])
    mixed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    for stage, dropped_rows in dropped_by_stage.items():
        rows = [row for row in rows if row not in dropped_rows]
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.columns == documents(spark, []).columns
        assert sorted(str(row.doc_id) for row in stage_df.collect()) == sorted(
            str(row[0]) for row in rows
        )
    num_words = sum(len(row.text.split()) for row in mixed_df.collect())
    assert 1.2 < num_words / sum(len(row[1].split()) for row in clean_rows) < 1.8


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
