"""End-to-end tests for the LLM plans and the corpus pipeline."""

import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_matches_sql
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_doc_id,
    apply_random_edits,
    add_insults,
    generate_text,
    corrupt_text,
)
from thermolake.llm import expected, plans


def test_contamination_matches_reference_sql(spark, stored_tables):
    result_df = plans.benchmark_contamination(spark, stored_tables)
    assert not result_df.where("contaminated").isEmpty()
    assert_matches_sql(result_df, stored_tables, expected.BENCHMARK_CONTAMINATION_SQL)


def test_url_rule_verdicts_match_reference_sql(spark, stored_tables):
    verdicts_df = plans.url_verdicts(spark, stored_tables).drop("trust", "distrust")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_matches_sql(rule_verdicts_df, stored_tables, expected.URL_RULE_VERDICTS_SQL)


def test_shard_sizes_are_balanced(spark, stored_tables):
    shard_sizes = dict(
        plans.document_shards(spark, stored_tables)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.1 * min(shard_sizes.values())


def test_encodings_round_trip_and_match_token_counts(spark, stored_tables):
    encoded_df = plans.encoded_documents(spark, stored_tables).where("round_trips")
    counts_df = plans.document_token_counts(spark, stored_tables)
    assert collect_by_doc_id(counts_df, "n_tokens") == collect_by_doc_id(
        encoded_df, "n_tokens"
    )


@pytest.mark.parametrize(
    ("plan", "table", "label", "prediction", "folds", "fold"),
    [
        (plans.toxicity_scores, "labels", "toxic", "predicted", 5, 0),
        (plans.quality_scores, "labels", "quality", "predicted", 4, 2),
        (plans.document_languages, "documents", "lang", "lang_pred", 4, 2),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, stored_tables, tmp_path, plan, table, label, prediction, folds, fold
):
    result = plan(spark, stored_tables).orderBy("doc_id").collect()
    held_out_ids = [
        row.doc_id for row in result if zlib.crc32(b"%d" % row.doc_id) % folds == fold
    ]
    assert [row.doc_id for row in result if row.held_out] == held_out_ids
    true_labels = dict(
        plans.table(spark, stored_tables, table).select("doc_id", label).collect()
    )
    eval_rows = [row for row in result if row.held_out and row.doc_id in true_labels]
    assert sum(
        row[prediction] == true_labels[row.doc_id] for row in eval_rows
    ) >= 0.9 * len(eval_rows)

    for name in ("documents", "labels"):
        df = plans.table(spark, stored_tables, name)
        if name == table:
            wrong_label = F.lit("xx") if label == "lang" else 1 - F.col(label)
            corrupted_label = F.when(
                df.doc_id.isin(held_out_ids), wrong_label
            ).otherwise(df[label])
            df = df.withColumn(label, corrupted_label)
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    scores = collect_by_doc_id(plan(spark, str(tmp_path)), "score")
    assert scores == pytest.approx([row.score for row in result])


def write_tables(spark, output_dir, documents_df, labels, benchmark_items):
    documents_df.write.parquet(str(output_dir / "documents.parquet"))
    labels = spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT")
    labels.write.parquet(str(output_dir / "labels.parquet"))
    benchmark_items = spark.createDataFrame(
        list(enumerate(benchmark_items)), "item_id BIGINT, text STRING"
    )
    benchmark_items.write.parquet(str(output_dir / "benchmark.parquet"))


def test_each_stage_removes_only_its_target_category(spark, tmp_path):
    rng = Random(1)

    def generate_texts(count):
        return [generate_text(rng, rng.randint(100, 300)) for _ in range(count)]

    clean_texts = generate_texts(300)
    benchmark_items = [generate_text(rng, 30) for _ in range(5)]
    texts_by_category = {
        "clean": clean_texts,
        "toxicity": [add_insults(rng, text) for text in generate_texts(60)],
        "quality": [corrupt_text(rng, text) for text in generate_texts(60)],
        "near_duplicates": clean_texts[:5]
        + [apply_random_edits(rng, text, 2) for text in clean_texts[3:13]],
        "decontamination": [
            f"{text} {item}" for text, item in zip(generate_texts(5), benchmark_items)
        ],
    }
    categories = [
        category for category, texts in texts_by_category.items() for _ in texts
    ]
    labels = [
        (doc_id, int(category != "quality"), int(category == "toxicity"))
        for doc_id, category in enumerate(categories)
    ]
    docs_df = corpora.documents(
        spark, sum(texts_by_category.values(), []), kind=categories
    )
    write_tables(
        spark,
        tmp_path,
        corpora.with_clashing_columns(docs_df),
        labels[::2],
        benchmark_items,
    )

    docs_df = plans.table(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == input_df.schema
        assert sorted(docs_df.collect()) == sorted(
            input_df.where(input_df.kind != name).collect()
        )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(corpora.EDGE_CASE_ROWS, [0, 2, 3, 5, 6, 7, 8, 9]), ([], [])],
    ids=["odd", "empty"],
)
def test_full_pipeline_runs_without_valid_labels(spark, tmp_path, rows, kept):
    documents_df = corpora.with_clashing_columns(corpora.rows(spark, rows))
    write_tables(
        spark,
        tmp_path,
        documents_df,
        [(3, None, None), (None, 0, 1)],
        ["12, 345", None],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        sorted(
            row.doc_id for row in result_df.where("round_trips").drop("ids").collect()
        )
        == kept
    )
