"""Per-stage and end-to-end tests for the corpus pipeline. The email address is synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spokehouse.llm.jobs import packing_report
from spokehouse.workspace import materialize
from tests.llm.corpora import DOCUMENTS_SCHEMA, replace_random_words, random_words
from tests.support import to_multiset, column, create_df

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    clean, contaminated, pii_prefix = (random_words(rng, 100) for _ in range(3))
    word_lists = [
        clean,
        clean[:20],
        clean[:10] * 9,
        clean,
        replace_random_words(rng, clean, 1),
        contaminated,
    ]
    return [
        *map(" ".join, word_lists),
        " ".join(pii_prefix) + " ann [at] docks.example",
        None,
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, texts):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    create_df(spark, COLUMNS, rows + rows[:1]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, texts[5][100:300])]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def expected(spark, texts):
    redacted = texts[6].replace("ann [at] docks.example", "[EMAIL]")
    return to_multiset(
        packing_report(
            create_df(spark, DOCUMENTS_SCHEMA, [(0, texts[0]), (6, redacted)])
        )
    )


def test_stages_produce_expected_rows_and_preserve_schema(spark, data_dir, expected):
    extra_columns = {"kept": lit(False), "_gone": lit(1), "length": lit("long")}
    docs_df = input_df = spark.read.parquet(
        f"{data_dir}/documents.parquet"
    ).withColumns(extra_columns)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = []
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        remaining_ids.append(sorted(column(docs_df, "doc_id")))
    assert remaining_ids == [[0, 0, 3, 4, 5, 6], [0, 5, 6], [0, 6], [0, 6]]
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())
    assert to_multiset(pack(spark, docs_df, data_dir)) == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input_and_all_null_rows(spark, data_dir, stage):
    assert stage(spark, create_df(spark, COLUMNS, []), data_dir).collect() == []
    expected_count = 0 if stage is corpus_pipeline.apply_quality_rules else 1
    assert (
        len(stage(spark, create_df(spark, COLUMNS, [{}]), data_dir).collect())
        == expected_count
    )


def test_pipeline_recovers_from_executor_loss(
    spark, data_dir, expected, repeated_losses
):
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == expected
