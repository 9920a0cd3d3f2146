"""Tests that every document operator handles empty input, edge cases and column name conflicts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spokehouse.llm.conversations import format_conversations, link_quotations
from spokehouse.llm.decontamination import drop_contaminated, flag_contaminated
from spokehouse.llm.jobs import packing_report
from spokehouse.llm.main_text import extract_main_text
from spokehouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from spokehouse.llm.personal_data import find_personal_data, redact_personal_data
from spokehouse.llm.quality_model import fit_quality_model, with_statistics
from spokehouse.llm.repeated_passages import remove_repeated_passages
from spokehouse.llm.repetition import check_repetition, drop_repetitive
from spokehouse.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_words
from tests.support import to_multiset, create_df

# The operators' output and intermediate column names, plus two names that need escaping.
CONFLICTING_COLUMNS = """id ID2 size digest buckets bucket component component_id KEPT n_words key_id key_text
    _fields _found _single _copy _gone stretches overlaps contaminated spans changed statistics
    label score predicted length offset piece message position tie a.b `""".split()


def make_labels(docs):
    label = (col("doc_id") % 2).cast("int")
    return docs.select("doc_id", label.alias("toxic"), label.alias("quality"))


def make_benchmark(docs):
    return docs.filter("doc_id = 100").select(col("doc_id").alias("item_id"), "text")


def as_messages(docs):
    doc_id = col("doc_id")
    return docs.withColumns(
        {"conv_id": doc_id % 2, "turn": doc_id, "role": doc_id.cast("string")}
    )


def quality_scores(docs):
    docs_with_stats = with_statistics(docs)
    scored = fit_quality_model(docs_with_stats, make_labels(docs)).score(
        docs_with_stats
    )
    return scored.withColumn("score", F.round("score", 6))


OPERATORS = {
    "toxicity": lambda docs: fit_toxicity_model(docs, make_labels(docs))
    .score(docs)
    .drop("score"),
    "quality": quality_scores,
    "group_near_duplicates": group_near_duplicates,
    "drop_near_duplicates": drop_near_duplicates,
    "conversations": lambda docs: format_conversations(
        link_quotations(as_messages(docs))
    ),
    "main_text": lambda docs: extract_main_text(docs, html_column="text"),
    "find_personal_data": find_personal_data,
    "redact_personal_data": redact_personal_data,
    "check_repetition": check_repetition,
    "drop_repetitive": drop_repetitive,
    "flag_contaminated": lambda docs: flag_contaminated(docs, make_benchmark(docs)),
    "drop_contaminated": lambda docs: drop_contaminated(docs, make_benchmark(docs)),
    "packing": packing_report,
    "repeated_passages": remove_repeated_passages,
}


def try_inputs(spark, operator):
    text = " ".join(random_words(random.Random(1), 80))
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, text), (100, text)]
    rows += [(101, text + " x")] * 2
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    baseline = operator(docs)
    with_conflicts = operator(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
    assert (
        to_multiset(with_conflicts.select(baseline.columns))
        == to_multiset(baseline)
        != {}
    )
    passthrough = with_conflicts.drop(*baseline.columns)
    assert {value for row in passthrough.collect() for value in row} <= {"extra"}

    empty_result = operator(create_df(spark, DOCUMENTS_SCHEMA, []))
    assert (empty_result.dtypes, empty_result.collect()) == (baseline.dtypes, [])


@pytest.fixture(scope="module")
def trials(spark):
    """Run the operator checks concurrently, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(try_inputs, spark.newSession(), operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_column_conflicts_and_empty_input(trials, name):
    trials[name].result()
