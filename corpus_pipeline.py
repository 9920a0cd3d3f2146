"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve their input columns, including extra ones. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.jobs import packing_report, read_corpus_table
from spokehouse.llm.near_duplicates import drop_near_duplicates
from spokehouse.llm.personal_data import redact_personal_data
from spokehouse.llm.repetition import drop_repetitive
from spokehouse.workspace import IterationState, eager_shuffle_cleanup


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short or repetitive documents. Duplicate rows get the same outcome."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate repeated rows.

    Rows with no words or a null id are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark table. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null text yields only the end-of-text token."""
    return packing_report(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory, replacing the previous one.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState(spark, "corpus")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs, _ = state.step(stage(spark, docs, sf_dir))
    return docs
