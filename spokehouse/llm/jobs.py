"""Jobs that run each operator on the full tables in a data directory, with production settings.

The directory holds ``<name>.parquet`` for each table a job needs: ``documents`` (doc_id, text),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``conversations`` (conv_id, turn, role, text). The jobs return reports, with digests in place of
long texts, so that runs can be compared; the operators themselves return the texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from spokehouse.llm.conversations import format_conversations, link_quotations
from spokehouse.llm.decontamination import flag_contaminated
from spokehouse.llm.labels import in_fold
from spokehouse.llm.main_text import extract_main_text
from spokehouse.llm.near_duplicates import group_near_duplicates
from spokehouse.llm.packing import pack_pieces
from spokehouse.llm.personal_data import PII_TYPES, find_personal_data
from spokehouse.llm.quality_model import fit_quality_model, with_statistics
from spokehouse.llm.repeated_passages import remove_repeated_passages
from spokehouse.llm.repetition import check_repetition
from spokehouse.llm.tokens import tokenize_into_pieces
from spokehouse.llm.toxicity import fit_toxicity_model
from spokehouse.workspace import materialize

VOCABULARY_FILENAME = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the ``VOCABULARY_FILENAME`` path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILENAME}"
        )
    return os.path.join(directory, VOCABULARY_FILENAME)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model with a 25% holdout and score every document."""
    docs_df = _documents(spark, data_dir)
    is_held_out = in_fold("doc_id", folds=4, fold=2)
    model = fit_toxicity_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each near-duplicate cluster with its minimum id and mark that document as kept."""
    return group_near_duplicates(_documents(spark, data_dir))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, other
    FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as a transcript in reply order, with quotes removed."""
    messages_df = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(link_quotations(messages_df))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by type and list all spans, obfuscated or not."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(pii_type: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == pii_type)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the filter rules."""
    return check_repetition(_documents(spark, data_dir)).drop("text")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = flag_contaminated(_documents(spark, data_dir), benchmark_df)
    return flagged_df.select(
        "doc_id", "contaminated", size("overlaps").alias("n_items"), "overlaps"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; see ``packing_report``."""
    return packing_report(_documents(spark, data_dir))


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece with its sequence, offset and the CRC-32 of its token ids."""
    pieces_df = tokenize_into_pieces(docs, get_vocabulary_path(tokenizer_dir))
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    cleaned_df = remove_repeated_passages(_documents(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGE_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed
), counted AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS recurs
    FROM passages
), judged AS (
    SELECT doc_id, word, place,
        bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model with a 20% holdout and score every document."""
    is_held_out = in_fold("doc_id", folds=5, fold=0)
    features_df = materialize(
        with_statistics(_documents(spark, data_dir)).drop("text"), "statistics"
    )
    model = fit_quality_model(
        features_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(features_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


JOBS = (
    page_texts,
    repetition_report,
    quality_scores,
    toxicity_scores,
    near_duplicates,
    repeated_passage_report,
    contamination_report,
    personal_data_report,
    chat_transcripts,
    packed_pieces,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
