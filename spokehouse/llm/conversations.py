"""Reconstruct reply threads from quoted text and format them as transcripts without the quotes.

Uses only built-in DataFrame functions, so no Python runs on the executors. Links and reply
order are computed from hashes alone; the full texts are shuffled only at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    format_string,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.llm.quotes import (
    sentence_fingerprints,
    has_quote_marker,
    strip_quoted_lines,
    extract_quoted_passages,
)
from spokehouse.llm.reply_trees import compute_depth_first_order
from spokehouse.operators.keyed import broadcast_if_small, null_safe_join
from spokehouse.operators.sequences import SkewSafeWindow
from spokehouse.workspace import Materializer, materialize, scratch

# Format string for one transcript message; takes the role and the text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# The content columns identify a message until it is assigned an index within its conversation.
_CONTENT_COLUMNS = ["conv_id", "turn", "role", "text_hash"]
_MESSAGE_KEY = ["conv_id", "message"]


def link_quotations(messages_df: DataFrame) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to the one it replies to.

    A quoted sentence is attributed to the first message in the conversation that contains it
    unquoted, provided that message is earlier. A message's parent is the source with the most
    matched letters at the shallowest linked quote depth, with ties going to the later source.
    Without linked quotes, the parent is the previous message. Output columns include:

    - ``text``: the text with quotes removed, possibly empty;
    - ``reply_to``: the parent's turn, null for the first message;
    - ``position``: the zero-based index in depth-first reply order;
    - ``n_quotes``: the number of quoted passages, linked or not;
    - ``sources``: the depth, source turn and matched letter count of its linked quotes.

    Rows are deduplicated on the four input columns. Tied turns are ordered by role and text hash,
    and null turns sort last. Null text is treated as empty, and a null ``conv_id`` is treated as
    a regular key. Other columns are ignored.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    texts_df = messages_df.select("conv_id", "turn", "role", xxhash64(text), text)
    texts_df = texts_df.toDF(*_CONTENT_COLUMNS, "text")
    with scratch(messages_df.sparkSession, "quotations") as materializer:
        positions_df = materialize(
            _compute_reply_positions(texts_df, materializer), "placements"
        )

    # Union instead of join, so that merging in the positions reuses the numbering shuffle.
    merged_df = _merge_and_number_messages(
        texts_df.unionByName(positions_df, allowMissingColumns=True)
    )
    is_linked = isnotnull("source")
    return merged_df.select(
        "conv_id",
        coalesce("position", "message").alias("position"),
        "turn",
        "role",
        strip_quoted_lines(col("text")).alias("text"),
        when(is_linked, col("source.turn"))
        .otherwise(col("turn_before"))
        .alias("reply_to"),
        zeroifnull("n_quotes").alias("n_quotes"),
        coalesce("sources", array()).alias("sources"),
    )


def format_conversations(
    linked_df: DataFrame, template: str = CHAT_TEMPLATE, messages_per_part: int = 512
) -> DataFrame:
    """Format the output of ``link_quotations`` as transcripts in reply order.

    To bound row size, conversations longer than ``messages_per_part`` are split into multiple rows,
    numbered by ``part``. ``messages`` lists every message in the part. The ``transcript`` omits
    empty messages and renders a null role as "unknown".
    """
    part = floor(col("position") / messages_per_part).alias("part")
    message = struct("position", "turn", "reply_to", "role", "text")
    parts_df = linked_df.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        F.sum("n_quotes").alias("n_quotes"),
        count_if(size("sources") > 0).alias("n_linked"),
        sort_array(collect_list(message)).alias("messages"),
    )

    def format_message(message: Column) -> Column:
        role = coalesce(message["role"], lit("unknown"))
        text = message["text"]
        return when(text != "", format_string(template, role, text))

    return parts_df.withColumn(
        "transcript", array_join(transform("messages", format_message), "")
    )


def _merge_and_number_messages(df: DataFrame) -> DataFrame:
    """Merge to one row per message and assign a zero-based index within each conversation.

    Rows for the same message must agree on all non-null values.
    """
    agg_exprs = [
        any_value(name, True).alias(name) for name in df.drop(*_CONTENT_COLUMNS).columns
    ]
    window = SkewSafeWindow(
        _CONTENT_COLUMNS[:1],
        _CONTENT_COLUMNS[1:],
        running_sums={"message": lit(1)},
        previous_values={"turn_before": col("turn")},
    )
    numbered_df = window.over(
        df, lambda rows_df: rows_df.groupBy(*_CONTENT_COLUMNS).agg(*agg_exprs)
    )
    return numbered_df.withColumn("message", col("message") - 1)


def _compute_reply_positions(
    texts_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Compute links and positions for all messages in conversations that contain a quote."""
    conv_ids_df = (
        texts_df.filter(has_quote_marker(col("text"))).select("conv_id").distinct()
    )
    conv_ids_df = broadcast_if_small(materializer(conv_ids_df, "quoting-conversations"))
    hashed_df = materializer(
        _merge_and_number_messages(
            _fingerprint_messages(
                null_safe_join(texts_df, conv_ids_df, ["conv_id"], "left_semi")
            )
        ),
        "hashed",
    )
    linked_df = _with_parent(
        hashed_df, materializer(_find_quote_sources(hashed_df), "links")
    )
    order_df = compute_depth_first_order(linked_df.select(*_MESSAGE_KEY, "parent"))
    positions_df = null_safe_join(linked_df, order_df, _MESSAGE_KEY, "left").withColumn(
        "n_quotes", size("quotes")
    )
    return positions_df.select(
        *_CONTENT_COLUMNS, "position", "source", "sources", "n_quotes"
    )


def _fingerprint_messages(texts_df: DataFrame) -> DataFrame:
    """Replace each text with fingerprints of its unquoted sentences (``own``) and ``quotes``."""

    def fingerprint_quote(quote: Column) -> Column:
        return struct(
            quote["depth"].alias("depth"),
            sentence_fingerprints(quote["text"]).alias("parts"),
        )

    return texts_df.select(
        *_CONTENT_COLUMNS,
        sentence_fingerprints(strip_quoted_lines(col("text"))).alias("own"),
        transform(extract_quoted_passages(col("text")), fingerprint_quote).alias(
            "quotes"
        ),
    )


def _find_quote_sources(hashed_df: DataFrame) -> DataFrame:
    """Return all ``sources`` and the parent ``source`` for each message with a linked quote."""
    quotes_df = hashed_df.select(*_MESSAGE_KEY, inline("quotes"))
    quotes_df = quotes_df.select(*_MESSAGE_KEY, "depth", inline("parts"))
    # Keep only each sentence's first occurrence, so common sentences do not fan out the join.
    originals_df = (
        hashed_df.select(*_MESSAGE_KEY, "turn", inline("own"))
        .groupBy("conv_id", "hash")
        .agg(
            F.min("message").alias("original"), min_by("turn", "message").alias("turn")
        )
    )
    matches_df = (
        null_safe_join(quotes_df, originals_df, ["conv_id", "hash"])
        .filter(col("original") < col("message"))
        .groupBy(*_MESSAGE_KEY, "depth", "original", "turn")
        .agg(F.sum("weight").alias("letters"))
    )
    ranking_key = struct(-col("depth"), "letters", "original")
    return matches_df.groupBy(*_MESSAGE_KEY).agg(
        max_by(struct("original", "turn"), ranking_key).alias("source"),
        sort_array(collect_list(struct("depth", "turn", "letters"))).alias("sources"),
    )


def _with_parent(hashed_df: DataFrame, links_df: DataFrame) -> DataFrame:
    previous_message = when(col("message") > 0, col("message") - 1)
    linked_df = null_safe_join(hashed_df, links_df, _MESSAGE_KEY, "left")
    return linked_df.withColumn("parent", coalesce("source.original", previous_message))
