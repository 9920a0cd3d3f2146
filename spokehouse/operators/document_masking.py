"""Mask every occurrence of a member in JSON documents, leaving all other text unchanged."""

import json
import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_count, regexp_replace

from spokehouse.functions.json_tokens import replace_member
from spokehouse.functions.objects import parse_json_variant, rewrite_json_in_python
from spokehouse.operators.masking import MaskingPolicy

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_OR_WORD_PATTERN = r"[\w.+-]++"


def mask_member(
    documents: DataFrame, member: str, policy: MaskingPolicy, role: str
) -> DataFrame:
    """Replace ``body`` with a ``masked_values`` count and the ``masked_body`` visible to ``role``.

    The policy's mask applies to every object member with that name, regardless of depth or type.
    Invalid JSON cannot be masked reliably, so it is withheld and both columns are null.
    """
    other_columns = [name for name in documents.columns if name != "body"]
    if policy.allows(role):
        return documents.select(
            *other_columns,
            lit(0).alias("masked_values"),
            col("body").alias("masked_body"),
        )
    key_pattern = _key_pattern(member)
    mask = json.dumps(policy.mask)
    # A regex cannot find the end of an object or array. Fall back to Python for documents where
    # the member holds one, and for documents that Spark's parser rejects.
    can_use_regex = parse_json_variant("body").isNotNull() & ~col("body").rlike(
        key_pattern + r"[\[{]"
    )
    scalar_member_pattern = (
        f"({key_pattern})(?:{_STRING_PATTERN}|{_NUMBER_OR_WORD_PATTERN})"
    )
    regex_masked = regexp_replace("body", scalar_member_pattern, "$1" + re.escape(mask))
    python_masked = rewrite_json_in_python(
        "body", partial(replace_member, name=member, replacement=mask)
    )
    regex_df = documents.filter(can_use_regex).select(
        *other_columns, regex_masked.alias("masked_body")
    )
    fallback_df = documents.filter(~can_use_regex).select(*other_columns, python_masked)
    return regex_df.union(fallback_df).select(
        *other_columns,
        regexp_count("masked_body", lit(key_pattern)).alias("masked_values"),
        "masked_body",
    )


def _key_pattern(member: str) -> str:
    """Build a regex matching the member's key up to its value, allowing Unicode escapes in the key.

    In valid JSON, an unescaped quote before a letter always opens a string, so the pattern cannot
    match inside a string.
    """
    if not re.fullmatch(r"\w+", member, re.ASCII):
        raise ValueError(
            "A member's name must consist of ASCII letters, digits and underscores"
        )
    name_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in member)
    return rf'"(?<!\\"){name_pattern}"\s*:\s*'
