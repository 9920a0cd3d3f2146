"""Schema discovery for JSON documents whose keys are not known in advance."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.json_tokens import tokenize

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_TYPE_BY_FIRST_CHAR = {
    "{": dict,
    "[": list,
    '"': str,
    "t": bool,
    "f": bool,
    "n": type(None),
}

# The total length of a document's paths grows quadratically with nesting depth.
_MAX_PATH_CHARACTERS = 2**28


def profile_json_paths(documents: DataFrame, body_column: str = "body") -> DataFrame:
    """Count values and documents for each path and JSON type, skipping invalid documents.

    Paths look like ``$.trips[].userDetails.userName``. Spark has no expression for recursive
    traversal, so each task traverses its documents once in Python and only the counts are shuffled.
    The job fails if a document is so deeply nested that its paths would not fit in task memory.
    """
    partial_counts = (
        documents.select(body_column)
        .dropna()
        .mapInArrow(
            _count_paths,
            "path string, json_type string, value_count bigint, doc_count bigint",
        )
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("value_count").alias("value_count"), F.sum("doc_count").alias("doc_count")
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(
        parse_int=float, parse_constant=_reject_non_json_constant
    )
    for batch in batches:
        value_counts, doc_counts = Counter(), Counter()
        for text in batch.column(0).to_pylist():
            try:
                typed_paths = _extract_paths(decoder.decode(text))
            except RecursionError:
                typed_paths = _extract_paths_from_tokens(text)
            except ValueError:
                continue
            value_counts.update(typed_paths)
            doc_counts.update(set(typed_paths))
        if value_counts:
            yield pa.record_batch(
                {
                    "path": [
                        path.encode(errors="replace").decode()
                        for path, _ in value_counts
                    ],
                    "json_type": [
                        _JSON_TYPES[value_type] for _, value_type in value_counts
                    ],
                    "value_count": list(value_counts.values()),
                    "doc_count": [doc_counts[key] for key in value_counts],
                }
            )


def _extract_paths(document: object) -> list[tuple[str, type]]:
    typed_paths, stack = [], [("$", document)]
    while stack:
        path, value = stack.pop()
        typed_paths.append((path, type(value)))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return typed_paths


def _extract_paths_from_tokens(text: str) -> list[tuple[str, type]]:
    try:
        value_tokens = [token for token in tokenize(text) if not token.closes]
    except ValueError:
        return []
    typed_paths, parent_paths, total_chars = [], [], 0
    for token in value_tokens:
        segment = "[]" if token.key is None else f".{token.key}"
        path = parent_paths[token.depth - 1] + segment if token.depth else "$"
        parent_paths[token.depth :] = [path]
        typed_paths.append((path, _TYPE_BY_FIRST_CHAR.get(token.text[0], float)))
        total_chars += len(path)
        if total_chars > _MAX_PATH_CHARACTERS:
            raise MemoryError(
                f"A valid JSON document is too deep to list its paths: {text[:200]}"
            )
    return typed_paths


def _reject_non_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
