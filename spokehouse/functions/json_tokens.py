"""Tokenize JSON of any depth and size, for the rare documents that standard parsers reject."""

import json
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_KEY_RE = re.compile(rf"{_WHITESPACE_PATTERN}({_STRING_PATTERN}){_WHITESPACE_PATTERN}:")
_VALUE_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[\[{{])"
)
_NEXT_CHAR_RE = re.compile(rf"{_WHITESPACE_PATTERN}(.?)", re.DOTALL)

_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_LONG_NUMBER_CHARS = 100


class Token(NamedTuple):
    """A scalar value or a bracket. ``key`` names the object member that it starts, if any."""

    key: str | None
    text: str
    start: int
    depth: int

    @property
    def opens(self) -> bool:
        """Whether the token starts an object or array."""
        return self.text in ("{", "[")

    @property
    def closes(self) -> bool:
        """Whether the token ends an object or array."""
        return self.text in ("}", "]")


def tokenize(text: str) -> Iterator[Token]:
    """Yield the tokens of a single JSON value, raising ``ValueError`` at the first syntax error."""
    bracket_stack, position = [], 0
    while True:
        key = None
        if bracket_stack[-1:] == ["}"]:
            key_match = _expect(_KEY_RE, text, position)
            key = json.loads(key_match[1])
            position = key_match.end()
        value = _expect(_VALUE_RE, text, position)
        token = Token(key, value[1], value.start(1), len(bracket_stack))
        position = value.end()
        yield token
        if token.opens:
            bracket_stack.append(_CLOSING_BRACKETS[token.text])
        while [(lookahead := _NEXT_CHAR_RE.match(text, position))[1]] == bracket_stack[
            -1:
        ]:
            token = Token(
                None, bracket_stack.pop(), lookahead.start(1), len(bracket_stack)
            )
            position = lookahead.end()
            yield token
        if not bracket_stack and not lookahead[1]:
            return
        if not token.opens:
            if not bracket_stack or lookahead[1] != ",":
                raise ValueError(f"Not JSON at character {position}")
            position = lookahead.end()


def only_members(text: str, names: Collection[str]) -> str:
    """Prune the document to the keys in ``names``, keeping the last value of a duplicate key.

    Very long numbers are quoted, which leaves their value unchanged when extracted as a string.
    """
    stack, skipped_depth = [(None, {})], None
    for token in tokenize(text):
        if skipped_depth is None and token.key is not None and token.key not in names:
            skipped_depth = token.depth
        if skipped_depth is not None:
            if token.depth == skipped_depth and not token.opens:
                skipped_depth = None
        elif token.opens:
            stack.append((token.key, {}))
        else:
            key, value = token.key, token.text
            if token.closes:
                key, parts = stack.pop()
                value = (
                    ("{" if value == "}" else "[") + ",".join(parts.values()) + value
                )
            elif len(value) > _LONG_NUMBER_CHARS and value[0] != '"':
                value = f'"{value}"'
            parts = stack[-1][1]
            if key is None:
                parts[len(parts)] = value
            else:
                parts[key] = f"{json.dumps(key)}:{value}"
    return stack[0][1][0]


def replace_member(text: str, name: str, replacement: str) -> str:
    """Replace the value of every member called ``name`` with the JSON text ``replacement``."""
    parts, position, replaced_depth = [], 0, None
    for token in tokenize(text):
        if replaced_depth is None and token.key == name:
            parts += [text[position : token.start], replacement]
            replaced_depth = token.depth
        if token.depth == replaced_depth and not token.opens:
            position = token.start + len(token.text)
            replaced_depth = None
    return "".join(parts) + text[position:]


def _expect(pattern: re.Pattern, text: str, position: int) -> re.Match:
    match = pattern.match(text, position)
    if not match:
        raise ValueError(f"Not JSON at character {position}")
    return match
