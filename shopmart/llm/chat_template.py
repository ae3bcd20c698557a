"""Chat template helpers for rendering and parsing conversation turns."""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURN_SUFFIX = f"{TURN_END}\n"


def escape(text: str) -> str:
    """Insert an extra backslash between `<` and `|` so the text cannot contain a special token."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def role_line(role: str) -> str:
    """Return the role header line, percent-encoding any special tokens or newlines in the role."""
    return f"{quote(role, safe='')}\n"


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the original role and text of each turn."""
    for turn in formatted_text.split(TURN_START)[1:]:
        role, _, text = turn.removesuffix(TURN_SUFFIX).partition("\n")
        yield unquote(role), unescape(text)
