"""A chat template that round-trips losslessly for any turn content."""

import re
from collections.abc import Sequence
from typing import NamedTuple

# Control strings of widely used chat formats. A tokenizer may turn any of them into a special token.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "<unk>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    "<|startoftext|>",
    "<|endoftext|>",
)

_BEGIN = "<s>"
_OPEN = "<|im_start|>"
_SEPARATE = "<|im_sep|>"
_CLOSE = "<|im_end|>"
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (_OPEN, _SEPARATE, _CLOSE))), re.DOTALL
)

# Zero-width match after a control string's first character, allowing any number of backslashes before its second.
_ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
    for token in CONTROL_STRINGS
)
_CONTROL_START_PATTERN = f"([{re.escape(''.join(sorted({token[0] for token in CONTROL_STRINGS})))}])(?:{_ESCAPE_POSITION_PATTERN})"
_TO_ESCAPE = re.compile(_CONTROL_START_PATTERN)
_ESCAPED = re.compile(_CONTROL_START_PATTERN + r"\\")


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


def render(turns: Sequence[Turn]) -> str:
    """Wrap each turn in its markers, escaping control strings in roles and texts."""
    return _BEGIN + "".join(
        f"{_OPEN}{escape(role)}{_SEPARATE}{escape(text)}{_CLOSE}\n"
        for role, text in turns
    )


def parse_turns(formatted: str) -> list[Turn]:
    """Parse the output of `render` back into the original turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, even if it is already escaped."""
    return _TO_ESCAPE.sub(r"\1\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Remove the backslashes added by `escape`."""
    return _ESCAPED.sub(r"\1", text)
