"""Chat template for delimiting the turns of a formatted conversation and parsing them back.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]What is in [IMAGE]?[/INST][ANSWER]A cat.</s>

Any other role is written as ``[ROLE]name[SAYS]text[/ROLE]``. A control string in message text is escaped by inserting a
backslash after its first character, even if it already has backslashes there. This prevents message text from
injecting a turn and keeps the escaping reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}

_ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_ROLE_END = "[/ROLE]"
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}
_CLOSING_DELIMITERS = (
    *(closing for _, closing in _ROLE_DELIMITERS.values()),
    _ROLE_END,
)

# A control string's only opening bracket is its first character, so none can form accidentally at a text boundary.
CONTROL_STRINGS = (
    BOS_TOKEN,
    *_ROLE_BY_OPENING_DELIMITER,
    *_CLOSING_DELIMITERS,
    _ROLE,
    _SAYS,
    *PLACEHOLDERS.values(),
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_ESCAPE_PATTERN = re.compile(rf"([\[<])(?=\\*(?:{_CONTROL_SUFFIXES}))")
_UNESCAPE_PATTERN = re.compile(rf"([\[<])\\(?=\\*(?:{_CONTROL_SUFFIXES}))")


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def get_role_delimiters(role: str) -> tuple[str, str]:
    """Return the opening and closing delimiters for a turn of `role`."""
    return _ROLE_DELIMITERS.get(role) or (_ROLE + escape(role) + _SAYS, _ROLE_END)


def split_at_controls(formatted_text: str) -> list[str]:
    """Split into alternating escaped text and control strings, starting and ending with (possibly empty) text."""
    return _CONTROL_PATTERN.split(formatted_text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, list[str]]]:
    """Yield each turn's role and the unescaped text before, between and after its placeholders."""
    fragments = split_at_controls(formatted_text)
    role, texts = "", []
    for text, control in zip(fragments[::2], fragments[1::2]):
        texts.append(unescape(text))
        if control in _CLOSING_DELIMITERS:
            yield role, texts
        if control not in PLACEHOLDERS.values():
            role = _ROLE_BY_OPENING_DELIMITER.get(control, texts[-1])
            texts = []
