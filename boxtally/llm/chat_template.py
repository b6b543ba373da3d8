"""A chat template that serialises turns to a single string and parses them back losslessly.

    <s><<SYS>>Be brief.<</SYS>>[INST]Hello[/INST][ANSWER]Hi</s>[ROLE]tool[TEXT]42[/TEXT]

Within a text or role, control strings are escaped with a backslash after their first character,
and backslashes are doubled. Content can therefore never be mistaken for a turn delimiter.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
BEGIN = "<s>"
MARKS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
# Delimiters for all other roles; the role name follows the first one.
OTHER_MARKS = ("[ROLE]", "[TEXT]", "[/TEXT]")
# Special-token prefix used by many tokenizers.
SPECIAL_PREFIX = "<|"
CONTROL_STRINGS = (BEGIN, *sum(MARKS.values(), ()), *OTHER_MARKS, SPECIAL_PREFIX)

_NEEDS_ESCAPE = rf"(?={'|'.join(map(re.escape, CONTROL_STRINGS))}|\\)."
_TURN = re.compile(
    "|".join(
        "(.*?)".join(map(re.escape, delimiters))
        for delimiters in (*MARKS.values(), OTHER_MARKS)
    ),
    re.DOTALL,
)


def escape(text: Column) -> Column:
    """Escape all control strings and backslashes in the text."""
    return F.regexp_replace(text, _NEEDS_ESCAPE, r"$0\\")


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


def render_turn(role: Column, text: Column) -> Column:
    """Render one turn with its role's delimiters. Neither argument may be null."""
    role_tag, open_tag, close_tag = map(F.lit, OTHER_MARKS)
    rendered = F.concat(role_tag, escape(role), open_tag, escape(text), close_tag)
    for known_role, (open_tag, close_tag) in MARKS.items():
        delimited = F.concat(F.lit(open_tag), escape(text), F.lit(close_tag))
        rendered = F.when(role == known_role, delimited).otherwise(rendered)
    return rendered


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one ``(role, text)`` tuple per turn."""
    turns = []
    for match in _TURN.finditer(formatted):
        role = (*MARKS, None, match[len(MARKS) + 1])[match.lastindex - 1]
        turns.append((unescape(role), unescape(match[match.lastindex])))
    return turns
