"""A chat template that delimits turns with special tokens and round-trips losslessly.

    <s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]Hello[/INST][ANSWER]Hi.</s>

Custom roles are rendered as ``[ROLE]name[TEXT]text[/ROLE]``. In role names and texts, backslashes are
doubled and special tokens get a backslash after their first character, so content cannot inject a turn.
"""

import re
from collections.abc import Iterable

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"

# Opening and closing tokens for the standard roles, followed by the tokens for custom roles.
ROLE_MARKERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    ROLE,
    TEXT,
    END_ROLE,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
)

_SPECIAL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    return _SPECIAL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_messages(
    messages: Iterable[tuple[str, str]], opens: bool = True
) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, text) messages, returning the text and the assistant spans as code point offsets.

    ``opens`` marks the first part of a conversation, which is prefixed with ``BOS_TOKEN``.
    """
    parts = [BOS_TOKEN if opens else ""]
    spans, offset = [], len(parts[0])
    for role, text in messages:
        opening, closing = ROLE_MARKERS.get(role) or (
            ROLE + escape(role) + TEXT,
            END_ROLE,
        )
        turn = opening + escape(text) + closing
        if role == ASSISTANT:
            spans.append((offset + len(opening), offset + len(turn) - len(closing)))
        parts.append(turn)
        offset += len(turn)
    return "".join(parts), spans


def parse_messages(rendered_text: str) -> list[tuple[str, str]]:
    """Parse text from ``render_messages`` back into (role, text) messages."""
    parts = _SPECIAL_TOKEN_PATTERN.split(rendered_text)
    messages = []
    custom_role = ""
    for token, content in zip(parts[1::2], parts[2::2]):
        if token == ROLE:
            custom_role = unescape(content)
        elif token == TEXT or token in _ROLE_BY_OPENING_MARKER:
            messages.append(
                (_ROLE_BY_OPENING_MARKER.get(token, custom_role), unescape(content))
            )
    return messages
