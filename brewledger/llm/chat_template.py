"""Chat template for rendering conversation turns as text and parsing them back."""

import re
from typing import NamedTuple

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# For any other role, the role name goes between the first two markers.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)
CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
ROLE_BY_MARKERS = {pair: role for role, pair in ROLE_MARKERS.items()}


class Turn(NamedTuple):
    """A single conversation turn: the speaker's role and the message text."""

    role: str
    text: str


def escape(text: str) -> str:
    """Double every backslash, then insert one before the last character of every control string."""
    return CONTROL_PATTERN.sub(
        lambda match: f"{match[0][:-1]}\\{match[0][-1]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def render(turn: Turn) -> tuple[str, str, str]:
    """Return a turn's prefix, escaped text and newline-terminated suffix."""
    prefix, suffix = ROLE_MARKERS.get(turn.role) or (
        f"{CUSTOM_ROLE_MARKERS[0]}{escape(turn.role)}{CUSTOM_ROLE_MARKERS[1]}",
        CUSTOM_ROLE_MARKERS[2],
    )
    return prefix, escape(turn.text), f"{suffix}\n"


def parse(formatted_text: str) -> list[Turn]:
    """Parse formatted text into turns. Raises `ValueError` if a marker is unpaired."""
    turns, markers, parts = [], (), ()
    for marker, segment in zip(
        CONTROL_PATTERN.findall(formatted_text),
        CONTROL_PATTERN.split(formatted_text)[1:],
    ):
        markers += (marker,)
        if markers == CUSTOM_ROLE_MARKERS or markers in ROLE_BY_MARKERS:
            turns.append(Turn(ROLE_BY_MARKERS.get(markers, parts[0]), parts[-1]))
            markers, parts = (), ()
        else:
            parts += (unescape(segment),)
    if markers:
        raise ValueError(f"Unpaired marker {markers[0]}")
    return turns
