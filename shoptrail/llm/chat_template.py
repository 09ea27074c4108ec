"""Render arbitrary chat templates and locate each turn in the output.

A template is any function from a list of turns to a string. Turn spans are found by rendering
successively longer prefixes of the conversation. If an output does not start with the previous
one, the template has rewritten earlier turns, for example by dropping old reasoning or moving the
system prompt to the last user message. The final text then differs from what the model saw when
it responded, so no valid loss mask exists.
"""

import re
from collections.abc import Callable, Sequence
from os.path import commonprefix
from typing import NamedTuple

_ENTITY_PATTERN = "&#([0-9]{1,7});"
# Private-use character substituted for a turn's text to detect the surrounding markup.
_PROBE = "\ue000"


class Turn(NamedTuple):
    role: str
    text: str


class TurnSpan(NamedTuple):
    """Zero-based, end-exclusive code point offsets of a turn and its text in rendered output."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class RenderedConversation(NamedTuple):
    """Rendered text with either its spans or the index of the turn that rewrote earlier output."""

    text: str
    spans: list[TurnSpan]
    rewritten_at: int | None


class ChatTemplate:
    """A ``render`` function and the ``control_strings`` to escape to prevent token injection."""

    def __init__(
        self, render: Callable[[list[Turn]], str], control_strings: Sequence[str]
    ) -> None:
        self._render = render
        unsafe_pattern = "|".join([*map(re.escape, control_strings), _ENTITY_PATTERN])
        self._unsafe = re.compile(unsafe_pattern)
        self._unsafe_start = re.compile(f"(?={unsafe_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Replace the first character of each control string with an entity such as ``&#60;``.

        Existing entities are escaped the same way, so :func:`unescape` always restores the
        original. Other text is unchanged.
        """
        if not self._unsafe.search(text):
            return text
        return self._unsafe_start.sub(lambda match: f"&#{ord(match[0])};", text)

    def apply(self, turns: Sequence[Turn]) -> RenderedConversation:
        """Escape and render the turns, and compute their spans."""
        escaped = [Turn(self.escape(role), self.escape(text)) for role, text in turns]
        previous, spans = "", []
        for i, turn in enumerate(escaped):
            current = self._render(escaped[: i + 1])
            if not current.startswith(previous):
                return RenderedConversation(self._render(escaped), [], i)
            start, end = len(previous), len(current)
            probe_output = self._render([*escaped[:i], Turn(turn.role, _PROBE)])
            prefix_len, suffix_len = _markup_lengths(
                current[start:], probe_output[start:]
            )
            spans.append(
                TurnSpan(
                    turns[i].role, start, end, start + prefix_len, end - suffix_len
                )
            )
            previous = current
        return RenderedConversation(previous, spans, None)


def unescape(text: str) -> str:
    return re.sub(_ENTITY_PATTERN, lambda match: chr(int(match[1])), text)


def _markup_lengths(rendered_turn: str, probe_output: str) -> tuple[int, int]:
    """Return the lengths of the markup before and after the text of a rendered turn."""
    prefix, found, suffix = probe_output.rpartition(_PROBE)
    if not found:
        return len(rendered_turn), 0
    prefix_len = len(commonprefix([rendered_turn, prefix]))
    return prefix_len, len(
        commonprefix([rendered_turn[prefix_len:][::-1], suffix[::-1]])
    )


# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Special token prefixes of common chat models. A tokenizer would interpret them in message text.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def render_chatml(turns: list[Turn]) -> str:
    escaped = [(role.replace("\n", "&#10;"), text) for role, text in turns]
    return "".join(
        [f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in escaped]
    )


def parse_chatml(text: str) -> list[Turn]:
    """Parse a conversation rendered by :data:`CHATML` back into its original turns."""
    raw_turns = [
        turn.removesuffix(f"{TURN_END}\n") for turn in text.split(TURN_START)[1:]
    ]
    return [Turn(*map(unescape, turn.split("\n", 1))) for turn in raw_turns]


CHATML = ChatTemplate(render_chatml, CONTROL_STRINGS)
