"""A chat template that validates its output with a render/parse round trip.

    conversation := begin turn*
    turn         := opening(role) content closing(role)
                  | opening(other) content separator content closing(other)

Content never contains a delimiter. Each turn is first rendered unescaped, then retried with
stricter escaping until it parses back to the original. Ordinary text is therefore unchanged, while
a delimiter inside a message is escaped (e.g. ``&#60;/s>``) and cannot inject a turn.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# The opening and closing delimiter of each role.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Delimiters for any other role. The role name goes between the first two.
FALLBACK_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point offsets of its escaped text in the rendered conversation."""

    turn: Turn
    start: int
    end: int


class ChatTemplate:
    """Renderer and parser for a chat format defined by its delimiters."""

    def __init__(
        self,
        begin: str = "<s>",
        role_marks: Mapping[str, tuple[str, str]] = ROLE_DELIMITERS,
        other_marks: tuple[str, str, str] = FALLBACK_DELIMITERS,
    ):
        self.begin = begin
        self._role_marks = dict(role_marks)
        self._other_marks = other_marks
        self._roles = {pair: role for role, pair in role_marks.items()}
        delimiters = {
            begin,
            *other_marks,
            *(token for pair in self._roles for token in pair),
        }
        any_delimiter = "|".join(
            map(re.escape, sorted(delimiters, key=len, reverse=True))
        )
        first_chars = sorted({"&", *(delimiter[0] for delimiter in delimiters)})
        char_ref = f"&#({'|'.join(str(ord(char)) for char in first_chars)});"

        self._control = re.compile(f"({any_delimiter})")
        self._reference = re.compile(char_ref)
        # Escape levels: nothing, the first character of each delimiter or character reference,
        # and every character that could start one.
        levels = (
            "(?!)",
            f"(?={any_delimiter}|{char_ref}).",
            "|".join(map(re.escape, first_chars)),
        )
        self._levels = [re.compile(level, re.DOTALL) for level in levels]

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return the rendered text, without ``begin``, and the parsed turns used to validate it."""
        text = "".join(map(self._render_turn, turns))
        parsed = self.parse(text)
        if [item.turn for item in parsed] != list(turns):
            raise ValueError("the template's control strings run into each other")
        return text, parsed

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse a conversation or its continuation, raising ``ValueError`` if malformed."""
        position = len(self.begin) if text.startswith(self.begin) else 0
        parsed, matches = [], []
        for match in self._control.finditer(text, position):
            matches.append(match)
            delimiters = tuple(m[0] for m in matches)
            if matches[0].start() != position or len(matches) > len(self._other_marks):
                break
            if delimiters in self._roles or delimiters == self._other_marks:
                start, end = matches[-2].end(), match.start()
                role = self._roles.get(delimiters)
                if role is None:
                    role = self.unescape(text[matches[0].end() : matches[1].start()])
                parsed.append(
                    ParsedTurn(Turn(role, self.unescape(text[start:end])), start, end)
                )
                position, matches = match.end(), []
        if position != len(text):
            raise ValueError(f"no complete turn starts at character {position}")
        return parsed

    def unescape(self, content: str) -> str:
        """Decode the escaped characters in a turn's content."""
        return self._reference.sub(lambda match: chr(int(match[1])), content)

    def _render_turn(self, turn: Turn) -> str:
        for level in self._levels:
            role, text = (
                level.sub(lambda match: f"&#{ord(match[0])};", part) for part in turn
            )
            if turn.role in self._role_marks:
                rendered = text.join(self._role_marks[turn.role])
            else:
                opening, separator, closing = self._other_marks
                rendered = f"{opening}{role}{separator}{text}{closing}"
            if self._reads_back(rendered, turn):
                return rendered
        raise ValueError("the template's control strings cannot be escaped")

    def _reads_back(self, rendered: str, turn: Turn) -> bool:
        try:
            return [item.turn for item in self.parse(rendered)] == [turn]
        except ValueError:
            return False
