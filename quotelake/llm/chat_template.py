"""Chat templates for rendering, parsing and escaping conversation turns, using this grammar:

    conversation = turn*
    turn         = opening text closing | named-opening role separator text named-closing

Rendered turn text never contains a control token. Tokens are escaped by replacing their first character with a numeric
entity, as in ``&#91;INST]``, which also prevents tokenizers from treating them as real control tokens.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when text is not a sequence of well-formed turns."""


class ChatTemplate:
    """Renders and parses conversation turns.

    ``role_delimiters`` maps each standard role to its opening and closing tokens. ``fallback_delimiters`` holds the
    opening, separator and closing tokens for any other role.
    """

    def __init__(
        self,
        role_delimiters: Mapping[str, tuple[str, str]],
        fallback_delimiters: tuple[str, str, str],
    ):
        self._marks = dict(role_delimiters)
        self._named = fallback_delimiters
        self._roles = {opening: role for role, (opening, _) in role_delimiters.items()}
        control_tokens = set(fallback_delimiters).union(*role_delimiters.values())
        self.controls = sorted(control_tokens, key=lambda token: (-len(token), token))
        if len({*self._roles, fallback_delimiters[0]}) <= len(
            role_delimiters
        ) or not all(re.match(r"[^&#;\d]", token) for token in control_tokens):
            raise ValueError(
                "Openings must differ, and no mark may be empty or start like part of an entity"
            )
        self._control = re.compile("|".join(map(re.escape, self.controls)))
        escapable = sorted({ord("&"), *(ord(token[0]) for token in self.controls)})
        self._entity = re.compile(f"&#({'|'.join(map(str, escapable))});")
        # Escape patterns, from least to most aggressive: control tokens, then also text that looks like an entity, then
        # every character that could start either one when combined with an adjacent delimiter.
        self._conflicts = [
            re.compile(f"(?s)(?={self._control.pattern})."),
            re.compile(f"(?s)(?={self._control.pattern}|{self._entity.pattern})."),
            re.compile("|".join(re.escape(chr(code)) for code in escapable)),
        ]

    def render(self, turn: Turn) -> str:
        """Render a turn, escaping it more aggressively until it round-trips through the parser."""
        candidate = turn
        for pattern in (*self._conflicts, None):
            if self.reads_as(rendered := self._marked(candidate), [turn]):
                return rendered
            if pattern:
                candidate = Turn(
                    *(
                        pattern.sub(lambda match: f"&#{ord(match[0])};", field)
                        for field in turn
                    )
                )
        raise ChatSyntaxError("The template's marks are ambiguous")

    def reads_as(self, rendered: str, turns: Sequence[Turn]) -> bool:
        """Check whether ``rendered`` parses to exactly ``turns``."""
        try:
            return [turn for turn, _ in self.parse(rendered)] == list(turns)
        except ChatSyntaxError:
            return False

    def parse(self, rendered: str) -> list[tuple[Turn, tuple[int, int]]]:
        """Parse ``rendered`` in a single pass into unescaped turns, each with the (start, end) offsets of its text."""
        turns, position = [], 0
        while position < len(rendered):
            opening = self._control.match(rendered, position)
            if opening and opening[0] in self._roles:
                role = self._roles[opening[0]]
                start = opening.end()
                closing = self._expect(rendered, start, self._marks[role][1])
            elif opening and opening[0] == self._named[0]:
                separator = self._expect(rendered, opening.end(), self._named[1])
                role = self.unescape(rendered[opening.end() : separator.start()])
                start = separator.end()
                closing = self._expect(rendered, start, self._named[2])
            else:
                raise ChatSyntaxError(f"No turn begins at {position}")
            turns.append(
                (
                    Turn(role, self.unescape(rendered[start : closing.start()])),
                    (start, closing.start()),
                )
            )
            position = closing.end()
        return turns

    def unescape(self, text: str) -> str:
        return self._entity.sub(lambda match: chr(int(match[1])), text)

    def _marked(self, turn: Turn) -> str:
        if turn.role in self._marks:
            opening, closing = self._marks[turn.role]
            return opening + turn.text + closing
        opening, separator, closing = self._named
        return opening + turn.role + separator + turn.text + closing

    def _expect(self, rendered: str, position: int, token: str) -> re.Match:
        match = self._control.search(rendered, position)
        if not match or match[0] != token:
            raise ChatSyntaxError(
                f"The next control string after {position} should be {token}"
            )
        return match


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    ("[ROLE]", "[SAYS]", "[/ROLE]"),
)
