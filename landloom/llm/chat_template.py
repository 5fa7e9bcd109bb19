"""Declarative chat templates: delimiters, loss masking rules and allowed role order."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property


def _build_default_transitions() -> dict[str, dict[str, str]]:
    return {
        "opening": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    }


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine over roles, where ``transitions[state][role]`` is the next state.

    The default allows an optional system turn, then alternating user and assistant turns, ending
    with an assistant turn.
    """

    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_build_default_transitions
    )
    start: str = "opening"
    accepting: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        targets = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if unknown := {self.start, *self.accepting, *targets} - set(self.transitions):
            raise ValueError(
                f"the states {sorted(unknown)} have no entry in transitions"
            )

    def step(self, state: str, role: str) -> tuple[str, bool]:
        """Return the next state and whether ``role`` is allowed. If not, the state is unchanged."""
        next_states = self.transitions[state]
        return next_states.get(role, state), role in next_states


@dataclass(frozen=True)
class ChatTemplate:
    """A template for formatting and parsing conversation turns.

    A turn is ``turn_start``, the role, ``text_start``, the text, ``turn_end``, ``separator``.

    The three markers and the ``reserved`` strings never occur in an escaped role or text:
    ``escape`` is inserted after their first character, and a literal ``escape`` is doubled.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    roles: RoleStateMachine = field(default_factory=RoleStateMachine)

    def __post_init__(self) -> None:
        if len(self.escape) != 1:
            raise ValueError("the escape must be one character")
        for control in self.control_strings:
            if len(control) < 2 or self.escape in control:
                raise ValueError(
                    f"{control!r} is too short to escape, or holds the escape"
                )
        for marker in (self.text_start, self.turn_end):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could blend into it"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escaped(self, text: str) -> str:
        return self._needs_escape.sub(lambda match: match[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Format one turn as a list of non-empty (text, loss flag) segments."""
        is_trained = role in self.trained_roles
        segments = [
            (self.turn_start + self.escaped(role) + self.text_start, False),
            (self.escaped(text), is_trained),
            (self.turn_end, is_trained and self.train_on_turn_end),
            (self.separator, False),
        ]
        return [(segment, loss) for segment, loss in segments if segment]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the original role and text of each turn. Raise ``ValueError`` if malformed."""
        position = 0
        while position < len(formatted):
            match = self._turn.match(formatted, position)
            if not match:
                raise ValueError(f"no well-formed turn starts at character {position}")
            yield self.unescaped(match[1]), self.unescaped(match[2])
            position = match.end()

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in self.control_strings
        )
        return re.compile("|".join([re.escape(self.escape), *patterns]))

    @cached_property
    def _turn(self) -> re.Pattern:
        markers = (self.turn_start, self.text_start, self.turn_end + self.separator)
        return re.compile("(.*?)".join(map(re.escape, markers)), re.DOTALL)
