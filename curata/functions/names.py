"""Rules that turn raw headers into column names.

Both rules work on names only, never on cell values, so they run on the driver over a
schema.  The snake rule is the one the curated tables use; the light rule is the one
the dashboard applies to any table it is given.
"""

from __future__ import annotations

from collections.abc import Iterable

# Characters the snake rule turns into '_' and characters it deletes.
SNAKE_TO_UNDERSCORE = (" ", "-", "/", ".")
SNAKE_DELETE = ("(", ")")


def snake_case(name: str) -> str:
    """Trim, lower-case, turn space, '-', '/' and '.' into '_', delete '(' and ')'.

    Other punctuation stays, runs of '_' are not collapsed and camel case is not split:
    'Student ID' gives 'student_id' and 'Q1. Feeling anxious?' gives
    'q1__feeling_anxious?'.  White space that deleting a bracket leaves at an end is
    trimmed too, so applying the rule to its own output changes nothing.
    """
    out = name.strip().lower()
    for ch in SNAKE_TO_UNDERSCORE:
        out = out.replace(ch, "_")
    for ch in SNAKE_DELETE:
        out = out.replace(ch, "")
    return out.strip()


def light_case(name: str) -> str:
    """Trim, lower-case and turn each space into '_'; nothing else changes."""
    return name.strip().lower().replace(" ", "_")


RULES = {"snake": snake_case, "light": light_case}


class NameCollisionError(ValueError):
    """Two source columns map to the same output name."""


def rename_all(names: Iterable[str], style: str = "snake") -> list[str]:
    """Apply a naming rule to every name, raising when two results coincide."""
    rule = RULES[style]
    names = list(names)
    out = [rule(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise NameCollisionError(
                f"columns {seen[new]!r} and {raw!r} both become {new!r} under the {style} rule"
            )
        seen[new] = raw
    return out


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col`` or SQL text."""
    return "`" + name.replace("`", "``") + "`"
