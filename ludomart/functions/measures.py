"""Shared definitions of game metrics and predicates over the typed event columns."""

from __future__ import annotations

from ludomart.functions import quoted

NO_HEROINE = "_none"

IS_PAYMENT = "event_name = 'payment_completed'"

# A null or misspelled result does not count as a win.
IS_WIN = "result <=> 'win'"

# The distinct heroines in a battle_start event; may be empty.
TEAM = "coalesce(array_except(heroines, array(NULL)), array())"

# Registration is step -1; a tutorial step number is the last sequence of digits between two underscores.
TUTORIAL_STEP = r"IF(event_name = 'registered', -1, try_cast(regexp_extract(step, r'(?s)\A.*_([0-9]+)_', 1) AS INT))"


def money_sum(amount: str) -> str:
    """Return an aggregate for the exact decimal sum of ``amount``, defaulting to 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38,4))"


# Aggregate that sums the amounts of completed payments.
REVENUE = money_sum(f"IF({IS_PAYMENT}, amount, NULL)")


def is_event_in(*event_names: str) -> str:
    """Return a predicate that matches events with any of the given names."""
    return f"event_name IN ({', '.join(map(quoted, event_names))})"


def count_of(event_name: str) -> str:
    """Return an aggregate that counts events named exactly ``event_name``."""
    return f"count_if(event_name = {quoted(event_name)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null if the denominator is zero or null."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def team_or_placeholder(team: str) -> str:
    """Replace an empty team with the placeholder heroine so that its battle is not dropped."""
    return f"IF(size({team}) = 0, array({quoted(NO_HEROINE)}), {team})"


def sums(*columns: str) -> dict[str, str]:
    """Return a sum aggregate for each column, keyed by column name."""
    return {column: f"sum(`{column}`)" for column in columns}
