"""Dashboard marts, analyses and live tables over a game's event log, built on PySpark."""

from ludomart.scope import DEFAULT_SCOPE, Scope

__all__ = ["DEFAULT_SCOPE", "Scope"]
