"""Column helpers: date and time parts, calendar labels and exact rounding."""

from . import exact, labels, timeparts

__all__ = ["exact", "labels", "timeparts"]
