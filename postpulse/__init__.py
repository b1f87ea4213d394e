"""Measure how much a set of topics is discussed in a stream of social-media posts."""

from postpulse.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
