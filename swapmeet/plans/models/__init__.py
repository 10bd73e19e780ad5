"""Models that train on rows before a cutoff date and score rows on or after it."""

from datetime import date

DEFAULT_CUTOFF = date(2024, 7, 1)
