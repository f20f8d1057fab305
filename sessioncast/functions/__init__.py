"""Column expressions shared by the operators."""

from sessioncast.functions.times import (
    ISO_INSTANT_PATTERN,
    epoch_seconds,
    epoch_seconds_of_ntz,
    parse_iso_instant,
    time_text_format,
    utc_date_of_seconds,
)
from sessioncast.functions.lines import PLAY_FIELDS, play_field, play_line_tokens, split_play_line, strip_trailing_cr
from sessioncast.functions.numbers import parse_count

__all__ = [
    "ISO_INSTANT_PATTERN",
    "PLAY_FIELDS",
    "epoch_seconds",
    "epoch_seconds_of_ntz",
    "parse_count",
    "parse_iso_instant",
    "play_field",
    "play_line_tokens",
    "split_play_line",
    "strip_trailing_cr",
    "time_text_format",
    "utc_date_of_seconds",
]
