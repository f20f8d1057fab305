"""Splitting of raw tab-separated play log lines into the six play fields.

The rules follow a headerless TSV reader with a double-quote character:

* one trailing carriage return is dropped before anything else;
* fields are split at tabs and bound by position; missing fields are null,
  fields past the sixth are dropped and empty fields are null; nothing is
  trimmed and case is kept;
* a field that opens with a double quote runs to the next double quote, tabs
  included, and loses both quotes; without a closing quote it runs to the end
  of the line, loses the opening quote, and every later field is null;
* any other quote is plain text.

One ``regexp_extract_all`` finds the fields; each of the six is then unquoted
with plain string expressions, so the whole split is generated code in the
JVM with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six positional fields of a play log line.
PLAY_FIELDS = ("user_id", "timestamp", "artist_id", "artist_name", "track_id", "track_name")

# One field, starting at the line start or right after a tab: a quoted run
# (tabs allowed inside) plus any text up to the next tab, an unclosed quoted
# run to the end of the line, or plain text up to the next tab.
_FIELD_PATTERN = '(?<=^|\\t)("[^"]*"[^\\t]*|"[^"]*\\z|[^\\t]*)'
# Any character may follow the closing quote, line terminators included.
_CLOSED_QUOTE = '(?s)^"([^"]*)"(.*)\\z'


def strip_trailing_cr(line: Column | str) -> Column:
    """Drop exactly one carriage return at the very end of the text."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, "\\r\\z", "")


def _unquote(token: Column) -> Column:
    closed = F.regexp_extract(token, _CLOSED_QUOTE, 1)
    rest = F.regexp_extract(token, _CLOSED_QUOTE, 2)
    value = (
        F.when(~token.startswith('"'), token)
        .when(token.rlike(_CLOSED_QUOTE), F.concat(closed, rest))
        .otherwise(F.substring(token, 2, 1 << 30))
    )
    return F.when(value != "", value)


def play_line_tokens(line: Column | str) -> Column:
    """Raw field tokens of a log line (trailing CR already dropped), quotes still on."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(_FIELD_PATTERN), F.lit(1))


def play_field(tokens: Column, position: int) -> Column:
    """Field ``position`` (0-based) from ``play_line_tokens``: unquoted, empty as null, missing as null."""
    return _unquote(F.get(tokens, position))


def split_play_line(line: Column | str) -> Column:
    """Split a log line (trailing CR already dropped) into a struct of six nullable strings."""
    tokens = play_line_tokens(line)
    return F.struct(*[play_field(tokens, i).alias(name) for i, name in enumerate(PLAY_FIELDS)])
