"""Splits texts into terms: runs of ASCII letters, digits and all characters beyond ASCII."""

from __future__ import annotations

#: For each byte of UTF-8 text what stands for it in terms: A to Z in lower case, separators as spaces.
IN_TERMS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms(data: bytes) -> list[bytes]:
    """The terms of UTF-8 text in order, repeats included. Only A to Z are lower-cased."""
    return data.translate(IN_TERMS).split()
