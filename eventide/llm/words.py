"""Splitting whole texts into words, on UTF-8 bytes.

Only A-Z are lower-cased, so a letter outside ASCII keeps its case and every
word keeps its exact bytes. Both splits run inside C code of ``bytes``.
"""

from __future__ import annotations

#: Bytes that ``bytes.split()`` cuts at: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Lower-cases A-Z, keeps 0-9, a-z and every byte of a non-ASCII character, and blanks the rest.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def space_words(text: bytes | None, lower: bool = True) -> list[bytes]:
    """Runs of characters other than ASCII white space; none for a null text."""
    if not text:
        return []
    return (text.lower() if lower else text).split()


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for a null text."""
    return text.translate(_WORD_BYTES).split() if text else []
