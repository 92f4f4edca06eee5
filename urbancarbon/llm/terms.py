"""Texts as UTF-8 bytes, folded to lower-case ASCII and cut into words by byte tables, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 22


def word_table(word_bytes: bytes) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and blanks every ASCII byte outside ``word_bytes``."""
    lower = bytes(range(128)).lower()
    return bytes(b if b in word_bytes else 0x20 for b in lower) + bytes(range(128, 256))


def pieces(text: bytes, table: bytes | None = None, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """The text, translated, in pieces of about ``size`` bytes that end before a blank, so none cuts a word."""
    text = text.translate(table)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end
