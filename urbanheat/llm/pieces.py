"""Walks over texts of any length in pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def word_lists(text: bytes, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` (runs of anything but ASCII white space), as lists
    that each cover about ``size`` bytes; words are never cut."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def overlapping(text: bytes, size: int = PIECE_BYTES, words: int = 256) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes cut at white space, each but the
    first beginning with the last ``words`` words of the one before."""
    start = 0
    while True:
        space = _SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        piece = text[start:end]
        yield piece
        if end == len(text):
            return
        shared = len(piece) - len(piece.rsplit(None, words)[0]) if words else 0
        start = end - shared if shared < size // 2 else end


def filled(items: Iterator[tuple], size: int = PIECE_BYTES) -> Iterator[list[tuple]]:
    """``items``, whose last field is a text, in lists of about ``size`` bytes of text."""
    group, held = [], 0
    for item in items:
        group.append(item)
        held += len(item[-1])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group
