"""Search terms of whole texts: runs of ASCII letters and digits and of all other characters outside ASCII."""

from __future__ import annotations

from collections.abc import Iterator

RUN = 4_000_000
"""Bytes of a text taken apart at a time."""
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_runs(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, A-Z in lower case, some megabytes of text at a time; none for None."""
    folded, start = (text or b"").translate(_FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + RUN)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end
