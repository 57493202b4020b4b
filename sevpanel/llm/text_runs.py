"""Words of many texts at once, as offsets and hashes in one array of bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sevpanel.llm.rolling import word_bounds, word_hashes

#: Texts are joined until they have about this many bytes.
RUN_BYTES = 1 << 21


@dataclass
class TextRun:
    """Consecutive texts in UTF-8, A-Z lower-cased, each followed by a line break."""

    first: int
    data: np.ndarray
    #: Offset of each text, and of the end.
    offsets: np.ndarray

    def words(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of the words between break bytes, and the number of the first word of each text (and of none)."""
        starts, ends = word_bounds(self.data, breaks)
        return starts, ends, word_hashes(self.data, starts, ends), np.searchsorted(starts, self.offsets)


def text_runs(texts: pa.Array) -> Iterator[TextRun]:
    """All texts of an Arrow array in order; null counts as empty."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        held.append((text or b"").lower())
        size += len(held[-1]) + 1
        if size >= RUN_BYTES:
            yield _run(held, first)
            held, size, first = [], 0, i + 1
    if held:
        yield _run(held, first)


def _run(held: list[bytes], first: int) -> TextRun:
    offsets = np.cumsum([0, *(len(t) + 1 for t in held)])
    return TextRun(first, np.frombuffer(b"\n".join([*held, b""]), np.uint8), offsets)


def break_bytes(*kept: int) -> np.ndarray:
    """Marks every byte as a break except those given."""
    out = np.ones(256, dtype=bool)
    out[list(kept)] = False
    return out


#: Words are digits, letters a to z and everything beyond ASCII.
LETTERS = break_bytes(*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100))
