"""Cutting batches of texts so that the work on them needs bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

# Characters worked on at once. A longer text is worked on alone.
SLICE_CHARS = 1 << 21


def slices(texts: pd.Series, most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``most`` characters; NULL becomes an empty text."""
    part, size = [], 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
