"""Plain terms of texts: runs of letters, digits and all characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: A-Z become a-z; ASCII digits, a-z and all bytes of other characters stay; the rest becomes a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The text's terms in order, as UTF-8."""
    return text.translate(TERM_BYTES).split()


def rows_of(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Values of the named columns row by row, so that only one text at a time is held twice."""
    for batch in batches:
        found = [batch.column(c) for c in columns]
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in found)
