"""Words of whole texts as UTF-8 bytes: runs of ASCII letters, digits and all non-ASCII characters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Byte by byte: A-Z become lower case, other ASCII characters than letters and digits blanks, the rest stays.
CLEANED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


def words_of(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of each text of a column, with A-Z in lower case; null has none."""
    for text in texts.cast(pa.binary()):
        yield (text.as_py() or b"").translate(CLEANED).split()
