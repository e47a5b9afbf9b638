"""Words of a text as UTF-8 bytes, which take less time and memory than strings."""

from __future__ import annotations

import re

import pyarrow as pa

#: Letters, digits and everything outside ASCII, in lower-cased text.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def lowered_bytes(texts: pa.Array) -> list[bytes]:
    """The texts with only A-Z lower-cased; a NULL text is empty."""
    return [(text or b"").lower() for text in texts.cast(pa.binary()).to_pylist()]
