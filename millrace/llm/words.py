"""Words of many texts as 64-bit hashes, computed on whole arrays instead of word by word.

The texts are laid end to end as UTF-8 bytes.  A word is read eight bytes at a time, all words at once;
the few longer than ``_LONG`` bytes are hashed one by one.  A-Z count as a-z.  Two different words share
a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np

#: Tab, newline, vertical tab, form feed, carriage return and space.
WHITE_SPACE = b"\t\n\v\f\r "
#: All of ASCII but letters and digits.
MARKS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LONG = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOWER = bytes(byte + 32 if chr(byte) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else byte for byte in range(256))
#: Keeps the first so many of eight bytes.
_FIRST = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(texts: Sequence[str | None], apart: bytes = WHITE_SPACE, shortest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and the number of words of each text.

    Words are runs of anything but the ASCII characters in ``apart``, which include the newline;
    those of fewer than ``shortest`` bytes are left out.  A null text has no words.
    """
    coded = [b"" if text is None else text.encode("utf-8", "surrogatepass") for text in texts]
    # Eight bytes more, so that eight can be read from every place.
    raw = (b"\n" + b"\n".join(coded) + b"\n" + bytes(8)).translate(_LOWER)
    between = np.frombuffer(raw.translate(bytes(byte in apart for byte in range(256))), bool)[:-8]
    edges = np.flatnonzero(between[1:] != between[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if shortest > 1:
        long_enough = ends - starts >= shortest
        starts, ends = starts[long_enough], ends[long_enough]
    sizes = ends - starts
    eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=1)
    hashes = mix((eight[starts] & _FIRST[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * _STEP)
    longer = np.flatnonzero(sizes > 8)
    for place in range(8, _LONG, 8):
        left = sizes[longer] - place
        hashes[longer] = mix(hashes[longer] * np.uint64(31) + (eight[starts[longer] + place] & _FIRST[np.minimum(left, 8)]))
        longer = longer[left > 8]
    for word in longer.tolist():
        hashes[word] = int.from_bytes(blake2b(raw[starts[word] : ends[word]], digest_size=8).digest(), "little")
    offsets = np.cumsum([1, *(len(text) + 1 for text in coded)])
    return mix(hashes), np.diff(np.searchsorted(starts, offsets))


def slices(texts: Sequence[str | None], characters: int = 1 << 21) -> Iterator[slice]:
    """Consecutive slices of the texts of about so many characters each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= characters:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
