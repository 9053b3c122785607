"""Terms of whole texts: runs of letters and digits, in which only A to Z are lower-cased.

Every character outside ASCII belongs to a term, so terms are runs of the bytes
of ``[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelhouse.llm.words import SECTION, word_hashes

#: Lower-cases A to Z and turns every byte outside terms into a space.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Terms(NamedTuple):
    """The terms of some consecutive texts."""

    first: int  #: index of the first text
    data: bytes  #: the folded texts, each followed by a space
    hashes: np.ndarray  #: a 64-bit hash of each term
    starts: np.ndarray  #: where each term begins in ``data``
    bounds: np.ndarray  #: where each text's terms begin and end among them


def terms(texts: list[str | None]) -> Iterator[Terms]:
    """The terms of all ``texts``, about one section of text at a time; a longer text comes alone."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > SECTION:
            yield _found(first, held)
            first, size, held = i, 0, []
        held.append(data)
        size += len(data) + 1
    if held:
        yield _found(first, held)


def _found(first: int, held: list[bytes]) -> Terms:
    data = b" ".join([*held, b""]).translate(FOLD)
    hashes, starts = word_hashes(data)
    ends = np.cumsum([len(x) + 1 for x in held])
    return Terms(first, data, hashes, starts, np.concatenate([[0], np.searchsorted(starts, ends)]))
