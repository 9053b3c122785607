"""Vectorised hashing of the words of whole texts.

A word is a run of bytes outside ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

SECTION = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
BYTE_VALUES[IS_SPACE] = 0
_POWERS: list[np.ndarray] = []


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, up to one section."""
    if not _POWERS:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        for base in (BASE, inverse):
            x = np.full(SECTION + 1, base, np.uint64)
            x[0] = 1
            _POWERS.append(np.cumprod(x, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


def _sections(data: bytes) -> Iterator[tuple[int, bytes]]:
    """``data`` in sections of at most ``SECTION`` bytes cut before white space; a longer word comes alone."""
    at = 0
    while at < len(data):
        end = min(at + SECTION, len(data))
        if end < len(data) and not IS_SPACE[data[end]]:
            spaces = np.flatnonzero(IS_SPACE[np.frombuffer(data, np.uint8, end - at, at)])
            if len(spaces) and spaces[-1]:
                end = at + int(spaces[-1])
            elif len(spaces):
                at, end = at + 1, at + 1
            else:
                while end < len(data) and not IS_SPACE[data[end]]:
                    end += 1
        yield at, data[at:end]
        at = end


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the first byte of every word of ``data``."""
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    up, down = _powers()
    for at, section in _sections(data):
        if not section:
            continue
        if len(section) > SECTION:
            hashes.append(np.frombuffer(hashlib.blake2b(section, digest_size=8).digest(), np.uint64))
            starts.append(np.array([at]))
            continue
        raw = np.frombuffer(section, np.uint8)
        word = ~IS_SPACE[raw]
        first = word.copy()
        first[1:] &= ~word[:-1]
        begin = np.flatnonzero(first)
        if len(begin):
            sums = np.add.reduceat(BYTE_VALUES[raw] * up[: len(raw)], begin)
            hashes.append(mix(sums * down[begin]))
            starts.append(begin + at)
    return np.concatenate(hashes), np.concatenate(starts)


def batches(texts: list[str | None], lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of many texts, about one section of text at a time.

    Yields the index of the first text, the hashes of the words of this and the
    following texts, and where each text's words begin and end among them.
    With ``lower``, A to Z count as a to z.
    """
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > SECTION:
            yield _hashed(first, held, lower)
            first, size, held = i, 0, []
        held.append(data)
        size += len(data) + 1
    if held:
        yield _hashed(first, held, lower)


def _hashed(first: int, held: list[bytes], lower: bool) -> tuple[int, np.ndarray, np.ndarray]:
    data = b"\n".join(held)
    hashes, starts = word_hashes(data.lower() if lower else data)
    ends = np.cumsum([len(x) + 1 for x in held])
    return first, hashes, np.concatenate([[0], np.searchsorted(starts, ends)])


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, by its first word."""
    done, out = 0, None
    block, size = hashes, 1
    left = length
    while left:
        if left & 1:
            part = block[done:]
            if out is None:
                out = part
            else:
                n = len(part)
                out = out[:n] + part * np.uint64(pow(int(STEP), done, 1 << 64))
            done += size
        left >>= 1
        if left:
            block = block[: max(0, len(block) - size)] + block[size:] * np.uint64(pow(int(STEP), size, 1 << 64))
            size *= 2
    return mix(out)
