"""Split texts into the pieces that byte-level BPE vocabularies encode one by one.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

computed for a whole batch with array operations: pieces are runs of letters,
numbers, other characters or white space, where a run takes over a space
before it and an apostrophe takes a short ending after it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle

from proxlex.llm.words import mix, powers, ragged, worker_cache

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]
BLOCK_CHARS = 1 << 18
SLOT_BITS = 20
KNOWN_IDS = 1 << 22


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    cache = worker_cache()
    if "kinds" not in cache:
        kinds = np.full(0x110000, OTHER, dtype=np.uint8)
        points = np.arange(0x110000, dtype="<u4")
        points[0xD800:0xE000] = 0x21  # surrogates are no characters
        every = points.tobytes().decode("utf-32-le")
        for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
            for run in regex.finditer(pattern, every):
                kinds[run.start():run.end()] = kind
        kinds[WHITE_SPACE] = SPACE
        cache["kinds"] = kinds
    return cache["kinds"]


def piece_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts ``codes[bounds[i]:bounds[i + 1]]`` begin; they leave no gaps."""
    size = len(codes)
    kind = np.append(character_kinds()[codes], SPACE)
    text_start = np.zeros(size + 1, dtype=bool)
    text_start[bounds] = True
    start = text_start.copy()
    start[1:size] |= kind[1:size] != kind[:size - 1]
    # the last white space before other characters is a piece, or joins them if it is a space
    last = np.flatnonzero((kind[:size - 1] == SPACE) & (kind[1:size] != SPACE)
                          & ~text_start[1:size]) if size else np.zeros(0, dtype=np.int64)
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False
    # an apostrophe that begins a piece takes s, t, m, d, re, ve or ll after it
    mark = np.flatnonzero((codes == 0x27) & start[:size])
    ahead = np.concatenate([codes, np.zeros(3, dtype=codes.dtype)])
    border = np.concatenate([text_start, np.ones(3, dtype=bool)])
    mark = mark[~border[mark + 1]]
    one = np.isin(ahead[mark + 1], [ord(c) for c in "stmd"])
    a, b = ahead[mark + 1], ahead[mark + 2]
    two = ~border[mark + 2] & (((b == ord("e")) & np.isin(a, [ord("r"), ord("v")]))
                               | ((a == ord("l")) & (b == ord("l"))))
    start[mark[one | two] + 1] = False
    start[mark[one] + 2] = True
    start[mark[two] + 2] = False
    start[np.minimum(mark[two] + 3, size)] = True
    return np.flatnonzero(start[:size])


_BREAK = regex.compile(r"\S\K\s")


def _blocks(texts: list[str]):
    """Groups of texts of about BLOCK_CHARS characters; a longer text is cut where pieces must end.

    A white space after another character always begins a piece, whatever
    follows it.
    """
    group, size, first = [], 0, 0
    for i, text in enumerate(texts):
        while len(text) > BLOCK_CHARS:
            cut = _BREAK.search(text, BLOCK_CHARS - 1)
            if not cut:
                break
            yield first, [*group, text[:cut.start()]]
            group, size, first, text = [], 0, i, text[cut.start():]
        group.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield first, group
            group, size, first = [], 0, i + 1
    if group:
        yield first, group


class KnownPieces:
    """Token ids of pieces that were met before, found by the hash of a piece.

    A piece stands in one of three slots of a table of fixed size.  One that
    finds all three taken is not kept.
    """

    def __init__(self):
        self.names = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.begin = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.length = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.int32)

    @staticmethod
    def _slot(names: np.ndarray, choice: int) -> np.ndarray:
        return (names >> np.uint64(choice * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each piece begin and how many they are, and which pieces are not known."""
        begin, length = np.zeros((2, len(names)), dtype=np.int64)
        left = np.arange(len(names))
        for choice in range(3):
            at = self._slot(names[left], choice)
            hit = self.names[at] == names[left]
            begin[left[hit]], length[left[hit]] = self.begin[at[hit]], self.length[at[hit]]
            left = left[~hit]
        return begin, length, left

    def keep(self, names: np.ndarray, begin: np.ndarray, length: np.ndarray) -> None:
        """Remember different pieces whose ids have been added."""
        left = np.arange(len(names))
        for choice in range(3):
            at = self._slot(names[left], choice)
            free = self.names[at] == 0
            self.names[at[free]] = names[left[free]]
            won = self.names[at] == names[left]
            self.begin[at[won]], self.length[at[won]] = begin[left[won]], length[left[won]]
            left = left[~won]


def encode_texts(texts: list[str | None], encode: Callable[[list[str]], list[list[int]]],
                 cache_name: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text, one after another, and each text's bounds.

    ``encode`` gets every distinct piece of a block that is not known yet.  The
    ids of pieces, most frequent ones among them, are kept under ``cache_name``
    for as long as the worker lives.
    """
    cache = worker_cache()
    if cache_name not in cache:
        cache[cache_name] = KnownPieces()
    known = cache[cache_name]
    parts, counts = [], np.zeros(len(texts), dtype=np.int64)
    for first, group in _blocks([t or "" for t in texts]):
        joined = "".join(group)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in group])])
        starts = piece_starts(codes, bounds)
        if not len(starts):
            continue
        power, inverse = powers(len(codes))
        total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * power[:len(codes)], out=total[1:])
        ends = np.append(starts[1:], len(codes))
        names = mix((total[ends] - total[starts]) * inverse[starts])
        begin, length, left = known.find(names)
        ids = known.ids
        if len(left):
            new, at, which = np.unique(names[left], return_index=True, return_inverse=True)
            found = encode([joined[a:b] for a, b in zip(starts[left[at]].tolist(), ends[left[at]].tolist())])
            size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            place = len(ids) + np.cumsum(size) - size
            ids = np.append(ids, np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(size.sum())))
            begin[left], length[left] = place[which], size[which]
            if len(ids) <= KNOWN_IDS:
                known.ids = ids
                known.keep(new, place, size)
        parts.append(ids[ragged(begin, length)])
        of_piece = np.concatenate([[0], np.cumsum(length)])
        own = of_piece[np.searchsorted(starts, bounds)]
        np.add.at(counts, np.arange(first, first + len(group)), np.diff(own))
    return (np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32),
            np.concatenate([[0], np.cumsum(counts)]))
