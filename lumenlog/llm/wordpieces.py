"""Cutting texts into units that byte-level BPE encodes independently.

Most words of a corpus repeat, so an encoder that remembers each word's ids does
a fraction of the work.  That is exact only where a cut cannot change the ids:
in front of a space or line break that stands alone between two words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count, repeat

import numpy as np

#: Entries one worker process keeps; words past the limit are encoded each time.
MEMORY_LIMIT = 350_000
#: Characters or bytes that are worked on at once; a longer value stands alone.
PORTION = 1 << 20


def portions(values: Sequence, size: int = PORTION) -> Iterator[Sequence]:
    """Consecutive slices of ``values`` (texts or byte strings) of about ``size`` in length,
    so that what is made of them stays small however many rows a batch has."""
    at = held = 0
    for i, value in enumerate(values):
        if i > at and held + len(value) > size:
            yield values[at:i]
            at, held = i, 0
        held += len(value)
    if at < len(values):
        yield values[at:]


def units(text: str) -> list[str] | None:
    """``text`` cut before every single space and line break, or None where white
    space runs, other white space or an outer blank make a cut unsafe.

    A unit that starts with a line break keeps it; every other unit but the first
    stands for itself with one space in front.  The first unit is given a line
    break, so that it is never mistaken for a word after a space."""
    if " ".join(text.split()) != text.replace("\n", " "):
        return None
    return ("\n" + text).replace("\n", " \n").split(" ")[1:]


def gathered(ids: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of ``words`` in a row.  ``ids`` holds those of word 0, 1, ... one after the
    other, and ``sizes`` how many each of them has."""
    own = sizes[words]
    ahead = np.cumsum(sizes)[words] - np.cumsum(own)  # from a place in the result to one in ids
    return ids[np.repeat(ahead, own) + np.arange(own.sum())]


class WordMemory:
    """Remembers the encoding of each unit, as little-endian 32-bit ids.

    ``encode_units`` gets the units not seen before and returns their ids;
    ``encode_texts`` gets the texts that can't be cut."""

    def __init__(self, encode_units: Callable[[list[str]], list[bytes]],
                 encode_texts: Callable[[list[str]], list[bytes]], limit: int = MEMORY_LIMIT):
        self.known: dict[str, int] = {}  # unit -> its number
        self.units_ids, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)
        self.encode_units, self.encode_texts, self.limit = encode_units, encode_texts, limit

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of every text; null counts as empty."""
        return [ids for some in portions([t or "" for t in texts]) for ids in self._ids(some)]

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        cut = [units(t) if t else [] for t in texts]
        whole = [i for i, us in enumerate(cut) if us is None]
        rest = dict(zip(whole, self.encode_texts([texts[i] for i in whole]))) if whole else {}
        every = list(chain.from_iterable(us for us in cut if us))
        numbers, sizes, ids = self._numbers(every)
        # The first unit of a text carries a line break of its own, one id.
        ends = np.cumsum([len(us or ()) for us in cut])
        ends = 4 * np.append(0, np.cumsum(sizes[numbers]))[np.append(0, ends)]
        line = gathered(ids, sizes, numbers).tobytes()
        return [rest[i] if us is None else line[a + 4:b]
                for i, (us, a, b) in enumerate(zip(cut, ends.tolist(), ends[1:].tolist()))]

    def _numbers(self, every: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A number for each unit, and the sizes and ids of all numbered units."""
        numbers = np.fromiter(map(self.known.get, every, repeat(-1)), np.int64, len(every))
        places = np.flatnonzero(numbers < 0)
        if not len(places):
            return numbers, self.sizes, self.units_ids
        lacking = [every[i] for i in places.tolist()]
        fresh = dict(zip(dict.fromkeys(lacking), count(len(self.known))))
        numbers[places] = np.fromiter(map(fresh.__getitem__, lacking), np.int64, len(lacking))
        found = self.encode_units(list(fresh))
        sizes = np.append(self.sizes, np.fromiter(map(len, found), np.int64, len(found)) // 4)
        ids = np.append(self.units_ids, np.frombuffer(b"".join(found), "<u4"))
        if len(self.known) + len(fresh) <= self.limit:
            self.known.update(fresh)
            self.sizes, self.units_ids = sizes, ids
        return numbers, sizes, ids
