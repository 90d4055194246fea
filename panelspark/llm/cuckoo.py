"""A cuckoo filter: a compact set of keys that also forgets keys.

A key is kept as a 16-bit fingerprint in one of two buckets of four slots.  The
second bucket follows from the first and the fingerprint, so fingerprints can
make room for others.  A key that was inserted is always found; another key is
taken for one of them about once in 5,000 times.
"""

from __future__ import annotations

SLOTS = 4
# Share of the slots that may be in use; above, inserting becomes slow.
MOST_FULL = 0.8
MOVES = 500


def slots_for(keys: int) -> int:
    """Slots of a filter with room for so many keys and half as many more."""
    slots = 2 * SLOTS
    while slots * MOST_FULL < 1.5 * keys:
        slots *= 2
    return slots


class CuckooFilter:
    """Keys are rows of two unsigned 64-bit numbers that are spread evenly.

    Should the keys not find room, the filter keeps no slots and from then on
    takes every key for an inserted one.
    """

    def __init__(self, table):
        import numpy as np

        self.table = np.array(table, np.uint16).reshape(-1, SLOTS)

    def _found(self, keys):
        import numpy as np

        mark = (keys[:, 1] >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        return mark, (keys[:, 0] & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, bucket, mark):
        return bucket ^ (mark.astype("int64") * 0x5BD1E995 >> 8 & len(self.table) - 1)

    def contains(self, keys):
        import numpy as np

        if not len(self.table):
            return np.ones(len(keys), bool)
        mark, bucket = self._found(keys)
        return ((self.table[bucket] == mark[:, None]) | (self.table[self._other(bucket, mark)] == mark[:, None])).any(axis=1)

    def insert(self, keys) -> None:
        """Insert keys that are not in the filter."""
        import numpy as np

        if not len(self.table):
            return
        mark, bucket = self._found(keys)
        for move in range(MOVES):
            if not len(mark):
                return
            # One fingerprint per bucket at a time; the others try their other one.
            at, first = np.unique(bucket, return_index=True)
            slots = self.table[at]
            free = slots == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), move % SLOTS)
            out = slots[np.arange(len(at)), slot]
            self.table[at, slot] = mark[first]
            waits = np.ones(len(mark), bool)
            waits[first] = False
            mark = np.concatenate([mark[waits], out[out != 0]])
            bucket = self._other(np.concatenate([bucket[waits], at[out != 0]]), mark)
        self.table = self.table[:0]

    def delete(self, keys) -> None:
        """Take out keys, all of which must have been inserted."""
        import numpy as np

        if not len(self.table):
            return
        mark, bucket = self._found(keys)
        bucket = np.minimum(bucket, self._other(bucket, mark))
        while len(mark):
            # Equal fingerprints in the same buckets go one after the other.
            _, first = np.unique(bucket << 16 | mark, return_index=True)
            m, b = mark[first], bucket[first]
            here = (self.table[b] == m[:, None]).any(axis=1)
            b = np.where(here, b, self._other(b, m))
            # Two fingerprints of one bucket are in different slots.
            self.table[b, (self.table[b] == m[:, None]).argmax(axis=1)] = 0
            left = np.ones(len(mark), bool)
            left[first] = False
            mark, bucket = mark[left], bucket[left]

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        import numpy as np

        return cls(np.frombuffer(data, np.uint16))

    @classmethod
    def empty(cls, slots: int) -> CuckooFilter:
        import numpy as np

        return cls(np.zeros(slots, np.uint16))
