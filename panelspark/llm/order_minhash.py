"""Order-sensitive fingerprints of texts.

A text is the set of its k-word sequences, each numbered by occurrence so that
repeats count.  Hashing spreads them over ``SKETCHES`` groups.  Each group
keeps its two smallest members and hashes them in text order.  Two texts agree
on a group when they share those sequences in the same order, so the share of
agreeing groups falls with both changed and moved text, as edit distance does.

All of it is array expressions over one row: no shuffle, and work in
proportion to the text's length but for two sorts of plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.llm.expressions import let, words_of

WORDS_PER_SEQUENCE = 3
_GROUP_BITS = 6
SKETCHES = 1 << _GROUP_BITS
# A packed number holds a hash in its upper bits and a position below.  Past
# 2^24 words positions start again at 0, which blurs only the order.
_POSITION_BITS = 24
_POSITION = (1 << _POSITION_BITS) - 1


def _pack(hashed: Column, at: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, _POSITION_BITS), _POSITION_BITS).bitwiseOR(at)


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _group(packed: Column) -> Column:
    return F.shiftright(packed, 64 - _GROUP_BITS)


def _starts_run(items: Column, x: Column, i: Column, key, back: int = 1) -> Column:
    """Whether no element ``back`` places earlier has the same key."""
    return ~key(x).eqNullSafe(key(F.get(items, i - back)))


def _numbered(packed: Column) -> Column:
    """Sorted sequences, with later occurrences of one rehashed together with
    their number."""
    def renumbered(repeats: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(repeats) - 1),
                          lambda i: _starts_run(repeats, F.get(repeats, i), i, _hash))
        return let(starts, lambda s: F.flatten(F.transform(s, lambda start, k: F.transform(
            F.slice(repeats, start + 1, F.coalesce(F.get(s, k + 1), F.size(repeats)) - start),
            lambda x, number: _pack(F.xxhash64(_hash(x), number), x.bitwiseAND(F.lit(_POSITION)))))))

    repeats = F.filter(packed, lambda x, i: _hash(x) == _hash(F.get(packed, i - 1)))
    return let(repeats, lambda r: F.when(F.size(r) == 0, packed).otherwise(
        F.sort_array(F.concat(F.array_except(packed, r), renumbered(r)))))


def _tuples(smallest: Column) -> Column:
    """One number per group: the group above a 32-bit hash of its members in
    text order."""
    def tuple_at(x: Column, i: Column) -> Column:
        following = F.get(smallest, i + 1)
        paired = F.coalesce(_group(following) == _group(x), F.lit(False))
        in_order = x.bitwiseAND(F.lit(_POSITION)) <= following.bitwiseAND(F.lit(_POSITION))
        value = F.when(~paired, F.xxhash64(_hash(x))).when(in_order, F.xxhash64(_hash(x), _hash(following))) \
            .otherwise(F.xxhash64(_hash(following), _hash(x)))
        first = _starts_run(smallest, x, i, _group)
        return F.when(first, F.shiftleft(_group(x) + SKETCHES // 2, 32).bitwiseOR(value.bitwiseAND(F.lit(0xFFFFFFFF))))

    return F.array_compact(F.transform(smallest, tuple_at))


def signature(text: Column) -> Column:
    """Signature of a text as a sorted array, one number per group in use.

    A text with fewer words than a sequence takes is one sequence.  A NULL,
    empty or blank text has an empty signature.
    """
    k = WORDS_PER_SEQUENCE

    def sequences(words: Column) -> Column:
        return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.least(F.size(words), F.lit(1)))),
                           lambda w, i: _pack(F.xxhash64(w, *[F.get(words, i + j) for j in range(1, k)]),
                                              i.cast("long").bitwiseAND(F.lit(_POSITION))))

    def two_smallest(packed: Column) -> Column:
        return F.filter(packed, lambda x, i: _starts_run(packed, x, i, _group, back=2))

    def signed(packed: Column) -> Column:
        smallest = let(let(F.sort_array(packed), _numbered), two_smallest)
        return F.when(F.size(packed) > 0, let(smallest, _tuples)).otherwise(F.array().cast("array<bigint>"))

    return let(let(words_of(F.coalesce(text, F.lit(""))), sequences), signed)


def as_text(signed: Column) -> Column:
    """A signature as a string; equal texts give equal strings."""
    return F.array_join(F.transform(signed, lambda x: F.lower(F.hex(x))), "-")


def likeness(a: Column, b: Column) -> Column:
    """Share of the groups in use on which two signatures agree, 0 to 1.  Two
    empty signatures are alike."""
    groups = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)), F.transform(b, lambda x: F.shiftright(x, 32))))
    return F.when(groups > 0, F.size(F.array_intersect(a, b)) / groups).otherwise(1.0)
