"""Document fingerprints that notice reordering: order min-hash in column expressions.

A text is read as overlapping pairs of words, repeats numbered. The pairs fall into bins by
hash; of each bin the two smallest are kept, in the order in which the text has them, and hashed
together. Moving, inserting or replacing words changes bins in proportion to the edit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 64
KEPT = 2
_PLACE_BITS = 24
_HASH_BITS = 33


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text: up to BINS space-separated hexadecimal slots.

    Equal texts have equal fingerprints; null, empty and blank texts have an empty one. Words are
    what white space leaves; the last word also counts alone, so that one word is enough.
    Beyond 16 million words the order of two pairs is no longer told apart.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return _let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _let(
        F.sort_array(F.transform(hashes, lambda word, place: _packed(F.xxhash64(word, F.get(hashes, place + 1)), place))),
        lambda pairs: _let(
            F.sort_array(F.transform(pairs, lambda pair, i: _numbered(pairs, pair, i))),
            lambda pairs: _let(F.filter(pairs, lambda pair, i: (i < KEPT) | (_bin(F.get(pairs, i - KEPT)) != _bin(pair))),
                               lambda kept: F.array_join(F.array_compact(
                                   F.transform(kept, lambda pair, i: _slot(kept, pair, i))), " ")))))


def likeness(one: Column, other: Column) -> Column:
    """Share of slots that two fingerprints have in common, from 0 to 1; 1 for two empty ones."""
    one, other = F.split(one, " "), F.split(other, " ")
    return F.size(F.array_intersect(one, other)) / F.greatest(F.size(one), F.size(other))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _packed(pair: Column, place: Column) -> Column:
    """Bin and hash of a word pair, then its place, in one number: repeats sort by place."""
    return F.shiftleft(F.shiftrightunsigned(pair, _PLACE_BITS + 1), _PLACE_BITS) + F.least(place, F.lit((1 << _PLACE_BITS) - 1))


def _numbered(pairs: Column, pair: Column, i: Column) -> Column:
    """Entry i of the sorted pairs, hashed anew with its occurrence number unless it is a pair's first.

    Equal pairs stand together, so the number of equal ones before an entry is found by halving steps.
    """
    own = F.shiftright(pair, _PLACE_BITS)

    def same(back: Column) -> Column:
        return F.shiftright(F.get(pairs, i - back), _PLACE_BITS) == own

    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(_PLACE_BITS + 1))))
    before = F.aggregate(steps, F.lit(0), lambda found, step: F.when(same(found + step), found + step).otherwise(found))
    return (F.when(same(F.lit(1)), _packed(F.xxhash64(own, before), pair.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))))
            .otherwise(pair))


def _bin(pair: Column) -> Column:
    return F.shiftright(pair, _PLACE_BITS + _HASH_BITS)


def _slot(kept: Column, first: Column, i: Column) -> Column:
    """The slot that starts at entry i: null unless it is the first of its bin."""
    def ordered(second):
        a, b = F.shiftright(first, _PLACE_BITS), F.shiftright(second, _PLACE_BITS)
        mask = F.lit((1 << _PLACE_BITS) - 1)
        in_order = first.bitwiseAND(mask) <= second.bitwiseAND(mask)
        return (F.when(_bin(first) != _bin(second), F.xxhash64(a))
                .when(in_order, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a)))
    second = F.coalesce(F.get(kept, i + 1), F.lit(-1).cast("long"))
    digits = F.hex(F.shiftleft(_bin(first), 16) + ordered(second).bitwiseAND(F.lit(0xFFFF)))
    return F.when((i == 0) | (_bin(F.get(kept, i - 1)) != _bin(first)), digits)
