"""Compact fingerprints of texts that tell how much two texts have in common.

One-permutation MinHash: every word shingle is hashed once. The leading bits of
a hash choose one of ``BINS`` bins, and each bin keeps its smallest hash. A bin
without any takes the value of a bin that has one. Each empty bin ranks the
others in a random order of its own and takes the first that is filled
(optimal densification), so two texts fill an empty bin alike as far as their
filled bins agree. Of every bin only the lowest ``BITS`` bits are stored.

Texts agree in a bin as often as their shingles overlap, and by chance in one
case of ``2**BITS`` otherwise. ``likeness`` takes that chance out again. Its
standard error is about 0.05 for texts that share half of their shingles.

All steps are Spark expressions, so they run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
BITS = 4
BIN_SHIFT = 64 - (BINS - 1).bit_length()
LOW = (1 << BITS) - 1
PROBES = 6
PER_LONG = 64 // BITS
SPACE = r"[\x20\x09-\x0D]+"
# The lowest bit of every stored value in a long.
LOWEST_BITS = sum(1 << BITS * i for i in range(PER_LONG))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    def hashed(words: Column) -> Column:
        # Past the last word there is null, which leaves a hash as it is.
        runs = F.arrays_zip(words, *[F.slice(words, i + 1, F.size(words)) for i in range(1, shingle_words)])
        whole = F.slice(runs, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(whole, lambda run: F.xxhash64(run))).otherwise(F.array(F.xxhash64(F.lit(""))))

    return _with(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), ""), hashed)


def _bin(value: Column) -> Column:
    # Shifted with its sign, so the bins have the order of the hashes.
    return F.shiftright(value, BIN_SHIFT).cast("int") + BINS // 2


def _smallest_of_bins(ordered: Column) -> Column:
    # The hashes of a bin differ from each other in their lower bits only.
    return F.filter(ordered, lambda x, i: (i == 0) | (x.bitwiseXOR(F.get(ordered, i - 1)) >= 1 << BIN_SHIFT)
                    | (x.bitwiseXOR(F.get(ordered, i - 1)) < 0))


def _probes() -> list[list[int]]:
    """For each bin the first bins that it asks for a value while it is empty."""
    order = np.random.default_rng(11)
    return [order.integers(0, BINS, BINS).tolist() for _ in range(PROBES)]


def _all_bins(smallest: Column) -> Column:
    """The low bits of all bins in order, from the smallest hashes of the filled ones."""
    def filled(own: Column) -> Column:
        def borrowed(empty: Column, value: Column) -> Column:
            # Hashed with the place it is for, so that few shared or differing values don't decide all bits.
            return F.xxhash64(value, empty).bitwiseAND(F.lit(LOW))

        def asked(empty: Column, bin: Column) -> Column:
            return F.when(F.map_contains_key(own, bin), borrowed(empty, F.try_element_at(own, bin)))

        def ranked(empty: Column) -> Column:
            ranks = F.transform(smallest, lambda x: F.xxhash64(empty, _bin(x)).bitwiseAND(F.lit(~LOW)).bitwiseOR(borrowed(empty, x)))
            return F.array_min(ranks).bitwiseAND(F.lit(LOW))

        probes = [F.array(*map(F.lit, probe)) for probe in _probes()]
        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.coalesce(
            F.try_element_at(own, i).bitwiseAND(F.lit(LOW)), *[asked(i, F.get(probe, i)) for probe in probes], ranked(i)))

    complete = F.transform(smallest, lambda x: x.bitwiseAND(F.lit(LOW)))
    by_bin = F.map_from_arrays(F.transform(smallest, _bin), smallest)
    return F.when(F.size(smallest) == BINS, complete).otherwise(_with(by_bin, filled))


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """The fingerprint of a text, an array of ``BINS * BITS // 64`` bigints.

    Words are separated by ASCII white space and count as they stand. A text
    with fewer than ``shingle_words`` words is one shingle, and so is a null,
    empty or blank text: these are alike, and unlike any text with words.
    """
    smallest = _with(F.sort_array(_shingle_hashes(text, shingle_words)), _smallest_of_bins)

    def packed(values: Column) -> Column:
        return F.array(*[
            F.aggregate(F.slice(values, at + 1, PER_LONG), F.lit(0).cast("bigint"),
                        lambda long, v: F.shiftleft(long, BITS).bitwiseOR(v))
            for at in range(0, BINS, PER_LONG)])

    return _with(_with(smallest, _all_bins), packed)


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits, ``BITS`` bits of one bin after another."""
    return F.array_join(F.transform(prints, lambda long: F.lower(F.lpad(F.hex(long), 16, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimate from two fingerprints which share of all their shingles two texts have in common, from 0 to 1."""
    def differing(i: int) -> Column:
        bits = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        any_bit = bits
        for shift in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(any_bit.bitwiseAND(F.lit(LOWEST_BITS)))

    equal = 1 - sum(differing(i) for i in range(BINS // PER_LONG)) / F.lit(float(BINS))
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def fingerprint_texts(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Add the ``fingerprint`` of every whole ``text`` to a table.

    All rows and columns stay; an earlier column ``fingerprint`` is replaced. An
    empty table gives an empty result.
    """
    return documents.withColumn("fingerprint", fingerprint(F.col("text"), shingle_words))
