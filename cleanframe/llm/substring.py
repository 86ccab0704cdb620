"""Removal of word runs that repeat earlier text.

A window is a fixed number of consecutive words of one document. Every word
inside a window whose word sequence also starts earlier, in a document with a
smaller id or further up in the same one, is removed.

Hashing every window of the corpus would move far more data than the repeats
are worth, so the search starts from anchors: short windows at positions that
belong to a difference cover. Modulo ``PERIOD``, any two positions reach the
cover after the same number of steps, so two equal windows share an anchor at
the same place. Only windows around an anchor that occurs twice are then
hashed whole and traced to their first occurrence.

The tables pass through Spark as blocks of neighbouring document ids. Within a
block, repeats are merged before anything is sent, so a passage that many
documents share is sent once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.llm.storage import Scratch
from cleanframe.llm.words import Words, run_hashes

# Any two residues modulo 13 reach {0, 1, 3, 9} after the same number of steps below 13.
PERIOD = 13
IN_COVER = np.isin(np.arange(PERIOD), [0, 1, 3, 9])


def anchor_length(window: int) -> int:
    """Words in an anchor, such that each ``window`` holds one at every alignment."""
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    return window - PERIOD + 1


class Block:
    """The documents of one block in order of their ids, as one row of words."""

    def __init__(self, table: pa.Table, window: int):
        table = table.sort_by("doc_id").combine_chunks()
        self.doc_ids = table.column("doc_id")
        self.words = Words(table.column("text").combine_chunks())
        self.hashes = self.words.hashes()
        self.window = window
        first = self.words.first
        self._start = np.repeat(first[:-1], np.diff(first))
        self._end = np.repeat(first[1:], np.diff(first))

    def _runs(self, position: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The positions from which one document holds ``length`` words, and the hash of those words."""
        position = position[position + length <= self._end[position]]
        return position, run_hashes(self.hashes, length)[position]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        offset = (np.arange(len(self.hashes)) - self._start) % PERIOD
        return self._runs(np.flatnonzero(IN_COVER[offset]), anchor_length(self.window))

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows that hold an anchor of ``repeated``."""
        position, anchor = self.anchors()
        position = position[_contains(repeated, anchor)]
        before = np.maximum(position - PERIOD + 1, self._start[position])
        return self._runs(np.flatnonzero(_covered(before, position + 1, len(self.hashes))), self.window)

    def repeats(self, repeated: np.ndarray, seen_before: np.ndarray) -> np.ndarray:
        """For each word, whether a window covers it that also starts earlier, here or in an earlier block."""
        position, hashes = self.candidates(repeated)
        later = np.ones(len(hashes), bool)
        later[np.unique(hashes, return_index=True)[1]] = False
        position = position[later | _contains(seen_before, hashes)]
        return _covered(position, position + self.window, len(self.hashes))


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in an interval."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _hash_rows(block: int, hashes: np.ndarray, twice: np.ndarray) -> pa.Table:
    return pa.table({"hash": pa.array(hashes.view(np.int64)), "block": pa.array(np.full(len(hashes), block, np.int64)),
                     "twice": pa.array(twice)})


HASH_ROWS = "hash bigint, block bigint, twice boolean"


def _sorted_hashes(table: pa.Table) -> np.ndarray:
    return np.sort(table.column("hash").to_numpy().view(np.uint64))


def _found_again(everywhere: bool):
    """Of each hash, report every block that holds it after the first; ``everywhere``: the first, too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if not parts:
            return
        hashes, blocks, twice = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        order = np.lexsort((blocks, hashes))
        hashes, blocks, twice = hashes[order], blocks[order], twice[order]
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        if everywhere:
            again[:-1] |= again[1:]
            again |= twice
        yield pa.RecordBatch.from_arrays([pa.array(hashes[again]), pa.array(blocks[again])], names=["hash", "block"])

    return run


def remove_repeats(documents: DataFrame, window: int = 20, ids_per_block: int = 1000) -> DataFrame:
    """Remove every word covered by a window whose word sequence also starts earlier.

    Args:
        documents: needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.
        window: consecutive words that make a repeat, at least 13.
        ids_per_block: ids that form one block; a task holds the texts of one block at a time.

    Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return, compared as they stand. Windows are
    judged on the input, not on what other removals leave.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one space. A null, empty or
    wordless text has no words and an empty ``kept_text``. An empty table gives
    an empty result.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    blocks = documents.select(F.floor(F.col("doc_id") / ids_per_block).alias("block"), "doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for block in table.column("block").unique():
                part = Block(table.filter(pc.equal(table.column("block"), block)), window)
                values, counts = np.unique(part.anchors()[1], return_counts=True)
                yield from _hash_rows(block.as_py(), values, counts > 1).to_batches()

    shared = scratch.save(blocks.mapInArrow(anchors, HASH_ROWS).repartition("hash")
                          .mapInArrow(_found_again(everywhere=True), "hash bigint, block bigint"), "anchors")

    def windows(key: tuple, texts: pa.Table, anchors: pa.Table) -> pa.Table:
        if not texts.num_rows or not anchors.num_rows:
            return _hash_rows(0, np.empty(0, np.uint64), np.empty(0, bool))
        values = np.unique(Block(texts, window).candidates(_sorted_hashes(anchors))[1])
        return _hash_rows(key[0].as_py(), values, np.zeros(len(values), bool))

    seen_before = (blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(windows, HASH_ROWS)
                   .repartition("hash").mapInArrow(_found_again(everywhere=False), "hash bigint, block bigint"))
    known = (shared.withColumn("is_window", F.lit(False))
             .unionByName(seen_before.withColumn("is_window", F.lit(True))))

    def remove(texts: pa.Table, known: pa.Table) -> pa.Table:
        is_window = known.column("is_window")
        block = Block(texts, window)
        removed = block.repeats(_sorted_hashes(known.filter(pc.invert(is_window))),
                                _sorted_hashes(known.filter(is_window)))
        first = block.words.first
        n_removed = np.diff(np.concatenate(([0], np.cumsum(removed)))[first])
        kept = [b" ".join(block.words.of(i) if not n else compress(block.words.of(i), ~removed[first[i]:first[i + 1]]))
                for i, n in enumerate(n_removed)]
        return pa.table({"doc_id": block.doc_ids, "n_words": pa.array(np.diff(first), pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return (blocks.groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"))
