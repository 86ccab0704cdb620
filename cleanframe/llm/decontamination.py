"""Find benchmark items inside training documents, also when they were edited a little.

The q-gram lemma: each edit destroys at most ``q`` of the character q-grams of an
item, so a region within the edit budget still shares most of them, and they
lie on few neighbouring diagonals (place in the document minus place in the
item). Shared q-grams are counted in overlapping bands of diagonals, bands with
too few are dismissed, and the regions that remain are aligned with the item
inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.llm.characters import CODE_POINTS, code_points, letters
from cleanframe.llm.rows import keep_rows

# Bits of the table that tells q-grams of the benchmark from others.
FILTER_BITS = 22
# Characters of a document that are searched at once, besides an overlap.
BLOCK_CHARS = 1 << 18
# Shared q-grams that are counted at once; repetitive texts share each of theirs with many places of an item.
GRAMS_AT_ONCE = 1 << 20
MAX_BENCHMARK_CHARS = 1 << 27
NO_CHARACTER = 0xFFFFFFFF
# A cell's number holds its item above these bits and its diagonals, counted in steps, below.
CELL_BITS = 32
FOUND = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits of a text with one space for all between, and the place of each."""
    codes = code_points(text)
    kept = letters()[codes] | ((codes >= 48) & (codes <= 57))
    keep = kept.copy()
    keep[1:] |= kept[:-1]
    places = np.flatnonzero(keep)
    return np.where(kept, lower_case()[codes], np.uint32(32))[places], places


_lower: list[np.ndarray] = []


def lower_case() -> np.ndarray:
    """For each code point its lower case, or itself if that has several characters."""
    if not _lower:
        table = np.arange(CODE_POINTS, dtype=np.uint32)
        for c in range(CODE_POINTS):
            if len(lower := chr(c).lower()) == 1:
                table[c] = ord(lower)
        _lower.append(table)
    return _lower[0]


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the ``q`` code points from each place."""
    size = max(0, len(codes) - q + 1)
    result = np.zeros(size, np.uint64)
    for i in range(q):
        result = (result + codes[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
        result ^= result >> np.uint64(29)
    return result


def edits_in_band(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int] | None:
    """The fewest edits that turn ``item`` into a part of ``region``, and where that part ends.

    ``region`` starts ``budget`` before the band's first diagonal. Only cells on
    its diagonals are filled; None if more than ``budget`` edits are needed.
    """
    width = len(region) - len(item) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int32)
    for i, code in enumerate(item):
        moved = row + (region[i:i + width] != code)
        moved[:-1] = np.minimum(moved[:-1], row[1:] + 1)
        row = np.minimum.accumulate(moved - steps) + steps
        if row.min() > budget:
            return None
    best = int(row.argmin())
    return int(row[best]), len(item) + best


def padded(codes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The code points from ``start`` to ``stop``, with one that no text holds for places outside the text."""
    region = np.full(stop - start, NO_CHARACTER, np.uint32)
    inside = codes[max(0, start):max(0, stop)]
    region[max(0, -start):max(0, -start) + len(inside)] = inside
    return region


@dataclass(frozen=True)
class Benchmark:
    """The items' normalised characters, their edit budgets, and their q-grams in the order of their hashes.

    A region within an item's budget shares at least ``needed`` q-grams with it.
    """

    ids: list[int]
    items: list[np.ndarray]
    q: int
    budgets: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, str]], q: int, max_edits: float) -> Benchmark:
        ids, items = [], []
        for item_id, text in rows:
            codes = normalise(text)[0]
            codes = codes[:-1] if len(codes) and codes[-1] == 32 else codes
            if len(codes) >= q:
                ids.append(item_id)
                items.append(codes)
        grams = [gram_hashes(codes, q) for codes in items]
        hashes = np.concatenate([np.empty(0, np.uint64), *grams])
        owners = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        offsets = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - FILTER_BITS)] = True
        sizes = np.array([len(codes) for codes in items], np.int64)
        budgets = np.minimum((sizes * max_edits).astype(np.int64), (sizes - q) // q)
        return cls(ids, items, q, budgets, sizes - q + 1 - q * budgets, hashes[order], owners[order], offsets[order], present)

    def _shared_grams(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and diagonals of the q-grams that a text shares with the benchmark, in parts of bounded size."""
        grams = gram_hashes(codes, self.q)
        places = np.flatnonzero(self.present[grams >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(self.hashes, grams[places], side="left")
        counts = np.searchsorted(self.hashes, grams[places], side="right") - first
        places, first, counts = places[counts > 0], first[counts > 0], counts[counts > 0]
        total = np.cumsum(counts)
        part = total // GRAMS_AT_ONCE
        for chosen in np.split(np.arange(len(places)), np.flatnonzero(part[1:] != part[:-1]) + 1):
            repeats = counts[chosen]
            entry = np.arange(repeats.sum()) + np.repeat(first[chosen] - np.cumsum(repeats) + repeats, repeats)
            yield self.owners[entry], np.repeat(places[chosen], repeats) - self.offsets[entry]

    def _cells(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells of an item and ``budget + 1`` diagonals that hold shared q-grams, in order, and how many."""
        steps = self.budgets + 1
        found = [np.unique((owners << CELL_BITS) + diagonals // steps[owners] + (1 << CELL_BITS - 1), return_counts=True)
                 for owners, diagonals in self._shared_grams(codes)]
        if len(found) == 1:
            return found[0]
        cells, place = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
        counts = np.zeros(len(cells), np.int64)
        np.add.at(counts, place, np.concatenate([n for _, n in found]))
        return cells, counts

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """The regions of a normalised text that hold an item: item, start, end and edits.

        A region whose first letters are missing can start before the text.
        """
        # Bands are 2 * (budget + 1) diagonals wide and start every budget + 1 diagonals, so that the diagonals
        # of any alignment within the budget lie together in one of them.
        cells, counts = self._cells(codes)
        in_band = counts.copy()
        in_band[:-1] += np.where(cells[1:] == cells[:-1] + 1, counts[1:], 0)
        items = cells >> CELL_BITS
        reached = {}
        for at in np.flatnonzero(in_band >= self.needed[items]):
            item, budget = int(items[at]), int(self.budgets[items[at]])
            first = (int(cells[at]) - (item << CELL_BITS) - (1 << CELL_BITS - 1)) * (budget + 1)
            # Missing letters move an alignment to diagonals that begin before the text or end after it.
            start, stop = first - budget, first + 3 * (budget + 1) + len(self.items[item])
            found = edits_in_band(self.items[item], padded(codes, start, stop), budget)
            end = min(len(codes), start + found[1]) if found else -1
            if end > reached.get(item, -1):
                reached[item] = end
                yield item, end - len(self.items[item]), end, found[0]


def _search_text(benchmark: Benchmark, text: str) -> Iterator[tuple[int, int, int, int]]:
    """Every item found in a text, each place once, with places counted in the text's own characters."""
    codes, places = normalise(text)
    places = np.append(places, len(text))
    longest = max((len(item) for item in benchmark.items), default=0)
    seen = set()
    for at in range(0, max(1, len(codes) - 2 * longest), BLOCK_CHARS):
        last = at + BLOCK_CHARS + 2 * longest >= len(codes)
        for item, start, end, edits in benchmark.search(codes[at:at + BLOCK_CHARS + 2 * longest]):
            # What a block's edge may cut off lies whole in the block before or after it.
            if at and start < longest or not last and start >= BLOCK_CHARS + longest:
                continue
            found = benchmark.ids[item], int(places[max(0, at + start)]), int(places[at + end])
            if found not in seen:
                seen.add(found)
                yield *found, edits


def _index(benchmark: DataFrame, max_edits: float, q: int) -> Benchmark:
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; at most {MAX_BENCHMARK_CHARS} fit into every task")
    rows = benchmark.where("text is not null").select("item_id", "text").orderBy("item_id", "text").collect()
    return Benchmark.build([tuple(r) for r in rows], q, max_edits)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.1, q: int = 8) -> DataFrame:
    """Find where documents hold items of a benchmark with few edits.

    Args:
        documents: needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
        benchmark: needs ``item_id`` (bigint) and ``text``, at most 128 million characters together.
        max_edits: edits allowed as a share of the item's length. An item of so few characters that the
            edits could destroy every q-gram is allowed fewer.
        q: characters per q-gram.

    Letters and digits are compared in lower case; anything between them counts
    as one space. Null texts, and items of fewer than ``q`` characters, match nothing.

    Returns one row per item and place: ``doc_id``, ``item_id``, ``start`` and
    ``end`` (places in the text) and ``edits``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_index(benchmark, max_edits, q))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    if text.is_valid for found in _search_text(shared.value, text.as_py())]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])

    return documents.select("doc_id", "text").mapInArrow(run, FOUND)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.1, q: int = 8) -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(_index(benchmark, max_edits, q))

    def decide(texts: list[str | None]) -> list[bool]:
        return [next(_search_text(shared.value, text or ""), None) is None for text in texts]

    return keep_rows(documents, decide)
