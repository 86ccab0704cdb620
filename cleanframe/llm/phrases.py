"""Phrases whose words occur together far more often than by chance.

Counting starts from runs of words: from each word of a text on, up to the
longest phrase or the end of its piece. The count of a phrase is the number of
runs that start with it. Each shard of the texts turns its runs into a count
transducer, an acyclic automaton that reads a run word by word and gives its
weight. The runs come sorted, so each adds only the states behind those it
shares with the run before.

Transducers are cut where they pass from one range of runs to the next. Each
range is put together from all shards, summing the weights of equal runs, and
the weights below each state are added up to the count of the phrase that leads
there. A frequent first word thus spreads over several ranges.

A phrase's score needs the counts of its two parts for each cut. Cutting maps
phrases to parts and the transducers map parts to counts; the two relations are
composed by joins on the part, so that no task has to hold all counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cleanframe.llm.storage import Scratch
from cleanframe.llm.words import Words

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), [*b" \t"])
# Bytes of text per shard, runs per range, and runs that the union of a range holds before it sums them.
SHARD_BYTES = 4 << 20
RUNS_PER_RANGE = 600_000
RUNS_AT_ONCE = 1_000_000
# Documents from which the borders of the ranges are chosen, or this share of them if that is more, and runs taken for
# each border. They only affect how even the ranges are.
SAMPLED_DOCUMENTS, SAMPLED_SHARE = 2000, 1e-4
RUNS_PER_BORDER = 10


class CountTransducer:
    """Distinct runs of words in order, with a weight each.

    ``words`` holds the distinct words in byte order. ``runs[i]`` has the number of
    every run's word at place ``i``, counted from 1, or 0 behind its end.
    """

    def __init__(self, words: pa.Array, runs: np.ndarray, weights: np.ndarray):
        self.words, self.runs, self.weights = words, runs, weights

    @classmethod
    def build(cls, words: pa.Array, runs: np.ndarray, weights: np.ndarray) -> CountTransducer:
        """Sort the runs and sum the weights of equal ones; ``words`` may come in any order, even repeated."""
        coded = words.dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(1, len(order) + 1)
        numbers = np.zeros(len(words) + 1, np.int32)
        numbers[1:] = rank[coded.indices.to_numpy()]
        # Sort by as many places as fit into one integer, then go on with the rank reached so far in their stead.
        bits, count = max(1, len(order).bit_length()), runs.shape[1]
        sequence, reached, done = None, None, 0
        fresh = np.zeros(count, bool)
        fresh[:1] = True
        while done < len(runs):
            free = 63 - (0 if reached is None else count.bit_length())
            places = range(done, min(len(runs), done + max(1, free // bits)))
            done = places.stop
            key = np.zeros(count, np.int64) if reached is None else reached
            for place in places:
                key <<= bits
                key |= numbers[runs[place] if sequence is None else runs[place][sequence]]
            order_now = np.argsort(key)
            sequence = order_now if sequence is None else sequence[order_now]
            key = key[order_now]
            np.not_equal(key[1:], key[:-1], out=fresh[1:])
            reached = np.cumsum(fresh, out=key)
        starts = np.flatnonzero(fresh)
        total = np.append(np.cumsum(weights[sequence]) - weights[sequence], weights.sum())
        kept = sequence[starts]
        sorted_runs = np.empty((len(runs), len(kept)), np.int32)
        for column, result in zip(runs, sorted_runs):
            np.take(numbers, column[kept], out=result)
        return cls(coded.dictionary.take(pa.array(order)), sorted_runs, np.diff(total[np.append(starts, count)]))

    @classmethod
    def union(cls, parts: list[CountTransducer]) -> CountTransducer:
        """The runs of all ``parts``, with their weights summed."""
        shifts = np.cumsum([0, *(len(p.words) for p in parts)]).astype(np.int32)
        runs = [np.where(p.runs > 0, p.runs + shift, 0) for p, shift in zip(parts, shifts)]
        return cls.build(pa.concat_arrays([p.words for p in parts]), np.concatenate(runs, axis=1), np.concatenate([p.weights for p in parts]))

    def __len__(self) -> int:
        return len(self.weights)

    def position(self, run: tuple[bytes, ...]) -> int:
        """How many runs come before ``run``."""
        low, high = 0, len(self)
        for depth, word in enumerate(run):
            column = self.runs[depth, low:high]
            number = bisect_left(range(len(self.words)), word, key=lambda i: self.words[i].as_py())
            known = number < len(self.words) and self.words[number].as_py() == word
            low, high = low + np.searchsorted(column, number + 1), low + np.searchsorted(column, number + 1 + known)
        return int(low)

    def between(self, begin: int, end: int) -> CountTransducer:
        """The runs from ``begin`` to ``end``, with only the words that they need."""
        runs = self.runs[:, begin:end]
        used = np.zeros(len(self.words) + 1, bool)
        used[runs] = True
        used[0] = False
        numbers = np.cumsum(used, dtype=np.int32) * used
        return CountTransducer(self.words.take(pa.array(np.flatnonzero(used) - 1)), numbers[runs], self.weights[begin:end])

    def shared(self) -> np.ndarray:
        """With how many words each run starts like the one before."""
        equal, shared = np.ones(max(0, len(self) - 1), bool), np.zeros(len(self), np.uint8)
        for column in self.runs:
            equal &= (column[1:] == column[:-1]) & (column[1:] > 0)
            shared[1:] += equal
        return shared

    def to_bytes(self) -> bytes:
        """The transitions behind those that a run shares with the one before, compressed."""
        shared, sizes = self.shared(), (self.runs > 0).sum(axis=0, dtype=np.uint8)
        new = [column[(shared <= place) & (place < sizes)] for place, column in enumerate(self.runs)]
        arrays = [self.words, *map(pa.array, (shared, sizes, np.concatenate(new), self.weights))]
        sink = pa.BufferOutputStream()
        for array in arrays:
            batch = pa.record_batch([array], names=["values"])
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes, longest: int) -> CountTransducer:
        source = pa.BufferReader(data)
        words, *rest = (pa.ipc.open_stream(source).read_all().column(0).combine_chunks() for _ in range(5))
        shared, sizes, new, weights = (array.to_numpy() for array in rest)
        runs, at = np.zeros((longest, len(sizes)), np.int32), 0
        for place in range(longest):
            fresh = np.cumsum((shared <= place) & (place < sizes))
            count = int(fresh[-1]) if len(fresh) else 0
            if count:
                # A shared word is the last new one at its place.
                runs[place] = np.where(place < sizes, new[at + fresh - 1], 0)
            at += count
        return cls(words, runs, weights)

    def counts(self, least: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Number of words, texts and counts of phrases that occur ``least`` times.

        Phrases that the first or last run starts with come with any count, as neighbouring ranges may hold more
        of them. That includes the phrase without words, whose count is the number of runs.
        """
        if not len(self):
            return
        shared, total = self.shared(), np.concatenate(([0], np.cumsum(self.weights)))
        yield 0, pa.array([b""], pa.large_binary()), total[-1:]
        for size in range(1, len(self.runs) + 1):
            starts = np.flatnonzero(shared < size)
            ends = np.append(starts[1:], len(self))
            count = total[ends] - total[starts]
            wanted = ((count >= least) | (starts == 0) | (ends == len(self))) & (self.runs[size - 1][starts] > 0)
            words = [self.words.take(pa.array(column[starts[wanted]] - 1)) for column in self.runs[:size]]
            yield size, pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())), count[wanted]


def read_runs(texts: pa.Array, longest: int) -> CountTransducer:
    """Every word of the texts with the words after it in its piece, ``longest`` at most; A-Z are lower-cased."""
    words = Words(pc.ascii_lower(texts), SEPARATORS)
    distinct, codes = words.coded()
    count = len(codes)
    ends = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(PIECE_ENDS[words.data], out=ends[1:])
    new_piece = np.ones(count + 1, bool)
    new_piece[1:count] = ends[words.starts[1:]] != ends[words.starts[:-1]]
    new_piece[words.first] = True
    runs = np.zeros((longest, count), np.int32)
    inside = np.ones(count, bool)
    for i in range(min(longest, count)):
        if i:
            inside = inside[:-1] & ~new_piece[i:count]
        runs[i, :count - i] = np.where(inside, codes[i:] + 1, 0)
    return CountTransducer.build(distinct, runs, np.ones(count, np.int64))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language, in shards of about ``SHARD_BYTES``."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * SHARD_BYTES // (batch.nbytes + 1))
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            size += held[-1].nbytes
            if size >= SHARD_BYTES:
                yield from _by_language(held)
                held, size = [], 0
    if held:
        yield from _by_language(held)


def _by_language(batches: list[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    table = pa.Table.from_batches(batches).combine_chunks()
    for lang in pc.unique(table["lang"]):
        yield lang.as_py(), table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks()


def _cut_into_ranges(borders: dict[str, list[tuple[bytes, ...]]], longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches):
            shard = read_runs(texts, longest)
            cuts = [0, *(shard.position(border) for border in borders.get(lang, ())), len(shard)]
            for number, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                if end > begin:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([number], pa.int32()), pa.array([shard.between(begin, end).to_bytes()], pa.binary())],
                        names=["lang", "range", "transducer"])

    return run


def _count_ranges(longest: int, least: int):
    """Unite the transducers of each range, which come one after another, and count their phrases."""
    def counted(lang: str, held: list[CountTransducer]) -> Iterator[pa.RecordBatch]:
        for size, phrases, counts in CountTransducer.union(held).counts(least):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(np.full(len(counts), size), pa.int32()),
                 phrases.cast(pa.large_string()).cast(pa.string()), pa.array(counts, pa.int64())],
                names=["lang", "words", "phrase", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, size = None, [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                lang, number, data = (column[row].as_py() for column in batch.columns)
                if held and (lang, number) != current:
                    yield from counted(current[0], held)
                    held, size = [], 0
                current = lang, number
                held.append(CountTransducer.from_bytes(data, longest))
                size += len(held[-1])
                if size > RUNS_AT_ONCE:
                    held = [CountTransducer.union(held)]
                    size = len(held[0]) // 2
        if held:
            yield from counted(current[0], held)

    return run


def _range_borders(texts: DataFrame, longest: int) -> dict[str, list[tuple[bytes, ...]]]:
    """Runs that divide each language's runs into ranges of about ``RUNS_PER_RANGE``, estimated from some documents."""
    documents = texts.count()
    share = min(1.0, max(SAMPLED_SHARE, SAMPLED_DOCUMENTS / max(1, documents)))
    step = int(RUNS_PER_RANGE * share / RUNS_PER_BORDER) + 1
    sample = texts.sample(share, seed=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in _shards(batches):
            found = read_runs(part, longest)
            chosen = np.arange(np.random.default_rng(len(found)).integers(step), len(found), step)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(chosen), pa.string()),
                 pa.array([[found.words[int(i) - 1].as_py() for i in found.runs[:, c] if i] for c in chosen], pa.list_(pa.binary()))],
                names=["lang", "run"])

    runs: dict[str, list] = {}
    for row in sample.mapInArrow(run, "lang string, run array<binary>").collect():
        runs.setdefault(row["lang"], []).append(tuple(bytes(word) for word in row["run"]))
    borders = {}
    for lang, found in runs.items():
        found.sort()
        ranges = len(found) // RUNS_PER_BORDER + 1
        borders[lang] = sorted({found[len(found) * i // ranges] for i in range(1, ranges)})
    return borders


def phrase_counts(documents: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """Count the phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Needs ``text`` and ``lang``; a null ``lang`` counts as ``und``. Returns ``lang``, ``words``, ``phrase`` and
    ``count``. The phrase without words counts all words of a language, and is there for any count.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = (texts.mapInArrow(_cut_into_ranges(_range_borders(texts, longest), longest), "lang string, range int, transducer binary")
              .repartition("lang", "range").sortWithinPartitions("lang", "range"))
    found = ranges.mapInArrow(_count_ranges(longest, least), "lang string, words int, phrase string, count bigint")
    return (found.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | (F.col("words") == 0)))


def mine_phrases(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """Find the phrases of each language whose parts occur together most surprisingly.

    Args:
        documents: needs ``text`` and ``lang``; other columns are ignored.
        longest: words per phrase, 2 at least.
        least: how often a phrase must occur.
        top: phrases per language.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words
    at spaces and tabs; only A-Z are lower-cased. Cut in two, a phrase that occurs
    ``a`` times with parts that occur ``l`` and ``r`` times among ``n`` words scores
    ``1000 * a * n / (l * r)``, rounded down. Of all cuts the one with the lowest
    score counts, of equal ones the first. A phrase that never occurs outside a
    longer one is left out.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``. Equal scores are ranked by ``a`` and then by the phrase. Null and empty
    texts hold no words; repeated rows count each. An empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "phrases")
    counts = scratch.save(phrase_counts(documents, longest, least), "counts")
    phrases = counts.where("words > 1").withColumnRenamed("count", "a")
    # A part that occurs as often as the whole never occurs outside it. Parts that lack one word are enough: what
    # lies further inside is a part of those.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    absorbed = (phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").distinct())
    cuts = (phrases.join(absorbed, ["lang", "phrase", "a"], "left_anti")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    exact = "cast({} as decimal(19, 0))"
    score = F.expr(f"(1000BD * {exact.format('a')} * {exact.format('n')}) div ({exact.format('l')} * {exact.format('r')})")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = W.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
