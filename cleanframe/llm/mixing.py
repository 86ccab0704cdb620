"""Mix documents of several sources in given proportions.

Every source gets a budget of words. Its documents are put in a random but
repeatable order, the words before each document are summed, and documents are
taken up to the budget. A budget above the source's size starts over with the
first document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cleanframe.llm.storage import Scratch

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 5000


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add each source's ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the total size in proportion to them. No target exceeds ``max_repeats``
    times its source's size; the rest goes to the other sources by weight.
    """
    everything = W.partitionBy()
    ordered = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weight = F.array(*[F.lit(float(w)) for w in weights])[turn]
    # From the source that reaches its limit first: what is left for this source and the later ones, for each
    # unit of their weight. It grows while sources reach their limits and falls afterwards.
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(everything) - F.sum("limit").over(by_limit) + F.col("limit")
    later_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    return (sources.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * max_repeats)
            .withColumn("level", left / later_weight)
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
             seed: int = 0) -> DataFrame:
    """Decide how many words of each document a mix takes.

    Args:
        documents: needs ``doc_id`` (bigint, unique), ``text`` and ``source``; other columns are ignored.
        weights: shares of the sources in code point order, null last, used in turn.
        max_repeats: how often a source may be used up.
        seed: chooses another order of the documents.

    Returns one row per document: ``doc_id``, ``size`` (words of its text, 0
    for a null text), ``source_size``, ``target`` (words the mix should take from
    its source) and ``taken`` (words the mix takes from it, repeats counted). The
    taken words of a source add up to its target, rounded. The same input gives
    the same mix. An empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = scratch.save(documents.select("doc_id", "source", size.alias("size")), "sizes")
    # Random keys in equal ranges: a slice holds about as many rows whatever its source's size.
    slices = sized.count() // ROWS_PER_SLICE + 1
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    keyed = (sized.withColumn("key", key)
             .withColumn("slice", F.expr(f"key div {(1 << 63) // slices + 1}")))
    slice_sizes = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slice_sizes.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, max_repeats)
    before_slice = F.sum("slice_size").over(W.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    offsets = (slice_sizes.withColumn("before_slice", before_slice)
               .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
               .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"),
                       "before_slice", "source_size", "target"))
    in_slice = W.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    before = F.col("before_slice") + F.coalesce("size_before", F.lit(0))
    budget = F.round("target").cast("bigint")
    rounds = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    rest = budget - rounds * F.col("source_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return (keyed.withColumn("size_before", F.sum("size").over(in_slice))
            .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
            .select("doc_id", "size", "source_size", "target", taken.alias("taken")))


def _first_words(text: Column, count: Column) -> Column:
    words = F.split(F.regexp_replace(text, f"^{SPACE}", ""), SPACE)
    return F.array_join(F.slice(words, 1, count.cast("int")), " ")


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
                  seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``documents``.

    A document that the mix takes several times comes several times. Of the
    document at which a source's budget ends, only the first words are taken;
    ``n_chars``, if there is such a column, then follows its shorter text.
    Documents without words are left out, as the mix takes nothing from them.
    """
    plan = plan_mix(documents, weights, max_repeats, seed).where("taken > 0").select("doc_id", "size", "taken")
    whole = documents.select(F.struct("*").alias("document"))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    text = F.when(F.col("words") < F.col("size"), _first_words(F.col("document.text"), F.col("words")))
    mixed = (whole.join(plan, F.col("document.doc_id") == F.col("doc_id"))
             .withColumn("copy", copies).withColumn("words", words).withColumn("first_words", text))
    shorter = {"text": F.col("first_words"), "n_chars": F.length("first_words").cast("bigint")}
    return mixed.select(*[
        F.when(F.col("first_words").isNotNull(), shorter[name]).otherwise(F.col(f"document.`{name}`")).alias(name)
        if name in shorter else F.col(f"document.`{name}`") for name in documents.columns])
