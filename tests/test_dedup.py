"""Laws of numbering, finding and removing copies."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from cleanframe.functions.text import ci
from cleanframe.operators import dedup
from cleanframe.operators.dedup import find_duplicates, number_duplicates, remove_duplicates, remove_duplicates_before_and_after
from cleanframe import jobs
from cleanframe.plans import cleaning


def test_numbering_laws(spark, odd_dir):
    raw = jobs.read_raw(spark, odd_dir)
    numbered = cleaning.number_copies(raw)
    assert numbered.count() == raw.count()
    groups = numbered.groupBy(*[ci(c) if t == "string" else F.col(c) for c, t in raw.dtypes]).agg(
        F.count(F.lit(1)).alias("n"), F.max("row_num").alias("top"),
        F.count_if(F.col("row_num") == 1).alias("ones"))
    assert groups.filter((F.col("n") != F.col("top")) | (F.col("ones") != 1)).count() == 0


def test_find_plus_remove_is_everything(spark, odd_dir):
    raw = jobs.read_raw(spark, odd_dir)
    assert cleaning.surplus_copies(raw).count() + cleaning.deduplicate(raw).count() == raw.count()


def test_kept_row_is_binary_smallest(spark):
    df = spark.createDataFrame([("b", 1), ("B", 1), ("é", 2), ("E", 2), ("e", 2), (None, 3), (None, 3)],
                               "t string, n int")
    kept = sorted((r.t or "", r.n) for r in remove_duplicates(df).collect())
    assert kept == [("", 3), ("B", 1), ("E", 2)]
    surplus = sorted((r.t or "", r.row_num) for r in find_duplicates(df).collect())
    assert surplus == [("", 2), ("b", 2), ("e", 2), ("é", 3)]


def test_large_copy_groups_are_split_across_tasks(spark):
    rows = [("hot", 1)] * 25 + [("HOT", 1)] * 3 + [("cold", 2)]
    df = spark.createDataFrame(rows, "t string, n int")
    numbered = number_duplicates(df, copies_per_task=4)
    got = sorted((r.t, r.row_num) for r in numbered.collect())
    assert got == sorted([("HOT", i) for i in (1, 2, 3)] + [("hot", i) for i in range(4, 29)]
                         + [("cold", 1)])


def test_result_does_not_depend_on_partitioning(spark, odd_dir):
    raw = jobs.read_raw(spark, odd_dir)
    a = cleaning.clean_layoffs(raw).exceptAll(cleaning.clean_layoffs(raw.repartition(7)))
    assert a.count() == 0


def test_rows_move_once_and_are_sorted_only_afterwards(spark):
    df = spark.createDataFrame([("a", 1)], "t string, n int")
    for result in (remove_duplicates(df), find_duplicates(df)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        before_first_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
        assert "Sort" not in before_first_shuffle and "Aggregate" not in before_first_shuffle
    assert remove_duplicates(df)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_large_tables_are_sorted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 50)
    df = spark.range(2000).select(F.col("id").cast("string").alias("t"), (F.col("id") % 7).alias("n"))
    for result, rows in ((remove_duplicates(df), 2000), (find_duplicates(df.unionAll(df)), 2000)):
        assert result.count() == rows
    sizes = [r["count"] for r in remove_duplicates(df).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 40 and max(sizes) < 100


def test_equal_rows_merge_before_the_shuffle():
    batch = pa.RecordBatch.from_pydict({"t": ["x", None, "x", "X"] * 50_000, "n": [1, None, 1, 1] * 50_000})
    merged = pa.Table.from_batches(dedup._merge(iter(batch.slice(at, 10_000) for at in range(0, batch.num_rows, 10_000))))
    assert merged.num_rows == 2 * 3 and sorted(merged["_copies"].to_pylist()) == [25_000] * 4 + [50_000] * 2


def test_rows_kept_without_and_with_new_ones(spark):
    rows = [("b", 1, False), ("B", 1, True), ("e", 2, False), ("e", 2, True), ("é", 2, True), ("x", 3, True), ("X", 3, True),
            (None, None, False), (None, None, True), (None, 4, True)]
    df = spark.createDataFrame(rows, "t string, n int, added boolean")
    kept = remove_duplicates_before_and_after(df, "added", ["t", "n"])
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in kept.collect()} == {("b", 1, True, False), ("B", 1, False, True), ("e", 2, True, True), ("X", 3, False, True),
                                                  (None, None, True, True), (None, 4, False, True)}
    assert kept.count() == 6


def test_alike_rows_are_neighbours_in_the_shuffle():
    batch = pa.RecordBatch.from_pydict({"id": [str(i) for i in range(6)], "kind": ["x", "y"] * 3})
    assert pa.Table.from_batches(dedup._merge(iter([batch])))["kind"].to_pylist() == ["x"] * 3 + ["y"] * 3
