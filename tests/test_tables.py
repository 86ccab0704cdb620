"""Creating, filling and importing tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanframe.sources.schemas import RAW_SCHEMA, WORKING_SCHEMA
from cleanframe.sources.tables import (
    clone_schema,
    create_typed_table,
    import_raw_csv,
    insert_derived,
    insert_rows,
    read_table,
)

ROWS = [
    ("Acme", "Austin", "Retail", 10, "0.1", "3/1/2023", "Seed", "United States", 5),
    ("Acme", "Austin", "Retail", 10, "0.1", "3/1/2023", "Seed", "United States", 5),
    ("Ünïcorn", None, "", None, None, None, None, "Germany", None),
]


def test_create_and_clone_give_empty_tables_of_the_same_shape(spark, scratch):
    created = create_typed_table(spark, f"{scratch}/typed", RAW_SCHEMA)
    assert created.schema == RAW_SCHEMA
    assert created.count() == 0
    cloned = clone_schema(spark, created, f"{scratch}/clone")
    assert cloned.schema == RAW_SCHEMA
    assert cloned.count() == 0


def test_insert_rows_matches_by_position_and_keeps_duplicates(spark, scratch):
    path = f"{scratch}/staging"
    create_typed_table(spark, path, RAW_SCHEMA)
    source = spark.createDataFrame(ROWS, RAW_SCHEMA).toDF(*[f"c{i}" for i in range(9)])
    insert_rows(source, path)
    insert_rows(source, path)
    stored = read_table(spark, path, RAW_SCHEMA)
    assert stored.count() == 6
    assert sorted(r.company for r in stored.collect()) == ["Acme"] * 4 + ["Ünïcorn"] * 2


def test_insert_rows_rejects_a_different_column_count(spark, scratch):
    path = f"{scratch}/staging"
    create_typed_table(spark, path, RAW_SCHEMA)
    with pytest.raises(ValueError):
        insert_rows(spark.createDataFrame(ROWS, RAW_SCHEMA).drop("stage"), path)


def test_insert_derived_appends_the_computed_column_last(spark, scratch):
    path = f"{scratch}/working"
    create_typed_table(spark, path, WORKING_SCHEMA)
    source = spark.createDataFrame(ROWS, RAW_SCHEMA)
    insert_derived(source, path, {"row_num": F.lit(1)})
    stored = read_table(spark, path, WORKING_SCHEMA)
    assert stored.columns[-1] == "row_num"
    assert [r.row_num for r in stored.collect()] == [1, 1, 1]
    assert stored.drop("row_num").exceptAll(source).count() == 0


def test_import_keeps_blank_apart_from_null(spark, scratch):
    path = f"{scratch}/raw.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(RAW_SCHEMA.fieldNames()) + "\n")
        f.write('Acme,Austin,Retail,10,0.1,3/1/2023,Seed,United States,5\n')
        f.write('"Ünïcorn ",NULL,"",NULL,NULL,NULL,NULL,Germany,NULL\n')
    rows = sorted(import_raw_csv(spark, path).collect(), key=lambda r: r.company)
    assert rows[0].total_laid_off == 10 and rows[0].funds_raised_millions == 5
    assert rows[1].company == "Ünïcorn "
    assert rows[1].industry == ""
    assert rows[1].location is None and rows[1].total_laid_off is None


def test_import_fails_on_a_value_that_does_not_fit_its_type(spark, scratch):
    path = f"{scratch}/raw.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(RAW_SCHEMA.fieldNames()) + "\n")
        f.write("Acme,Austin,Retail,ten,0.1,3/1/2023,Seed,United States,5\n")
    with pytest.raises(Exception):
        import_raw_csv(spark, path).collect()


def test_created_table_types_are_declared_not_inferred(spark, scratch):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())])
    created = create_typed_table(spark, f"{scratch}/t", schema)
    insert_rows(spark.createDataFrame([(1, "a")], "a int, b string"), f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t", schema).schema == created.schema


def test_csv_with_doubled_quotes(spark, scratch):
    with open(f"{scratch}/raw.csv", "w") as file:
        file.write(",".join(RAW_SCHEMA.fieldNames()) + '\n"say ""hi"", Inc.",Oslo,,5,0.1,1/2/2023,Seed,Norway,3\n')
    assert import_raw_csv(spark, f"{scratch}/raw.csv").first()["company"] == 'say "hi", Inc.'
