"""Declared schemas of the layoffs tables.

Tables are always read with these schemas, never inferred, so a file with a
drifted type fails at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine event columns, in table order.
EVENT_COLUMNS = [
    "company", "location", "industry", "total_laid_off", "percentage_laid_off",
    "date", "stage", "country", "funds_raised_millions",
]
TEXT_COLUMNS = ["company", "location", "industry", "percentage_laid_off", "date", "stage", "country"]
INT_COLUMNS = ["total_laid_off", "funds_raised_millions"]

RAW_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("total_laid_off", T.IntegerType()),
    T.StructField("percentage_laid_off", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("funds_raised_millions", T.IntegerType()),
])

CLEAN_SCHEMA = T.StructType([
    f if f.name != "date" else T.StructField("date", T.DateType()) for f in RAW_SCHEMA.fields
])

# The working table of the cleaning workflow: raw columns plus a copy counter.
WORKING_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("row_num", T.IntegerType())])

# One line of an uploaded CSV file; every event field is raw text.
UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("total_laid_off", T.StringType()),
    T.StructField("percentage_laid_off", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("funds_raised_millions", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("declared_rows", T.IntegerType()),
    T.StructField("sender", T.StringType()),
])

# Imported upload lines: the raw event schema keyed by file and line.
IMPORTED_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + RAW_SCHEMA.fields)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
