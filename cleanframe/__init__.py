"""cleanframe: PySpark operators that turn messy event tables into analysis-ready ones.

The library is organised the way a Spark job is written:

* ``cleanframe.functions`` - column expressions (collation-aware text tests,
  strict and lenient date parsing, numeric text, half-even rounding).
* ``cleanframe.sources`` - table schemas, readers and writers, CSV import and
  validation of uploaded CSV lines.
* ``cleanframe.operators`` - generic ``DataFrame -> DataFrame`` operators:
  duplicate numbering and removal, column repairs, peer backfill, collated
  grouped sums, running totals and dense ranks.
* ``cleanframe.plans`` - the layoffs cleaning workflow, its analyses, audits,
  profiles and the upload import and reconciliation jobs, built from the
  operators.
* ``cleanframe.streaming`` - Structured Streaming versions of the upload jobs.
* ``cleanframe.jobs`` - one function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
