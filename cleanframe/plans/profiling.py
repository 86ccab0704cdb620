"""Profiles of the raw table and checks of the clean one.

These jobs judge how dirty a table is and whether cleaning kept its
promises. Each is one or two aggregations; none gathers a group in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanframe.functions.text import CI_AI, ci, ci_startswith, fold, has_outer_space, trim_spaces
from cleanframe.plans import cleaning
from cleanframe.plans.cleaning import CRYPTO_LABEL, CRYPTO_PREFIX, MEASURES, US_PREFIX
from cleanframe.sources.schemas import EVENT_COLUMNS, INT_COLUMNS


def column_null_counts(raw: DataFrame) -> DataFrame:
    """Per column: NULL values, empty texts ('' exactly) and the row count.

    One aggregation pass computes every count; blanks are NULL for the
    integer columns, which cannot hold text.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in EVENT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        if c not in INT_COLUMNS:
            aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"_b_{c}"))
    counts = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("nulls"),
                 (F.lit(None).cast("bigint") if c in INT_COLUMNS else F.col(f"_b_{c}")).alias("blanks"),
                 F.col("_rows").alias("rows"))
        for c in EVENT_COLUMNS])
    return counts.select(F.inline(rows))


def company_spelling_variants(raw: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Every exact company spelling with its canonical form and row counts.

    Spellings group when their trimmed texts are equal ignoring case and
    accents; the canonical form is the group's binary-smallest trimmed text.
    """
    spellings = (raw.filter(F.col("company").isNotNull())
                 .groupBy("company").agg(F.count(F.lit(1)).alias("spelling_rows"))
                 .withColumn("_g", ci(trim_spaces("company"), collation)))
    groups = spellings.groupBy("_g").agg(
        F.min(trim_spaces("company")).alias("canonical"),
        F.sum("spelling_rows").alias("group_rows"))
    return (spellings.join(groups, "_g")
            .select("company", "canonical", "spelling_rows", "group_rows")
            .orderBy("canonical", "company"))


def industry_conflicts(raw: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Company groups whose rows name two or more different industries.

    NULL and '' industries do not count as values; the group's spelling is
    taken over all its rows.
    """
    named = raw.filter(F.col("company").isNotNull())
    industry = F.nullif(F.col("industry"), F.lit(""))
    pairs = named.groupBy(ci("company", collation).alias("_c"), ci(industry, collation).alias("_i")).agg(
        F.min("company").alias("company"),
        F.min(industry).alias("first_industry"),
        F.max(industry).alias("last_industry"))
    per_company = pairs.groupBy("_c").agg(
        F.min("company").alias("company"),
        F.count("_i").alias("industries"),
        F.min("first_industry").alias("first_industry"),
        F.max("last_industry").alias("last_industry"))
    return (per_company.filter(F.col("industries") >= 2)
            .select("company", "industries", "first_industry", "last_industry")
            .orderBy("company"))


CHECKS = ["company_outer_spaces", "crypto_variants", "us_trailing_period", "no_measures",
          "blank_industry", "missed_backfill"]


def validate_clean_table(clean: DataFrame, collation: str = CI_AI, strict: bool = False) -> DataFrame:
    """Violations of each promise of cleaning, one row per check.

    With ``strict``, computing the result fails the job when any check has
    violations; the error names the failing checks.
    """
    # One pass over the clean table: an aggregate per company carries the row
    # checks along, so the plan that produces the table runs only once. The
    # partial aggregate collapses a company's rows before the shuffle, however
    # many rows one company holds.
    row_checks = {
        "company_outer_spaces": has_outer_space("company"),
        "crypto_variants": ci_startswith("industry", CRYPTO_PREFIX, collation)
        & (F.col("industry") != F.lit(CRYPTO_LABEL)),
        "us_trailing_period": ci_startswith("country", US_PREFIX, collation)
        & F.col("country").endswith("."),
        "no_measures": F.col(MEASURES[0]).isNull() & F.col(MEASURES[1]).isNull(),
        "blank_industry": F.col("industry") == F.lit(""),
    }
    per_company = clean.groupBy(ci("company", collation).alias("_company")).agg(
        *[F.count_if(check).alias(name) for name, check in row_checks.items()],
        F.count_if(F.col("industry").isNull()).alias("_missing"),
        F.count_if(F.col("industry").isNotNull()).alias("_known"))
    # A row without an industry was missed by backfill when another row of
    # its company (a NULL company has none) has one.
    missed = F.when(F.col("_company").isNotNull() & (F.col("_known") > 0), F.col("_missing"))
    totals = per_company.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in row_checks],
        F.coalesce(F.sum(missed), F.lit(0)).alias("missed_backfill"))
    report = totals.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations"))
        for n in CHECKS])))
    passed = F.col("violations") == 0
    if strict:
        # As a filter, so that the check also runs when nothing reads the column.
        report = report.filter(F.when(passed, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("clean table check failed: "), F.col("check"), F.lit(" has "),
                     F.col("violations").cast("string"), F.lit(" violations")))))
    return report.withColumn("passed", passed)


# The cleaning steps that change values, with the column each one changes.
CHANGING_STEPS = [
    ("trim_company", cleaning.trim_company, "company"),
    ("unify_crypto_industry", cleaning.unify_crypto, "industry"),
    ("repair_united_states", cleaning.repair_united_states, "country"),
    ("parse_event_dates", cleaning.parse_event_dates, "date"),
    ("override_airbnb_industry", cleaning.override_airbnb, "industry"),
    ("blank_industry_to_null", cleaning.blank_industry_to_null, "industry"),
    ("backfill_industry", cleaning.backfill_industry, "industry"),
]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per cleaning step: the rows before and after it, and the rows whose value it changed.

    The steps run once, one after another, and mark the rows they change; one
    aggregation then counts all marks. Parsing changes the type of every date,
    so it counts each date that is not NULL.
    """
    rows = cleaning.deduplicate(raw)
    for action, step, column in CHANGING_STEPS:
        rows = step(rows.withColumn("_before", F.col(column)))
        unchanged = F.col(column).isNull() if action == "parse_event_dates" else F.col(column).eqNullSafe(F.col("_before"))
        rows = rows.withColumn(action, ~unchanged).drop("_before")
    measured = F.coalesce(*[F.col(c).cast("string") for c in MEASURES]).isNotNull()
    counts = rows.agg(F.count(F.lit(1)).alias("_distinct"), F.count_if(measured).alias("_clean"),
                      *[F.count_if(action).alias(action) for action, _, _ in CHANGING_STEPS])
    both = counts.unionByName(raw.agg(F.count(F.lit(1)).alias("_raw")), allowMissingColumns=True)
    one = both.agg(*[F.max(c).alias(c) for c in both.columns])

    none = F.lit(0).cast("bigint")
    steps = [("remove_duplicates", F.col("_raw"), F.col("_distinct"), none),
             *[(action, F.col("_distinct"), F.col("_distinct"), F.col(action)) for action, _, _ in CHANGING_STEPS],
             ("drop_rows_without_measures", F.col("_distinct"), F.col("_clean"), none)]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(action).alias("action"), rows_in.alias("rows_in"),
                 rows_out.alias("rows_out"), changed.alias("changed_rows"))
        for i, (action, rows_in, rows_out, changed) in enumerate(steps, 1)])))


def _typing_error_apart(a: Column, b: Column) -> Column:
    """Whether one change turns one text into the other: a character inserted, deleted or replaced, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b, 1) == 1) | ((F.length(a) == F.length(b)) & (F.levenshtein(a, b, 2) == 2) & swapped)


def similar_company_names(raw: DataFrame) -> DataFrame:
    """Pairs of company names one typing error apart, each with its number of rows.

    Names that differ only by case, accents or outer spaces are one name, shown
    by its smallest spelling. Two names one error apart give the same text once
    each loses at most one character, so only names that share such a text are
    compared. Missing and blank names are left out.
    """
    names = (raw.select(trim_spaces("company").alias("company")).where(F.length("company") > 0)
             .groupBy("company").count()
             .groupBy(fold("company").alias("name")).agg(F.min("company").alias("company"), F.sum("count").alias("rows")))
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.xxhash64(F.concat(
        F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name")))))
    keyed = names.select("*", F.explode(F.array_distinct(F.array_append(shorter, F.xxhash64("name")))).alias("key"))
    one, other = keyed.alias("one"), keyed.alias("other")
    pairs = (one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.company") < F.col("other.company")))
             .where(_typing_error_apart(F.col("one.name"), F.col("other.name"))))
    return pairs.select("one.company", F.col("other.company").alias("similar_company"), F.col("one.rows").alias("company_rows"),
                        F.col("other.rows").alias("similar_rows")).distinct()
