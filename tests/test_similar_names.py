"""Company names one typing error apart, against comparing all pairs; the names are made up for the test."""

from itertools import combinations

from cleanframe.plans.profiling import similar_company_names

NAMES = ["Talo, Inc.", "TALO Inc.", " Tálo, Icn. ", "talo, inc.", "Talo, Inc", "a", "B", "ab", "ba", "abc", "acb", "bca", "aab", "aaab",
         "", "  ", None, "a b", "ab ", "x" * 400, "x" * 399 + "y", "x" * 401, "Acme", "Acne", "Amce", "Mace"]


def apart(a, b):
    """Whether one change turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) - len(a) == 1
    differing = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differing) == 1 or len(differing) == 2 and differing[1] == differing[0] + 1 and (
        a[differing[0]], a[differing[1]]) == (b[differing[1]], b[differing[0]])


def test_similar_company_names(spark):
    groups = {}
    for name in NAMES:
        shown = (name or "").strip(" ")
        if shown:
            groups.setdefault(shown.lower().replace("á", "a"), []).append(shown)
    expected = set()
    for a, b in combinations(groups, 2):
        if apart(a, b):
            (one, rows), (other, more) = sorted((min(groups[k]), len(groups[k])) for k in (a, b))
            expected.add((one, other, rows, more))
    table = spark.createDataFrame([(n,) for n in NAMES], "company string")
    found = [tuple(r) for r in similar_company_names(table).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert similar_company_names(table.limit(0)).count() == 0
