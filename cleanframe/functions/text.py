"""Text expressions: case- and accent-insensitive keys, trimming and prefix tests.

Layoff tables compare text the way the source database did: case and accents
are ignored, spaces are not. :func:`ci` turns a column into a comparison key
with that behaviour, and equality, grouping, joins and prefix tests are made
on the key, while the stored values stay as they are.

The default key (``CI_AI``) is a plain string: the text lower-cased with
accents removed. Being an ordinary binary string, it hashes and sorts at
full speed, so grouping on it uses hash aggregation and whole-stage code
generation, and it can be kept in streaming state. Any Spark collation name,
such as ``"UNICODE_CI_AI"``, can be passed instead to compare with the ICU
collator itself, at several times the cost.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare ignoring case and accents but not spaces, with a folded binary key.
CI_AI = "ci_ai"
# Compare byte for byte.
BINARY = "binary"


# Letters that Unicode does not decompose but collation orders as a plain letter.
PLAIN_LETTERS = {"đ": "d", "ð": "d", "ħ": "h", "ŀ": "l", "ł": "l", "ø": "o", "ſ": "s", "ς": "σ", "ϲ": "σ"}
# Letters that collation orders as two.
LETTER_PAIRS = {"æ": "ae", "œ": "oe", "ß": "ss"}


def _accent_table() -> tuple[str, str]:
    """Characters that are a base letter plus accents, mapped to the base letter.

    Built from the Unicode decomposition of every character in the Latin,
    Greek and Cyrillic blocks and Latin Extended Additional: a character whose
    compatibility decomposition is one letter or digit followed only by
    combining marks maps to that letter or digit. Combining marks that stand
    on their own come last and without a counterpart, so they are removed.
    """
    source, target = list(PLAIN_LETTERS), list(PLAIN_LETTERS.values())
    for cp in list(range(0x00C0, 0x0530)) + list(range(0x1E00, 0x2000)):
        ch = chr(cp)
        parts = unicodedata.normalize("NFKD", ch)
        base = "".join(p for p in parts if not unicodedata.combining(p))
        if len(base) == 1 and base.isalnum() and base != ch and len(parts) > 1:
            source.append(ch)
            target.append(PLAIN_LETTERS.get(base, base))
    marks = [chr(cp) for cp in range(0x0300, 0x0370)]
    return "".join(source + marks), "".join(target)


_ACCENTED, _BASES = _accent_table()


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Lower-case the text and remove accents; spaces and other characters stay.

    Text whose byte length equals its character length is pure ASCII and
    carries no accents, so it skips the accent table.
    """
    c = col_of(c)
    lowered = F.lower(c)
    plain = F.translate(lowered, _ACCENTED, _BASES)
    for letter, pair in LETTER_PAIRS.items():
        plain = F.replace(plain, F.lit(letter), F.lit(pair))
    return F.when(F.octet_length(c) == F.length(c), lowered).otherwise(plain)


def ci(c: str | Column, collation: str = CI_AI) -> Column:
    """The column as a comparison key under ``collation``."""
    if collation == CI_AI:
        return fold(c)
    if collation == BINARY:
        return col_of(c)
    return F.collate(col_of(c), collation)


def ci_literal(value: str, collation: str = CI_AI) -> Column:
    """A literal folded the same way as :func:`ci` folds a column."""
    return ci(F.lit(value), collation)


def ci_equals(c: str | Column, value: str, collation: str = CI_AI) -> Column:
    """``c = value`` under the collation; NULL for a NULL ``c``."""
    return ci(c, collation) == ci_literal(value, collation)


def ci_startswith(c: str | Column, prefix: str, collation: str = CI_AI) -> Column:
    """``c LIKE 'prefix%'`` under the collation: a prefix test on the key."""
    return ci(c, collation).startswith(ci_literal(prefix, collation))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.btrim(col_of(c), F.lit(" "))


def trim_trailing(c: str | Column, char: str) -> Column:
    """Remove every trailing occurrence of one character (``TRIM(TRAILING c FROM x)``)."""
    if len(char) != 1:
        raise ValueError("trim_trailing removes one character; Spark would treat more as a set")
    return F.rtrim(col_of(c), F.lit(char))


def has_outer_space(c: str | Column) -> Column:
    """True when the text starts or ends with a space character."""
    c = col_of(c)
    return c.startswith(" ") | c.endswith(" ")


def is_null_or_blank(c: str | Column) -> Column:
    """NULL or exactly ''; a value of spaces is not blank."""
    return F.coalesce(col_of(c), F.lit("")) == F.lit("")


def unquote_csv(c: str | Column) -> Column:
    """Undo CSV quoting: strip one pair of outer double quotes and halve inner doubled quotes."""
    c = col_of(c)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)
