"""Text folding for labels and slugs.

Spark has no Unicode normaliser, so accents are folded with ``translate`` over
a table derived once from Unicode decompositions (every letter whose canonical
decomposition starts with an ASCII letter), and stray combining marks are removed with a regex.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0x00C0, 0x3000):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: str | Column) -> Column:
    """Removes accents and combining marks: ``Ñ`` becomes ``N``, ``í`` becomes ``i``."""
    return F.regexp_replace(F.translate(_col(c), ACCENTED, UNACCENTED), r"\p{M}+", "")


def slugify(c: str | Column) -> Column:
    """Lower-case ASCII slug: accents removed, each run of other characters one ``-``, ends trimmed.

    ``Valle Ñancahua`` gives ``valle-nancahua`` and ``Corregidor(a)`` gives ``corregidor-a``.
    """
    folded = F.lower(fold_accents(c))
    dashed = F.regexp_replace(folded, r"[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def party_key(c: str | Column) -> Column:
    """Canonical party label: accents removed, white space collapsed and trimmed, upper case.

    Hyphens and dots are kept, so ``A-B`` and ``A - B`` stay different.
    """
    spaced = F.regexp_replace(fold_accents(c), r"[\s\p{Z}]+", " ")
    return F.upper(F.regexp_replace(spaced, r"^ | $", ""))


def clean_line(c: str | Column) -> Column:
    """A text line without its trailing carriage return."""
    return F.regexp_replace(_col(c), r"\r+$", "")
