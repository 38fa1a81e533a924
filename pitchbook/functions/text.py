"""Text as compared: without surrounding white space, and without differences in case, accents or look-alike letters."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cyrillic capitals and the Latin capitals that look the same.
LOOK_ALIKES = ("АВЕКМНОРСТУХ", "ABEKMHOPCTYX")


def comparable(text: Column) -> Column:
    """``text`` in lower case without white space around it, tabs and no-break spaces included."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


@cache
def accents() -> tuple[str, str]:
    """Accented letters with the marks themselves behind, and the letters without their marks."""
    letters, plain, marks = [], [], []
    for letter in map(chr, range(128, sys.maxunicode + 1)):
        first, *rest = unicodedata.normalize("NFD", letter)
        if unicodedata.combining(letter):
            marks.append(letter)
        elif rest and all(map(unicodedata.combining, rest)):
            letters.append(letter)
            plain.append(first)
    return "".join(letters + marks), "".join(plain)


def folded_name(text: Column) -> Column:
    """``text`` in upper case without accents, with single spaces, and Latin letters for Cyrillic ones that look the same."""
    bare = F.upper(F.translate(text, *accents()))
    return F.trim(F.regexp_replace(F.translate(bare, *LOOK_ALIKES), r"(?U)\s+", " "))
