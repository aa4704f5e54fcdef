"""String helpers shared by the jobs, written as Spark column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters counted as white space when stripping text: the characters for which Python's
# str.isspace() is true (Unicode White_Space plus the ASCII separators U+001C..U+001F).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind (tabs and newlines too)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the text is null or holds only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def name_key(col: Column | str) -> Column:
    """Component name as compared across the corpus: trimmed and lower-cased; null when blank."""
    key = F.lower(strip_ws(col))
    return F.when(F.length(key) > 0, key)


def file_name(uri: Column | str) -> Column:
    """The part of a uri after its last '/'."""
    return F.substring_index(F.col(uri) if isinstance(uri, str) else uri, "/", -1)


def strip_extension(name: Column) -> Column:
    """A file name without its last '.' and what follows; unchanged when it has no '.'."""
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def patent_id_from_uri(uri: Column | str) -> Column:
    """Patent id as the landing convention spells it: the file name without its extension."""
    return strip_extension(file_name(uri))


def thousands(col: Column | str) -> Column:
    """Integer written in decimal with ',' between groups of three digits: 1234567 -> '1,234,567'."""
    return F.format_number(F.col(col) if isinstance(col, str) else col, 0)


def _applicant_key(text: str | None) -> str | None:
    if text is None:
        return None
    key = " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFD", text).casefold()).split())
    return key or None


def _applicant_keys(names: pd.Series) -> pd.Series:
    uniques = {v: _applicant_key(v) for v in names.dropna().unique()}
    return names.map(uniques, na_action="ignore")


# Spark has no NFC normalisation or full case folding, so this one step runs in Python over Arrow
# batches (distinct names keyed once per batch). The function is deterministic; it is declared
# non-deterministic only so that the optimizer does not copy it into pushed-down filters, which
# would run it twice.
applicant_key = F.pandas_udf(_applicant_keys, T.StringType()).asNondeterministic()
applicant_key.__doc__ = """Spelling-insensitive applicant key: Unicode NFC, full case folding ('Straße' == 'STRASSE'),
surrounding white space removed and inner runs collapsed to one space; null when blank."""
