"""Where texts mention names from a list, however long the list is.

The names are dealt into blocks of a fixed size. Each block becomes one search automaton, which finds all of its names in a
single pass over a text. The documents are scanned once for each block.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.text import WHITESPACE, strip_ws
from docweave.sources.store import write_stage

#: Names in one automaton, which every task holds.
BLOCK_NAMES = 200_000
_FOUND = "uri string, name_key string, occurrences long"
_BLANKS = f"[{WHITESPACE}]+"


def even_spaces(text: Column) -> Column:
    """Lower-cased, with every run of white space made one space."""
    return F.regexp_replace(F.lower(text), _BLANKS, " ")


def spaced_key(name: Column) -> Column:
    """A name as it is looked for in texts; null when blank."""
    return F.nullif(strip_ws(even_spaces(name)), F.lit(""))


def _inside_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and (text[at].isalpha() or text[at].isdecimal())


def _counter(names: list[str]):
    def run(batches):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for name in names:
            automaton.add_word(name, name)
        automaton.make_automaton()
        for pdf in batches:
            rows = []
            for uri, texts in zip(pdf["uri"], pdf["texts"]):
                found: Counter = Counter()
                for text in texts:
                    for last, name in automaton.iter(text):
                        if not _inside_word(text, last + 1) and not _inside_word(text, last - len(name)):
                            found[name] += 1
                rows += [(uri, name, n) for name, n in found.items()]
            yield pd.DataFrame(rows, columns=["uri", "name_key", "occurrences"])

    return run


def count_mentions(documents: DataFrame, names: DataFrame, path: str, block_names: int = BLOCK_NAMES) -> DataFrame:
    """`uri`, `name_key` and `occurrences` for every name that stands in a document as a whole, stored at `path`.

    `documents` has `uri` and `texts`, an array with `even_spaces`; `names` has distinct `name_key`s. A name counts at
    every place where it begins, also inside a longer name.
    """
    blocks = max(1, math.ceil(names.count() / block_names))
    block = F.pmod(F.xxhash64("name_key"), F.lit(blocks))
    found = documents.sparkSession.createDataFrame([], _FOUND)
    for k in range(blocks):
        held = [r.name_key for r in names.where(block == k).select("name_key").collect()]
        if held:
            found = found.unionByName(write_stage(documents.select("uri", "texts").mapInPandas(_counter(held), _FOUND), f"{path}/block-{k}"))
    return found
