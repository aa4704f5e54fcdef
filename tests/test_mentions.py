"""Names found in texts against a search for each name alone."""

import pytest

from docweave.functions.text import WHITESPACE
from docweave.operators import mentions


def even(text):
    out = "".join(" " if c in WHITESPACE else c for c in text.lower())
    while "  " in out:
        out = out.replace("  ", " ")
    return out


def places(text, key):
    at = text.find(key)
    while at >= 0:
        around = text[at - 1:at] + text[at + len(key):at + len(key) + 1]
        if not any(c.isalpha() or c.isdecimal() for c in around):
            yield at
        at = text.find(key, at + 1)


def test_names_stand_as_a_whole(spark, workspace):
    docs = spark.createDataFrame([("u", ["a gear box, gear-box gearbox gear box2 (gear) gear gear box"]), ("v", [])], "uri string, texts array<string>")
    names = spark.createDataFrame([("gear",), ("gear box",), ("gear gear",), ("(gear)",), ("box",)], "name_key string")
    got = {r.name_key: r.occurrences for r in mentions.count_mentions(docs, names, workspace).collect()}
    assert got == {"gear": 6, "gear box": 2, "gear gear": 1, "(gear)": 1, "box": 3}
