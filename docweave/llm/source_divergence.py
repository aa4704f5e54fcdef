"""Source audit: how the words of each source differ from those of its language and of the other sources.

Every source of a language, and the language as a whole, gives each common term a smoothed share of its words
in parts per billion. Two things are reported per source: the summed difference to each other source, and
the terms that it uses more than its language does.

Terms are many and long, and most never appear in the result. So only 64-bit digests of them are shuffled.
The smallest and largest term behind each digest are compared: where they differ, two terms share a digest,
and those are counted again by their full text. Terms themselves are joined back for the reported rows.

Counts and shares are whole numbers and exact. A null text, language or source counts as an empty string.
Repeated rows count as documents of their own. A language without common terms has differences of 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.shared import stored
from docweave.sources.shipping import ship_package

#: Documents of a language that a term must occur in to count as common.
MIN_DOCS = 30
#: Added to every count, so that a term that a source lacks still has a share.
SMOOTHING = 5
#: Terms reported of each source.
RANKS = 50
#: Table rows up to which a list of digests is sent to every task (at 8 bytes each).
SENT_DIGESTS = 1 << 20
_BILLION_IN_STEPS = (1000, 1000, 1000)
_SLICE_BYTES = 1 << 20
_CELLS_AT_ONCE = 400_000
# Terms are runs of ASCII letters and of everything beyond ASCII. Bytes beyond ASCII are the same in any case.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists that a slice of the text gives."""
    start = 0
    while start < len(text):
        end = start + _SLICE_BYTES
        while end < len(text) and _LETTERS[text[end]] != 0x20:
            end += 1
        yield text[start:end].translate(_LETTERS).split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lang, source, text to occurrences and documents of each term, per group and task."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            names = pa.array(list(n), pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), names,
                pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64()),
            ], names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    for b in batches:
        for lang, source, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            held: set[bytes] = set()
            for some in terms(text.as_py()):
                n.update(some)
                held.update(some)
            docs.update(held)
        if sum(len(n) for n, _ in counts.values()) > _CELLS_AT_ONCE:
            yield from flush()
    yield from flush()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), exact for totals below 9 * 10^15."""
    whole, rest = np.divmod(counts, totals)
    for step in _BILLION_IN_STEPS:
        more, rest = np.divmod(rest * step, totals)
        whole = whole * step + more
    return 1 + whole


def _compare(groups: dict[str, dict[str, int]], vocabulary: dict[str, int], between_sources: bool):
    """Differences of shares for rows of lang, key, word, sources, counts: between sources, summed over the rows of a batch,
    or else of each source's terms to the language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lang in b.column(0).unique().to_pylist():
                part = b.filter(pc.equal(b.column(0), lang))
                names = list(groups[lang])
                totals = np.array([groups[lang][s] for s in names], np.int64)
                smooth = SMOOTHING * vocabulary[lang]
                step = (1 << 22) // len(names) + 1
                for rows in (part.slice(k, step) for k in range(0, len(part), step)):
                    _, key, word, sources, ns = rows.columns
                    counts = np.zeros((len(rows), len(names)), np.int64)
                    row = np.repeat(np.arange(len(rows)), pc.list_value_length(sources).to_numpy())
                    place = pc.index_in(sources.flatten(), pa.array(names, pa.string())).to_numpy()
                    counts[row, place] = ns.flatten().to_numpy()
                    own = shares(counts + SMOOTHING, totals + smooth)
                    if between_sources:
                        for s in range(1, len(names)):
                            value = np.abs(own[:, :s] - own[:, s:s + 1]).sum(0)
                            yield pa.RecordBatch.from_arrays([
                                pa.array([lang] * s, pa.string()), pa.array([names[s]] * s, pa.string()), pa.array(names[:s], pa.string()), pa.array(value)],
                                names=["lang", "source", "item", "value"])
                    else:
                        usual = shares(counts.sum(1) + SMOOTHING, np.int64(totals.sum() + smooth))
                        at, s = np.nonzero((counts > 0) & (own > usual[:, None]))
                        yield pa.RecordBatch.from_arrays([
                            pa.array([lang] * len(at), pa.string()), pa.array(names, pa.string()).take(pa.array(s)), key.take(pa.array(at)), word.take(pa.array(at)),
                            pa.array(own[at, s] - usual[at])], names=["lang", "source", "key", "word", "value"])

    return run


def _common(cells: DataFrame, min_docs: int) -> DataFrame:
    """Terms (`key`, and `word` where the key alone is not enough) in enough documents of a language, with their counts by source."""
    by_source = cells.groupBy("lang", "source", "key", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    entry = F.struct("source", "n")
    return (
        by_source.groupBy("lang", "key", "word").agg(F.sum("docs").alias("docs"), F.collect_list(entry).alias("c"))
        .where(F.col("docs") >= min_docs).select("lang", "key", "word", F.col("c.source").alias("sources"), F.col("c.n").alias("counts"))
    )


def _lookup(digests: DataFrame) -> DataFrame:
    """Digests as the smaller side of a join: sent to every task where a count has shown that they are few."""
    return F.broadcast(digests) if digests.count() <= SENT_DIGESTS else digests


def audit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = MIN_DOCS, ranks: int = RANKS,
          digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """`lang`, `source`, `part`, `item`, `value` and `rank`, from the largest value down, ties by item.

    Part `pair`: item is another source of the language, value the summed difference of shares over all common terms.
    Part `term`: item is a term the source uses more than its language, value by how much; the first `ranks` only.
    The names and sizes of the sources reach the driver; the result holds a row for each pair of them.
    """
    ship_package(docs.sparkSession)
    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))),
                         F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    counted = filled.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    cells = stored(counted.withColumn("term", F.col("term").cast("string")), "term-counts").withColumn("key", digest(F.col("term")).cast("long"))
    common = stored(_common(cells.withColumn("word", F.lit(None).cast("string")), min_docs), "common-terms")
    few = _lookup(common.select("key").distinct())
    behind = cells.select("key", "term").join(few, "key", "left_semi").distinct()
    names = stored(behind.groupBy("key").agg(F.min("term").alias("least"), F.max("term").alias("greatest")), "terms")
    shared = names.where("least != greatest").select("key")
    if not shared.isEmpty():
        split = _common(cells.join(_lookup(shared), "key", "left_semi").withColumn("word", F.col("term")), min_docs)
        common = stored(split.unionByName(common.join(shared, "key", "left_anti")), "common-terms")

    groups: dict[str, dict[str, int]] = {}
    every = filled.select("lang", "source").distinct()
    sizes = common.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c")).groupBy("lang", "c.sources").agg(F.sum("c.counts").alias("n"))
    for lang, source in every.collect():
        groups.setdefault(lang, {})[source] = 0
    for lang, source, n in sizes.collect():
        groups[lang][source] = n
    vocabulary = {r.lang: r.n for r in common.groupBy("lang").agg(F.count("*").alias("n")).collect()}

    one_way = common.mapInArrow(_compare(groups, vocabulary, True), "lang string, source string, item string, value long")
    one_way = one_way.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    known = docs.sparkSession.createDataFrame([(lang, s) for lang, found in groups.items() for s in found], "lang string, source string")
    others = known.join(known.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = others.join(one_way.select("lang", both.alias("p"), "value").select("lang", "p.*", "value"), ["lang", "source", "item"], "left").fillna(0, ["value"])

    order = Window.partitionBy("lang", "source")
    more = common.mapInArrow(_compare(groups, vocabulary, False), "lang string, source string, key long, word string, value long")
    # Ties at the last rank are all kept until their terms are known.
    first = more.withColumn("rank", F.rank().over(order.orderBy(F.desc("value")))).where(F.col("rank") <= ranks)
    named = first.join(names.select("key", "least"), "key").select("lang", "source", F.coalesce("word", "least").alias("item"), "value")
    ranked = F.row_number().over(order.orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    terms_part = named.withColumns({"part": F.lit("term"), "rank": ranked}).where(F.col("rank") <= ranks).select(columns)
    return pairs.withColumns({"part": F.lit("pair"), "rank": ranked}).select(columns).unionByName(terms_part)
