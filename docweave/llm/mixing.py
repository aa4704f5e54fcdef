"""Mixing sources to target weights.

Documents get hash-random keys. Within each source they are ordered by key, in ranges of the key
space that hold a few hundred documents each, and ranges in blocks of a few thousand. Running sums
over the blocks, the ranges of a block and the documents of a range give a document its place in the
source's token order. A source's budget then comes down to whole passes over the source and one cut: a
key up to which documents are taken once more. The cut is a single row per source, so applying the mix
needs no further shuffle of documents.

Null texts have size zero and are never taken. Null is a source of its own. Rows that repeat both id and text
share a key and are cut together. Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.shared import bind, columns_of, free_name, stored, words_of

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2.0
RANGE_DOCS = 400
#: Bits of a range's number that tell the ranges of one block apart.
BLOCK_BITS = 12


def target_sizes(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 most_passes: float = MOST_PASSES) -> dict[str | None, float]:
    """Split `share` times the total size over the sources by weight, none above `most_passes` times
    its own size; what a full source cannot take goes to the others by weight.

    Sources are taken by code point, null last, and the weights repeat over them.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, targets, open_sources = share * sum(sizes.values()), {}, set(names)
    while open_sources:
        per_weight = left / sum(weight[s] for s in open_sources)
        full = [s for s in names if s in open_sources and per_weight * weight[s] > most_passes * sizes[s]]
        if not full:
            return targets | {s: per_weight * weight[s] for s in open_sources}
        for s in full:
            targets[s] = most_passes * sizes[s]
            left -= targets[s]
            open_sources.discard(s)
    return targets


def _at_cut(parts: DataFrame, place: str, size: str, start: Column) -> DataFrame:
    """Of each source's parts in order, the one that its budget `rest` ends in; `before` is the size of all earlier ones."""
    earlier = F.sum(size).over(Window.partitionBy("source").orderBy(place).rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.withColumn("before", start + F.coalesce(earlier, F.lit(0)))
    return placed.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col(size)))


def _key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col), F.lit("mix"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_passes: float = MOST_PASSES) -> DataFrame:
    """One row per source: `source_size`, `target`, whole `passes`, and the cut of the last partial pass
    (`cut_key`, `cut_id` and `cut_words`, the words taken from the document at the cut)."""
    spark = docs.sparkSession
    sized = stored(docs.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("id"), _key(id_col, text_col).alias("key"),
        F.size(words_of(F.col(text_col))).cast("long").alias("size"),
    ), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")).collect()
    targets = target_sizes({r.source: r.source_size for r in totals}, weights, share, most_passes)
    rows = []
    for r in totals:
        budget = int(round(targets[r.source]))
        passes = budget // r.source_size if r.source_size else 0
        rows.append((r.source, r.source_size, targets[r.source], passes, budget - passes * r.source_size, r.docs // RANGE_DOCS + 1))
    plan = F.broadcast(spark.createDataFrame(rows, "source string, source_size long, target double, passes long, rest long, ranges long"))

    same = sized["source"].eqNullSafe(plan["source"])
    # The top 24 bits of the key, scaled to the source's number of ranges.
    place = F.shiftrightunsigned("key", 40)
    ranged = sized.join(plan, same).select(plan["source"], "id", "key", "size", "rest", ((place * F.col("ranges")) / F.lit(1 << 24)).cast("long").alias("range"))
    sums = ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("range_size"))
    block = F.shiftright("range", BLOCK_BITS)
    blocks = sums.groupBy("source", "rest", block.alias("block")).agg(F.sum("range_size").alias("block_size"))
    cut_blocks = F.broadcast(_at_cut(blocks, "block", "block_size", F.lit(0)).select(F.col("source").alias("s"), "block", F.col("before").alias("start")))
    # Only the block that holds the cut is opened, and of its ranges only one is ordered document by document.
    opened = sums.join(cut_blocks, F.col("source").eqNullSafe(F.col("s")) & (block == F.col("block")))
    cut_ranges = _at_cut(opened, "range", "range_size", F.col("start"))
    held = F.broadcast(cut_ranges.select(F.col("source").alias("s"), F.col("range").alias("r"), "before"))
    inside = ranged.join(held, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = (
        inside.withColumn("upto", F.col("before") + running)
        .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("size") <= F.col("rest")))
        .select(F.col("source").alias("s"), F.col("key").alias("cut_key"), F.col("id").alias("cut_id"),
                (F.col("rest") - F.col("upto") + F.col("size")).alias("cut_words"))
    )
    return plan.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest", "ranges")


def _order() -> list[Column]:
    # Unsigned order of the key, as the ranges have it.
    return [F.shiftrightunsigned("key", 40), F.col("key"), F.col("id")]


def take_mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All columns of `docs` plus `size`, `source_size`, `target` and `taken`: the words the mix takes from
    the document, repeats counted. Only the document at a source's cut is taken in part.

    Columns of `docs` with one of these names are replaced.
    """
    kept = docs.drop("size", "source_size", "target", "taken")
    key_name, mix_name = free_name(docs, "key"), free_name(docs, "mix")
    plan = F.broadcast(stored(plan, "mix").select(F.struct("*").alias(mix_name)))
    sized = docs.select(*columns_of(docs), _key(id_col, text_col).alias(key_name))
    mix, key, size = F.col(mix_name), F.col(key_name), F.size(words_of(F.col(text_col))).cast("long")
    cut, cut_id = mix["cut_key"], mix["cut_id"]
    high, cut_high = F.shiftrightunsigned(key, 40), F.shiftrightunsigned(cut, 40)
    at_cut = (key == cut) & F.col(id_col).eqNullSafe(cut_id)
    earlier = (high < cut_high) | ((high == cut_high) & ((key < cut) | ((key == cut) & (F.col(id_col) < cut_id))))
    taken = bind(size, lambda n: F.struct(n.alias("size"), (n * mix["passes"] + F.when(at_cut, F.least(n, mix["cut_words"])).when(earlier, n).otherwise(F.lit(0))).cast("long").alias("taken")))
    placed = sized.join(plan, F.col(source_col).eqNullSafe(mix["source"])).withColumn(key_name, taken)
    return placed.select(*columns_of(kept), key["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"), key["taken"].alias("taken"))


def repeat_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as documents, with the columns of `docs`: each row as many times as it is taken, to the nearest whole number."""
    packed = docs.select(F.struct(*columns_of(docs)).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0).cast("int")
    taken = take_mix(packed, plan, "id", "text", "source").select("doc", F.explode(F.array_repeat(F.lit(1), copies)))
    return taken.select("doc.*")
