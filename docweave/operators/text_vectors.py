"""Text vectors learned from a corpus: documents that use words of one subject lie close, even without a word in common.

Documents and words form a matrix of weights: how often a word occurs, times how rare it is, each document
scaled to length 1. Its strongest directions come from a randomised singular value decomposition. A
random basis is multiplied by the matrix and back a few times, which turns it towards them. Each multiplication is one
pass over the stored documents. Only the basis, of `MOST_WORDS` rows at most, is held whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.providers import QUERY_INSTRUCTION
from docweave.sources.store import write_stage

DIM = 64
#: Directions followed beyond those that are kept, which makes the kept ones more exact.
SPARE = 16
PASSES = 4
#: Words that directions may have a part in: those with the greatest weight in the corpus.
MOST_WORDS = 50_000
_BLOCK = 512


def letter_runs(text: str) -> list[str]:
    """The words of a text: maximal runs of letters, lower-cased."""
    return [w.lower() for w in "".join(c if c.isalpha() else " " for c in text).split(" ") if w]


class Directions:
    """Orthogonal unit vectors over words. An embedder: `embed` gives new texts vectors comparable with the corpus's."""

    def __init__(self, words: list[str], rarity: np.ndarray, basis: np.ndarray):
        self.words, self.rarity, self.basis, self.dim = words, rarity, basis, basis.shape[1]
        self._place = {w: k for k, w in enumerate(words)}

    def embed(self, texts: list[str | None]) -> list[list[float] | None]:
        """No vector for texts without a known word."""
        return [None if t is None else self._one(t.removeprefix(QUERY_INSTRUCTION)) for t in texts]

    def _one(self, text: str) -> list[float] | None:
        counts = Counter(self._place[w] for w in letter_runs(text) if w in self._place)
        at = np.array(list(counts), np.int64)
        weights = np.array(list(counts.values())) * self.rarity[at]
        length = np.linalg.norm(weights)
        return (weights / length @ self.basis[at]).tolist() if length > 0 else None


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same documents, some hundred at once: their words take several times the memory of their texts."""
    return (b.slice(k, _BLOCK) for b in batches for k in range(0, len(b), _BLOCK))


def counted_words(docs: DataFrame, key: str, text: Column) -> DataFrame:
    """Per document its `entries`: each of its words once, and how often it occurs. `row` tells documents apart once stored."""
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), F.lit(0)), lambda w: F.lower(w))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _few(batches):
            coded = b.column("words").flatten().dictionary_encode()
            document = np.repeat(np.arange(len(b)), pc.list_value_length(b.column("words")).to_numpy())
            size = max(len(coded.dictionary), 1)
            found, times = np.unique(document * size + coded.indices.to_numpy(), return_counts=True)
            entries = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(found % size)), pa.array(times)], names=["word", "n"])
            starts = np.searchsorted(found, np.arange(len(b) + 1) * size)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), entries)], names=["row", key, "entries"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), key, words.alias("words"))
    return numbered.mapInArrow(counted, f"row long, {key} string, entries array<struct<word:string,n:long>>")


def weighted_words(counts: DataFrame, workspace: str) -> tuple[DataFrame, DataFrame]:
    """The documents of `counted_words` with the `length` of their rows of weights, and per word its `rarity` and `weight` in the corpus."""
    words = counts.select("row", F.inline("entries"))
    # Small tables are stored first: Spark then knows their size and sends them to the documents instead of dealing those out.
    rarity = write_stage(words.groupBy("word").agg(F.log(F.lit(float(counts.count())) / F.count("*")).alias("rarity")), f"{workspace}/word_rarity")
    weight = F.col("n") * F.col("rarity")
    lengths = write_stage(words.join(rarity, "word").groupBy("row").agg(F.sqrt(F.sum(weight * weight)).alias("length")), f"{workspace}/lengths")
    measured = write_stage(counts.join(lengths, "row", "left"), f"{workspace}/document_lengths")
    share = F.col("n") / F.col("length")
    shares = measured.where("length > 0").select("length", F.inline("entries")).groupBy("word").agg(F.sum(share * share).alias("shares"))
    return measured, shares.join(rarity, "word").select("word", "rarity", (F.col("shares") * F.col("rarity") * F.col("rarity")).alias("weight"))


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and weights of each document's words."""
    ends = np.cumsum(pc.list_value_length(batch.column("places")).to_numpy(zero_copy_only=False))
    places, weights = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("places", "weights"))
    return zip(np.split(places, ends[:-1]), np.split(weights, ends[:-1]))


def _summed(rows: DataFrame, shape: tuple[int, int], term) -> np.ndarray:
    """The sum of a matrix that each document adds `term(total, places, weights)` to. Tasks' sums meet block by block."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for b in (x for x in batches if len(x)):
            for places, weights in _documents(b):
                term(total, places, weights)
        starts = list(range(0, shape[0], _BLOCK))
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array([total[k:k + _BLOCK].tobytes() for k in starts], pa.binary())], names=["start", "block"])

    def merged(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"start": key[0], "block": [sum(np.frombuffer(x) for x in pdf["block"]).tobytes()]})

    total = np.zeros(shape)
    blocks = rows.mapInArrow(partial, "start int, block binary").groupBy("start").applyInPandas(merged, "start int, block binary")
    for start, block in blocks.collect():
        total[start:start + _BLOCK] = np.frombuffer(block).reshape(-1, shape[1])
    return total


def learn(docs: DataFrame, key: str, text: Column, workspace: str, dim: int = DIM, most_words: int = MOST_WORDS, passes: int = PASSES) -> tuple[DataFrame, Directions]:
    """`key` and `vector` of every document, and the directions that the vectors are measured along."""
    spark = docs.sparkSession
    counts = write_stage(counted_words(docs, key, text), f"{workspace}/document_words")
    measured, weighted = weighted_words(counts, workspace)
    known = weighted.where("weight > 0").orderBy(F.desc("weight"), "word").limit(most_words).orderBy("word").select("word", "rarity").toPandas()
    words, rarity = known["word"].tolist(), known["rarity"].to_numpy(np.float64)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(words, pa.string())
        for b in _few(batches):
            entries, sizes = b.column("entries").flatten(), pc.list_value_length(b.column("entries")).to_numpy()
            places = pc.index_in(entries.field("word"), names).fill_null(-1).to_numpy()
            held = places >= 0
            lengths = np.repeat(b.column("length").to_numpy(zero_copy_only=False), sizes)[held]
            weights = entries.field("n").to_numpy()[held] * rarity[places[held]] / lengths
            starts = pa.array(np.append(0, np.cumsum(held))[np.append(0, np.cumsum(sizes))], pa.int32())
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.ListArray.from_arrays(starts, pa.array(x)) for x in (places[held], weights))], names=[key, "places", "weights"])

    found = measured.select(key, "length", "entries").mapInArrow(placed, f"{key} string, places array<int>, weights array<double>")
    rows = write_stage(found, f"{workspace}/document_places")

    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(len(words), min(dim + SPARE, len(words)))))[0]
    for _ in range(passes if words else 0):
        sent = spark.sparkContext.broadcast(basis)

        def there_and_back(total: np.ndarray, places: np.ndarray, weights: np.ndarray, sent=sent) -> None:
            # A document's words are distinct, so no place is added to twice.
            total[places] += weights[:, None] * (weights @ sent.value[places])

        basis = np.linalg.qr(_summed(rows, basis.shape, there_and_back))[0]
    sent = spark.sparkContext.broadcast(basis)

    def spread(total: np.ndarray, places: np.ndarray, weights: np.ndarray) -> None:
        along = weights @ sent.value[places]
        total += np.outer(along, along)

    if words:
        basis = basis @ np.linalg.eigh(_summed(rows, (basis.shape[1], basis.shape[1]), spread))[1][:, ::-1][:, :dim]
    basis = np.pad(basis, ((0, 0), (0, dim - basis.shape[1])))
    final = spark.sparkContext.broadcast(basis)

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (x for x in batches if len(x)):
            vectors = [weights @ final.value[places] for places, weights in _documents(b)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(vectors, pa.list_(pa.float64()))], names=[key, "vector"])

    return rows.mapInArrow(along, f"{key} string, vector array<double>"), Directions(words, rarity, basis)
