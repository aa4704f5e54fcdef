"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a word
is the sum, over all ways to cut it into pieces, of the product of their probabilities; a forward
pass over the word's characters computes it. A text scores the sum of its words' log-probabilities,
and the language with the highest posterior wins.

A text that is null or has no letter gets the language `und` and score 0. Letters outside the
vocabulary have a small fixed probability that is equal in all languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.shared import extended, free_name, stored
from docweave.sources.shipping import ship_package

UNDETERMINED = "und"
#: Labelled documents of each language that the model is fitted on, in expectation; all where there are fewer.
FIT_DOCS = 12_000
_LONGEST_PIECE = 12
_SMOOTHING = 0.2
_UNKNOWN = 1e-7
#: Scores held at once, over all languages. Bounds the memory of a task whatever the texts and languages.
_SCORES_AT_ONCE = 1 << 20


def letter_runs(text: Column) -> Column:
    """Lower-case runs of letters, with their combining marks."""
    runs = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+"), "")
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), runs).otherwise(F.array().cast("array<string>"))


def vocabulary_pieces(model_file: str) -> list[str]:
    """Letter-only pieces of a SentencePiece vocabulary, word-start marks removed, lower-cased."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(k).replace("▁", "").lower() for k in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha() and len(p) <= _LONGEST_PIECE)


class PieceModel:
    """Piece probabilities of each language, and the log of each language's share of the labelled texts."""

    def __init__(self, langs: list[str], pieces: dict[str, np.ndarray], priors: np.ndarray):
        self.langs, self.priors = langs, priors
        self.rows = {piece: k for k, piece in enumerate(pieces, 1)}
        # Row 0 stands for everything that is not a piece.
        self.probabilities = np.vstack([np.zeros(len(langs)), *pieces.values()])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, summed over all its segmentations.

        Words of one length go through the forward pass together.
        """
        scores = np.zeros((len(words), len(self.langs)))
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        step = _SCORES_AT_ONCE // _LONGEST_PIECE // max(1, len(self.langs)) + 1
        for length in np.unique(lengths):
            alike = np.nonzero(lengths == length)[0]
            for at in (alike[k:k + step] for k in range(0, len(alike), step)):
                scores[at] = self._forward([words[k] for k in at], int(length))
        return scores

    def _forward(self, words: list[str], length: int) -> np.ndarray:
        row_of, probabilities = self.rows.get, self.probabilities
        # ways[-k]: probability of the first `end - k` characters.
        ways = [np.ones((len(words), len(self.langs)))]
        shift = np.zeros_like(ways[0])
        for end in range(1, length + 1):
            total = ways[-1] * _UNKNOWN
            for back in range(1, len(ways) + 1):
                rows = np.array([row_of(w[end - back:end], 0) for w in words])
                if rows.any():
                    total += ways[-back] * probabilities[rows]
            ways = [*ways[1 - _LONGEST_PIECE:], total]
            if end % 24 == 0:  # keeps long words above the smallest float
                shift += np.log(total)
                ways = [w / total for w in ways]
        return np.log(ways[-1]) + shift


def _piece_counts(pieces: frozenset[str]):
    """How often each language uses each piece: a word's characters are shared out over the pieces found in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts: Counter = Counter()
            for lang, word, n in zip(*(c.to_pylist() for c in b.columns)):
                size = len(word)
                spans = [(i, j) for i in range(size) for j in range(i + 1, min(size, i + _LONGEST_PIECE) + 1) if word[i:j] in pieces]
                # Longer pieces explain more of the word at once, so they get more of its weight.
                weights = [(j - i) ** 2 for i, j in spans]
                whole = sum(weights)
                for (i, j), w in zip(spans, weights):
                    counts[lang, word[i:j]] += n * size * w / whole / (j - i)
            langs, found = ([k[x] for k in counts] for x in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.string()), pa.array(list(counts.values()), pa.float64())], names=["lang", "piece", "n"])

    return run


def fit(labelled: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        fit_docs: int = FIT_DOCS) -> PieceModel:
    """Estimate piece probabilities from texts with a known language.

    Uses a hash sample of about `fit_docs` rows of each language, all its rows where there are fewer, so that
    rare languages are learned too. The hash covers the id, so that copies of one text are not all drawn
    together. A language's prior is its share of all labelled rows. What reaches the driver is one number for
    each language and piece of the vocabulary.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    docs = {r.lang: r.n for r in known.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    bounds = [F.lit(x) for lang, n in docs.items() if n > fit_docs for x in (lang, int(fit_docs / n * (1 << 20)) + 1)]
    drawn = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 20)) < F.coalesce(F.create_map(*bounds)[F.col(lang_col)], F.lit(1 << 20))
    sample = known.where(drawn) if bounds else known
    words = sample.select(F.col(lang_col).alias("lang"), letter_runs(F.col(text_col)).alias("words"))
    words = stored(words, "labelled-words")
    langs = sorted(docs)
    if not langs:
        return PieceModel([], {}, np.zeros(0))
    counted = words.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    usage = counted.mapInArrow(_piece_counts(frozenset(pieces)), "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    at = {lang: k for k, lang in enumerate(langs)}
    table: dict[str, np.ndarray] = {}
    for lang, piece, n in usage.collect():
        table.setdefault(piece, np.full(len(langs), _SMOOTHING))[at[lang]] += n
    total = sum(table.values(), np.zeros(len(langs))) + _SMOOTHING
    priors = np.log(np.array([docs[x] for x in langs]) / sum(docs.values()))
    return PieceModel(langs, {p: v / total for p, v in table.items()}, priors)


def text_scores(scores: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the rows of `scores` that each text's words name. `words` holds the words of all texts in a row.

    Goes through the words in slices, since a row for every word would take far more memory than the texts.
    """
    sums = np.zeros((len(sizes), scores.shape[1]))
    texts = np.nonzero(sizes)[0]
    ends = np.cumsum(sizes[texts])
    starts = ends - sizes[texts]
    step = _SCORES_AT_ONCE // max(1, scores.shape[1]) + 1
    for a in range(0, len(words), step):
        z = min(a + step, len(words))
        first, last = np.searchsorted(ends, [a, z - 1], side="right")
        cuts = np.maximum(starts[first:last + 1], a) - a
        sums[texts[first:last + 1]] += np.add.reduceat(scores[words[a:z]], cuts, axis=0)
    return sums


def _predict(model: PieceModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = b.column(b.num_columns - 1)
            coded = words.flatten().dictionary_encode()
            sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            langs, best = [UNDETERMINED] * len(sizes), np.zeros(len(sizes))
            if len(model.langs) and len(sizes):
                scores = model.word_scores(coded.dictionary.to_pylist())
                sums = text_scores(scores, coded.indices.to_numpy(zero_copy_only=False), sizes) + model.priors
                top = sums.argmax(axis=1)
                posterior = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                for k in np.nonzero(sizes)[0]:
                    langs[k], best[k] = model.langs[top[k]], posterior[k]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(langs, pa.string()), pa.array(best)], names=[*b.schema.names[:-1], "lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, the posterior probability of that language (0 to 1).

    Only the text is read. Columns of `docs` with one of these names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("lang_pred", "score")
    return kept.select("*", letter_runs(F.col(text_col)).alias(free_name(kept, "words"))).mapInArrow(_predict(model), extended(kept, "lang_pred string, score double"))
