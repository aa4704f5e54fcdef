"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Spark splits the texts into words, each with the space before it. A tokenizer never merges
across such a boundary, so a text's ids are its words' ids in a row. Words repeat: each block of
documents is turned into a table of its distinct words, the tokenizer encodes every entry once, and
the ids are joined back by position. Decoding joins ids with the vocabulary's pieces by id.

The word table belongs to a block of documents (`BLOCK_DOCS` at most), not to the corpus: joining a
corpus-wide table back would shuffle every word occurrence, several times the size of the texts.

Null texts count as empty: they have no ids and decode to an empty text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.shared import columns_of, extended, free_name
from docweave.sources.shipping import ship_package

#: Documents that share a word table.
BLOCK_DOCS = 4000
# The tokenizer's own record of a word is far larger than its ids.
_ENCODED_AT_ONCE = 10_000
# What may follow a space without starting a word: white space of any script (all of U+2000 to U+206F, to be safe).
_SPACE = r"\s\x0B\x1C-\x1F\x85\xA0  -⁯　"


def spaced_words(text: Column) -> Column:
    """Cut a text before each space that a word follows. The pieces joined give the text."""
    return F.split(F.coalesce(text, F.lit("")), rf"(?= [^{_SPACE}])")


def _ids(tokenizer, words: list[str]) -> pa.ListArray:
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return pa.array([e.ids for e in encoded], pa.list_(pa.int32()))


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into blocks of documents, which bounds the memory that words and ids take at once."""
    return (batch.slice(k, BLOCK_DOCS) for k in range(0, len(batch), BLOCK_DOCS))


def _encode(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for b in (block for batch in batches for block in _blocks(batch)):
            words = b.column(b.num_columns - 1)
            table = words.flatten().dictionary_encode()
            entries = range(0, len(table.dictionary), _ENCODED_AT_ONCE)
            encoded = [_ids(tokenizer, table.dictionary.slice(k, _ENCODED_AT_ONCE).to_pylist()) for k in entries]
            ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks().take(table.indices)
            # From words per document and ids per word to ids per document.
            word_ends = words.offsets.to_numpy() - words.offsets[0].as_py()
            id_ends = ids.offsets.to_numpy()
            flat = ids.flatten()
            per_document = pa.ListArray.from_arrays(pa.array((id_ends - id_ends[0])[word_ends], pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], per_document], names=[*b.schema.names[:-1], "ids"])

    return run


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Put `ids`, the token ids of the whole text without added special tokens, in place of the text. Another
    column of that name is replaced. The tokenizer file (JSON) is read once, where the job is started."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    others = docs.drop("ids", text_col)
    words = docs.select(*columns_of(others), spaced_words(F.col(text_col)).alias(free_name(others, "words")))
    return words.mapInArrow(_encode(tokenizer_json), extended(others, "ids array<int>"))


def piece_table(tokenizer_file: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, in order of ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    pieces = {i: bytes(byte_of[c] for c in p) for p, i in spec["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode("utf-8") for t in spec["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def _decode(pieces: list[bytes], ids_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.binary())
        for b in batches:
            ids = b.column(ids_at)
            joined = table.take(ids.flatten())
            # The pieces lie side by side in one buffer, so each document is one slice of it.
            _, ends, data = joined.buffers()
            ends = np.frombuffer(ends, np.int32)[joined.offset:] if len(joined) else np.zeros(1, np.int32)
            cuts = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
            view = memoryview(data or b"")
            texts = [str(view[a:z], "utf-8", "replace") for a, z in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], names=[*b.schema.names, "decoded"])

    return run


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Add `decoded`, the text that the ids stand for, special tokens included."""
    ship_package(docs.sparkSession)
    kept = docs.drop("decoded")
    run = _decode(piece_table(tokenizer_file), kept.columns.index(ids_col))
    return kept.mapInArrow(run, extended(kept, "decoded string"))
