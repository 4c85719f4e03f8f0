"""Byte-level BPE encoding through a table of distinct words, and decoding through a table of pieces.

A byte-level BPE splits a text before it merges, and none of its splits joins a
character to white space that follows it. So a text falls into *words* (white
space and the run of other characters after it) whose ids don't depend on their
neighbours. Each task keeps a table from distinct word to ids, asks the
tokenizer only for words it hasn't met, and joins the ids back in the order of
the words. Decoding looks every id up in the table of pieces and joins their
bytes.

The tables live in the tasks: a table of the whole corpus would have to be
joined back by document and position, which moves several times the text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from marketframe.llm.arrow_text import slices

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: Where this is absent, words start exactly at the white space.
RUN = re.compile(r"\s\s")

#: How a byte-level BPE splits a text before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct words a task remembers before it starts a new table. It only saves work; results don't depend on it.
#: Worker processes keep their tables beside the tasks of later stages, so they should be small.
TABLE_WORDS = 100_000


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class WordTable(dict):
    """Ids of distinct words as little-endian 32-bit integers; a word that is missing is encoded when first asked for."""

    def __init__(self, definition: str):
        by_id = pieces(definition)
        special = {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"]}
        self.plain = tiktoken.Encoding(
            "words", pat_str=SPLIT, special_tokens=special,
            mergeable_ranks={piece: at for at, piece in enumerate(by_id) if piece and at not in special.values()},
        )
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: str) -> bytes:
        # Libraries may class characters of recent Unicode versions differently; those below U+0250 are old.
        if max(word) < "\u0250" and not self.special.search(word):
            ids = self.plain.encode_ordinary(word)
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = encoded = array("I", ids).tobytes()
        return encoded

    def encode(self, text: str) -> bytes:
        if len(self) > TABLE_WORDS:
            self.clear()
        if not text or text[0].isspace() or "\0" in text or RUN.search(text):
            words = WORD.findall(text)
        else:  # the same words, found faster
            words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return b"".join(map(self.__getitem__, words))


_tables: dict[int, WordTable] = {}


def word_table(definition: str) -> WordTable:
    """The table of this Python process, which later tasks find filled."""
    key = hash(definition)
    if key not in _tables:
        _tables.clear()
        _tables[key] = WordTable(definition)
    return _tables[key]


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """One list of ids per encoded text."""
    offsets = np.zeros(len(encoded) + 1, dtype=np.int32)
    np.cumsum([len(ids) // 4 for ids in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``key`` and ``ids``: every text's token ids, special tokens only where the text spells them out.

    A null or empty text has no ids. Rows with a null or repeated key stay as they are.
    """
    definition = tokenizer_json(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition)
        for batch in slices(batches):
            ids = [table.encode(value or "") for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), id_lists(ids)], ["key", "ids"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, ids array<int>").withColumnRenamed(
        "key", key
    )


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the rest
    for characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + at): byte for at, byte in enumerate(rest)}


def pieces(definition: str) -> list[bytes]:
    """Bytes of each id, by id."""
    parsed, to_byte = json.loads(definition), byte_of_character()
    by_id = {at: bytes(to_byte[c] for c in piece) for piece, at in parsed["model"]["vocab"].items()
             if all(c in to_byte for c in piece)}
    by_id |= {token["id"]: token["content"].encode() for token in parsed["added_tokens"]}
    return [by_id.get(at, b"") for at in range(max(by_id) + 1)]


def decode(encoded: DataFrame, ids: str = "ids", into: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with a column ``into``: the text its ids spell. Null ids give an empty text."""
    definition = tokenizer_json(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pieces(definition).__getitem__
        for batch in slices(batches):
            texts = [b"".join(map(piece, row or ())).decode("utf-8", "replace")
                     for row in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, into])

    at = encoded.columns.index(ids)
    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(into, T.StringType())]))


def round_trip(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``key``, ``ids`` and ``decoded``: what :func:`encode` and then :func:`decode` give, with the ids as one binary value of
    little-endian 32-bit integers.

    Both steps share one worker and its tables, which takes a third of the memory of two steps that run side by side.
    """
    definition = tokenizer_json(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, piece = word_table(definition), pieces(definition).__getitem__
        for batch in slices(batches):
            ids = [table.encode(value or "") for value in batch.column(1).to_pylist()]
            texts = [b"".join(map(piece, memoryview(row).cast("I"))).decode("utf-8", "replace") for row in ids]
            columns = [batch.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)
