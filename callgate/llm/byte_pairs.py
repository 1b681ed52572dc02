"""Encoding texts as byte-pair tokens, and decoding them again.

The vocabulary is a tokenizer file whose words are spelled in byte characters, with
an ending on each word's last symbol. A word's symbols form a doubly linked list, and
a priority queue holds the rank of every pair of neighbours that can merge. The best
pair is merged in place, which offers at most two new pairs; queue entries whose
symbols have changed meanwhile are stale and skipped. A word of n symbols therefore
takes n log n steps, however long it is. Decoding joins the vocabulary's strings.

Rules: NULL is the empty text and has no tokens. The names of added tokens stand for
these tokens wherever a text holds them. Lone surrogates cannot occur in Spark
strings. Rows are independent of each other, so repeated rows have equal tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callgate.llm.documents import read_table, text_of

WORDS_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 200_000
ROWS_AT_ONCE = 200
LONGEST_REMEMBERED = 64


class Vocabulary:
    """The tokens and merges of a tokenizer file with word endings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids = model["vocab"] | {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = {number: string for string, number in self.ids.items()}
        self.ending = model["end_of_word_suffix"]
        self.merges = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right]) for rank, (left, right) in enumerate(model["merges"])
        }
        self.added = {token["content"] for token in spec["added_tokens"]}
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.library = Tokenizer.from_file(path)
        self.spelling = byte_characters()
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text, normalised. Characters that this Python does not know
        yet may have a case or kind in the library, which then splits their text."""
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            normal = self.library.normalizer.normalize_str(text)
            found = self.library.pre_tokenizer.pre_tokenize_str(normal)
            back = {character: byte for byte, character in enumerate(self.spelling)}
            return [bytes(back[c] for c in word).decode("utf-8") for word, _ in found]
        # Letters are lowered one by one, so a final sigma is like any other.
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> bytes:
        """The tokens of a text as little-endian unsigned 32-bit numbers."""
        parts = self.at_added.split(text) if self.added else [text]
        out = []
        for part in parts:
            if part in self.added:
                out.append(self.ids[part].to_bytes(4, "little"))
            else:
                out += map(self._word_tokens, self.words(part))
        return b"".join(out)

    def _word_tokens(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            symbols = [self.spelling[byte] for byte in word.encode("utf-8")]
            symbols[-1] += self.ending
            found = np.array(merged([self.ids[s] for s in symbols], self.merges), "<u4").tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.known) >= REMEMBERED_WORDS:
                    self.known.clear()
                self.known[word] = found
        return found

    def decode(self, tokens: bytes) -> str:
        """The strings of the tokens, with a space between two."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(tokens, "<u4").tolist()))


def merged(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """``symbols`` after all merges, lowest rank first and leftmost among equals."""
    after = [*range(1, len(symbols)), -1]
    before = list(range(-1, len(symbols) - 1))
    queue: list[tuple[int, int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        pair = merges.get((symbols[left], symbols[right]))
        if pair:
            heapq.heappush(queue, (pair[0], left, symbols[left], symbols[right], pair[1]))

    for i in range(len(symbols) - 1):
        offer(i, i + 1)
    while queue:
        _, left, first, second, whole = heapq.heappop(queue)
        right = after[left]
        if symbols[left] != first or right < 0 or symbols[right] != second:
            continue  # stale: one of the two has merged with another symbol
        symbols[left], symbols[right] = whole, -1
        after[left] = after[right]
        if after[left] >= 0:
            before[after[left]] = left
            offer(left, after[left])
        if before[left] >= 0:
            offer(before[left], left)
    return [s for s in symbols if s >= 0]


def byte_characters() -> list[str]:
    """The character that spells each byte: printable Latin-1 ones spell themselves,
    the others take the characters from U+0100 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per Python worker."""
    return Vocabulary(path)


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, tokens (binary: four bytes each, little-endian)
    and ``decoded``, the text that they stand for."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                few = batch.slice(at, ROWS_AT_ONCE)
                tokens = [words.encode(text.as_py()) for text in few.column("text")]
                back = pa.array([words.decode(t) for t in tokens], pa.string())
                yield pa.record_batch([few.column("doc_id"), pa.array(tokens, pa.binary()), back], ["doc_id", "tokens", "decoded"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(docs["doc_id"], text_of(docs).alias("text"))
    return texts.mapInArrow(tokenize, f"doc_id {ids}, tokens binary, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they
    decode to. ``path`` is a tokenizer file; by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE)
    return tokenized(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
