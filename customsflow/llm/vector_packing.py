"""Packing token sequences by vector bin packing.

A sequence has room for so many tokens, segments and loss-bearing tokens at
once.  The dot-product heuristic fills one sequence at a time with the example
whose needs point most in the direction of the room that is left, so that one
limit isn't used up long before the others.  Where examples may be cut, the
last one is cut to fit, and what is left of it waits for a later sequence.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from customsflow.llm.storage import read_corpus

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Examples to choose from; a task never holds more.
POOL = 512
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
LONG_TEXT = 20_000


class Limits(NamedTuple):
    """What one sequence can hold."""

    tokens: int = SEQUENCE_TOKENS
    segments: int = 256
    loss_tokens: int = SEQUENCE_TOKENS


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of an example, at ``offset`` of a sequence."""

    example: object
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Fills sequences from a bounded pool of examples.

    ``cut``: examples may be split; each of their tokens then counts as
    loss-bearing, as in plain documents.
    """

    def __init__(self, limits: Limits = Limits(), cut: bool = False) -> None:
        self.limits, self.cut = np.array(limits, dtype=np.int64), cut
        self.needs = np.zeros((0, 3), dtype=np.int64)
        self.waiting: list[tuple[object, int]] = []
        self.sequences = 0

    def add(self, examples: list[tuple[object, int, int]]) -> Iterator[Piece]:
        """Takes (example, tokens, loss-bearing tokens); gives the pieces of the sequences that are full."""
        most = self.limits[0]
        new = []
        for example, tokens, loss in examples:
            start = 0
            while self.cut and tokens - start >= most:
                yield Piece(example, start, int(most), self._next(), 0)
                start += int(most)
            if not self.cut and (tokens > most or loss > self.limits[2]):
                raise ValueError(f"example {example} is larger than a sequence")
            if tokens > start:
                new.append((example, start, tokens - start, tokens - start if self.cut else loss))
        self.waiting += [(example, start) for example, start, _, _ in new]
        self.needs = np.concatenate([self.needs, np.array([(n, 1, loss) for *_, n, loss in new],
                                                          dtype=np.int64).reshape(-1, 3)])
        while len(self.waiting) > POOL:
            yield from self._fill()

    def finish(self) -> Iterator[Piece]:
        while self.waiting:
            yield from self._fill()

    def _next(self) -> int:
        self.sequences += 1
        return self.sequences - 1

    def _fill(self) -> Iterator[Piece]:
        room, held = self.limits.copy(), []
        while len(self.waiting) and room[0] and room[1]:
            # Weighed by the limits, so that tokens and segments compare.
            likeness = (self.needs / self.limits) @ (room / self.limits)
            fits = (self.needs <= room).all(axis=1)
            if fits.any():
                i = int(np.where(fits, likeness, -1).argmax())
            elif self.cut:
                i = int(likeness.argmax())
            else:
                break
            example, start = self.waiting[i]
            length = int(min(self.needs[i, 0], room[0]))
            held.append((example, start, length))
            room -= np.minimum(self.needs[i], room) if fits[i] else (length, 1, length)
            if length < self.needs[i, 0]:
                self.waiting[i] = (example, start + length)
                self.needs[i] -= (length, 0, length)
            else:
                self.waiting[i] = self.waiting[-1]
                self.needs[i] = self.needs[-1]
                self.waiting.pop()
                self.needs = self.needs[:-1]
        yield from self._laid_out(held, int(self.limits[0] - room[0]))

    def _laid_out(self, held: list[tuple[object, int, int]], total: int) -> Iterator[Piece]:
        """One sequence, or, if it isn't full and may be cut, sequences of powers of two, which need no padding."""
        size = total if total == self.limits[0] or not self.cut else 1 << total.bit_length() - 1
        sequence, offset = self._next(), 0
        for example, start, length in held:
            while length:
                if offset == size:
                    total -= size
                    size = 1 << total.bit_length() - 1
                    sequence, offset = self._next(), 0
                part = min(length, size - offset)
                yield Piece(example, start, part, sequence, offset)
                start, length, offset = start + part, length - part, offset + part


@cache
def _encoder(folder: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    quick = tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
    return quick, Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """Ids of the byte-level vocabulary, then the end-of-document id.

    Both libraries give the same ids.  tiktoken is several times faster on
    prose, but its time grows with the square of a word's length, so texts
    with a very long word go to tokenizers.
    """
    quick, exact = _encoder(folder)
    text = text or ""
    if len(text) > LONG_TEXT and max(map(len, text.split()), default=0) > LONG_TEXT:
        ids = exact.encode(text, add_special_tokens=False).ids
    else:
        ids = quick.encode_to_numpy(text, allowed_special="all")
    return np.append(np.asarray(ids, dtype="<u4"), np.uint32(END_OF_DOCUMENT)).astype("<u4")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of at most 1024 tokens from the ids of all documents.

    One row per piece: doc_id, start, length, ids_crc32 (of the ids as
    little-endian 32-bit integers), doc_tokens, sequence_id and offset.  Each
    task packs the documents it reads, so nothing is shuffled.  All sequences
    are full, but for a few per task that end at a power of two.  A NULL text
    is an empty one and has the end-of-document id only; repeated rows are packed
    each by itself.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, held = Packer(cut=True), {}
        first = TaskContext.get().partitionId() << 32

        def rows(pieces: Iterator[Piece]) -> pd.DataFrame:
            out = []
            for number, start, length, sequence, offset in pieces:
                doc_id, ids = held[number]
                out.append((doc_id, start, length, zlib.crc32(ids[start:start + length].tobytes()), len(ids),
                            first + sequence, offset))
            table = pd.DataFrame(out, columns=columns)
            return table.astype({"doc_id": "Int64"})

        number = 0
        for batch in batches:
            for at in range(0, len(batch), POOL):
                new = []
                for doc_id, text in batch.iloc[at:at + POOL][["doc_id", "text"]].itertuples(index=False):
                    ids = token_ids(text, folder)
                    held[number] = (None if pd.isna(doc_id) else int(doc_id), ids)
                    new.append((number, len(ids), len(ids)))
                    number += 1
                yield rows(packer.add(new))
                waiting = {n for n, _ in packer.waiting}
                held = {n: x for n, x in held.items() if n in waiting}
        yield rows(packer.finish())

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return documents.select("doc_id", "text").mapInPandas(pack, ", ".join(f"{c} long" for c in columns))


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Whole instruction examples packed under all limits at once.

    ``examples`` has example_id, tokens and loss_tokens.  One row per example:
    example_id, sequence_id and offset.  Examples larger than a sequence raise
    an error; those with a NULL count or no tokens are left out.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(limits)
        first = TaskContext.get().partitionId() << 32

        def rows(pieces: Iterator[Piece]) -> pd.DataFrame:
            return pd.DataFrame([(p.example, first + p.sequence, p.offset) for p in pieces],
                                columns=["example_id", "sequence_id", "offset"])

        for batch in batches:
            yield rows(packer.add(list(batch.itertuples(index=False, name=None))))
        yield rows(packer.finish())

    return (examples.select("example_id", "tokens", "loss_tokens").dropna().where(F.col("tokens") > 0)
            .mapInPandas(pack, "example_id long, sequence_id long, offset long"))


def pack_documents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_corpus(spark, folder))
