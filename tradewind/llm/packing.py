"""Packing of tokenised documents into training sequences of balanced cost.

The work of a sequence grows with its tokens and, by attention, with the square
of each document's length.  Documents are cut at the sequence length; what is
left of them is assigned from the longest down to the sequence of lowest cost
that still has room.  Documents that fit nowhere whole fill the gaps, so every
sequence is full.  The last tokens of a partition go to sequences whose lengths
are powers of two.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm.storage import read_table
from tradewind.llm.wordhash import slices

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Cost of a document of n tokens: n + n * n / QUADRATIC_FROM.
QUADRATIC_FROM = 2048
#: Sequences that are balanced against each other.
POOL = 256
#: Words whose tokens a worker remembers.
CACHED_WORDS = 500_000
#: New words encoded in one call.
JOINED = 500
#: Text encoded at a time; in smaller parts new words are looked for more often.
ENCODED_BYTES = 2 << 20

#: The word pattern of the vocabulary, for lower-case text of Latin-1 characters.
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼½¾]+")


class Encoder:
    """Token ids as little-endian 32-bit bytes.  Words are encoded once and then looked
    up.  No token spans a space, so parts between spaces that are outside Latin-1 or hold
    a special token are looked up as they are, and go through the tokenizer whole."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        #: Whether a token ends a word.
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words in long runs, which are cut where a token ends a word."""
        for start in range(0, len(words), JOINED * 64):
            some = words[start:start + JOINED * 64]
            ids = np.concatenate(self._encode([" ".join(some[i:i + JOINED]) for i in range(0, len(some), JOINED)]))
            data, cuts = ids.tobytes(), [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
            self.known.update(zip(some, map(data.__getitem__, map(slice, cuts[:-1], cuts[1:])), strict=True))

    def _plain(self, text: str) -> bool:
        return (text.isascii() or _latin(text)) and not self.special.search(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words, whole = [], set()
        for text in texts:
            if self._plain(text):
                words.append(_WORD.findall(text.lower()))
                continue
            words.append(found := [])
            for part in text.split(" "):
                if self._plain(part):
                    found += _WORD.findall(part.lower())
                else:
                    found.append(part)
                    whole.add(part)
        if others := list(whole.difference(self.known)):
            self.known.update(zip(others, [ids.tobytes() for ids in self._encode(others)]))
        self._learn(list(set().union(*words).difference(self.known)))
        find = self.known.__getitem__
        return [b"".join(map(find, w)) for w in words]


def _latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


#: A piece: row of its document, first token there, number of tokens.
Piece = tuple[int, int, int]


def assign(pieces: list[Piece], size: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences of ``size`` tokens.  Returns them and the pieces left over,
    less than a sequence; with ``last`` these too are placed, by powers of two."""
    total = sum(n for _, _, n in pieces)
    count, rest = divmod(total, size)
    room = [size] * count
    if last:
        room += [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    free, cost = np.array(room, np.int64), np.zeros(len(room))
    sequences: list[list[Piece]] = [[] for _ in room]

    def put(k: int, row: int, start: int, n: int) -> None:
        sequences[k].append((row, start, n))
        free[k] -= n
        cost[k] += n + n * n / QUADRATIC_FROM

    unplaced = []
    for piece in sorted(pieces, key=lambda p: (-p[2], p)):
        fits = np.where(free >= piece[2], cost, np.inf) if len(room) else np.array([np.inf])
        if fits[k := int(fits.argmin())] < np.inf:
            put(k, *piece)
        else:
            unplaced.append(piece)
    over, gaps = [], iter(np.flatnonzero(free).tolist())
    k = next(gaps, None)
    for row, start, n in unplaced:
        while n and k is not None:
            put(k, row, start, part := min(n, int(free[k])))
            start, n = start + part, n - part
            if not free[k]:
                k = next(gaps, None)
        if n:
            over.append((row, start, n))
    return sequences, over


def packed(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``docs(doc_id, text)``: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``.

    ``ids`` holds the piece's tokens as little-endian 32-bit integers.  Every
    document ends with the end-of-document token; a null or empty text is that
    token alone.  Repeated rows are packed each for itself.  Each partition packs
    its own documents, without a shuffle; ``docs`` should be a stored table, so
    that a repeated task sees the same rows in the same order.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, next_id = encoder(tokenizer), TaskContext.get().partitionId() << 33
        #: Of each document whose last piece waits: id, tokens before that piece, its ids, all tokens.
        held: dict[int, tuple[object, int, bytes, int]] = {}
        waiting: list[Piece] = []
        tokens = row = 0

        def emit(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            out = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for r, start, n in sequence:
                    doc_id, before, ids, total = held[r]
                    at = 4 * (start - before)
                    for column, value in zip(out, (doc_id, start, n, ids[at:at + 4 * n], total, next_id, offset)):
                        column.append(value)
                    offset += n
                next_id += 1
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(out, (doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in slices(batches, size=ENCODED_BYTES):
            doc_type = batch.schema.field("doc_id").type
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), codes.encode([t or "" for t in batch.column("text").to_pylist()])):
                ids += END_OF_DOCUMENT.to_bytes(4, "little")
                total = len(ids) // 4
                whole = total // size * size
                held[row] = doc_id, 0, ids, total
                yield from emit([[(row, start, size)] for start in range(0, whole, size)])
                if rest := total - whole:
                    held[row] = doc_id, whole, ids[4 * whole:], total
                    waiting.append((row, whole, rest))
                    tokens += rest
                else:
                    del held[row]
                row += 1
                if tokens >= POOL * size:
                    sequences, waiting = assign(waiting, size, last=False)
                    yield from emit(sequences)
                    tokens = sum(n for _, _, n in waiting)
                    held = {r: held[r] for r, _, _ in waiting}
        if waiting:
            yield from emit(assign(waiting, size, last=True)[0])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4,096 tokens, with a checksum of each piece."""
    pieces = packed(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
