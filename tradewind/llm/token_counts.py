"""Token counts that follow edits without encoding the whole text again.

Each document keeps a tree over its pre-tokens: leaves of a few dozen with their
characters and tokens, and sums above them.  An edit is located by the sums, and as
leaves may grow to twice their size, most edits change only the sums above them.  Only
the leaves it touches are encoded again, from two characters before it, since a
pre-token may depend on what follows, up to the first old leaf border that the
new split also has.  From there on the split and its counts are the same.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tradewind.llm.wordhash import slices

#: How the vocabulary splits text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32
CACHED_WORDS = 500_000


class Counter:
    """Splits text and counts the tokens of each part; parts are encoded once."""

    def __init__(self, ranks: str) -> None:
        with open(ranks, "rb") as f:
            table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding(os.path.basename(ranks), pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def counts(self, parts: list[str]) -> list[int]:
        try:
            return list(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            for part in parts:
                if part not in self.known:
                    self.known[part] = len(self.encoding.encode_ordinary(part))
            return list(map(self.known.__getitem__, parts))

    def leaves(self, parts: list[str], before: int = 0) -> tuple[list[int], list[int]]:
        """Characters and tokens of each ``LEAF`` parts.  In place of ``before`` leaves
        there are as many new ones, if these have up to twice as many parts and, where
        there are several, no less than half."""
        if not parts:
            return [], []
        starts = np.arange(0, len(parts), LEAF)
        if before == 1 and len(parts) <= 2 * LEAF or before > 1 and before * LEAF <= 2 * len(parts) <= 4 * before * LEAF:
            starts = np.arange(before) * len(parts) // before
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.add.reduceat(sizes, starts).tolist(), np.add.reduceat(np.array(self.counts(parts), np.int64), starts).tolist()


_counters: dict[str, Counter] = {}


def counter(ranks: str) -> Counter:
    if ranks not in _counters:
        _counters[ranks] = Counter(ranks)
    return _counters[ranks]


class TokenTree:
    """Sums of characters and tokens; node 1 is the root, ``2 i`` and ``2 i + 1`` are below node ``i``."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        self.leaves = len(chars)
        self.sums = []
        for values in (chars, tokens):
            tree = [0] * self.size + values + [0] * (self.size - len(values))
            for i in range(self.size - 1, 0, -1):
                tree[i] = tree[2 * i] + tree[2 * i + 1]
            self.sums.append(tree)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def columns(self) -> list[list[int]]:
        return [tree[self.size:self.size + self.leaves] for tree in self.sums]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts."""
        chars, node, start = self.sums[0], 1, 0
        while node < self.size:
            node *= 2
            if place >= start + chars[node] and chars[node + 1]:
                start += chars[node]
                node += 1
        return node - self.size, start

    def replace(self, first: int, end: int, chars: list[int], tokens: list[int]) -> None:
        """Put new leaves in place of some; as many as before change only the sums above them."""
        if len(chars) != end - first:
            old_chars, old_tokens = self.columns()
            self.__init__(old_chars[:first] + chars + old_chars[end:], old_tokens[:first] + tokens + old_tokens[end:])
            return
        for tree, values in zip(self.sums, (chars, tokens)):
            for leaf, value in enumerate(values, self.size + first):
                change, node = value - tree[leaf], leaf
                while node and change:
                    tree[node] += change
                    node //= 2

    def edit(self, codes: Counter, text: str, start: int, end: int, new: str) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded."""
        after, shift = text[:start] + new + text[end:], len(new) - (end - start)
        first, begin = self.find(max(0, start - 2)) if self.leaves else (0, 0)
        last, border = first, begin
        parts, at = [], begin
        chars = self.sums[0]
        for match in codes.split.finditer(after, begin):
            while last < self.leaves and (border < end or border + shift < at or last == first):
                border += chars[self.size + last]
                last += 1
            if at == border + shift and border >= end and parts:
                break
            parts.append(match[0])
            at = match.end()
        else:
            last = self.leaves
        self.replace(first, last, *codes.leaves(parts, last - first))
        return after, at - begin


def with_trees(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and the tree's leaves, ``leaf_chars`` and ``leaf_tokens``.
    A null text has no tokens.  Columns of these names are replaced."""
    docs = docs.drop("n_tokens", "leaf_chars", "leaf_tokens")
    leaves = ArrayType(IntegerType())
    schema = StructType([*docs.schema.fields, StructField("n_tokens", LongType()), StructField("leaf_chars", leaves), StructField("leaf_tokens", leaves)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = counter(ranks)
        for batch in slices(batches):
            found = [codes.leaves(codes.split.findall(t or "")) for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            chars, tokens = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(map(sum, tokens)), pa.int64()), pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))], schema.names)

    return docs.mapInArrow(run, schema)


def recounted(docs: DataFrame, ranks: str) -> DataFrame:
    """Apply ``edits`` to documents that have trees.

    ``edits`` is an array of structs ``start, end, text``, applied in turn to the
    text as the ones before left it; places beyond its end count as the end, null
    edits and null fields as nothing to change.  Repeated rows are counted each for
    itself, and other columns are left out.  Returns ``doc_id, n_tokens,
    edited_tokens, encoded_chars`` with the new ``text, leaf_chars, leaf_tokens``.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = counter(ranks)
        for batch in slices(batches):
            columns: list[list] = [[] for _ in range(5)]
            for text, chars, tokens, edits in zip(*(batch.column(c).to_pylist() for c in ("text", "leaf_chars", "leaf_tokens", "edits"))):
                tree, text, encoded = TokenTree(chars or [], tokens or []), text or "", 0
                for e in edits or ():
                    if e and e["start"] is not None:
                        start = min(max(0, e["start"]), len(text))
                        end = min(max(start, e["end"] if e["end"] is not None else start), len(text))
                        text, n = tree.edit(codes, text, start, end, e["text"] or "")
                        encoded += n
                for column, value in zip(columns, (tree.tokens, encoded, text, *tree.columns())):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_tokens", "edited_tokens", "encoded_chars", "text", "leaf_chars", "leaf_tokens"])

    return docs.select("doc_id", "n_tokens", "text", "leaf_chars", "leaf_tokens", "edits").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, edited_tokens long, encoded_chars long, text string, leaf_chars array<int>, leaf_tokens array<int>")
