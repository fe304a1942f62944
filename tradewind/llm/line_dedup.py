"""Removal of lines that repeat across documents, exactly or within a few edits.

A line within ``t`` edits of another keeps at least one of that line's ``t + 1``
segments unchanged.  Each line is therefore indexed by its segments and probes
the segments of lines of its length and up to ``t`` units shorter, at the few
places where they can lie.  Lines that share a segment are compared by a banded
bit-parallel edit distance.  Edits are counted on UTF-8 bytes and also on whole
words, and more are allowed in longer lines.  Digits must be equal, and so are
part of every key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tradewind.llm.candidates import Members, members
from tradewind.llm.storage import read_table, stored
from tradewind.llm.wordhash import mix, run_hasher, slices, text_bytes

#: Shorter lines recur by chance: they always stay.
MIN_BYTES = 20
#: From so many bytes of the shorter line on, so many changed bytes make no new line.
BYTE_EDITS = ((MIN_BYTES, 1), (60, 2))
#: The same for words, which end at each space: one more whenever a line is three times as long.
WORD_EDITS = tuple((20 * 3 ** k, k + 1) for k in range(16))
#: Lines that a task remembers, so as not to make their keys again.
REMEMBERED = 1_000_000
#: Lines with a common key that are compared in one go.
BLOCK_LINES = 1000

_NO_DIGITS = bytes(b for b in range(256) if not 48 <= b < 58)


def allowed(size: int, bands: tuple[tuple[int, int], ...]) -> int:
    """Edits allowed for a line of so many bytes or words."""
    return max((edits for least, edits in bands if size >= least), default=0)


def within(a: bytes | list[bytes], b: bytes | list[bytes], edits: int) -> bool:
    """True if ``a`` becomes ``b`` by at most so many insertions, deletions or
    replacements of bytes, or of words in lists.  Bit ``edits + d`` of state ``e`` says that after ``i`` bytes of
    ``b`` the first ``i + d`` of ``a`` can be read with ``e`` edits."""
    if abs(len(a) - len(b)) > edits:
        return False
    width = 2 * edits + 1
    padded = [-1] * edits + list(a) + [-1] * width
    states = [(1 << e + 1) - 1 << edits for e in range(edits + 1)]
    for i, byte in enumerate(b):
        match = sum((padded[i + k] == byte) << k for k in range(width))
        before = below = 0
        for e, state in enumerate(states):
            below = state & match | before | before >> 1 | below << 1 & (1 << width) - 1
            before, states[e] = state, below
        if not below:
            return False
    return bool(states[-1] >> edits + len(a) - len(b) & 1)


def _changed(a: bytes | list[bytes], b: bytes | list[bytes]) -> tuple[bytes | list[bytes], bytes | list[bytes]]:
    """What is left of both without the start and the end that they share."""
    for back in (False, True):
        step, most = 1, min(len(a), len(b))
        shared = 0
        # Compare ever larger pieces, then ever smaller ones.
        while step:
            end = shared + step
            if end <= most and (a[len(a) - end:len(a) - shared] == b[len(b) - end:len(b) - shared] if back else a[shared:end] == b[shared:end]):
                shared, step = end, 2 * step
            else:
                step //= 2
        a, b = (a[:len(a) - shared], b[:len(b) - shared]) if back else (a[shared:], b[shared:])
    return a, b


def same(a: bytes, b: bytes) -> bool:
    """True if two lines have the same digits and differ by no more bytes, or no more
    words, than allowed."""
    if a.translate(None, _NO_DIGITS) != b.translate(None, _NO_DIGITS):
        return False
    if within(*_changed(a, b), allowed(min(len(a), len(b)), BYTE_EDITS)):
        return True
    x, y = a.split(b" "), b.split(b" ")
    edits = allowed(min(len(x), len(y)), WORD_EDITS)
    return edits > 0 and within(*_changed(x, y), edits)


#: Columns that count the bytes of a line by their last three bits, and its words by those of their hash.
_SHAPES = {"byte": [f"bytes{k}" for k in range(8)], "word": [f"words{k}" for k in range(8)]}
_COUNTS = [*_SHAPES["byte"], *_SHAPES["word"], "byte_edits", "word_edits"]


class _Lines:
    """The lines of at least ``MIN_BYTES`` bytes of some texts, with hashes."""

    def __init__(self, texts: pa.Array) -> None:
        split = [(t or "").split("\n") for t in texts.to_pylist()]
        self.data, bounds = text_bytes(pa.array([line for lines in split for line in lines], pa.large_string()))
        counts = np.array([len(lines) for lines in split], np.int64)
        long = np.flatnonzero(np.diff(bounds) >= MIN_BYTES)
        self.text = np.repeat(np.arange(len(split)), counts)[long]
        self.place = long - (np.cumsum(counts) - counts)[self.text]
        self.starts, self.ends = bounds[long], bounds[long + 1]
        self.hash_of = run_hasher(self.data)
        self.hashes = mix(self.hash_of(self.starts, self.ends) + (self.ends - self.starts).astype(np.uint64)).view(np.int64)
        self.spaces = np.flatnonzero(self.data == 32)
        digits = np.flatnonzero((self.data >= 48) & (self.data < 58))
        #: Hash of the digits of each line.
        self.digits = run_hasher(self.data[digits])(np.searchsorted(digits, self.starts), np.searchsorted(digits, self.ends))

    def first_met(self, seen: set[int]) -> np.ndarray:
        """Places of lines that are not in ``seen`` yet."""
        new = []
        for k, value in enumerate(self.hashes.tolist()):
            if value not in seen:
                seen.add(value)
                new.append(k)
        return np.array(new, np.int64)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each line occurs and, the first time that a task meets it, its keys."""
    seen: set[int] = set()
    for batch in slices(batches):
        lines = _Lines(batch.column("text"))
        if len(seen) > REMEMBERED:
            seen.clear()
        parts = [(keys & ~np.uint64(1) | np.uint64(own), owners) for keys, owners, own in segment_keys(lines, lines.first_met(seen))]
        keys, owners = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(lines.hashes)))])
        owner = pa.array(lines.text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(owner), batch.column("doc_id").take(owner), pa.array(lines.place.astype(np.int64)), pa.array(lines.hashes),
             pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys[np.argsort(owners, kind="stable")].view(np.int64)))],
            ["row", "doc_id", "place", "line", "keys"])


def segment_keys(lines: _Lines, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Keys, the lines that have them, and whether they are segments of these lines
    themselves or places where a segment of a line as long or shorter may lie."""
    starts, ends = lines.starts[chosen], lines.ends[chosen]
    before, spaces = np.searchsorted(lines.spaces, starts), np.append(lines.spaces, 0)
    words = np.searchsorted(lines.spaces, ends) - before + 1

    def bytes_at(rows: np.ndarray, at: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return starts[rows] + at, starts[rows] + to

    def words_at(rows: np.ndarray, at: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (np.where(at == 0, starts[rows], spaces[before[rows] + at - 1] + 1),
                np.where(to == words[rows], ends[rows], spaces[np.minimum(before[rows] + to - 1, len(spaces) - 1)]))

    for sizes, bands, span, kind in ((ends - starts, BYTE_EDITS, bytes_at, 0), (words, WORD_EDITS, words_at, 1 << 40)):
        for (least, edits), (most, _) in zip(bands, [*bands[1:], (1 << 62, 0)]):
            for shorter in range(edits + 1):
                rows = np.flatnonzero((sizes - shorter >= least) & (sizes - shorter < most))
                if len(rows):
                    for keys, owners, own in _band_keys(lines, rows, sizes[rows], shorter, edits, span, kind):
                        yield keys + lines.digits[chosen[owners]], chosen[owners], own


def _band_keys(lines: _Lines, rows: np.ndarray, sizes: np.ndarray, shorter: int, edits: int, span, kind: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Keys of lines that look for others so much shorter, all with the same number of edits."""
    other = sizes - shorter
    for part in range(edits + 1):
        short = other // (edits + 1)
        first_long = edits + 1 - other % (edits + 1)
        place = part * short + np.maximum(0, part - first_long)
        length = short + (part >= first_long)
        salt = mix((other * (edits + 1) + part + kind).astype(np.uint64))
        for move in range(max(-part, shorter - (edits - part)), min(part, shorter + edits - part) + 1):
            at = place + move
            fits = (at >= 0) & (at + length <= sizes)
            yield mix(lines.hash_of(*span(rows[fits], at[fits], (at + length)[fits])) + salt[fits]), rows[fits], not shorter and not move


def _counts(line: bytes) -> list[int]:
    """The values of ``_COUNTS`` for a line."""
    words = line.split(b" ")
    return [*np.bincount(np.frombuffer(line, np.uint8) & 7, minlength=8).tolist(), *np.bincount([crc32(w) & 7 for w in words], minlength=8).tolist(),
            allowed(len(line), BYTE_EDITS), allowed(len(words), WORD_EDITS)]


def _contents(wanted: Members):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            lines = _Lines(batch.column("text"))
            if len(seen) > REMEMBERED:
                seen.clear()
            new = lines.first_met(seen)
            new = new[wanted.may_hold(lines.hashes[new])] if len(new) else new
            yield pa.RecordBatch.from_arrays([pa.array(lines.hashes[new]), pa.array([lines.data[a:b].tobytes() for a, b in zip(lines.starts[new], lines.ends[new])], pa.binary())], ["line", "content"])
    return run


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a group that are alike to an earlier one, each with the first such line.

    Lines linked so aren't compared with others: a group of n copies makes n links.
    """
    group, leaders, counts = None, [], np.zeros((0, len(_COUNTS)), np.int64)
    for batch in batches:
        found: list[tuple[int, int]] = []
        for *at, line, stays, content in zip(*(batch.column(c).to_pylist() for c in ("key", "first_block", "second_block", "line", "stays", "content"))):
            if at != group:
                group, leaders = at, []
            own = np.array(_counts(content), np.int64)
            if leaders and not stays:
                apart = abs(counts[:len(leaders)] - own)
                edits = 2 * np.minimum(counts[:len(leaders), 16:], own[16:])
                # An edit changes two of these counts by one at most.
                near = (apart[:, :8].sum(axis=1) <= edits[:, 0]) | (apart[:, 8:16].sum(axis=1) <= edits[:, 1])
                leader = next((leaders[k][0] for k in np.flatnonzero(near).tolist() if same(leaders[k][1], content)), None)
                if leader is not None:
                    if leader != line:
                        found.append((line, leader))
                    continue
            if len(leaders) == len(counts):
                counts = np.vstack([counts, np.zeros((len(counts) + 16, len(_COUNTS)), np.int64)])
            counts[len(leaders)] = own
            leaders.append((line, content))
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["line", "leader"])


def _compared(entries: DataFrame, contents: DataFrame) -> DataFrame:
    """``line, leader`` for alike lines among ``entries(key, line, stays)`` with a common key.

    A key of many lines is dealt into blocks, and each task compares two of them.
    """
    blocks = entries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    large = stored(blocks.filter("blocks > 1"), "large-line-keys")
    blocks, block = F.coalesce("blocks", F.lit(1)), F.pmod(F.xxhash64("line"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = (entries.join(large, "key", "left").select("key", "line", "stays", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("key", "line", "stays", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block")))
    group = ["key", "first_block", "second_block"]
    return (dealt.join(contents, "line").repartition(*group).sortWithinPartitions(*group, F.desc("stays"), "first", "line")
            .select(*group, "line", "stays", "content").mapInArrow(_links, "line long, leader long"))


def repeated_lines(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``line``: lines that are alike to one that stays.

    In each round lines are compared with earlier ones that share a key.  A line
    without a link stays for good, and those linked to it go.  A line linked only to
    lines that go themselves is compared again, with all lines that still stay.
    """
    key = Window.partitionBy("key")
    keys = lines.select("line", F.explode("keys").alias("k")).select("line", F.expr("k & -2L").alias("key"), F.expr("k & 1L").alias("own"))
    entries = stored(keys.select("key", "line", F.min("line").over(key).alias("least"), F.max("line").over(key).alias("most"), F.max("own").over(key).alias("indexed"))
                     .filter("least <> most and indexed = 1").select("key", "line", F.lit(False).alias("stays")).distinct(), "line-keys")
    wanted = members(entries.select("line"))
    contents = docs.select("text").mapInArrow(_contents(wanted), "line long, content binary").groupBy("line").agg(F.first("content").alias("content"))
    contents = stored(contents.join(firsts.select("line", "first"), "line"), "line-contents")
    gone = []
    while True:
        links = stored(_compared(entries, contents), "line-links")
        linked = stored(links.select("line").distinct(), "linked-lines")
        gone.append(stored(links.join(linked.withColumnRenamed("line", "leader"), "leader", "left_anti").select("line").distinct(), "repeated-lines"))
        unsure = stored(linked.join(gone[-1], "line", "left_anti"), "unsure-lines")
        if unsure.isEmpty():
            return reduce(DataFrame.unionByName, gone)
        again = stored(entries.join(unsure, "line", "left_semi").select("key").distinct(), "open-line-keys")
        entries = stored(entries.drop("stays").join(gone[-1], "line", "left_anti").join(again, "key", "left_semi")
                         .join(unsure.withColumn("unsure", F.lit(True)), "line", "left").select("key", "line", F.col("unsure").isNull().alias("stays")), "line-keys")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        k, gone = batch.schema.get_field_index("text"), batch.column("repeats").to_pylist()
        changed = [i for i, g in enumerate(gone) if g]
        texts, removed = batch.column(k).to_pylist(), [0] * len(gone)
        if changed:
            lines = _Lines(batch.column(k).take(pa.array(changed)))
            for j, i in enumerate(changed):
                own = lines.text == j
                repeated = set(gone[i])
                drop = {p for p, h in zip(lines.place[own].tolist(), lines.hashes[own].tolist()) if h ^ p in repeated}
                texts[i] = "\n".join(line for p, line in enumerate(texts[i].split("\n")) if p not in drop)
                removed[i] = len(drop)
        columns = [pa.array(texts, c.type) if j == k else c for j, c in enumerate(batch.columns[:-1])]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*batch.schema.names[:-1], "removed_lines"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without lines that repeat another one, and
    ``removed_lines``, their number.

    A line goes if it equals a line that stays or is within the allowed edits of one; no
    two lines that stay are so alike.  Lines with different digits never are, such
    as numbered ones.  Of equal lines that in the document of the smallest id stays, there
    the first, and earlier lines are preferred among others too.  Lines under
    ``MIN_BYTES`` bytes always stay.  Null texts stay null.  Rows that share an id count as one
    document; rows without an id come last, equal texts as one.  Other columns are
    passed on; one named ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    row = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    kind = dict(docs.dtypes)["doc_id"]
    lines = stored(docs.select(row.alias("row"), "doc_id", "text").mapInArrow(_line_keys, f"row long, doc_id {kind}, place long, line long, keys array<long>"), "lines")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "place")
    firsts = stored(lines.groupBy("line").agg(F.min(order).alias("first"), (F.min(order) != F.max(order)).alias("several")), "first-lines")
    alike = repeated_lines(docs, lines, firsts).withColumn("alike", F.lit(True))
    # Written first, so that the places of a very common line are split over tasks.
    concerned = stored(firsts.join(alike, "line", "left").filter("several or alike").select("line", "first", "alike"), "concerned-lines")
    gone = (lines.drop("keys").join(concerned, "line").filter((F.col("row") != F.col("first.row")) | (F.col("place") != F.col("first.place")) | F.col("alike"))
            .groupBy("row").agg(F.collect_set(F.col("line").bitwiseXOR(F.col("place"))).alias("repeats")))
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    marked = docs.select(*(F.col(f"`{c}`").alias("text" if c == "text" else n) for c, n in names.items()), row.alias("row"))
    marked = marked.join(gone, "row", "left").drop("row")
    schema = StructType([*marked.schema.fields[:-1], StructField("removed_lines", LongType())])
    return marked.mapInArrow(_without, schema).toDF(*docs.columns, "removed_lines")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that repeat an earlier one."""
    return without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
