"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table of paragraph digests.
Subtracting one from another leaves only the digests that differ, and peeling
cells that hold a single one recovers them.  If a table is too small for the
difference, larger ones are compared until it is recovered whole.  Paragraphs end
at line ends and, within long lines, after words chosen by their own hash, so an
edit changes only the paragraphs it touches.  A digest stands for a paragraph's exact
bytes and for how often the text had it before; only the order of paragraphs is
left out.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.storage import read_table
from tradewind.llm.wordhash import SLICE_BYTES, mix, run_hasher, slices, words_of

#: Cells of a fingerprint, in three equal parts; each digest has one in each part.
CELLS = 12
GROWTH = 4
#: One word in so many ends a paragraph.
WORDS_PER_PARAGRAPH = 8
_PARTS = 3


@dataclass
class Digests:
    """Paragraph digests of some texts; those of text i have owner i."""

    owner: np.ndarray
    value: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Digests:
        """The digests of chosen texts, numbered anew."""
        first = np.concatenate([[0], np.cumsum(self.counts)])
        counts = self.counts[rows]
        owner = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return Digests(owner, self.value[first[rows][owner] + within], counts)


def paragraphs(texts: pa.Array) -> tuple[Digests, np.ndarray, np.ndarray, np.ndarray]:
    """The digests, the start and end of each one's paragraph, and the bytes that these
    are places in.  Paragraphs hold the white space after their words, the first one also
    that before them, so they make up the whole text."""
    words = words_of(texts)
    n, filled = len(texts), np.diff(words.first) > 0
    last = words.hashes % np.uint64(WORDS_PER_PARAGRAPH) == 0
    last |= np.append(words.data, 10)[words.ends] == 10
    last[words.first[1:][filled] - 1] = False
    # Each text that isn't empty begins one, and so does each word after a last one.
    begun = np.flatnonzero(np.diff(words.text) > 0)
    starts = np.sort(np.concatenate([words.text[begun], words.starts[np.flatnonzero(last) + 1]]))
    ends = np.append(starts[1:], len(words.data))[:len(starts)]
    owner = np.searchsorted(words.text, starts, "right") - 1
    values = run_hasher(words.data)(starts, ends)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    place = np.arange(len(owner))
    new = np.append(True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1]))[:len(owner)]
    before = place - np.maximum.accumulate(np.where(new, place, 0))
    values = mix(values + before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return Digests(owner, values, np.bincount(owner, minlength=n)), starts[order], ends[order], words.data


def paragraph_digests(texts: pa.Array) -> Digests:
    return paragraphs(texts)[0]


@dataclass
class Tables:
    """One lookup table per text: how many digests each cell has, their sum and the sum of their checks."""

    count: np.ndarray
    total: np.ndarray
    check: np.ndarray

    @classmethod
    def of(cls, digests: Digests, cells: int) -> Tables:
        n = len(digests.counts)
        new = cls(np.zeros(n * cells, np.int32), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint32))
        new.add(digests.owner, digests.value, np.ones(len(digests.owner), np.int32), cells)
        return new

    def add(self, owner: np.ndarray, value: np.ndarray, sign: np.ndarray, cells: int) -> None:
        part = cells // _PARTS
        check = mix(value ^ np.uint64(0x5555)).astype(np.uint32)
        minus = sign < 0
        signed, checked = np.where(minus, -value, value), np.where(minus, -check, check)
        for k in range(_PARTS):
            cell = owner * cells + k * part + ((value >> np.uint64(20 * k)) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.add.at(self.total, cell, signed)
            np.add.at(self.check, cell, checked)

    def minus(self, other: Tables) -> Tables:
        return Tables(self.count - other.count, self.total - other.total, self.check - other.check)

    def strings(self, cells: int) -> list[str]:
        raw = np.rec.fromarrays([self.count.astype("<i4"), self.total.astype("<u8"), self.check.astype("<u4")]).tobytes()
        size = 16 * cells
        return [b64encode(raw[i:i + size]).decode() for i in range(0, len(raw), size)]


def peel(table: Tables, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owners, values and signs of the recovered digests, and which tables came out empty."""
    owners, values, signs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for _ in range(cells * _PARTS):
        single = np.flatnonzero(np.abs(table.count) == 1)
        sign = table.count[single]
        value = np.where(sign < 0, -table.total[single], table.total[single])
        check = np.where(sign < 0, -table.check[single], table.check[single])
        pure = check == mix(value ^ np.uint64(0x5555)).astype(np.uint32)
        if not pure.any():
            break
        owner, value, sign = single[pure] // cells, value[pure], sign[pure]
        order = np.lexsort((value, owner))
        owner, value, sign = owner[order], value[order], sign[order]
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])])
        owner, value, sign = owner[new], value[new], sign[new]
        table.add(owner, value, -sign, cells)
        owners.append(owner)
        values.append(value)
        signs.append(sign)
    left = (table.count != 0) | (table.total != 0)
    return np.concatenate(owners), np.concatenate(values), np.concatenate(signs), ~left.reshape(-1, cells).any(1)


def recovered(a: Digests, b: Digests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, value and sign of each digest that only one text of a pair has: 1 if ``a``
    has it and -1 if ``b`` has.  Tables grow for pairs whose difference didn't fit."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
    open_rows, cells = np.arange(len(a.counts)), CELLS
    while len(open_rows):
        table = Tables.of(a.take(open_rows), cells).minus(Tables.of(b.take(open_rows), cells))
        owner, value, sign, done = peel(table, cells)
        whole = done[owner]
        found.append((open_rows[owner[whole]], value[whole], sign[whole]))
        open_rows, cells = open_rows[~done], cells * GROWTH
    return tuple(map(np.concatenate, zip(*found)))


def differences(a: Digests, b: Digests) -> np.ndarray:
    """How many paragraphs each pair of texts doesn't share."""
    return np.bincount(recovered(a, b)[0], minlength=len(a.counts))


def likeness(a: Digests, b: Digests) -> np.ndarray:
    """Share of the paragraphs of both texts that they have in common; 1 for two without any."""
    total = a.counts + b.counts
    return np.where(total > 0, 1 - differences(a, b) / np.maximum(total, 1), 1.0)


def _segments(bounds: np.ndarray):
    """Deals rows to id ranges; the first row of a range also goes, as borrowed, to the range before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            segment = len(bounds) - 1 - np.searchsorted(bounds, ids, "left")
            heads = np.flatnonzero(np.isin(ids, bounds))
            rows = np.concatenate([np.arange(len(ids)), heads])
            where = np.concatenate([segment, (segment[heads] - 1) % len(bounds)])
            for a in range(0, len(rows), 2000):
                part = batch.take(pa.array(rows[a:a + 2000]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(where[a:a + 2000]), pa.array(np.arange(a, a + part.num_rows) >= len(ids))], ["doc_id", "text", "segment", "borrowed"])
    return run


def _largest(cuts: np.ndarray):
    """The largest id up to each cut and above the one before, for each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.sort(batch.column("id").to_numpy())
            place = np.searchsorted(cuts, ids, "left")
            last = np.flatnonzero(np.diff(place, append=len(cuts)))
            yield pa.RecordBatch.from_arrays([pa.array(place[last]), pa.array(ids[last])], ["cut", "id"])
    return run


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` in ranges of descending ids, each followed by the row
    that comes next, so that neighbours can be read in one pass."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(np.iinfo(np.int64).min)))
    cuts = docs.agg(F.percentile_approx(ids, [k / parts for k in range(1, parts)] or [1.0], F.lit(100 * parts)).alias("cuts"), F.max(ids).alias("top")).first()
    near = np.unique(np.array([*(cuts.cuts or []), cuts.top if cuts.top is not None else 0], np.int64))
    # Percentiles are rounded to doubles, but a range must end at an id that occurs.
    ends = docs.select(ids.alias("id")).mapInArrow(_largest(near), "cut long, id long").groupBy("cut").agg(F.max("id").alias("id")).toArrow()
    bounds = np.sort(ends["id"].to_numpy()) if ends.num_rows else near
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(_segments(bounds), "doc_id long, text string, segment long, borrowed boolean")
            .repartition(parts, "segment").sortWithinPartitions("segment", "borrowed", F.desc_nulls_last("doc_id"), "text"))


def _fingerprints(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of ``doc_id, text, edited text, text of the next document``."""
    ids, texts, edited, following = map(list, zip(*rows))
    own, new, after = (paragraph_digests(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()), pa.array([sha256(t.encode()).hexdigest() for t in edited]),
         pa.array(Tables.of(own, CELLS).strings(CELLS)), pa.array(Tables.of(new, CELLS).strings(CELLS)), pa.array(likeness(own, new)), pa.array(likeness(own, after))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, last = [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if last is not None and not last[3] and last[2] == row[2]:
                text, following = last[1], row[1]
                cut = len(text) // 3
                held.append((last[0], text, text[:len(text) - cut] + following[:cut], following))
                size += 2 * len(text) + len(following)
                if size > SLICE_BYTES or len(held) >= 2000:
                    yield _fingerprints(held)
                    held, size = [], 0
            last = row
    if held:
        yield _fingerprints(held)


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, whose last third comes
    from the start of the next document by descending id, and how alike the text is
    to that version and to the next document.

    A null text counts as empty, a null id comes last.  Repeated ids are ordered by
    text and each compared with the one after it; the last document is followed by
    the first.
    """
    return with_next(docs.select("doc_id", "text")).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def changed_paragraphs(versions: DataFrame) -> DataFrame:
    """``doc_id, change, digest, paragraph`` for each paragraph of
    ``versions(doc_id, text, new_text)`` that only one of the two texts has, with
    ``change`` 'removed' or 'added'.

    A paragraph that a text has more often than the other is reported for each time more;
    moved ones are not reported.  A null text counts as empty, repeated rows are
    reported each for itself, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in slices(batches) for part in slices(iter([whole]), "new_text")):
            sides = [paragraphs(batch.column(name)) for name in ("text", "new_text")]
            owner, value, sign = recovered(sides[0][0], sides[1][0])
            for change, which, (digests, starts, ends, data) in zip(("removed", "added"), (sign > 0, sign < 0), sides):
                wanted = set(zip(owner[which].tolist(), value[which].tolist()))
                places = [k for k, pair in enumerate(zip(digests.owner.tolist(), digests.value.tolist())) if pair in wanted]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(digests.owner[places])), pa.array([change] * len(places), pa.string()), pa.array(digests.value[places].view(np.int64)),
                     pa.array([data[starts[k]:ends[k]].tobytes().decode() for k in places], pa.string())],
                    ["doc_id", "change", "digest", "paragraph"])

    return versions.select("doc_id", "text", "new_text").mapInArrow(run, f"doc_id {dict(versions.dtypes)['doc_id']}, change string, digest long, paragraph string")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compared_with_edits(read_table(spark, data_dir, "documents"))
