"""Token ids of a corpus on disk, in order of document id, in small packed blocks.

A block holds up to 128 ids of one document: the smallest of them, and what the
others have above it in as many bits as nine tenths of them need.  Ids that need more
are kept apart, with their places.  The start of each block is stored too, so
that a range of tokens is read without unpacking what lies around it.

The folder holds the Parquet tables ``documents``, whose files and rows are in
order, and ``files``, the number of tokens before each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.llm.packing import ENCODED_BYTES, END_OF_DOCUMENT, encoder, vocabulary
from tradewind.llm.storage import read_table
from tradewind.llm.wordhash import slices
from tradewind.session import work_path

BLOCK = 128
#: Share of a block's ids that fit its width.
FITTING = 0.9
#: Tokens unpacked at a time.
UNPACKED = 1 << 20

_PACKED = "block_start array<int>, block_least array<int>, block_bits array<int>, packed binary, other_place array<int>, other_id array<int>"


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where each part begins if parts of these sizes follow one another; ends with the total."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the parts that have these starts and sizes."""
    return np.repeat(starts - _starts(sizes)[:-1], sizes) + np.arange(sizes.sum())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(_starts(sizes).astype(np.int32)), pa.array(values.astype(np.int32)))


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of values below two to the ``width``, as bytes of so many bits each."""
    size = -(-width // 8)
    data = values.astype(">u4").view(np.uint8).reshape(*values.shape, 4)[:, :, 4 - size:]
    return np.packbits(np.unpackbits(data, axis=2)[:, :, 8 * size - width:].reshape(len(values), -1), axis=1)


def _values(data: np.ndarray, width: int) -> np.ndarray:
    """The values that ``_bits`` packed."""
    bits = np.zeros((len(data), BLOCK, 32), np.uint8)
    bits[:, :, 32 - width:] = np.unpackbits(data, axis=1).reshape(len(data), BLOCK, width)
    return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.int64)


def pack(ids: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """The columns of ``_PACKED`` for documents that have so many of ``ids`` each."""
    blocks = -(-counts // BLOCK)
    document = np.repeat(np.arange(len(counts)), blocks)
    number = _ragged(np.zeros(len(counts), np.int64), blocks)
    sizes = np.minimum(BLOCK, counts[document] - number * BLOCK)
    places = np.arange(BLOCK)
    # The last id fills up a block that isn't full.
    above = ids[(_starts(counts)[document] + number * BLOCK)[:, None] + np.minimum(places, sizes[:, None] - 1)].astype(np.int64)
    least = above.min(axis=1)
    above -= least[:, None]
    fitting = int(FITTING * (BLOCK - 1))
    widths = np.ceil(np.log2(np.partition(above, fitting, axis=1)[:, fitting] + 1)).astype(np.int64)
    row, place = np.nonzero((above >> widths[:, None] > 0) & (places < sizes[:, None]))
    others = above[row, place] + least[row]
    above &= (1 << widths[:, None]) - 1
    used = -(-sizes * widths // 8)
    starts = _starts(used)
    data = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        packed = _bits(above[rows], width)
        data[_ragged(starts[rows], used[rows])] = packed[np.arange(packed.shape[1]) < used[rows][:, None]]
    first = _starts(blocks)
    bounds = starts[first].astype(np.int32)
    return [_lists(starts[:-1] - bounds[document], blocks), _lists(least, blocks), _lists(widths, blocks),
            pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data.tobytes())]),
            *(_lists(v, np.bincount(document[row], minlength=len(counts))) for v in (number[row] * BLOCK + place, others))]


def unpack(batch: pa.RecordBatch, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids from place ``begin`` to before ``end`` of each document, all in a row,
    and their number in each.  Only blocks that hold such places are unpacked."""
    counts = batch.column("n_tokens").to_numpy()
    flat = lambda name: batch.column(name).flatten().to_numpy().astype(np.int64)
    blocks = -(-counts // BLOCK)
    first, last = begin // BLOCK, -(-end // BLOCK)
    chosen = _ragged(_starts(blocks)[:-1] + first, last - first)
    document = np.repeat(np.arange(len(counts)), last - first)
    at = _ragged(first, last - first)[:, None] * BLOCK + np.arange(BLOCK)
    texts = batch.column("packed")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    starts, widths = flat("block_start")[chosen] + bounds[document], flat("block_bits")[chosen]
    ids = np.repeat(flat("block_least")[chosen][:, None], BLOCK, axis=1)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        # What is read past the end of a short block is cut off below.
        ids[rows] += _values(data[np.minimum(starts[rows][:, None] + np.arange(BLOCK * width // 8), len(data) - 1)], width)
    others = np.diff(batch.column("other_place").offsets.to_numpy())
    owner, place, value = np.repeat(np.arange(len(counts)), others), flat("other_place"), flat("other_id")
    here = (place // BLOCK >= first[owner]) & (place // BLOCK < last[owner])
    owner, place = owner[here], place[here]
    ids[_starts(last - first)[owner] + place // BLOCK - first[owner], place % BLOCK] = value[here]
    return ids[(at >= begin[document][:, None]) & (at < end[document][:, None])].astype("<u4"), end - begin


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the token ids of ``docs(doc_id, text)`` to the new folder ``path``.

    Each document ends with the end-of-document token; a null or empty text is that
    token alone.  Rows without an id come first.  Repeated rows, and rows that
    share an id, are written each for itself, in order of their texts.  Other
    columns are ignored, and an empty table gives an empty file.
    """
    docs = docs.select("doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, file, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in slices(batches, size=ENCODED_BYTES):
            encoded = [ids + end for ids in codes.encode([t or "" for t in batch.column("text").to_pylist()])]
            counts = np.array([len(ids) // 4 for ids in encoded], np.int64)
            starts = _starts(counts) + before
            before = int(starts[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(counts), file, np.int32)), pa.array(starts[:-1]), pa.array(counts), *pack(np.frombuffer(b"".join(encoded), "<u4"), counts)],
                ["doc_id", "file", "start_in_file", "n_tokens", "block_start", "block_least", "block_bits", "packed", "other_place", "other_id"])

    in_order = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(run, f"doc_id {kind}, file int, start_in_file long, n_tokens long, {_PACKED}").write.parquet(f"{path}/documents")
    # One row for each file.
    sizes = docs.sparkSession.read.parquet(f"{path}/documents").groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    sizes.select("file", before.alias("tokens_before")).write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str, begin: int = 0, end: int | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the documents in the folder ``path``.

    ``start`` is the number of tokens in all documents before; ``ids`` are
    little-endian 32-bit integers.  With ``begin`` or ``end``, which count tokens from
    the start of the corpus, only documents with tokens in this range are returned, and
    of ``ids`` only those within it.
    """
    start = F.col("start_in_file") + F.col("tokens_before")
    table = spark.read.parquet(f"{path}/documents").join(F.broadcast(spark.read.parquet(f"{path}/files")), "file").withColumn("start", start)
    table = table.filter(F.col("start") + F.col("n_tokens") > begin)
    if end is not None:
        table = table.filter(F.col("start") < end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sums = np.cumsum(whole.column("n_tokens").to_numpy()) // UNPACKED
            cuts = [0, *(np.flatnonzero(np.diff(sums)) + 1).tolist(), whole.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b == a:
                    continue
                batch = whole.slice(a, b - a)
                counts, starts = batch.column("n_tokens").to_numpy(), batch.column("start").to_numpy()
                ids, sizes = unpack(batch, np.clip(begin - starts, 0, counts), counts if end is None else np.clip(end - starts, 0, counts))
                bounds = pa.py_buffer((4 * _starts(sizes)).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, bounds, pa.py_buffer(ids.tobytes())])],
                    ["doc_id", "start", "n_tokens", "ids"])

    names = ["doc_id", "start", "n_tokens", *(c.split(" ")[0] for c in _PACKED.split(", "))]
    return table.select(names).mapInArrow(run, f"doc_id {dict(table.dtypes)['doc_id']}, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the corpus written to a token file, with a checksum of what is read back."""
    path = work_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
