"""How the word use of each source of a corpus departs from other sources of its language.

Each task counts terms in memory.  When its block is full, the counts leave as a
run in order of terms.  The runs are dealt out by a hash of the term, and each
shard merges them into the frequency of every term in every source.

Two sources are compared as if neither used any term, apart from what the number
of terms with the same frequency tells of each alone.  One pass over the shards
then corrects this for the terms that both use.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.llm.storage import read_table, stored
from tradewind.llm.wordhash import slices

#: A term is kept in a language if so many of its documents have it.
MIN_DOCUMENTS = 30
#: Share of a term that isn't used counts as that of so many occurrences.
SMOOTHING = 5
#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
TOP_TERMS = 50
#: A block is full at so many bytes, with ENTRY_BYTES for each term besides its letters.
BLOCK_BYTES = 48 << 20
ENTRY_BYTES = 250

#: A-Z as a-z, bytes of other alphabets as they are, all else as spaces.
_TERM_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms and documents with them, by language and source."""
    block: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def run() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in block.items():
            terms = sorted(documents)
            for start in range(0, len(terms), 10_000):
                some = terms[start:start + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some), pa.string()), pa.array([source] * len(some), pa.string()), pa.array(some, pa.binary()).cast(pa.string()),
                     pa.array(map(occurrences.__getitem__, some), pa.int64()), pa.array(map(documents.__getitem__, some), pa.int64())],
                    ["lang", "source", "term", "occurrences", "documents"])
        block.clear()

    for batch in slices(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), batch.column("text").cast(pa.binary()).to_pylist()):
            terms = (text or b"").translate(_TERM_BYTES).split()
            occurrences, documents = block.setdefault((lang, source), (Counter(), Counter()))
            distinct = set(terms)
            new = distinct.difference(documents)
            size += sum(map(len, new)) + ENTRY_BYTES * len(new)
            occurrences.update(terms)
            documents.update(distinct)
            if size >= BLOCK_BYTES:
                yield from run()
                size = 0
    yield from run()


def _share(occurrences: Column | str, total: str, terms: str) -> Column:
    """Smoothed share of a term, in whole parts; exact for any count."""
    whole = lambda c: c.cast("decimal(19,0)")
    count = F.col(occurrences) if isinstance(occurrences, str) else occurrences
    above, below = whole(count + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), whole(F.col(total) + SMOOTHING * F.col(terms))
    return 1 + F.call_function("div", above, F.when(below > 0, below))


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the pairs of sources in rows that are in order of terms."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        ends = _term_ends(table)
        # The last term may go on in the next batch.
        cut = int(ends[-2]) + 1 if len(ends) > 1 else 0
        rest = _one_batch(table.slice(cut))
        if cut:
            yield from _corrections(table.slice(0, cut))
    if rest is not None:
        yield from _corrections(pa.Table.from_batches([rest]))


def _one_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]


def _term_ends(table: pa.Table) -> np.ndarray:
    """Last row of each run of equal terms."""
    codes = [table.column(c).combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "term")]
    changes = (np.diff(codes[0]) != 0) | (np.diff(codes[1]) != 0)
    return np.append(np.flatnonzero(changes), table.num_rows - 1)


def _corrections(table: pa.Table) -> Iterator[pa.RecordBatch]:
    groups = table.column("group_id").to_numpy()
    share, unused = table.column("share").to_numpy(), table.column("unused").to_numpy()
    ends = _term_ends(table)
    term = np.searchsorted(ends, np.arange(len(groups)))
    names, group = np.unique(groups, return_inverse=True)
    for apart in range(1, int(np.diff(ends, prepend=-1).max())):
        first = np.flatnonzero(term[apart:] == term[:-apart])
        second = first + apart
        value = (abs(share[first] - share[second]) - abs(share[first] - unused[second])
                 - abs(share[second] - unused[first]) + abs(unused[first] - unused[second]))
        pairs, place = np.unique(group[first] * len(names) + group[second], return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, value)
        yield pa.RecordBatch.from_arrays([pa.array(names[pairs // len(names)]), pa.array(names[pairs % len(names)]), pa.array(total)], ["group_id", "other_id", "correction"])


def frequencies(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, term, occurrences`` of the kept terms, with ``in_lang``, the
    term's occurrences in its language, and ``first``, true in one row of each term."""
    runs = docs.select("lang", "source", "text").mapInArrow(_runs, "lang string, source string, term string, occurrences long, documents long")
    term = Window.partitionBy("lang", "term")
    merged = runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    return (merged.select("*", F.sum("documents").over(term).alias("in_documents"), F.sum("occurrences").over(term).alias("in_lang"),
                          (F.min("source").over(term) == F.col("source")).alias("first"))
            .filter(F.col("in_documents") >= min_documents).drop("documents", "in_documents"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source of
    ``docs(text, lang, source)``.

    ``part`` is ``pair`` for rows that tell how far the source is from each other
    source of its language, summed over all kept terms, and ``term`` for the terms that it
    uses more than its language does, at most ``top``.  Values are in parts of ``SCALE``.
    Null counts as an empty text, language or source; repeated rows count each for
    itself.  Sources without kept terms have pairs too.  Other columns are ignored,
    and an empty table gives an empty one.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    used = stored(frequencies(docs, min_documents), "term-frequencies")
    langs = used.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum(F.when(F.col("first"), F.col("in_lang"))).alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"), F.count("*").alias("own_terms"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "own_terms", "terms", "lang_total"]))
    groups = stored(groups.select("*", F.coalesce(_share(F.lit(0), "total", "terms"), F.lit(0)).alias("unused"), F.monotonically_increasing_id().alias("group_id")), "sources")
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share("occurrences", "total", "terms"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("group_id").alias("other_id"), F.col("unused").alias("other_unused"), F.col("own_terms").alias("other_terms"))
    pairs = groups.join(other, "lang").filter("group_id <> other_id")
    # For all terms of one source, as if the other had none of them.
    alone = (shares.groupBy("lang", "group_id", "share").agg(F.count("*").alias("n")).join(other, "lang").filter("group_id <> other_id")
             .groupBy("group_id", "other_id").agg(F.sum(F.col("n") * F.abs(F.col("share") - F.col("other_unused"))).alias("correction")))
    both = (shares.select("lang", "term", "group_id", "share", "unused").repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(_shared_terms, "group_id long, other_id long, correction long"))
    turned = lambda df: df.unionByName(df.select(F.col("other_id").alias("group_id"), F.col("group_id").alias("other_id"), "correction"))
    corrections = turned(alone.unionByName(both.groupBy("group_id", "other_id").agg(F.sum("correction").alias("correction")))).groupBy("group_id", "other_id").agg(F.sum("correction").alias("correction"))
    neither = (F.col("terms") - F.col("own_terms") - F.col("other_terms")) * F.abs(F.col("unused") - F.col("other_unused"))
    distances = pairs.join(corrections, ["group_id", "other_id"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", (neither + F.coalesce("correction", F.lit(0))).alias("value"))

    more = shares.withColumn("value", F.col("share") - _share("in_lang", "lang_total", "terms")).filter("value > 0")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value").withColumn("rank", place).filter(F.col("rank") <= top)
    return distances.withColumn("rank", place).unionByName(terms)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return divergence(read_table(spark, data_dir, "documents"))
