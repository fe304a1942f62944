from pathlib import Path

from corpus_pipeline import STAGES, run
from tradewind.llm.storage import read_table


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.schema.names == docs.schema.names, name
        rows = kept.cache().count()
        assert docs.count() / 2 < rows <= docs.count(), name


def test_whole_pipeline(spark, sf0001):
    sequences = run(spark, sf0001)
    assert sequences.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").isEmpty()
    assert sequences.select("doc_id").distinct().count() > 100


def test_empty_tables(spark, sf0001, tmp_path: Path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sf0001, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
