"""Line ends and misfit fields of CSV files, concurrent appends, and SQL over named tables."""

import pytest

from tradewind import runners
from tradewind.model import TABLES
from tradewind.sources import csvio
from tradewind.sources.store import TableStore

SPEC = TABLES["order_reviews"]
HEADER = ",".join(SPEC.column_names)


def review(k, message, end):
    return f'r{k},o{k},5,,"{message}",2018-01-01 00:00:00,2018-01-02 00:00:00{end}'


def write(path, end, messages, first=0):
    path.write_bytes((HEADER + end + "".join(review(first + k, m, end) for k, m in enumerate(messages))).encode())


@pytest.mark.parametrize("end, other", [("\n", "\r\n"), ("\r\n", "\n")])
def test_line_ends_inside_text_are_kept(spark, tmp_path, end, other):
    messages = [f"one{other}two", "plain", f"a{end}b", "x" * 70000, "last"]
    write(tmp_path / "reviews.csv", end, messages)
    found = csvio.read_csv_table(spark, SPEC, str(tmp_path / "reviews.csv")).collect()
    assert [r.review_comment_message for r in found] == messages


def test_a_folder_may_mix_line_ends_and_pass_a_hundred_thousand_parts(spark, tmp_path):
    write(tmp_path / "part-100000.csv", "\n", ["third\r\nline", "fourth"], 2)
    write(tmp_path / "part-99999.csv", "\r\n", ["first\nline", "second"])
    found = csvio.read_csv_table(spark, SPEC, str(tmp_path)).collect()
    assert [r.review_id for r in found] == ["r0", "r1", "r2", "r3"]


@pytest.mark.parametrize("line", ["r1,o1,abc,,,,", "r1,o1,5", "r1,o1,1.5,,,,"])
def test_misfit_fields_are_errors(spark, tmp_path, line):
    (tmp_path / "reviews.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(Exception, match="line 1"):
        csvio.read_csv_table(spark, SPEC, str(tmp_path / "reviews.csv")).collect()


def test_an_append_never_drops_another_writers_rows(spark, tmp_path):
    store, rows = TableStore(spark, str(tmp_path)), spark.range(1)
    store.write("numbers", rows)
    started = store.version("numbers")
    store.write("numbers", rows, append=True)
    with pytest.raises(RuntimeError, match="concurrent"):
        store.publish("numbers", [*store.segments("numbers", started), "late"], started)
    assert len(store.segments("numbers")) == 2


def test_tables_are_registered_for_sql(spark, sf0001):
    listed = runners.dataset_schema(spark, sf0001).collect()
    for name in TABLES:
        columns = spark.sql(f"SELECT * FROM {name} LIMIT 1").columns
        assert columns == [r.column for r in listed if r.table == name]
    with pytest.raises(FileNotFoundError):
        runners.table_row_counts(spark, f"{sf0001}-missing")
