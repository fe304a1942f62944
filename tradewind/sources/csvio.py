"""CSV reading bound by position, and CSV export that round-trips.

Reading keeps text exactly: an unquoted empty field is NULL, a quoted empty
field is the empty string, quoted commas, doubled quotes, backslashes and
line breaks (CR and LF kept as written) survive, and a leading byte-order
mark only ever touches the skipped header.  Every field is read as a
string first; typing and checking happen in Spark expressions afterwards,
so a bad field is reported instead of silently reinterpreted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.model import TableSpec
from tradewind.operators.ranking import file_order
from tradewind.session import work_path

BAD_RECORD = "__bad_record"
LINE = "__line"
UNFIT = "__unfit"
_FILE = "__file"
_BLOCK = "__block"
_SEQ = "__seq"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Reader null marker.  The parser yields it for an unquoted empty field, so
# such fields become NULL while a quoted empty field stays the empty string.
NULL_MARK = "\u0000"


def _csv_files(spark: SparkSession, path: str) -> list:
    """The data files at ``path``, a file or a folder of files."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return [p]
    return [st.getPath() for st in fs.listStatus(p)
            if st.isFile() and not st.getPath().getName().startswith(("_", "."))]


def header_line_separator(spark: SparkSession, path) -> str:
    """How the header of one CSV file ends: '\\r\\n' or '\\n'.

    The header is read up to its own line end; line ends inside quoted names
    don't count, and neither does anything in the data.
    """
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    quoted, last = False, 0
    try:
        while block := bytes(stream.readNBytes(4096)):
            for byte in block:
                if byte == 34:
                    quoted = not quoted
                elif byte == 10 and not quoted:
                    return "\r\n" if last == 13 else "\n"
                last = byte
    finally:
        stream.close()
    return "\n"


def read_csv_strings(spark: SparkSession, spec: TableSpec, path: str,
                     multiline: bool | None = None) -> DataFrame:
    """Raw CSV as strings bound by position, with a corrupt-record column
    and the 1-based data line number in file order."""
    return number_lines(read_csv_tagged(spark, spec, path, multiline))


def read_csv_tagged(spark: SparkSession, spec: TableSpec, path: str,
                    multiline: bool | None = None) -> DataFrame:
    """Raw CSV strings plus the file, split and sequence tags that
    :func:`number_lines` turns into line numbers (for staging first)."""
    names = spec.column_names
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names]
                          + [T.StructField(BAD_RECORD, T.StringType(), True)])
    by_separator: dict[str, list[str]] = {}
    for file in _csv_files(spark, path):
        by_separator.setdefault(header_line_separator(spark, file), []).append(file.toString())
    if not by_separator:
        return _tag(spark.createDataFrame([], schema).withColumn("_metadata", F.struct(F.lit("").alias("file_path"), F.lit(0).cast("bigint").alias("file_block_start"))))
    parts = [_tag(spark.read.schema(schema)
                  .option("header", True).option("enforceSchema", True)
                  .option("multiLine", spec.multiline_text if multiline is None else multiline)
                  .option("escape", '"').option("lineSep", sep).option("encoding", "UTF-8")
                  .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BAD_RECORD)
                  .option("nullValue", NULL_MARK)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .csv(files))
             for sep, files in by_separator.items()]
    return reduce(DataFrame.unionByName, parts)


def _tag(raw: DataFrame) -> DataFrame:
    """Add each row's file, split start and a sequence number within its task."""
    return raw.select("*", F.col("_metadata.file_path").alias(_FILE),
                      F.col("_metadata.file_block_start").alias(_BLOCK),
                      F.monotonically_increasing_id().alias(_SEQ))


def number_lines(tagged: DataFrame) -> DataFrame:
    """1-based data line numbers in (file, position in file) order.

    A split's rows carry consecutive sequence numbers, so a row's line is
    the number of rows in earlier splits plus its place in its own split.
    Only one row per split is aggregated and ordered, and sent to every task, so
    that the lines themselves are not shuffled.
    """
    splits = (tagged.groupBy(_FILE, _BLOCK)
              .agg(F.min(_SEQ).alias("__first"), F.count(F.lit(1)).alias("__n")))
    earlier = Window.orderBy(*file_order(_FILE), _BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(_FILE, _BLOCK, "__first",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    return (tagged.join(F.broadcast(offsets), [_FILE, _BLOCK])
            .withColumn(LINE, F.col(_SEQ) - F.col("__first") + F.col("__before") + F.lit(1))
            .drop(_FILE, _BLOCK, _SEQ, "__first", "__before"))


def _fits(raw: Column, t: T.DataType, max_chars: int | None = None) -> Column:
    """True when a non-NULL string parses as ``t`` exactly."""
    if isinstance(t, T.StringType):
        ok = F.lit(True)
        if max_chars is not None:
            ok = F.length(raw) <= max_chars
        return ok
    if isinstance(t, (T.IntegerType, T.LongType)):
        return raw.rlike(r"^[+-]?[0-9]+$") & raw.try_cast(t).isNotNull()
    if isinstance(t, T.DecimalType):
        whole = t.precision - t.scale
        pattern = rf"^[+-]?([0-9]{{1,{whole}}}(\.[0-9]{{0,{t.scale}}})?|\.[0-9]{{1,{t.scale}}})$"
        return raw.rlike(pattern)
    if isinstance(t, T.TimestampNTZType):
        return (raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
                & raw.try_cast(t).isNotNull())
    return raw.try_cast(t).isNotNull()


def type_problems(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """``line, column, value``: each field that does not fit its type, and each
    line with the wrong number of fields (column NULL, value the line)."""
    bad_fields = []
    for name, t in spec.columns:
        c = F.col(name)
        limit = 2 if name in spec.state_columns else None
        ok = _fits(c, t, limit)
        bad_fields.append(F.when(c.isNotNull() & ~ok,
                                 F.struct(F.lit(name).alias("column"), c.alias("value"))))
    problems = F.filter(F.array(*bad_fields), lambda x: x.isNotNull())
    fields = (raw.filter(F.col(BAD_RECORD).isNull())
              .select(LINE, F.explode(problems).alias("p"))
              .select(F.col(LINE).alias("line"), "p.column", "p.value"))
    shape = (raw.filter(F.col(BAD_RECORD).isNotNull())
             .select(F.col(LINE).alias("line"), F.lit(None).cast("string").alias("column"),
                     F.col(BAD_RECORD).alias("value")))
    return fields.unionByName(shape)


def misfit(spec: TableSpec) -> Column:
    """True for lines with the wrong number of fields or a field that does not fit its type."""
    fits = [F.col(c).isNull() | _fits(F.col(c), t, 2 if c in spec.state_columns else None) for c, t in spec.columns]
    return F.col(BAD_RECORD).isNotNull() | ~reduce(lambda a, b: a & b, fits)


def typed(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the string columns to the declared types (fitting values only).  ``LINE`` and ``UNFIT`` stay, if there."""
    return raw.select(*[F.col(c).try_cast(t).alias(c) if not isinstance(t, T.StringType) else F.col(c)
                        for c, t in spec.columns], *[c for c in raw.columns if c in (LINE, UNFIT)])


def read_csv_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """One table's CSV as typed rows in file order, bound by position.

    Reading fails with the line and value if a field does not fit its column
    or a line has the wrong number of fields; :func:`check_csv_types` lists all
    of them.
    """
    raw = read_csv_strings(spark, spec, path)
    where = F.concat(F.lit(f"{spec.name}: line "), F.col(LINE).cast("string"))
    return raw.select(*_checked(spec, where), LINE).orderBy(LINE).drop(LINE)


def read_csv_rows(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """The rows of :func:`read_csv_table` in any order, without the cost of numbering
    and sorting lines; reading fails with the file of a value that does not fit."""
    where = F.concat(F.lit(f"{spec.name}: file "), F.col(_FILE))
    return read_csv_tagged(spark, spec, path).select(*_checked(spec, where))


def _checked(spec: TableSpec, where: Column) -> list[Column]:
    """The typed columns, failing with the place of a value or line that does not fit."""
    def checked(name: str, t: T.DataType) -> Column:
        c = F.col(name)
        fits = c.isNull() | _fits(c, t)
        return (F.when(F.col(BAD_RECORD).isNotNull(), F.raise_error(F.concat(where, F.lit(" has the wrong number of fields"))))
                .when(~fits, F.raise_error(F.concat(where, F.lit(f", {name} does not fit its type: "), c)))
                .otherwise(c if isinstance(t, T.StringType) else c.try_cast(t)).cast(t).alias(name))

    return [checked(c, t) for c, t in spec.columns]


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a result as CSV with a header, replacing any earlier export.

    Rows keep the DataFrame's order: part files are numbered in partition
    order and each part keeps its rows' order.  ``single_file`` writes one
    part, for bounded results such as a top-k report only.  NULL is an
    empty field, an empty string is written as \"\", spaces are kept,
    timestamps are written as yyyy-MM-dd HH:mm:ss.
    """
    if single_file:
        df = df.coalesce(1)
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .option("lineSep", "\n").csv(path))


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text columns, in written order."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", True)
           .option("escape", '"').option("lineSep", "\n").option("nullValue", NULL_MARK)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return number_lines(_tag(raw)).orderBy(LINE).drop(LINE)


def check_csv_types(spark: SparkSession, files: dict[str, tuple[TableSpec, str]]) -> DataFrame:
    """``table, line, column, value`` for every misfit field or misshapen line
    of the given CSV files (``table -> (spec, path)``).

    Each file is parsed once into a staging folder under the checkpoint
    root; the checks then read the staged strings.
    """
    parts = []
    for table, (spec, path) in files.items():
        staged = work_path(spark, f"csv-check-{table}")
        read_csv_tagged(spark, spec, path).write.parquet(staged)
        parts.append(type_problems(number_lines(spark.read.parquet(staged)), spec)
                     .select(F.lit(table).alias("table"), "line", "column", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
