"""Table and file sinks.

Loads append to managed tables in the warehouse. Tables made anew by each run
have an explicit location under the shared folder. Writes are by column name: ``saveAsTable`` in append mode resolves columns by
name, never by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from halyard.runtime import lasting_table

# Text exports keep values byte for byte: no whitespace trimming, and NULL
# written as \N so that it stays distinct from an empty string. Backslashes
# are doubled, so a text that reads \N stays distinct from NULL.
TEXT_EXPORT_OPTIONS = {
    "header": "false",
    "nullValue": "\\N",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_table(df: DataFrame, label: str, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` to the managed table ``label`` (created on first use) and
    return the rows of this load. Each load is a partition of its own, so
    reading one back does not scan the others; a rerun appends again."""
    name, load = lasting_table(df.sparkSession, label), f"load_{uuid.uuid4().hex}"
    df.withColumn("load_id", F.lit(load)).write.mode("append").format(fmt).partitionBy("load_id").saveAsTable(name)
    return df.sparkSession.table(name).where(F.col("load_id") == load).drop("load_id")


def _each_text(df: DataFrame, change) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])


#: Where rows repeat, a longer search for repeats takes three times as long and saves little.
QUICK_GZIP = {"zlib.compress.level": "BEST_SPEED"}


#: A file is read whole by one task, so it holds no more rows than this, or blocks of rows that begin alike.
FILE_ROWS, FILE_BLOCKS = 1_000_000, 20_000


def delimited_fields(df: DataFrame) -> Column:
    """The columns of ``df`` as one text, as :func:`export_delimited` writes them."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    escaped = [F.replace(F.col(c), F.lit("\\"), F.lit("\\\\")).alias(c) if c in texts else F.col(c) for c in df.columns]
    return F.to_csv(F.struct(*escaped), TEXT_EXPORT_OPTIONS)


def export_delimited(df: DataFrame, path: str, compression: str = "gzip", ready: dict[str, int] | None = None) -> None:
    """Replace ``path`` with ``df`` as headerless comma text, NULL as \\N.

    ``ready`` is for rows put together from two parts that repeat: it names columns
    made by :func:`delimited_fields`, which are written side by side as they are,
    with the number of fields in each. The second holds an array of such texts,
    each of which makes a line with the first. A NULL makes all its fields NULL.

    Files are gzip-compressed by default: row exports of many-to-many joins
    are far larger than their inputs, and text compresses about tenfold;
    every CSV reader (Spark's included) decompresses ``.csv.gz`` itself."""
    if ready:
        (first, n), (second, m) = ready.items()
        front = F.concat(F.coalesce(first, F.lit(",".join(["\\N"] * n))), F.lit(","))
        parts = df.select(front.alias("front"), F.coalesce(second, F.array(F.lit(",".join(["\\N"] * m)))).alias("ends"))
        lines = parts.select(F.concat("front", F.expr(r"array_join(ends, concat('\n', front))")))
        lines.write.mode("overwrite").options(**QUICK_GZIP).option("maxRecordsPerFile", FILE_BLOCKS).option("lineSep", "\n").option("compression", compression).text(path)
        return
    escaped = _each_text(df, lambda c: F.replace(c, F.lit("\\"), F.lit("\\\\")))
    escaped.write.mode("overwrite").options(**TEXT_EXPORT_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).option("compression", compression).csv(path)


# Headed files that other programs read as well; quotes keep line breaks and outer spaces.
HEADED_CSV_OPTIONS = {**TEXT_EXPORT_OPTIONS, "header": "true", "quoteAll": "true"}


def append_csv_stream(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append what a stream has ready to headed CSV files, and return all rows
    written so far. The file sink commits each micro-batch once (its log and
    the checkpoint agree), so a restart adds no row twice. NULL is written as
    \\N and a backslash doubled, so every text comes back as it was."""
    query = (_each_text(rows, lambda c: F.replace(c, F.lit("\\"), F.lit("\\\\"))).writeStream.format("csv").options(**HEADED_CSV_OPTIONS)
             .option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    written = rows.sparkSession.read.schema(ddl).options(**HEADED_CSV_OPTIONS).option("multiLine", "true").csv(path)
    return _each_text(written, lambda c: F.replace(c, F.lit("\\\\"), F.lit("\\")))


def _records(text: str) -> list[str]:
    """The lines of a text, joined where a quoted field goes on in the next one."""
    found, inside = [], False
    for line in text.split("\n"):
        if inside:
            found[-1] += "\n" + line
        else:
            found.append(line)
        inside ^= line.count('"') % 2 == 1
    return found


def _after_last_record(text: bytes) -> int:
    """Where the last record that ``text`` holds to its end is over: after a line break outside quotes."""
    end = text.rfind(b"\n") + 1
    quotes = text.count(b'"', 0, end)
    while end and quotes % 2:
        before = text.rfind(b"\n", 0, end - 1) + 1
        quotes -= text.count(b'"', before, end)
        end = before
    return end


def _halves(text: bytes, fields: int, first: int) -> pa.StringArray | None:
    """Each record in two texts, cut after its field number ``first``, with the comma or line break that ends them."""
    data = np.frombuffer(text, np.uint8)
    commas, breaks = data == ord(","), data == ord("\n")
    if b'"' in text:
        outside = ~np.logical_xor.accumulate(data == ord('"'))
        commas, breaks = commas & outside, breaks & outside
    commas, breaks = np.flatnonzero(commas), np.flatnonzero(breaks)
    if len(commas) != len(breaks) * (fields - 1):
        return None
    commas = commas.reshape(len(breaks), fields - 1)
    if (commas[:, -1] > breaks).any() or (commas[1:, 0] < breaks[:-1]).any():
        return None
    cuts = np.zeros(2 * len(breaks) + 1, np.int32)
    cuts[1::2], cuts[2::2] = commas[:, first - 1] + 1, breaks + 1
    return pa.StringArray.from_buffers(2 * len(breaks), pa.py_buffer(cuts), pa.py_buffer(text))


#: Bytes of text that are parsed at a time.
PARSED_BYTES = 1 << 22


def _parsed(schema: pa.Schema, record: str, first: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parse files into columns; what Arrow cannot parse is handed on whole in the column ``record``."""
    full = schema.append(pa.field(record, pa.string()))

    def table(text: bytes, fields: pa.Schema) -> pa.Table:
        convert = csv.ConvertOptions(column_types=fields, null_values=["\\N"], strings_can_be_null=True, quoted_strings_can_be_null=False)
        found = csv.read_csv(pa.BufferReader(text), csv.ReadOptions(use_threads=False, column_names=fields.names, block_size=len(text) + 1),
                             csv.ParseOptions(newlines_in_values=b'"' in text), convert)
        return pa.table([pc.replace_substring(c, "\\\\", "\\") if pa.types.is_string(c.type) else c for c in found.columns], fields)

    def from_halves(halves: pa.StringArray) -> pa.Table:
        """Parse each distinct half once."""
        coded, columns = halves.dictionary_encode(), []
        texts, codes = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy().reshape(-1, 2)
        for half, fields in enumerate((pa.schema(list(schema)[:first]), pa.schema(list(schema)[first:]))):
            used = np.zeros(len(texts), bool)
            used[codes[:, half]] = True
            distinct = b"\n".join(t[:-1] for t in texts.filter(pa.array(used)).to_pylist())
            place = pa.array((np.cumsum(used) - 1)[codes[:, half]])
            columns += table(distinct, fields).combine_chunks().take(place).columns
        return pa.table(columns, schema)

    def columns(text: bytes) -> pa.Table:
        if b"\r" not in text:  # Arrow would end a line there
            try:
                halves = _halves(text, len(schema), first) if first else None
                found = table(text, schema) if halves is None else from_halves(halves)
                return found.append_column(full.field(record), pa.nulls(len(found), pa.string()))
            except pa.ArrowInvalid:
                pass
        whole = pa.array(_records(text.removesuffix(b"\n").decode()), pa.string())
        return pa.table([*(pa.nulls(len(whole), t) for t in schema.types), whole], full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                file = pa.input_stream(content.as_buffer(), "gzip" if path.as_py().endswith(".gz") else None)
                begun = b""
                while more := file.read(PARSED_BYTES):
                    begun += more
                    if end := _after_last_record(begun):
                        yield from columns(begun[:end]).to_batches()
                        begun = begun[end:]
                if begun:
                    yield from columns(begun + b"\n").to_batches()

    return run


def read_delimited(spark: SparkSession, path: str, ddl: str, first: int | None = None) -> DataFrame:
    """Read an export written by :func:`export_delimited` with its schema.

    Arrow parses whole files, at a fraction of the cost of the CSV reader. The few
    records that it reads differently, such as years past 9999, go through Spark's
    own parser; their dates and times are read as texts and cast.

    ``first`` is for rows put together from two parts that repeat: the number of
    fields in the first. Equal parts that stand close together are parsed once."""
    types = StructType.fromDDL(ddl)
    cast = {f.name: f.dataType for f in types if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))}
    plain = ", ".join(f"`{f.name}` {'string' if f.name in cast else f.dataType.simpleString()}" for f in types)
    record = "_".join(["record", *types.names])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInArrow(_parsed(to_arrow_schema(types), record, first), StructType([*types, StructField(record, StringType())]))
    rows = rows.withColumn(record, F.from_csv(record, plain, TEXT_EXPORT_OPTIONS))
    texts = {f.name for f in types if isinstance(f.dataType, StringType)}

    def value(c: str) -> Column:
        other = F.col(record)[c]
        other = F.replace(other, F.lit("\\\\"), F.lit("\\")) if c in texts else other
        return F.coalesce(F.col(f"`{c}`"), other.try_cast(cast[c]) if c in cast else other)

    return rows.select(*[value(c).alias(c) for c in types.names])


def _partition_text(value: Column) -> Column:
    """A text as a partition value. Folder names cannot tell an empty text from
    NULL, so that one, and any that starts with a backslash or with the name
    of the NULL partition, gets a backslash in front."""
    return F.when((value == "") | value.rlike(r"^(\\|__HIVE_DEFAULT)"), F.concat(F.lit("\\"), value)).otherwise(value)


def _text_of_partition(value: Column) -> Column:
    return F.when(value.startswith("\\"), F.substring(value, 2, 2**31 - 1)).otherwise(value)


#: For tables of many files with few rows each: there, setting up a dictionary
#: or a codec for every column takes longer than writing the rows.
SMALL_FILES = {"parquet.enable.dictionary": "false", "compression": "uncompressed"}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders with a few tasks a core; Spark's own choice is a task for each of up to 10,000 folders."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def write_partitioned(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: str,
    bucket_by: str | None = None,
    buckets: int = 4,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as a table partitioned by one column found in the data,
    optionally hashed into ``buckets`` on another column in each partition.

    The rows are rebalanced on the partition column first: with adaptive
    execution on, a rebalance splits a partition value that holds a large
    share of the rows over several tasks instead of sending it all to one,
    while still keeping the number of files per partition small. The partition
    column holds texts, which the returned table gives as they were; filters
    on it still select folders. ``options`` go to the writer.
    """
    keyed = df.withColumn(partition_by, _partition_text(F.col(partition_by)))
    balanced = keyed.hint("rebalance", partition_by)
    writer = balanced.write.mode("append").format(fmt).options(**options or {}).option("path", path).partitionBy(partition_by)
    if bucket_by is not None:
        writer = writer.bucketBy(buckets, bucket_by)
    with _few_listing_tasks(df.sparkSession):
        writer.saveAsTable(name)
        return df.sparkSession.table(name).withColumn(partition_by, _text_of_partition(F.col(partition_by)))


def dated_folder(folder: str, entity: str, run_date: str) -> str:
    return f"{folder}/{entity}/{entity}_transformed_{run_date}"


def write_dated_csv(df: DataFrame, folder: str, entity: str, run_date: str, batch: int | None = None) -> str:
    """Write one entity as headed CSV under
    ``<folder>/<entity>/<entity>_transformed_<run_date>/``; with ``batch``
    the rows go to a per-batch subfolder, so a replayed batch replaces its
    own output instead of duplicating it. Returns the folder written."""
    target = dated_folder(folder, entity, run_date)
    if batch is not None:
        target = f"{target}/batch={batch}"
    (df.write.mode("overwrite")
     .option("header", "true")
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(target))
    return target


def columns_last(df: DataFrame, last: Sequence[str]) -> DataFrame:
    """Reorder columns so that ``last`` come at the end (partition columns)."""
    keep = [c for c in df.columns if c not in last]
    return df.select(*[F.col(c) for c in keep + list(last)])
