"""Writing one named file per row (raw document landing).

Spark's file writers name their own part files, while a landing zone keeps
one file per fetched document under a chosen name. Each task therefore
writes its own rows' files through Arrow's filesystem layer (local disk, or
an object store / HDFS given a URI), so the writing is spread over the
cluster; rewriting a file on a retried task gives the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Spark's names of file systems, and Arrow's for the same ones.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def _hadoop(spark: SparkSession, path: str):
    """Spark's file system for a path, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _hadoop(spark, path)
    return fs.exists(place)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, place = _hadoop(spark, path)
    fs.mkdirs(place)


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Where Spark would put ``folder``, as a URI for Arrow: a path without a
    scheme goes to the session's default file system. Raises ValueError for a
    file system that Arrow does not know."""
    fs, place = _hadoop(spark, folder)
    scheme, rest = str(fs.makeQualified(place).toString()).split(":", 1)
    if scheme not in ARROW_SCHEMES:
        raise ValueError(f"cannot write single files to {scheme}: ({folder})")
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def _opener(uri: str):
    """How a task opens Arrow's file system for ``uri``: a function that gives it and the path in it."""

    def open_fs():
        import pyarrow.fs as pafs

        if uri.startswith("file:"):
            return pafs.LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")
        return pafs.FileSystem.from_uri(uri)

    return open_fs


def move_files(names: DataFrame, source: str, target: str) -> None:
    """Move the files named in ``file_name`` from one folder to another of the
    same file system. Each task moves its own; a file that an earlier attempt
    has moved is left where it is."""
    spark = names.sparkSession
    make_folder(spark, target)
    open_source, open_target = _opener(arrow_uri(spark, source)), _opener(arrow_uri(spark, target))

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (fs, old), (_, new) = open_source(), open_target()
        for pdf in batches:
            for name in pdf["file_name"]:
                there, moved = fs.get_file_info([f"{old}/{name}", f"{new}/{name}"])
                if there.is_file or not moved.is_file:
                    fs.move(f"{old}/{name}", f"{new}/{name}")
            yield pdf

    names.select("file_name").mapInPandas(move, "file_name string").write.format("noop").mode("overwrite").save()


def landing_name(path: Column, landed_at: Column, prefix: str = "playlist_raw_") -> Column:
    """``<prefix><landed_at to the microsecond>_<path hash><suffix>``: no ':'
    or space, distinct per path, and the original extension kept."""
    stamp = F.date_format(landed_at, "yyyy-MM-dd'T'HH-mm-ss.SSSSSS")
    suffix = F.when(path.endswith(".json"), F.lit(".json")).otherwise(
        F.concat(F.lit("."), F.translate(F.substring_index(path, ".", -1), ": /", "--_")))
    return F.concat(F.lit(prefix), stamp, F.lit("_"), F.sha2(path, 256), suffix)


def write_named_files(
    rows: DataFrame,
    folder: str,
    name: str = "file_name",
    body: str = "body",
    zone: str | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Lazily write each row's ``body`` (UTF-8) to ``<folder>/<name>``, or to
    ``<folder>/<zone>/<name>`` when a ``zone`` column is given. The result
    lists (file_name, [zone,] carried columns, bytes) and runs the writes
    when evaluated, so it can be saved as the manifest of what was written.

    Each task handles a hundred rows at a time, as Spark hands them to a plain
    function, so its memory does not grow with the number of documents. The
    function is self-contained: executors need only pyarrow, not this package."""
    open_folder = _opener(arrow_uri(rows.sparkSession, folder))
    passed = [name] + ([zone] if zone else []) + list(carry)
    opened, made = [], set()

    def write(file_name: str, text: str | None, where: str | None) -> int:
        if not opened:
            opened.extend(open_folder())
        fs, base = opened
        target = f"{base}/{where}" if where else base
        if target not in made:
            fs.create_dir(target, recursive=True)
            made.add(target)
        data = (text or "").encode("utf-8")
        with fs.open_output_stream(f"{target}/{file_name}") as out:
            out.write(data)
        return len(data)

    size = F.udf(write, "bigint", useArrow=False).asNondeterministic()
    written = rows.select(*passed, size(name, body, zone if zone else F.lit(None).cast("string")).alias("bytes"))
    # The condition always holds; with it, files are written even if nobody reads their sizes.
    return written.where(F.col("bytes").isNotNull())
