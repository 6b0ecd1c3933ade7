"""Words of many texts as numpy arrays, and small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.runtime import run_folder

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
PORTION_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Word ``i`` is ``body[begins[i]:ends[i]]``; text ``t`` holds words ``first[t]`` to ``first[t + 1]``."""

    body: bytes
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def names(self) -> np.ndarray:
        """A 64-bit name for each word, equal for equal words."""
        data = np.frombuffer(self.body, np.uint8).astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(_BASE, len(data)), out=total[1:])
        return mix((total[self.ends] - total[self.begins]) * _powers(_INVERSE, len(data) + 1)[self.begins])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def split_words(texts: list[bytes]) -> Words:
    """Split texts at ASCII white space; the joined body has one space between words."""
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    body = b" ".join(w for ws in words for w in ws)
    gaps = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)
    some = int(counts.sum() > 0)
    begins = np.concatenate([np.zeros(some, np.int64), gaps + 1])
    ends = np.concatenate([gaps, np.full(some, len(body))]).astype(np.int64)
    return Words(body, begins, ends, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))


def by_portion(work: Callable[[pd.DataFrame], pd.DataFrame], column: str = "text", portion: int = PORTION_BYTES) -> Callable:
    """Wrap ``work`` for ``mapInPandas`` so that it sees about two megabytes of text, or ``portion`` characters, at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch[column].map(lambda t: len(t) if t is not None else 0).to_numpy(np.int64)
            part = np.cumsum(size) // portion
            heads = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
            for a, b in zip(heads, heads[1:]):
                if b > a:
                    yield work(batch.iloc[a:b].reset_index(drop=True))

    return run


def text_column(work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> Callable[[Column], Column]:
    """A struct column that ``work`` makes from a text column, about half a
    megabyte at a time; it sees a frame with the column ``text``. Other columns
    of the table stay where they are. It runs once a row, wherever it is used.
    Each portion is handed on before the next is read, so that a worker holds
    the results of one only."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from by_portion(work, portion=PORTION_BYTES // 4)(texts.to_frame("text") for texts in batches)

    return F.pandas_udf(run, schema).asNondeterministic()


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def texts_of(docs: DataFrame, *more: Column) -> DataFrame:
    """The columns every text operator reads; rows without a doc_id are left out."""
    return docs.select("doc_id", "text", *more).where("doc_id IS NOT NULL")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder and read it back, so later steps don't depend on executors."""
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
