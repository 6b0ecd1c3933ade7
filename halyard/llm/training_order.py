"""Write token sequences to disk in the random order that training reads them.

Token streams are packed into sequences of one length. A keyed Feistel
network permutes their numbers; walking its cycles keeps the result inside
the number of sequences, so every sequence has one global slot without any
list of slots. Slots are cut into shards of fixed-stride records: reading can
start at any slot and goes on sequentially.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.words import by_portion, mix, stored, texts_of

#: Byte-level ids: a text's UTF-8 bytes, then END; PAD fills a last sequence. UTF-8 uses neither.
END, PAD = 255, 254


def byte_ids(text: str | None) -> np.ndarray:
    """Ids of one document; a null text is an empty document."""
    return np.frombuffer((text or "").encode() + bytes([END]), np.uint8)


def slots(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """Permute 0 .. total - 1 by a keyed Feistel network with cycle walking."""
    half = max((max(total - 1, 1).bit_length() + 1) // 2, 1)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.uint64(key) + np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    path: str,
    key: int = 0,
    length: int = 2048,
    per_shard: int = 8192,
    ids: Callable[[str | None], np.ndarray] = byte_ids,
    pad: int = PAD,
) -> DataFrame:
    """Pack documents into sequences, write them in slot order and return the index.

    ``docs`` (doc_id, text) must come straight from files: numbering reads it
    twice and relies on the same splits, and raises KeyError if they changed.
    Documents follow one another in a stream per split; only its last
    sequence is padded. The first reading stores which documents a sequence
    holds, so the index never reads texts again. Shard s holds slots ``s * per_shard`` onwards, one
    record of ``length`` ids and a zero byte each, in folder ``shard=s``.

    Returns slot, shard, position (record number in the shard), doc_ids (the
    documents in the sequence, in order) and n_tokens without padding.
    """
    where = F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start").alias("split")
    texts = texts_of(docs, where)

    def streams(batches: Iterator[pd.DataFrame], finish: Callable, values: bool) -> Iterator[pd.DataFrame]:
        """Sequences of each split, with their ids if ``values``; a batch may hold rows of several splits, one after the other."""
        state = {"split": None, "rest": [], "docs": [], "size": 0, "number": 0}

        def cut(last: bool) -> list[tuple]:
            stream = np.concatenate(state["rest"]) if state["rest"] else np.empty(0, np.uint8)
            ends = np.cumsum([len(x) for x in state["rest"]])
            whole = len(stream) // length * length
            stop = len(stream) if last else whole
            rows = []
            for a in range(0, stop, length):
                b = min(a + length, len(stream))
                lo, hi = np.searchsorted(ends, a, side="right"), np.searchsorted(ends, b - 1, side="right")
                value = stream[a:b].tobytes() + np.full(length - b + a, pad, stream.dtype).tobytes() if values else None
                rows.append((state["split"], state["number"], state["docs"][lo : hi + 1], b - a, value))
                state["number"] += 1
            if last or whole == len(stream):
                state.update(rest=[], docs=[])
            elif whole:
                lo = int(np.searchsorted(ends, whole, side="right"))
                state.update(rest=[stream[whole : ends[lo]], *state["rest"][lo + 1 :]], docs=state["docs"][lo:])
            return rows

        def work(pdf: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for doc, text, split in pdf[["doc_id", "text", "split"]].itertuples(index=False):
                if split != state["split"]:
                    rows += cut(True)
                    state.update(split=split, number=0)
                state["rest"].append(ids(text))
                state["docs"].append(doc)
            return finish(rows + cut(False))

        yield from by_portion(work)(batches)
        yield finish(cut(True))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return streams(batches, lambda rows: pd.DataFrame([r[:4] for r in rows], columns=["split", "number", "doc_ids", "n_tokens"], dtype=object), False)

    numbered = stored(texts.mapInPandas(number, "split string, number long, doc_ids array<long>, n_tokens int"), "sequences")
    sizes = numbered.groupBy("split").count().orderBy("split").collect()
    starts, total = {}, 0
    for split, size in sizes:
        starts[split] = total
        total += size

    def slots_of(split: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(slots(np.array([starts[s] for s in split], np.int64) + number.to_numpy(np.int64), total, key))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def finish(rows: list[tuple]) -> pd.DataFrame:
            slot = slots_of(pd.Series([r[0] for r in rows], dtype=object), pd.Series([r[1] for r in rows], dtype=np.int64))
            return pd.DataFrame({"slot": slot, "shard": slot // per_shard, "value": pd.Series([r[4] for r in rows], dtype=object)})

        return streams(batches, finish, True)

    placed = texts.mapInPandas(place, "slot long, shard long, value binary")
    shards = max(-(-total // per_shard), 1)
    ordered = placed.withColumn("value", F.col("value").cast("string")).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
    ordered.select("shard", "value").write.partitionBy("shard").option("lineSep", "\x00").text(path)
    index = numbered.select(F.pandas_udf(slots_of, "long")("split", "number").alias("slot"), "doc_ids", "n_tokens")
    shard, position = F.floor(F.col("slot") / per_shard).alias("shard"), (F.col("slot") % per_shard).alias("position")
    return index.select("slot", shard, position, "doc_ids", "n_tokens")


def read_slots(path: str, first: int, count: int, length: int = 2048, per_shard: int = 8192, dtype: type = np.uint8) -> Iterator[np.ndarray]:
    """Sequences of ``count`` slots from slot ``first`` on, read in order; ends early after the last one."""
    system, root = pafs.FileSystem.from_uri(path)
    stride = length * np.dtype(dtype).itemsize + 1
    while count > 0:
        shard, position = divmod(first, per_shard)
        found = system.get_file_info(pafs.FileSelector(f"{root}/shard={shard}", allow_not_found=True))
        files = [f for f in found if f.base_name.startswith("part-")]
        take = min(count, per_shard - position)
        if not files:
            return
        with system.open_input_file(files[0].path) as source:
            source.seek(position * stride)
            for _ in range(take):
                record = source.read(stride)
                if len(record) < stride:
                    return
                yield np.frombuffer(record[:-1], dtype)
        first, count = first + take, count - take
