"""The permutation, and documents rebuilt from the shards."""

import numpy as np
import pytest

from halyard.llm.training_order import END, PAD, byte_ids, read_slots, slots, write_training_order
from halyard.runtime import run_folder


@pytest.mark.parametrize("total", [1, 2, 3, 5, 64, 1000, 4097])
def test_slots_are_a_permutation(total):
    got = slots(np.arange(total), total, 7)
    assert sorted(got) == list(range(total))
    assert total < 64 or not np.array_equal(got, slots(np.arange(total), total, 8))


def test_shards_hold_every_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    path = run_folder(spark, "order")
    index = sorted(write_training_order(docs, path, key=3, length=500, per_shard=64).collect(), key=lambda r: r.slot)
    read = list(read_slots(path, 0, len(index) + 5, 500, 64))
    assert [r.slot for r in index] == list(range(len(read)))
    assert np.array_equal(next(read_slots(path, 70, 1, 500, 64)), read[70])
    texts = {r.doc_id: (r.text or "").encode() + bytes([END]) for r in docs.select("doc_id", "text").collect()}
    assert sum(r.n_tokens for r in index) == sum(map(len, texts.values()))
    whole = {}
    for r, tokens in zip(index, read):
        assert (tokens[r.n_tokens :] == PAD).all()
        for doc, part in zip(r.doc_ids, tokens[: r.n_tokens].tobytes().split(bytes([END]))):
            assert part in texts[doc]
            whole[doc] = whole.get(doc, 0) + len(part)
    assert whole == {i: len(t) - 1 for i, t in texts.items()}


def test_empty_table(spark):
    path = run_folder(spark, "none")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path)
    assert write_training_order(spark.read.parquet(path), run_folder(spark, "order")).count() == 0


def test_index_does_not_read_the_texts_again(spark, sf001):
    """Encoding takes most of the time, so looking at the index must not repeat it."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    encoded = spark.sparkContext.accumulator(0)

    def ids(text):
        encoded.add(1)
        return byte_ids(text)

    index = write_training_order(docs, run_folder(spark, "order"), ids=ids)
    before = encoded.value
    assert index.count() == len({r.slot for r in index.collect()}) > 0
    assert encoded.value == before == 2 * docs.count()
