"""Which near copies the corpus pipeline drops."""

from corpus_pipeline import keep_one_of_near_copies
from halyard.llm.near_duplicates import near_duplicate_groups


def test_copies_that_share_four_fifths_are_dropped(spark):
    """Two made-up texts with 100 shingles in common and 11 of their own each: 82 %."""
    common = [f"c{k}" for k in range(104)]
    rows = [(i, " ".join(common + [f"d{i}w{k}" for k in range(11)])) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in keep_one_of_near_copies(spark, docs, "").collect()] == [0]
    assert near_duplicate_groups(docs).where("kept").count() == 2
