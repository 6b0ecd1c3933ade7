"""Piece ids against the SentencePiece library, and exact round trips."""

import os

from sentencepiece import SentencePieceProcessor

from halyard.llm import pieces
from halyard.llm.pieces import PieceEncoder, PieceVocabulary, encode_pieces


def test_same_ids_as_the_library(spark, sf001):
    odd = [None, "", " ", "  a   b  ", "\n\ttabs\r\n", "ñandú ist schön 漢字 🎉", "▁mark", "x" * 5000, "aaaa bbb " * 50, "I'll pay $3.50, O.K.?"]
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    texts = {r.doc_id: r.text for r in rows} | {-1 - i: t for i, t in enumerate(odd)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in encode_pieces(df).collect():
        text = texts[r.doc_id]
        assert r.pieces == (model.encode(text) if text else []), text
        assert r.n_pieces == len(r.pieces) and r.exact == ("▁" not in (text or ""))


def test_forgetting_words_changes_no_ids(monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_BYTES", 40_000)
    monkeypatch.setattr(pieces, "KEPT_PAIRS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, encoder = SentencePieceProcessor(model_file=path), PieceEncoder(PieceVocabulary.load(path))
    for i in range(30):
        texts = [" ".join(f"word{i * k} and{k}" for k in range(60)), None, "and and and"]
        assert [list(p) for p in encoder.encode(texts)] == [model.encode(t) if t else [] for t in texts]
    assert len(encoder.index) < 400


def test_words_end_where_no_piece_joins_their_characters():
    """A word is encoded once, whatever sign follows it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, encoder = SentencePieceProcessor(model_file=path), PieceEncoder(PieceVocabulary.load(path))
    text = "thingor, thingor. thingor! thingor?\nthingor7"
    assert encoder.encode([text])[0].tolist() == model.encode(text)
    assert {w for w in encoder.index if "thingor" in w} == {"▁thingor", "thingor"}
