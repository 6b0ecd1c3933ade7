"""Align the tokens that two tokenizers make of the same text.

Vocabulary A is a byte-level BPE, vocabulary B a SentencePiece model. Both
tile the same bytes, so tokens are intervals: all of them are sorted by start,
a running maximum of their ends shows where both tokenizers have a border, and
those borders cut the text into groups. Inside a group every stretch between
two starts belongs to one token of each side, which gives the overlaps.

How often two ids overlap is counted over the whole corpus. Only the distinct
pairs of a portion of texts are exchanged for that, not its tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halyard.llm.words import by_portion, stored, texts_of

MARK = "▁"
#: How a byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PAIR_BITS = 32


def byte_level_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file, special tokens left out.
    Raises ValueError unless ids follow the order of the merges."""
    spec = json.loads(text)
    letters = byte_level_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    if [spec["model"]["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    return ranks


@dataclass
class Alignment:
    """Tokens of consecutive texts, their groups, and the overlapping id pairs in order."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray
    groups: list[bytes]


def _flat(parts: list) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)


class Aligner:
    def __init__(self, byte_level: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = byte_level_ranks(byte_level)
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        n = self.b.get_piece_size()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(MARK, " ").encode() for i in range(n)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        width = len(str(max(n, len(self.a_sizes))))
        digits = np.array([str(i).encode() for i in range(max(n, len(self.a_sizes)))], f"S{width}")
        self.digits = digits.view(np.uint8).reshape(-1, width)

    def tokens(self, text: str | None) -> tuple[np.ndarray, list[int]]:
        """Ids of both tokenizers; none if there is no text or one side does not keep its bytes."""
        none = np.empty(0, np.int64), []
        if not text:
            return none
        b = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return none
        return self.a.encode_to_numpy(" " + text, disallowed_special=()), b

    def align(self, texts: list[str | None]) -> Alignment:
        both = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(t[i]) for t in both], np.int64) for i in (0, 1))
        a, b = _flat([t[0] for t in both]), _flat([t[1] for t in both])
        if not len(a):
            return Alignment(n_a, n_b, n_a, n_a, a, [b""] * len(texts))
        ends = np.concatenate([np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])])
        starts = ends - np.concatenate([self.a_sizes[a], self.b_sizes[b]])
        order = np.lexsort((starts,))
        starts, reach, of_b = starts[order], np.maximum.accumulate(ends[order]), order >= len(a)
        group = np.cumsum(np.concatenate([[True], starts[1:] >= reach[:-1]])) - 1
        # The last token that starts at a place completes the pair that overlaps from there on.
        pair = np.append(starts[1:] != starts[:-1], True)
        b_seen = np.cumsum(of_b)
        link_a, link_b = (np.arange(1, len(order) + 1) - b_seen)[pair] - 1, b_seen[pair] - 1
        doc = np.repeat(np.arange(len(texts)), n_a)
        group_a, group_b = group[~of_b], group[of_b]
        last_a = np.append(group_a[1:] != group_a[:-1], True)
        return Alignment(n_a, n_b, np.bincount(doc[last_a], minlength=len(texts)), np.bincount(doc[link_a], minlength=len(texts)),
                         a[link_a] << _PAIR_BITS | b[link_b], self._written(a, b, group_a, group_b, n_a, n_b))

    def _written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[bytes]:
        """Groups as ``a1,a2|b1;a3|b2,b3``: a row of digits and a sign for each token, then the unused places taken out."""
        rows = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        per_a, per_b = np.bincount(group_a), np.bincount(group_b)
        for ids, group, at, sign in (
            (a, group_a, np.arange(len(a)) + (np.cumsum(per_b) - per_b)[group_a], b"|"),
            (b, group_b, np.arange(len(b)) + np.cumsum(per_a)[group_b], b";"),
        ):
            rows[at, :-1] = self.digits[ids]
            rows[at, -1] = np.where(np.append(group[1:] != group[:-1], True), ord(sign), ord(","))
        ends = np.cumsum(n_a + n_b)
        rows[ends[n_a > 0] - 1, -1] = 0
        used = rows != 0
        text, size = rows[used].tobytes(), np.concatenate([[0], np.cumsum(used.sum(axis=1))])
        return [text[i:j] for i, j in zip(size[ends - n_a - n_b].tolist(), size[ends].tolist())]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner that a worker process keeps from task to task."""
    return Aligner(byte_level, pieces)


def _packed(links: np.ndarray) -> bytes:
    return pa.compress(links.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None, groups: bool = False) -> DataFrame:
    """Align both tokenizers' tokens in every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    n_a and n_b (tokens), n_groups, n_links (overlapping pairs of tokens),
    n_best (links whose pair of ids is the most frequent one of its B id in the
    corpus, ties included), count_sum (how often the links' pairs occur in the
    corpus, added up) and groups_sha256. With ``groups`` the groups themselves
    follow as text, ids joined like ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not kept byte for byte by both tokenizers
    (one that holds U+2581) has no tokens: zeros and empty strings. Repeated
    rows count and are returned each time; rows without a doc_id are left out;
    an empty table gives an empty result. The files default to
    byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names.
    """
    with open(byte_level_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_level = f.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    texts = ["groups_sha256", *["groups"] * groups]

    def portion(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _aligner(byte_level, pieces).align(list(pdf.text))
        links, pairs = pd.factorize(found.pairs)
        row = {"portion": uuid.uuid4().hex, "doc_id": pdf.doc_id.to_numpy(), **{c: getattr(found, c) for c in _COUNTS},
               "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups],
               "groups": [g.decode() for g in found.groups], "pairs": pairs, "counts": np.bincount(links, minlength=len(pairs)),
               "links": _packed(links)}
        return pd.DataFrame({c: [row[c]] for c in ["portion", "doc_id", *_COUNTS, *texts, "pairs", "counts", "links"]})

    lists = ", ".join([*(f"{c} array<long>" for c in ["doc_id", *_COUNTS]), *(f"{c} array<string>" for c in texts)])
    portions = stored(texts_of(docs).mapInPandas(by_portion(portion), f"portion string, {lists}, pairs array<long>, counts array<long>, links binary"), "alignment")

    seen = portions.select(F.col("portion").alias("of"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "pair")).select("of", "at", "pair.*")
    totals = seen.groupBy("pairs").agg(F.sum("counts").alias("n"))
    b_id = F.col("pairs").bitwiseAND(F.lit((1 << _PAIR_BITS) - 1))
    ranked = totals.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(b_id)))
    known = seen.select("of", "at", "pairs").join(ranked, "pairs").select("of", "at", "n", "best")

    def score(mine: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        parts = [_scored(row, totals) for row in mine.itertuples()]
        return pd.concat(parts, ignore_index=True)[names]

    def _scored(row, totals: pd.DataFrame) -> pd.DataFrame:
        n, best = np.zeros(len(totals), np.int64), np.zeros(len(totals), np.int64)
        n[totals["at"]], best[totals["at"]] = totals["n"], totals["best"]
        links, ends = _unpacked(row.links, int(np.sum(row.n_links))), np.cumsum(row.n_links)
        out = pd.DataFrame({c: getattr(row, c) for c in ["doc_id", *_COUNTS, *texts]})
        for name, values in (("n_best", best), ("count_sum", n)):
            total = np.concatenate([[0], np.cumsum(values[links])])
            out[name] = total[ends] - total[ends - row.n_links]
        return out

    names = ["doc_id", *_COUNTS, "n_best", "count_sum", *texts]
    schema = ", ".join(f"{c} {'string' if c in texts else 'long'}" for c in names)
    mine = portions.drop("pairs", "counts").groupBy("portion")
    return mine.cogroup(known.groupBy("of")).applyInPandas(score, schema)
