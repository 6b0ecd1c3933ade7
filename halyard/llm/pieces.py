"""Encode texts to the piece ids of a SentencePiece model, and decode them.

The distinct words of a batch are sorted, which makes them a trie read depth
first: a word starts from the Viterbi states of the prefix it shares with the
one before. For a model of merged pairs, the surviving path at a position is
the one whose last two pieces are also what their joined text encodes to; there
is exactly one, so the result equals the model's own merges.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.repeats import spread
from halyard.llm.words import by_portion, texts_of

MARK = "▁"
#: Bytes of encoded words that a worker process keeps between batches, about; and pairs of pieces.
KEPT_BYTES = 48 << 20
KEPT_PAIRS = 250_000
#: Last characters of a text by which the pieces that may end there are looked up, and how many such endings are kept.
ENDING, KEPT_ENDINGS = 4, 60_000
#: Memory of a kept word besides its letters: its text object, its place in the index and its ids.
_WORD_BYTES = 180


def _words(pieces: Iterable[str]) -> re.Pattern:
    """Words with the marks before them. Characters that no piece joins, not
    even by way of others, are in different words: "end," and "end." share "end"."""
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        letters = set(piece) - {MARK}
        if len(letters) > 1 or len(piece) > 1 and letters:
            group = set().union(letters, *(groups[c] for c in letters if c in groups))
            groups.update(dict.fromkeys(group, group))
    distinct = sorted({id(g): g for g in groups.values()}.values(), key=len, reverse=True)
    sets = ["".join(map(re.escape, sorted(g))) for g in distinct]
    return re.compile("|".join([*(f"{MARK}*[{s}]+" for s in sets), f"{MARK}+", f"[^{''.join(sets)}{MARK}]+"]))


@dataclass
class PieceVocabulary:
    """Piece texts with ids and scores, and the ids of the 256 single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    texts: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a model file: pair merges with byte fallback, no text normalisation."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain, texts, byte_ids = {}, [], [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
                texts.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                plain[piece] = i
                texts.append(piece.replace(MARK, " ").encode())
        return cls(plain, {p: model.get_score(i) for p, i in plain.items()}, byte_ids, texts)


class PieceEncoder:
    """Encodes batches of texts, remembering words and pairs of pieces between them."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.v = vocabulary
        self.endings: dict[str, list[int]] = {}
        for piece in vocabulary.ids:
            if len(piece) > ENDING and len(piece) not in (sizes := self.endings.setdefault(piece[-ENDING:], [])):
                sizes.append(len(piece))
        self.tails: dict[str, tuple[int, ...]] = {}
        self.words = _words(vocabulary.ids).findall
        self.fits: dict[tuple[str, str], bool] = {}
        self.index: dict[str, int] = {}
        self.flat: list[np.ndarray] = [np.empty(0, np.int32)]
        self.sizes: list[np.ndarray] = [np.empty(0, np.int64)]
        self.uses = np.empty(0, np.int64)
        self.held = 0

    def _forget(self) -> None:
        """Keep the most used words, up to half the bytes allowed; the rest is encoded anew when it comes again."""
        words, sizes = list(self.index), self.sizes[0]
        room = np.array([len(w) for w in words]) + _WORD_BYTES
        order = np.argsort(-self.uses, kind="stable")
        order = order[np.cumsum(room[order]) <= KEPT_BYTES // 2]
        begins = np.cumsum(sizes) - sizes
        self.flat = [self.flat[0][spread(begins[order], sizes[order])]]
        self.sizes, self.uses = [sizes[order]], self.uses[order] // 2
        self.index = {words[i]: at for at, i in enumerate(order.tolist())}
        self.held = int(room[order].sum())

    def _merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours until none is a piece; the leftmost goes first."""
        parts, score, none = list(text), self.v.scores.get, -np.inf
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) != none:
            at = gains.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def _fit(self, left: str, right: str) -> bool:
        key = (left, right)
        if key not in self.fits:
            if len(self.fits) > KEPT_PAIRS:
                self.fits.clear()
            self.fits[key] = self._merged(left + right) == [p for p in key if p]
        return self.fits[key]

    def _sizes(self, tail: str) -> tuple[int, ...]:
        """Lengths of the pieces that may end a text with these last characters; only those above ENDING are uncertain."""
        if len(self.tails) > KEPT_ENDINGS:
            self.tails.clear()
        sure = [n for n in range(len(tail), 1, -1) if tail[-n:] in self.v.ids]
        return self.tails.setdefault(tail, (*sorted(self.endings.get(tail, ()), reverse=True), *sure, 1))

    def learn(self, words: list[str]) -> None:
        """Encode sorted distinct words, reusing the states of shared prefixes."""
        ids, tails, byte_ids, fit, known = self.v.ids, self.tails, self.v.byte_ids, self._fit, self.fits.get
        last: list[str] = [""]
        before, out, sizes = "", [], []
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                tail = word[end - ENDING if end > ENDING else 0 : end]
                for size in tails.get(tail) or self._sizes(tail):
                    if size > end:
                        continue
                    piece = word[end - size : end]
                    if size <= ENDING or piece in ids:
                        left = last[end - size]
                        ok = known((left, piece))
                        if fit(left, piece) if ok is None else ok:
                            last.append(piece)
                            break
            path, end = [], len(word)
            while end:
                piece = last[end]
                end -= len(piece)
                if piece in ids:
                    path.append(ids[piece])
                else:
                    path += [byte_ids[b] for b in reversed(piece.encode())]
            self.index[word] = len(self.index)
            self.held += len(word) + _WORD_BYTES
            out += reversed(path)
            sizes.append(len(path))
            before = word
        self.flat.append(np.array(out, np.int32))
        self.sizes.append(np.array(sizes, np.int64))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for a null or empty one."""
        if self.held > KEPT_BYTES:
            self._forget()
        split = [self.words(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn(sorted({w for words in split for w in words} - self.index.keys()))
        self.flat, self.sizes = [np.concatenate(self.flat)], [np.concatenate(self.sizes)]
        flat, sizes = self.flat[0], self.sizes[0]
        begins, find = np.cumsum(sizes) - sizes, self.index.__getitem__
        self.uses = np.append(self.uses, np.zeros(len(sizes) - len(self.uses), np.int64))
        out = []
        for words in split:
            at = np.fromiter(map(find, words), np.int64, len(words))
            np.add.at(self.uses, at, 1)
            out.append(flat[spread(begins[at], sizes[at])])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the mark put before its first word."""
        return b"".join(map(self.v.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(name: str, vocabulary: PieceVocabulary) -> PieceEncoder:
    """The encoder that this worker process keeps for a vocabulary from task to task."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = PieceEncoder(vocabulary)
    return _ENCODERS[name]


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Takes ``doc_id`` and ``text``. Returns doc_id, pieces (array of ids),
    n_pieces, decoded_sha256 (of the decoded text in UTF-8) and exact, whether
    the decoded text equals the input; it does unless the text itself holds
    the mark U+2581. A null or empty text has no pieces. ``model_file``
    defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    vocabulary = PieceVocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    name = hashlib.sha256(repr((vocabulary.texts, list(vocabulary.scores.items()))).encode()).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name, vocabulary)

        def work(pdf: pd.DataFrame) -> pd.DataFrame:
            pieces = encoder.encode(list(pdf.text))
            texts = [encoder.decode(p) for p in pieces]
            return pd.DataFrame({
                "doc_id": pdf.doc_id,
                "pieces": pieces,
                "n_pieces": [len(p) for p in pieces],
                "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in texts],
                "exact": [t == (x or "") for t, x in zip(texts, pdf.text)],
            })

        yield from by_portion(work)(batches)

    return texts_of(docs).mapInPandas(run, "doc_id long, pieces array<int>, n_pieces int, decoded_sha256 string, exact boolean")
