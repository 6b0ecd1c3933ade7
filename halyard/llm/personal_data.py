"""Find and mask personal data in texts.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. A linear-chain conditional random field over word shapes, trained on
the small labelled table below, adds what the patterns miss: written-out
variants and secrets such as access tokens. It labels every word of every text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm.words import text_column, texts_of

KINDS = ("email", "ip", "card", "phone", "secret")

#: Made-up training lines; [kind|text] marks personal data.
LABELLED_LINES = """
write to [email|anna.berg@mail.example] before noon
reply to [email|j_ruiz77@post.example.org], please
contact [email|sales@shop7.example.com] or call the desk
my old address [email|kim@localhost7] no longer works
mail [email|root@localhost] or [email|eva@intranet] for access
the server at [ip|10.20.30.41] was restarted twice
blocked [ip|192.168.7.12] and [ip|172.16.0.9] last night
gateway [ip|8.40.77.201] answered in 12 ms
she paid with [card|4556737586899855] on 3 May
card number [card|5500005555555559] was declined
charged to [card|4024007103939509] for 20 seats
please call [phone|+1 (212) 555-0147] after 5 pm
phone [phone|+49 30 5550 1234] or visit room 12
her number is [phone|+34 915 550 142], ask for Eva
call me at [phone|212-555-0188] tonight
call [phone|(415) 555-0133] for details
token = "[secret|9f8e7d6c5b4a39281706f5e4d3c2b1a098765432]" was leaked
api_key = "[secret|sk4f9a8b7c6d5e4f3a2b1c0d9e8f7a6b5c]" in the script
export PASSWORD=[secret|h7Gk29xQ4mZp81Lw] before the run
secret: [secret|a1b2c3d4e5f60718293a4b5c6d7e8f9012345678]
TOKEN = "[secret|0A1B2C3D4E5F60718293A4B5C6D7E8F901234567]" !!
Licensed under the Apache License, Version 2.0.
released under the GNU General Public License, version 3.
Licensed under CC BY-NC 4.0.
see section 4.2 of the report from 2019
in 1998 there were 1200 people and 35 houses
it costs 19.99 euros or 3 for 50
chapter 12, page 345, line 6
version 1.2.3 fixes 14 errors in 7 files
the meeting is on 2021-03-14 at 10:30
the flight LH2044 leaves gate B17 at 6:45
order 20931 has 3 items of 250 g each
the H2O sample weighs 1500 mg, not 15000
about 4000000 people live within 100 km
room 101, building 7, floor 3
the ratio was 3:1 in 60% of 480 cases
he ran 42.195 km in 2:59:31
it is as if he had not been to us at all, so we let it be
the end ; no one ( or so they say ) was in | out & about
il y a de la vie que les uns et les autres ont eue, non ?
es ist so wie es war , der die das und ein - zwei - drei !
que no es lo que yo vi en la casa de mi tía : nada
( a ) or ( b ) , and so on !!! *** if ### but $$$ so &&& yes
and the / of to ... in % # & * $ | ! ? " ' = + < > [ ] { } ~
or the one and the two for all who are not yet here
we met @ noon, see you @ the gate
""".strip().splitlines()

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: A word with the marks inside and before it, a run of such marks, another sign, or the end of a line.
_TOKEN = re.compile(r"[@.%+:/-]*+\w++(?:[@.%+:/-]++\w++)*+|[@.%+:/-]++|\S|\n")


def _emails(text: str) -> list[tuple[int, int]]:
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append((start, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    return out


def _is_card(text: str) -> bool:
    """12 to 19 digits that pass the Luhn check."""
    digits = "".join(_DIGIT.findall(text))
    if not 12 <= len(digits) <= 19:
        return False
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the fixed patterns find, in order."""
    out = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(out)


def _shape(word: str) -> tuple[str, ...]:
    """Word-shape features: character classes, their order and the length."""
    if word.isalpha():
        return ("runs x", f"size {min(len(word).bit_length(), 6)} none", "digits none")
    runs = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "x", re.sub(r"\d", "9", word)))
    digits = sum(c.isdigit() for c in word)
    size = "1" if len(word) == 1 else str(min(len(word).bit_length(), 6))
    kind = "none" if not digits else "all" if digits == len(word) else "mixed"
    changes = "many" if len(runs) > 8 and runs.isalnum() else runs
    return (f"runs {changes}", f"size {size} {kind}", f"digits {kind}")


class ShapeTagger:
    """A linear-chain conditional random field; label 0 means no personal data."""

    def __init__(self) -> None:
        self.features: dict[str, int] = {}

    def _ids(self, words: list[str], learn: bool = False) -> np.ndarray:
        shapes = [_shape(w) for w in words]
        rows = []
        for i, own in enumerate(shapes):
            left, right = (shapes[j][1] if 0 <= j < len(words) else "edge" for j in (i - 1, i + 1))
            names = [*own, f"left {left}", f"right {right}", f"left word {words[i - 1].lower() if i else ''}"]
            if learn:
                rows.append([self.features.setdefault(n, len(self.features) + 1) for n in names])
            else:
                rows.append([self.features.get(n, 0) for n in names])
        return np.array(rows, np.int64).reshape(-1, 6)

    def fit(self, lines: list[str], steps: int = 150, rate: float = 0.3, penalty: float = 1e-3) -> ShapeTagger:
        """Maximise the penalised likelihood of ``[kind|text]`` lines by adaptive gradient steps."""
        data = []
        for line in lines:
            words, labels = [], []
            for i, part in enumerate(re.split(r"\[(\w+\|[^\]]*)\]", line)):
                kind, _, text = part.partition("|") if i % 2 else ("", "", part)
                found = _TOKEN.findall(text)
                words += found
                labels += [KINDS.index(kind) + 1 if i % 2 else 0] * len(found)
            data.append((self._ids(words, True), np.array(labels)))
        n, longest, k = len(data), max(len(y) for _, y in data), len(KINDS) + 1
        x, y, there = np.zeros((n, longest, 6), np.int64), np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
        for i, (ids, labels) in enumerate(data):
            x[i, : len(ids)], y[i, : len(ids)], there[i, : len(ids)] = ids, labels, True
        self.weights, self.moves = np.zeros((len(self.features) + 1, k)), np.zeros((k, k))
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        both = there[:, 1:] & there[:, :-1]
        for _ in range(steps):
            score = self.weights[x].sum(axis=2) * there[..., None]
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                new = _log_sum(ahead[:, t - 1, :, None] + self.moves, 1) + score[:, t]
                ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                new = _log_sum(self.moves + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(there[:, t + 1, None], new, back[:, t + 1])
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            miss = np.exp(ahead + back - total) * there[..., None]
            pair = np.exp(ahead[:, :-1, :, None] + self.moves + (score + back)[:, 1:, None, :] - total[..., None]) * both[..., None, None]
            slope = [penalty * self.weights, penalty * self.moves + pair.sum(axis=(0, 1)) / n]
            np.add.at(miss, (*np.nonzero(there), y[there]), -1)
            np.add.at(slope[0], x[there], miss[there][:, None, :] / n)
            np.add.at(slope[1], (y[:, :-1][both], y[:, 1:][both]), -1 / n)
            for w, s, g in zip((self.weights, self.moves), squares, slope):
                s += g * g
                w -= rate * g / np.sqrt(s)
        self.weights[0] = 0
        return self

    def label(self, words: list[str]) -> np.ndarray:
        """The best labels of all words, line by line; the word "\\n" ends a line.

        Most words have label 0 on every best path, as a bound on the scores shows.
        They part a line into stretches that are decoded on their own, which
        changes no label.
        """
        code, known = pd.factorize(np.array(["\n", *words, "\n"], object))
        kinds: dict[tuple[str, ...], int] = {("", "edge", ""): 0}
        shape = np.array([0, *[kinds.setdefault(_shape(w), len(kinds)) for w in known[1:]]])
        find = lambda names: self.weights[[self.features.get(n, 0) for n in names]]
        own = sum(find([s[i] for s in kinds]) for i in range(3)) * (np.arange(len(kinds)) > 0)[:, None]
        left = find([f"left {s[1]}" for s in kinds])[shape] + find(["left word ", *("left word " + w.lower() for w in known[1:])])
        score = own[shape[code[1:-1]]] + left[code[:-2]] + find([f"right {s[1]}" for s in kinds])[shape[code[2:]]]
        line_end = code == 0
        open_ = self._open(score, line_end[1:-1])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]]).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        after, before = begins[~line_end[begins]], ends[~line_end[ends + 1]] - 1
        score[after] += self.moves[0]
        score[before] += self.moves[:, 0]
        labels = np.zeros(len(words), np.int8)
        width = np.frexp(ends - begins)[1]
        for bits in np.unique(width):
            same = np.flatnonzero(width == bits)
            for at in np.array_split(same, -(-len(same) << int(bits) >> 20) or 1):
                self._decode(score, begins[at], ends[at] - begins[at], labels)
        return labels

    def _open(self, score: np.ndarray, line_end: np.ndarray) -> np.ndarray:
        """Words that may have another label than 0 on a best path.

        A run of other labels is only worth while if what its words and moves
        lose against label 0 adds up to no more than nothing. Running sums tell
        for every word whether any run through it can be."""
        stay, within = self.moves[0, 0], self.moves[1:, 1:].max()
        border = within - stay + min(stay - self.moves[0, 1:].max(), 0) + min(stay - self.moves[1:, 0].max(), 0)
        loss = np.where(line_end, 1e4, score[:, 0] - score[:, 1:].max(axis=1) + stay - within)
        total = np.concatenate([[0.0], np.cumsum(loss)])
        least = np.minimum.accumulate(total[:0:-1])[::-1] - np.maximum.accumulate(total[:-1])
        return (least + border < 1e-3) & ~line_end

    def _decode(self, score: np.ndarray, begins: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> None:
        """Viterbi over stretches of about the same length at once."""
        came = np.zeros((sizes.max(), len(begins), len(self.moves)), np.int8)
        stay, best = np.arange(len(self.moves)), score[begins]
        for t in range(1, len(came)):
            way = best[:, :, None] + self.moves
            on = (t < sizes)[:, None]
            came[t] = np.where(on, way.argmax(axis=1), stay)
            best = np.where(on, way.max(axis=1) + score[np.minimum(begins + t, len(score) - 1)], best)
        label, row = best.argmax(axis=1), np.arange(len(begins))
        for t in range(len(came) - 1, -1, -1):
            on = t < sizes
            labels[begins[on] + t] = label[on]
            label = came[t, row, label]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def all_spans(texts: list[str], tagger: ShapeTagger) -> list[tuple[list, list]]:
    """Per text: pattern spans, and all spans with those the tagger adds outside them."""
    words, first = [], [0]
    for text in texts:
        words += _TOKEN.findall(text)
        words.append("\n")
        first.append(len(words))
    labels, out = tagger.label(words), []
    for text, a, b in zip(texts, first, first[1:]):
        base, own = pattern_spans(text), labels[a:b]
        out.append((base, sorted(base + _tagged(text, own, base)) if own.any() else base))
    return out


def _tagged(text: str, labels: np.ndarray, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs of one label as spans, without those that touch a pattern span or are no valid card."""
    places = [m.span() for m in _TOKEN.finditer(text)]
    starts, reach = [a for a, _, _ in base], [0, *accumulate((b for _, _, b in base), max)]
    cuts, out = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)], []
    for a, b in zip(cuts, cuts[1:]):
        if labels[a]:
            start, end, kind = places[a][0], places[b - 1][1], int(labels[a]) - 1
            if reach[bisect_left(starts, end)] <= start and (KINDS[kind] != "card" or _is_card(text[start:end])):
                out.append((start, kind, end))
    return out


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def personal_data_of(text: Column) -> Column:
    """Personal data in a whole text, as a struct; a null text has none.

    n_email, n_ip, n_card and n_phone count pattern matches; base_sha256 is the
    digest of these as kind:start:end; spans has all matches in that form, with
    the tagger's; masked is the text with each span replaced by its kind in
    brackets (null stays null).
    """
    tagger = ShapeTagger().fit(LABELLED_LINES)

    def work(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, (base, spans) in zip(pdf.text, all_spans([t or "" for t in pdf.text], tagger)):
            counts = [sum(k == i for _, k, _ in base) for i in range(4)]
            masked, at = [], 0
            for a, k, b in spans:
                if a >= at:
                    masked += [text[at:a], f"[{KINDS[k]}]"]
                at = max(at, b)
            rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans), text and "".join([*masked, text[at:]])))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "masked"])

    return text_column(work, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, masked string")(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: doc_id and the fields of :func:`personal_data_of`.

    Other columns of ``docs`` are ignored; repeated rows are returned each time.
    """
    return texts_of(docs).select("doc_id", personal_data_of(F.col("text")).alias("found")).select("doc_id", "found.*")
