import hashlib
import os
from collections import Counter

import pytest

from halyard.llm.alignment import align_tokens

# Made-up texts: odd spaces, marks, markup that looks like special tokens, a long one and repeats.
TEXTS = [None, "", " ", "a", "hello world", "hello world", "  two  spaces ", "naïve café — 東京 🙂", "x▁y",
         "<s> </s> <|endoftext|> <0x0A>", "tab\tand\r\nbreak\x00", "thinghe erblewhon " * 3000, "a" * 5000, "1234567 3.14"]


def brute_force(texts):
    """Alignment by comparing every token of one side with every one of the other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    docs, counts = [], Counter()
    for text in texts:
        spans = [[], []]
        if text and "▁" not in text:
            data, at = " " + text, 0
            borders = [0]
            for c in data:
                borders.append(borders[-1] + len(c.encode()))
            for i, token in enumerate(a.encode(data, add_special_tokens=False).ids):
                size = len(a.id_to_token(token))
                spans[0].append((at, at + size, token))
                at += size
            at = 0
            for token in b.encode(text):
                size = 1 if b.is_byte(token) else len(b.id_to_piece(token).replace("▁", " ").encode())
                spans[1].append((at, at + size, token))
                at += size
            assert spans[0][-1][1] == spans[1][-1][1] == borders[-1]
        both = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups, begin, i, j = [], 0, 0, 0
        for end in both:
            mine = [[], []]
            while i < len(spans[0]) and spans[0][i][1] <= end:
                mine[0].append(spans[0][i])
                i += 1
            while j < len(spans[1]) and spans[1][j][1] <= end:
                mine[1].append(spans[1][j])
                j += 1
            groups.append(mine)
        links = [(x[2], y[2]) for g in groups for x in g[0] for y in g[1] if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        docs.append((len(spans[0]), len(spans[1]), groups, links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    out = []
    for n_a, n_b, groups, links in docs:
        written = ";".join("|".join(",".join(str(t[2]) for t in side) for side in g) for g in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(written.encode()).hexdigest() if written else "", written))
    return out


def test_equals_comparing_all_tokens(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, groups=True).collect()}
    for i, want in enumerate(brute_force(TEXTS)):
        assert got[i] == want, TEXTS[i] and TEXTS[i][:40]
    assert len(got) == len(TEXTS)


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_byte_level_file_must_list_merges_in_order(tmp_path):
    from halyard.llm.alignment import byte_level_letters, byte_level_ranks

    letters = list(byte_level_letters())
    vocab = {c: i for i, c in enumerate(letters)} | {"ab": 257, "abc": 256}
    import json
    with pytest.raises(ValueError):
        byte_level_ranks(json.dumps({"added_tokens": [], "model": {"vocab": vocab, "merges": ["a b", "ab c"]}}))
