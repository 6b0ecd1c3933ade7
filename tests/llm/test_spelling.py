import random
import re
import zlib
from collections import Counter

from halyard.llm.spelling import group_spellings, near_words, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words(n, seed=3):
    draw = random.Random(seed)
    words = {"".join(draw.choices("abéß", k=draw.randint(2, 9))) for _ in range(n)}
    return sorted(words | {"aaaaa", "aaaaaa", "the", "thé", "a" * 300, "a" * 299 + "b", "ÀÀ", "ÀÁ"})


def test_near_words_equal_comparing_all(spark):
    words = made_up_words(900)
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    want = {frozenset((a, b)) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)}
    assert len(got) == len(want) and {frozenset(p) for p in got} == want


def test_forms_and_roots(spark):
    draw = random.Random(5)
    counts = {w: draw.choice([3, 3, 5, 6, 7, 12, 30, 100, 1000]) for w in made_up_words(400)}
    rows = {r.word: tuple(r)[1:] for r in group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    form = {}
    for w, n in counts.items():
        near = [x for x in counts if one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
        assert rows[w][0] == form[w] and rows[w][2:] == (n, len(near), counts.get(form[w]))
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        assert rows[w][1] == root
    assert len(rows) == len(counts)


def test_word_counts_with_slips(spark):
    # Made-up texts with every kind of letter around the accepted range.
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["Hello", "world1there", "ÉCOLE", "ecole", "çà×÷ÿ", "ĀbcdeĀ", "straße-naïve", "ab", "日本語xyzzy"], k=200)) for _ in range(60)]
    texts += [None, "", "word " * 4000, "x" * 3000 + " " + "x" * 3000]
    want = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 7 == 0 else run] += 1
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    got = {r.word: r.n for r in word_counts(docs, slip_in=7).collect()}
    assert got == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_spellings(word_counts(docs)).collect() == []
