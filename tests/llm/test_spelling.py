"""Spelling variants against all single-letter edits, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from paddock.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = []
    # Few letters, so that words have runs of equal letters and many near words.
    for _ in range(150):
        words += ["".join(rng.choices("abé", k=rng.randint(4, 7)))] * rng.randint(1, 12)
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)] + [None, "", "Tasty-TASTY,tasty 12tasty", "Ärger ärger Ärger ärger ärger"]
    # From hitch over hatch to match.
    texts += ["lengthy " * 200_000, texts[0], "match " * 40 + "hatch " * 16 + "hitch " * 3]
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    count = Counter(w for t in texts for w in "".join(c if c.isalpha() else " " for c in t or "").translate({i: i + 32 for i in range(65, 91)}).split())
    known = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if one_letter_apart(w, v)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 2 * known[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    rows = [tuple(r) for r in spelling.variants(df).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert root("hitch") == "match" != form["hitch"]


def test_no_texts(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
