"""Spelling variants against a comparison of all pairs of words, on made-up words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mealframe.llm.spelling import letter_runs, variant_groups, vocabulary


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _all_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = (form, n, len(near), form and counts[form])
    roots = {}
    for word in out:
        roots[word] = word
        while out[roots[word]][0]:
            roots[word] = out[roots[word]][0]
    return {w: (f, roots[w], *rest) for w, (f, *rest) in out.items()}


def _groups(frame) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


def test_variants_match_all_pairs(spark):
    draw = random.Random(3)
    counts = {"a" * 70: 5, "a" * 71: 50, "a" * 69 + "ÿ": 11, "Àbcde": 4, "àbcde": 9, "aabbb": 3, "aabbbb": 3}
    for _ in range(60):
        base = "".join(draw.choices("abcé", k=draw.choice([5, 6, 9])))
        for _ in range(6):
            word, i = base, draw.randrange(len(base))
            word = draw.choice([word, word[:i] + draw.choice("abzé") + word[i + 1:], word[:i] + "b" + word[i:]])
            counts[word] = draw.choice([3, 4, 8, 16, 16, 100])
    got = _groups(variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert got == _all_pairs(counts)
    assert any(root not in (word, form) for word, (form, root, *_) in got.items())


def test_no_words(spark):
    assert variant_groups(spark.createDataFrame([], "word string, n long")).collect() == []
    rows = variant_groups(spark.createDataFrame([(None, 3), ("alone", 3)], "word string, n long")).collect()
    assert [tuple(r) for r in rows] == [("alone", None, "alone", 3, 0, None)]


def test_runs_are_lowered_and_counted(spark):
    docs = spark.createDataFrame(
        [(1, "Hello, HELLO hello2you"), (2, None), (3, ""), (4, "ÉTude Étude xÉTUDE Łodz")], "doc_id long, text string")
    runs = letter_runs(docs, "doc_id", "text")
    assert sorted(r.run for r in runs.where("id = 4").collect()) == ["odz", "xÉtude", "Étude", "Étude"]
    words = vocabulary(F.col("run"), runs, min_count=2).collect()
    assert {(r.word, r.n) for r in words} == {("hello", 3), ("Étude", 2)}
