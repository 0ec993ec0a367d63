"""Repeated passages against a plain table of all windows, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from mealframe.llm.passages import without_repeated_passages


def _plain(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    split = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {i + j for i in range(len(words) - window + 1) if windows[tuple(words[i:i + window])] > 1
                for j in range(window)}
        out.append((b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return out


def _texts() -> list[str | None]:
    draw = random.Random(6)
    fresh = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    shared = [fresh(n) for n in (20, 34, 35, 36, 60, 200)]
    texts = [None, "", " \n ", "a " * 34, "b " * 35, "c " * 36, "d " * 300, "e f\x00 g" * 50, "Ab " * 20 + "ab " * 20]
    for _ in range(70):
        words = fresh(draw.choice([0, 5, 80]))
        for passage in draw.sample(shared, draw.choice([1, 2, 3])):
            copy = list(passage)
            if draw.random() < 0.5:
                copy[draw.randrange(len(copy))] = "changed"
            words += copy + fresh(draw.choice([0, 1, 40]))
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    return [*texts, texts[-1], " ".join(fresh(20_000) + shared[-1])]


@pytest.mark.parametrize("window, frequent", [(35, 50_000), (35, 3), (20, 10)])
def test_removal_equals_a_table_of_windows(spark, window, frequent):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "row int, text string, n_words int, spans string")
    clean = without_repeated_passages(docs, window=window, frequent=frequent)
    assert clean.columns == ["row", "text", "spans", "n_words", "n_removed"]
    got = sorted((r.row, r.text, r.n_words, r.n_removed) for r in clean.collect())
    assert got == [(i, *row) for i, row in enumerate(_plain(texts, window))]


def test_equal_rows_and_no_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x")], "doc_id int, text string")
    assert sorted(r.n_removed for r in without_repeated_passages(docs).collect()) == [0, 40, 40]
    assert without_repeated_passages(docs.where("false")).collect() == []
