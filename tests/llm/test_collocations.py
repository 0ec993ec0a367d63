"""Phrase counts and scores against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from mealframe.llm import quotient_filter as qf
from mealframe.llm.collocations import collocations


def _plain(rows, min_count: int, top: int) -> list[tuple]:
    out = []
    by_lang: dict[str, Counter] = {}
    for lang, text in rows:
        counts = by_lang.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, counts in by_lang.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in phrases.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in phrases.items() if len(q) > len(p)):
                continue
            score, _, left, right = min(
                (2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    draw = random.Random(8)
    words = ["new", "New", "york", "city", "über", "ÜBER", "of", "the", "the", "a\x00b", "x,", "end."]
    rows = [(draw.choice(["en", "de", None]), draw.choice([" ", "  ", "\t"]).join(draw.choices(words, k=draw.choice([1, 3, 30, 400]))))
            for _ in range(120)] + [("en", None), ("fr", ""), ("fr", "...\n"), ("en", "of the " * 500), ("de", "a b c d e\n" * 40)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for min_count, top in [(5, 2000), (30, 7)]:
        got = sorted(tuple(r) for r in collocations(docs, min_count=min_count, top=top).collect())
        assert got == _plain(rows, min_count, top)
        assert len(got) > 10


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_filters_keep_every_key_and_count():
    draw = np.random.default_rng(2)
    high, low = (draw.integers(0, 50, 5000).astype(np.uint64) << np.uint64(32) for _ in range(2))
    counts = draw.choice([1, 254, 255, 256, 1 << 40], 5000)
    for part_bits in (0, 1, 7, qf.QUOTIENT_BITS):
        keys = qf.summed(*qf.permute(high, low), counts)
        read = [qf.from_part(number, data, part_bits) for number, data in qf.to_parts(*keys, part_bits)]
        for want, got in zip(keys, zip(*read)):
            assert (np.concatenate(got) == want).all()
    again = qf.restore(*qf.permute(high, low))
    assert (again[0] == high).all() and (again[1] == low).all()
