"""Near-duplicate, exact-duplicate and line operators against plain Python on small, made-up corpora."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mealframe.llm.components import connected_components
from mealframe.llm.exact_dedup import exact_duplicates
from mealframe.llm.line_dedup import segment_keys, without_repeated_lines, word_edits
from mealframe.llm.near_dedup import near_duplicates, verified_links

SCHEMA = "doc_id long, text string, row int, n long"


def _corpus() -> list[tuple[int, str | None, int, int]]:
    """Families of edited copies around base texts that also share a passage."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(draw.choices(words, k=60))
    texts: list[str | None] = [None, "", "  \n", "one two", "One  two", "a b c d e", "A b c d e", "a b c d f"]
    for _ in range(6):
        base = draw.choices(words, k=draw.choice([8, 40, 150]))
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [shared + " " + " ".join(draw.choices(words, k=20)) for _ in range(15)]
    texts.append(" ".join(draw.choices(words, k=30_000)))
    return [(3 * i + 1, t, 0, 0) for i, t in enumerate(texts)]


def _components(rows) -> dict[int, tuple[int, int]]:
    sets, root = {}, {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
        root[i] = i
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rows = _corpus()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _components(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert sum(not r.kept for r in got) > 20


def test_large_families_are_compared_in_blocks(spark):
    rows = [r for r in _corpus() if r[1] and len(r[1].split()) == 150]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("doc_id", "id")
    one = docs.select(F.col("id").alias("node"), F.lit(1).cast("long").alias("root"))
    links = connected_components(verified_links(docs, one, 0.85, block_bytes=3000), "a", "b")
    want = {(i, c) for i, (_, c) in _components(rows).items()}
    got = {(r.node, r.root) for r in links.collect()}
    assert got == {(i, c) for i, c in want if sum(c == d for _, d in want) > 1}


def test_near_duplicates_of_no_rows_and_without_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b c", 0, 0), (1, "a b c", 0, 0)], SCHEMA)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(None, None, True), (1, 1, True)}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()
    assert {(r.node, r.root) for r in got} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_exact_duplicates(spark):
    draw = random.Random(2)
    long = ["".join(draw.choices("abc .\n", k=9000)) for _ in range(3)]
    texts = [None, "", "a", "a", "a ", *long, long[0], long[1][:-1], long[0][4000:] + long[0][:4000], "é", "é"]
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()} == want
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_repeated_lines_match_all_pairs(spark, edits):
    draw = random.Random(edits)
    bases = ["".join(draw.choices("abcé ", k=draw.randint(6, 14))) for _ in range(20)]

    def varied() -> str:
        line = list(draw.choice(bases))
        for _ in range(draw.randint(0, edits + 1)):
            at = draw.randrange(len(line))
            line[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "é"])
        return "".join(line)

    rows = [(i, "\n".join(varied() for _ in range(draw.randint(0, 5))), 0, 0) for i in range(100)]
    rows += [(900, None, 0, 0), (901, "", 0, 0)]
    first: dict[str, tuple[int, int]] = {}
    for i, text, *_ in rows:
        for place, line in enumerate((text or "").split("\n")):
            if len(line) >= 5:
                first.setdefault(line, (i, place))
    order = sorted(first, key=first.get)
    stay: list[str] = []
    for line in order:
        if all(_distance(a, line) > edits for a in stay):
            stay.append(line)
    near = set(order) - set(stay)
    want = {i: t if t is None else "\n".join(
        line for place, line in enumerate(t.split("\n"))
        if line not in first or line not in near and first[line] == (i, place)) for i, t, *_ in rows}
    docs = spark.createDataFrame(rows, SCHEMA)
    got = without_repeated_lines(docs, min_chars=5, edits=edits)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_lines_with_replaced_words_are_repeats(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghijklmné", k=draw.randint(3, 9)))
    rows, want = [], {}
    for i, (n, changes) in enumerate([(8, 1), (8, 2), (15, 1), (20, 2), (20, 3), (40, 3), (40, 4), (130, 5), (130, 6)]):
        for case in range(6):
            base = [word() for _ in range(n)]
            copy = list(base)
            for at in draw.sample(range(n), changes):
                copy[at] = word() + "x"
            if case == 5:
                copy = base[changes:]
            at = 100 * i + 2 * case
            rows += [(at, " ".join(base), 0, 0), (at + 1, " ".join(copy), 0, 0)]
            allowed = max(1, min(len(copy), n).bit_length() - 3)
            want |= {at: rows[-2][1], at + 1: "" if changes <= allowed else rows[-1][1]}
    got = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_lines_within_the_allowed_edits_share_one_of_few_keys(spark):
    draw, pairs = random.Random(5), []
    for length in [*range(6, 40), 47, 48, 49, 63, 64, 65, 90, 91, 95, 127, 128, 129, 181, 182] * 3:
        words = [draw.choice("abcdefgh") * draw.randint(1, 9) + str(draw.randrange(999)) for _ in range(length)]
        other = list(words)
        for _ in range(max(1, length.bit_length() - 3)):
            at = draw.randrange(len(other))
            other[at:at + draw.randint(0, 1)] = draw.choice([["new"], ["new"], []])
        if len(other) >= length:  # the shorter line of a pair sets its edits
            pairs.append((words, other))
    lines = spark.createDataFrame([(2 * i + side, parts, len(parts)) for i, pair in enumerate(pairs)
                                   for side, parts in enumerate(pair)], "hash long, parts array<string>, length int")
    keys = segment_keys(lines, word_edits).collect()
    indexed, wanted = ({(k.hash // 2, k.hash % 2, k.key) for k in keys if not own or k.indexed} for own in (True, False))
    assert {i for i, side, key in wanted if (i, 1 - side, key) in indexed} == set(range(len(pairs)))
    most = Counter(k.hash for k in keys)
    assert all(most[r.hash] <= 40 for r in lines.collect()) and len(keys) < 12 * 2 * len(pairs)


def test_a_chain_of_small_changes_keeps_a_line_for_each_stretch(spark):
    words = [f"old{chr(97 + i)}word" for i in range(9)]
    chain = [" ".join(["new" + w[3:] for w in words[:i]] + words[i:]) for i in range(10)]
    got = without_repeated_lines(spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(chain)], SCHEMA))
    assert {r.doc_id: r.text for r in got.collect()} == {i: "" if i % 2 else t for i, t in enumerate(chain)}


def test_copies_are_left_whole_below_the_share(spark):
    line, other = "the same long line of boilerplate text", "a line that only this document has, and a longer one"
    rows = [(1, line, 0, 0), (2, line, 0, 0), (3, f"{line}\n{other}", 0, 0)]
    got = without_repeated_lines(spark.createDataFrame(rows, SCHEMA), max_share=0.5)
    assert {r.doc_id: r.text for r in got.collect()} == {1: line, 2: line, 3: other}


def test_pipeline_clears_repeated_lines_and_near_copies(spark):
    draw = random.Random(8)
    line = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    first, passage, own, twice, extra = line(200), line(80), line(20), line(30), line(12)
    texts = {1: f"{first}\n{passage}", 2: f"{passage}\n{own}", 3: f"{twice}\n{twice}\n{twice}",
             4: f"{first}\n{passage}\n{extra}", 5: f"{extra}\n{line(9)}"}
    # One paragraph with its words dealt into other lines shares no line, but nearly all shingles.
    texts |= {6: line(60), 7: "short line\n"}
    words = texts[6].split()
    texts[8] = " ".join(words[:30]) + "\n" + " ".join(words[30:])
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, source string, n_chars long")
    cleared = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.keep_one_of_each_group(spark, cleared, "").collect()}
    # Document 4 keeps the one line that no earlier document holds; document 8 copies document 6 and goes.
    want = {1: texts[1], 2: own, 3: twice, 4: extra, 5: texts[5].split("\n")[1], 6: texts[6], 7: texts[7]}
    assert got == {i: (t, len(t)) for i, t in want.items()}
