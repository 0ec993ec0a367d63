"""Removal of passages that occur elsewhere in the corpus, word for word.

Documents are not compared with each other. Every window of words picks one short run
of words inside it, its anchor, by a rule that looks at the words alone, so equal windows
pick equal anchors. Neighbouring windows with one anchor form a passage. Passages whose
anchor occurs once are settled at once; the others are dealt into shards by their anchor.
Each shard holds its distinct passages in an FM-index and matches them against it, which
tells for every window whether it occurs again.

Equal passages travel as one. Windows at an anchor that is very frequent are passages of
their own, dealt by all their words, so that no shard has to hold all texts around it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealframe.llm.bitmaps import filled_bitmap, is_set, slots_of
from mealframe.llm.fm_index import FMIndex, repeated_windows
from mealframe.llm.shingles import run_hashes
from mealframe.sources.tables import cut_lineage

WINDOW = 35
ANCHOR_WORDS = 8
FREQUENT = 50_000
SHARD_WORDS = 1 << 20
PIECE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTORS = np.random.default_rng(4).integers(0, 1 << 63, (3, 128), np.uint64) * np.uint64(2) + np.uint64(1)


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.diff(np.concatenate(([0], (~_SPACE[raw]).view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return run_hashes(raw, starts, ends), starts, ends


def _hash_runs(words: np.ndarray, begins: np.ndarray, lengths: np.ndarray, which: int) -> np.ndarray:
    """Hashes of the runs of words that begin at `begins`."""
    out = lengths.astype(np.uint64)
    for i in range(int(lengths.max(initial=0))):
        inside = np.flatnonzero(lengths > i)
        out[inside] += words[begins[inside] + i] * _FACTORS[which, i]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of `width` values, the place of the first smallest one."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        one, other = best[:-step], best[step:]
        best = np.where(values[one] <= values[other], one, other)
        reach += step
    return best


def _passages(texts: list[str | None], window: int) -> Iterator[tuple]:
    """For pieces of the texts: bytes, word bounds and hashes, and the passages in them.

    Passages are given by text, first word, place of that word in its text, number of windows, and anchor hash.
    """
    held: list[tuple[int, bytes]] = []
    size = 0
    for number, text in enumerate([*texts, None]):
        if text:
            held.append((number, text.encode()))
            size += len(held[-1][1])
        if not held or size < PIECE_BYTES and number < len(texts):
            continue
        data = b" ".join(x for _, x in held)
        hashes, starts, ends = _words(data)
        if len(hashes) >= window:
            firsts = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for _, x in held]))
            grams = np.full(len(hashes) - ANCHOR_WORDS + 1, ANCHOR_WORDS)
            grams = _hash_runs(hashes, np.arange(len(grams)), grams, 0)
            anchors = _least_places(grams, window - ANCHOR_WORDS + 1)
            text_of = np.repeat(np.arange(len(held)), np.diff(firsts))
            inside = np.flatnonzero(text_of[:len(anchors)] == text_of[window - 1:])
            chosen = anchors[inside]
            new = np.flatnonzero(np.diff(chosen, prepend=-1))
            begins = inside[new]
            counts = np.diff(new, append=len(inside))
            owner = text_of[begins]
            yield (data, hashes, starts, ends, np.array([n for n, _ in held])[owner], begins, begins - firsts[owner],
                   counts, grams[chosen[new]])
        held, size = [], 0


def _anchor_counts(window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[-1] for x in _passages(batch.column(0).to_pylist(), window)]
            if found:
                anchors, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "n"])
    return count


def _repeatable(window: int, repeated, frequent):
    """Passages with a repeated anchor; the words of equal ones are given once a batch."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, seen = batch.column(0).to_numpy(), set()
            for data, hashes, starts, ends, text, begins, places, counts, anchors in _passages(
                    batch.column(1).to_pylist(), window):
                kept = is_set(repeated.value, slots_of(anchors))
                text, begins, places, counts, anchors = (x[kept] for x in (text, begins, places, counts, anchors))
                alone = is_set(frequent.value, slots_of(anchors))
                copies = np.where(alone, counts, 1)
                nth = np.arange(int(copies.sum())) - np.repeat(np.cumsum(copies) - copies, copies)
                text, begins, places, counts, anchors, alone = (
                    np.repeat(x, copies) for x in (text, begins, places, counts, anchors, alone))
                begins, places, counts = begins + nth, places + nth, np.where(alone, 1, counts)
                lengths = counts + window - 1
                names = _hash_runs(hashes, begins, lengths, 1)
                dealt = anchors.copy()
                dealt[alone] = _hash_runs(hashes, begins[alone], lengths[alone], 2)
                words = []
                for name, low, high in zip(names.tolist(), starts[begins].tolist(), ends[begins + lengths - 1].tolist()):
                    words.append(None if name in seen else data[low:high].decode())
                    seen.add(name)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[text]), pa.array(places), pa.array(counts), pa.array(dealt.view(np.int64)),
                     pa.array(names.view(np.int64)), pa.array(words, pa.string())],
                    ["doc", "place", "windows", "dealt", "name", "words"])
    return read


def _matcher(window: int):
    def match(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        windows, copies = table["windows"].to_numpy(), table["n"].to_numpy()
        hashes, _, _ = _words("\n".join(table["words"].to_pylist()).encode())
        numbers = np.unique(hashes, return_inverse=True)[1] + 1
        # A 0 after each passage keeps matches from running over its end.
        lengths = windows + window - 1
        begins = np.cumsum(lengths + 1) - lengths - 1
        symbols = np.zeros(int((lengths + 1).sum()), np.int64)
        symbols[np.arange(len(numbers)) + np.repeat(np.arange(len(lengths)), lengths)] = numbers
        found = (1 << windows) - 1
        single = np.flatnonzero(copies == 1)
        index = FMIndex(symbols, 2 * window)
        found[single] = repeated_windows(index, symbols, begins[single], windows[single], window)
        hit = found != 0
        yield pa.RecordBatch.from_arrays(
            [*(table[c].combine_chunks().filter(pa.array(hit)) for c in ("dealt", "name")), pa.array(found[hit])],
            ["dealt", "name", "found"])
    return match


def _remover(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, spans in zip(batch.column("__text").to_pylist(), batch.column("__spans")):
                words = (text or "").encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                if spans.is_valid and len(spans):
                    places, found = (spans.values.field(i).to_numpy() for i in (0, 1))
                    for i in range(int(found.max()).bit_length()):
                        begins = places[(found >> i) & 1 == 1] + i
                        np.add.at(edges, begins, 1)
                        np.add.at(edges, begins + window, -1)
                    kept = np.cumsum(edges)[:-1] == 0
                    gone.append(len(words) - int(kept.sum()))
                    totals.append(len(words))
                    words = [words[i] for i in np.flatnonzero(kept)]
                else:
                    gone.append(0)
                    totals.append(len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("__row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                ["row", "text", "n_words", "n_removed"])
    return remove


def repeated_spans(docs: DataFrame, window: int = WINDOW, frequent: int = FREQUENT) -> DataFrame:
    """`doc` and `spans`: where windows of each document begin whose words occur elsewhere too.

    `docs` has `key` and `text`. A span is a `place`, counted in words, and a bit in `found`
    for each window from there on.
    """
    anchors = cut_lineage(docs.select("text").mapInArrow(_anchor_counts(window), "anchor long, n long")
                          .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"), "passage-anchors")
    # The remainder of an unsigned number, from its signed form.
    slot = F.expr("pmod(anchor, 67108864L)")
    broadcast = docs.sparkSession.sparkContext.broadcast
    passages = cut_lineage(docs.select("key", "text").mapInArrow(
        _repeatable(window, broadcast(filled_bitmap(anchors, slot)),
                    broadcast(filled_bitmap(anchors.where(F.col("n") > frequent), slot))),
        "doc long, place long, windows long, dealt long, name long, words string"), "passages")
    distinct = cut_lineage(passages.groupBy("dealt", "name", "windows").agg(
        F.count("*").alias("n"), F.max("words").alias("words")), "distinct-passages")
    total = distinct.agg(F.sum(F.col("windows") + window)).first()[0] or 0
    shards = math.ceil(total / SHARD_WORDS) or 1
    found = distinct.groupBy(F.pmod(F.xxhash64("dealt"), F.lit(shards)).alias("shard")).applyInArrow(
        _matcher(window), "dealt long, name long, found long")
    return passages.drop("words", "windows").join(cut_lineage(found, "repeated-passages"), ["dealt", "name"]).groupBy(
        "doc").agg(F.collect_list(F.struct("place", "found")).alias("spans"))


def without_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = WINDOW,
                              frequent: int = FREQUENT) -> DataFrame:
    """`docs` without the words of every passage of `window` words that occurs more than once.

    Words are what ASCII white space separates, compared unchanged. A word goes when a
    window of `window` words that holds it has the same words as one that begins anywhere
    else, in the same text or another; all copies go. Windows are judged on the texts as they
    come in, not on what is left. The other words are joined by single spaces.

    All rows and columns stay, and `n_words` and `n_removed` are added or replaced. Null and
    empty texts have no words and give an empty text. Equal rows are copies of each other. An
    empty table gives an empty table. `window` is from 16 to 60.
    """
    kept = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    rows = docs.select(F.struct(*kept).alias("__row"), F.col(text_col).alias("__text"))
    rows = rows.withColumn("__key", F.xxhash64("__row", "__text"))
    spans = repeated_spans(rows.select(F.col("__key").alias("key"), F.col("__text").alias("text")), window, frequent)
    marked = rows.join(spans.select(F.col("doc").alias("__key"), F.col("spans").alias("__spans")), "__key", "left")
    kind = rows.schema["__row"].dataType.simpleString()
    clean = marked.select("__row", "__text", "__spans").mapInArrow(
        _remover(window), f"row {kind}, text string, n_words long, n_removed long")
    return clean.select(*[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                          for c in docs.columns if c in (text_col, *kept)], "n_words", "n_removed")
