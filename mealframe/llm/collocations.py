"""Phrases whose words occur together far more often than their parts alone.

Texts are turned into word numbers once: each block of texts brings its own list of
distinct words, and only these lists are joined with the vocabulary. Runs of two, then of
three and four numbers are counted in quotient filters, one for each block, which are
merged part by part. A phrase can only be frequent if its words and its pairs are, so
rarer ones are left out before they are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealframe.llm import quotient_filter as qf
from mealframe.llm.bitmaps import filled_bitmap, is_set, slots_of
from mealframe.llm.shingles import run_hashes
from mealframe.sources.tables import cut_lineage

MIN_COUNT = 30
LONGEST = 4
SCALE = 2_000_000
ABSORBED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
BLOCK_BYTES = 3 << 20
PIECE_BYTES = 1 << 20
PART_WORDS = 2 << 20
ROWS_AT_ONCE = 500
SALTS = 64
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, in lists of about `BLOCK_BYTES`."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text:
                    lang = NO_LANGUAGE if lang is None else lang
                    held.setdefault(lang, []).append(text.encode().lower())
                    sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
                    if sizes[lang] >= BLOCK_BYTES:
                        yield lang, held.pop(lang)
                        sizes[lang] = 0
    yield from held.items()


def _pieces(texts: list[bytes]) -> Iterator[bytes]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= PIECE_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    yield b"\n".join(held)


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Word numbers from 1 in order, negative where a piece of text begins; the words; their counts."""
    hashes, begins, spans = [], [], []
    for data in _pieces(texts):
        raw = np.frombuffer(data, np.uint8)
        edges = np.diff(np.concatenate(([0], (~_GAP[raw]).view(np.int8), [0])))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if len(starts):
            breaks = np.cumsum(_BREAK[raw])
            hashes.append(run_hashes(raw, starts, ends))
            begins.append(np.concatenate(([True], breaks[starts[1:]] != breaks[ends[:-1] - 1])))
            spans.append((data, starts, ends))
    if not hashes:
        return np.zeros(0, np.int32), [], np.zeros(0, np.int64)
    _, first, numbers, counts = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True,
                                          return_counts=True)
    offsets = np.cumsum([0] + [len(s) for _, s, _ in spans])
    piece = np.searchsorted(offsets, first, side="right") - 1
    words = []
    for p, at in zip(piece.tolist(), (first - offsets[piece]).tolist()):
        data, starts, ends = spans[p]
        words.append(data[starts[at]:ends[at]].decode())
    numbers = (numbers + 1).astype(np.int32)
    return np.where(np.concatenate(begins), -numbers, numbers), words, counts


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for lang, texts in _blocks(batches):
        numbers, words, counts = _numbered(texts)
        if words:
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([lang]), pa.array([numbers.tobytes()]),
                 pa.array([words], pa.list_(pa.string())), pa.array([counts.tolist()], pa.list_(pa.int64()))],
                ["block", "lang", "numbers", "words", "counts"])
            number += 1


def _with_dense_ids(words: DataFrame) -> DataFrame:
    """`words` with an added `id`: whole numbers from 1 on, without gaps."""
    placed = cut_lineage(words.withColumn("place", F.monotonically_increasing_id()), "phrase-vocabulary")
    part = F.shiftright("place", 33)
    sizes = sorted((r.part, r.n) for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    starts, total = [], 1
    for number, n in sizes:
        starts.append((number, total))
        total += n
    starts = words.sparkSession.createDataFrame(starts, "part long, start long")
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "id", (F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)).cast("int")).drop("part", "place", "start")


def _global_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a block's own numbers by ids of the vocabulary; 0 stands for other words and for breaks."""
    for batch in batches:
        for numbers, ids in zip(batch.column(0), batch.column(1)):
            own = np.frombuffer(numbers.as_py(), np.int32)
            known = ids.values
            table = np.zeros(int(np.abs(own).max(initial=0)) + 1, np.int32)
            table[known.field(0).to_numpy()] = known.field(1).to_numpy()
            begins = own < 0
            out = np.zeros(len(own) + int(begins.sum()), np.int32)
            out[np.arange(len(own)) + np.cumsum(begins)] = table[np.abs(own)]
            keep = (out != 0) | (np.concatenate(([0], out[:-1])) != 0)  # one 0 between runs is enough
            yield pa.RecordBatch.from_arrays([pa.array([out[keep].tobytes()])], ["ids"])


def numbered_texts(docs: DataFrame, text_col: str, lang_col: str, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Blocks of texts as vocabulary ids, the vocabulary (`lang`, `word`, `f`, `id`), and `n` per `lang`."""
    blocks = cut_lineage(docs.select(F.col(lang_col).cast("string"), F.col(text_col)).mapInArrow(
        _read_blocks, "block long, lang string, numbers binary, words array<string>, counts array<long>"), "text-blocks")
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "one")).select(
        "block", "lang", (F.col("at") + 1).alias("own"), F.col("one.words").alias("word"), F.col("one.counts").alias("f"))
    counts = words.groupBy("lang", "word").agg(F.sum("f").alias("f"))
    totals = blocks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy(
        "lang").agg(F.sum("n").alias("n"))
    known = cut_lineage(_with_dense_ids(counts.where(F.col("f") >= min_count)), "phrase-words")
    ids = words.drop("f").join(known, ["lang", "word"]).groupBy("block").agg(
        F.collect_list(F.struct("own", "id")).alias("ids"))
    texts = blocks.select("block", "numbers").join(ids, "block").select("numbers", "ids").mapInArrow(
        _global_numbers, "ids binary")
    return cut_lineage(texts, "numbered-texts"), known, totals


def _runs(ids: np.ndarray, length: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of `length` ids without a 0 whose pairs are all allowed, as 128-bit keys."""
    n = len(ids) - length + 1
    fits = np.ones(max(n, 0), bool)
    for i in range(length - 1):
        fits &= allowed[i:i + n]
    at = np.flatnonzero(fits)
    part = lambda i: ids[at + i].astype(np.uint64) if i < length else np.zeros(len(at), np.uint64)
    return part(0) << np.uint64(32) | part(1), part(2) << np.uint64(32) | part(3)


def _pair_slots(ids: np.ndarray) -> np.ndarray:
    pairs = ids[:-1].astype(np.uint64) << np.uint64(32) | ids[1:].astype(np.uint64)
    return slots_of(qf.permute(pairs, pairs)[0])


def counted_runs(texts: DataFrame, lengths: list[int], min_count: int, part_bits: int, pairs=None) -> DataFrame:
    """`ids` and exact count `f` of all runs of the given lengths that occur at least `min_count` times.

    `pairs` is a broadcast bitmap; runs with a pair that is not in it are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                ids = np.frombuffer(row.as_py(), np.int32)
                allowed = (ids[:-1] != 0) & (ids[1:] != 0)
                if pairs is not None and len(ids) > 1:
                    allowed &= is_set(pairs.value, _pair_slots(ids))
                found = [_runs(ids, length, allowed) for length in lengths]
                high, low = qf.permute(*(np.concatenate(x) for x in zip(*found)))
                parts = qf.to_parts(*qf.summed(high, low, np.ones(len(high), np.int64)), part_bits)
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in parts], pa.int64()),
                                                  pa.array([d for _, d in parts], pa.binary())], ["part", "data"])

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = key[0].as_py()
        read = [qf.from_part(number, data.as_py(), part_bits) for batch in batches for data in batch.column(1)]
        high, low, counts = qf.summed(*(np.concatenate(x) for x in zip(*read)))
        kept = counts >= min_count
        high, low = qf.restore(high[kept], low[kept])
        columns = [(x >> np.uint64(shift)).astype(np.uint32).view(np.int32) for x in (high, low) for shift in (32, 0)]
        table = np.stack(columns, axis=1)
        used = table != 0
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(used.sum(axis=1)))), pa.int32()),
                                      pa.array(table[used])), pa.array(counts[kept])], ["ids", "f"])

    filters = texts.mapInArrow(count, "part long, data binary")
    return filters.groupBy("part").applyInArrow(merge, "ids array<int>, f long")


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the slots of all frequent pairs, filled by the executors."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(_pair_slots(ids)[::2])], ["slot"])

    return filled_bitmap(pairs.select("ids").mapInArrow(slots, "slot long"), F.col("slot"))


def _scored(phrases: DataFrame, parts: DataFrame, scale: int) -> DataFrame:
    """`phrases` with `l`, `r` and `score` of their lowest-scoring cut; ties go to the earliest cut."""
    cuts = F.expr("flatten(transform(sequence(1, size(ids) - 1), k -> array("
                  "struct(k, true as left, slice(ids, 1, k) as part), "
                  "struct(k, false as left, slice(ids, k + 1, size(ids) - k) as part))))")
    sides = phrases.select("ids", F.col("f").alias("a"), F.explode(cuts).alias("cut")).select("ids", "a", "cut.*")
    sides = sides.join(parts.select(F.col("ids").alias("part"), "f"), "part")
    score = F.expr(f"cast(a as decimal(20, 0)) * {scale} div (l + r)")
    return (sides.groupBy("ids", "a", "k")
            .agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
            .groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("ids", "a", "cut.l", "cut.r", "cut.score"))


def _absorbed(phrases: DataFrame) -> DataFrame:
    """`ids` of phrases inside longer ones, with the largest count of those in `longer`."""
    inside = F.expr("flatten(transform(sequence(2, size(ids) - 1), n -> "
                    "transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))")
    return phrases.where(F.size("ids") > 2).select("f", F.explode(inside).alias("ids")).groupBy("ids").agg(
        F.max("f").alias("longer"))


def _best(rows: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"))
    return rows.withColumn("place", F.rank().over(order)).where(F.col("place") <= top).drop("place")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP, scale: int = SCALE, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The best-scoring phrases of two to four words for each language.

    Words are what spaces and tabs separate, with A-Z in lower case; phrases do not cross
    `.,;:!?` or line breaks. A phrase that occurs `a` times, at least `min_count`, and is cut
    into parts that occur `l` and `r` times scores `scale * a / (l + r)`, rounded down; its
    lowest-scoring cut counts. A phrase is left out when a longer one holds it and occurs at
    least `absorbed_percent` as often. Counts are exact and include overlaps.

    Returns `lang` (`und` for null), `rank` from 1 by score, count and phrase, `phrase`,
    `a`, `l`, `r`, `n` (words of the language) and `score`. Null and empty texts have no words;
    repeated rows count each time; an empty table gives an empty table.
    """
    texts, words, totals = numbered_texts(docs, text_col, lang_col, min_count)
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    part_bits = min(qf.QUOTIENT_BITS, max(0, math.ceil(math.log2(max(1, n_words) / PART_WORDS))) + 2)
    pairs = cut_lineage(counted_runs(texts, [2], min_count, part_bits), "phrase-pairs")
    shared = docs.sparkSession.sparkContext.broadcast(_pair_bitmap(pairs))
    longer = cut_lineage(counted_runs(texts, list(range(3, LONGEST + 1)), min_count, part_bits, shared), "phrase-runs")
    phrases = pairs.unionByName(longer)
    parts = phrases.unionByName(words.select(F.array("id").alias("ids"), "f"))
    scored = _scored(phrases, parts, scale).join(_absorbed(phrases), "ids", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))).drop("longer")
    spoken = scored.join(words.select("lang", F.array("id").alias("first")), F.slice("ids", 1, 1) == F.col("first"))
    salted = spoken.drop("first").withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(SALTS)))
    best = cut_lineage(_best(_best(salted, ["lang", "salt"], top).drop("salt"), ["lang"], top), "best-phrases")
    spelt = (best.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
             .groupBy("ids").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(spelt, "ids").join(totals, "lang").withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
