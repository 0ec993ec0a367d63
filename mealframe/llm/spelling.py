"""Spelling variants: words one edit apart, found by probing Bloom filters of the vocabulary.

Every word is asked about all words that one edit away could exist. Blocked Bloom
filters, one for each word length, answer most of these questions inside the task;
only the few edits that may be words travel, to an exact join with the vocabulary.
The filters have a fixed largest size: past it more edits travel, and the result is
the same.

Words are held as one byte per character, which covers A-Z, a-z and U+00C0 to U+00FF.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealframe.sources.tables import cut_lineage

LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))
RUN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
LONGEST = 63
BITS_PER_WORD = 32
MAX_BLOCKS = 1 << 22
WORDS_PER_TASK = 25_000
_PLACES = 64
_CODES = np.random.default_rng(20).integers(0, 1 << 64, (_PLACES, 256), np.uint64)


def letter_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`id` and `run` for every maximal run of letters, with A-Z in lower case."""
    runs = docs.select(F.col(id_col).alias("id"),
                       F.explode(F.regexp_extract_all(text_col, F.lit(RUN), F.lit(0))).alias("run"))
    ascii_only = F.octet_length("run") == F.char_length("run")
    lowered = F.when(ascii_only, F.lower("run")).otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    return runs.select("id", lowered.alias("run"))


def vocabulary(words: Column, runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """`word` and `n` for the results of `words` that are long and frequent enough."""
    return (runs.select(words.alias("word")).where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


class LengthFilters:
    """Blocked Bloom filters in one array: a word sets four bits of one 64-bit block of its length's part."""

    def __init__(self, words_of_length: dict[int, int]):
        self.start = np.zeros(LONGEST + 2, np.int64)
        self.mask = np.zeros(LONGEST + 2, np.uint64)
        share = min(1.0, MAX_BLOCKS / 2 / max(1, sum(words_of_length.values()) * BITS_PER_WORD / 64))
        self.size = 0
        for length, words in sorted(words_of_length.items()):
            blocks = 1 << max(0, math.ceil(math.log2(words * share * BITS_PER_WORD / 64)))
            self.start[length], self.mask[length] = self.size, blocks - 1
            self.size += blocks
        self.known = np.array([length in words_of_length for length in range(LONGEST + 2)])
        self.blocks = np.zeros(self.size, np.uint64)

    def bits(self, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the bits that it sets there."""
        length = min(length, LONGEST)
        one, low = np.uint64(1), np.uint64(63)
        bits = one << (codes & low)
        for shift in (6, 12, 18):
            bits |= one << ((codes >> np.uint64(shift)) & low)
        return self.start[length] + ((codes >> np.uint64(24)) & self.mask[length]).astype(np.int64), bits

    def may_hold(self, codes: np.ndarray, length: int) -> np.ndarray:
        if not self.known[min(length, LONGEST)]:
            return np.zeros(codes.shape, bool)
        at, bits = self.bits(codes, length)
        return (self.blocks[at] & bits) == bits


def _by_length(words: pa.Array) -> Iterator[np.ndarray]:
    """The words of a batch as one matrix of characters for each length."""
    held: dict[int, list[bytes]] = {}
    for word in words.to_pylist():
        data = word.encode("latin-1")
        held.setdefault(len(data), []).append(data)
    for length, rows in held.items():
        yield np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), length)


def _codes(letters: np.ndarray) -> np.ndarray:
    """Tabulation hashes: the exclusive or of a random number for every letter at its place."""
    out = np.zeros(len(letters), np.uint64)
    for i in range(letters.shape[1]):
        out ^= _CODES[i % _PLACES, letters[:, i]]
    return out


def likely_edits(letters: np.ndarray, filters: LengthFilters) -> Iterator[tuple[bytes, bytes]]:
    """Pairs of a word and an edit of it that the filters may hold.

    Only deletions and replacements by a later letter are tried, so every pair of
    near words is found from one side, once.
    """
    whole, length = _codes(letters), letters.shape[1]
    before = np.zeros(len(letters), np.uint64)
    after = _codes(letters[:, 1:])
    for i in range(length):
        own, table = letters[:, i], _CODES[i % _PLACES]
        # Of a run of equal letters, only the first is deleted.
        new = np.ones(len(letters), bool) if i == 0 else own != letters[:, i - 1]
        for row in np.flatnonzero(new & filters.may_hold(before ^ after, length - 1)):
            word = letters[row].tobytes()
            yield word, word[:i] + word[i + 1:]
        before ^= table[own]
        if i + 1 < length:
            after ^= table[letters[:, i + 1]]
        rest = whole ^ table[own]
        for letter in LETTERS:
            rows = np.flatnonzero(own < letter)
            for row in rows[filters.may_hold(rest[rows] ^ table[letter], length)]:
                word = letters[row].tobytes()
                yield word, word[:i] + bytes([letter]) + word[i + 1:]


def _vocabulary_filters(words: DataFrame) -> LengthFilters:
    """Filters of the whole vocabulary, filled by the executors; only blocks of bits reach the driver."""
    length = F.least(F.char_length("word"), F.lit(LONGEST))
    filters = LengthFilters({r.length: r.n for r in words.groupBy(length.alias("length")).agg(
        F.count("*").alias("n")).collect()})

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters in _by_length(batch.column(0)):
                at, bits = filters.bits(_codes(letters), letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = words.select("word").mapInArrow(set_bits, "block long, bits long").groupBy("block").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return filters


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `near` and `near_n` for every two words of the vocabulary that are one edit apart, both ways.

    `words` has `word` and its count `n`, each word once.
    """
    spark = words.sparkSession
    shared = spark.sparkContext.broadcast(_vocabulary_filters(words))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters in _by_length(batch.column(0)):
                found = [[x.decode("latin-1") for x in pair] for pair in likely_edits(letters, shared.value)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[0] for p in found], pa.string()), pa.array([p[1] for p in found], pa.string()),],
                    ["word", "near"])

    tasks = math.ceil(words.count() / WORDS_PER_TASK) or 1
    likely = words.select("word").repartition(tasks, "word").mapInArrow(probe, "word string, near string")
    pairs = likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    pairs = pairs.join(words, "word").select("word", "near", "near_n", "n")
    pairs = cut_lineage(pairs, "near-words")
    return pairs.drop("n").unionByName(pairs.select(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """`word` and `root`: where following `form` from word to word ends.

    Each round doubles the steps that a row has taken, so a chain of `c` words takes log2(c) rounds.
    """
    steps = cut_lineage(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        steps = moved.drop("moved")


def variant_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Every word of a vocabulary with the more frequent spelling that it is likely a variant of.

    `words` has `word` and its count `n`, each word once. Two words are near when one
    inserted, deleted or replaced letter turns one into the other. `form` is the near word with
    the largest count, the first in code-point order among ties, if that is at least
    `ratio` times the word's own; else it is null. `root` is where following forms ends: the
    word itself if it has none. `n_near` counts near words, `form_n` is the form's count.
    An empty vocabulary gives an empty table. Null words take no part.
    """
    words = cut_lineage(words.where("word is not null").select("word", "n"), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    ahead = -F.col("best.order") >= ratio * F.col("n")
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(ahead, F.col("best.near")).alias("form"),
        F.when(ahead, -F.col("best.order")).alias("form_n")), "word-forms")
    return formed.join(last_forms(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
