"""Removal of lines that repeat, or nearly repeat, an earlier line of the corpus.

Lines are compared as characters, where few edits are allowed, and as words,
where the allowance grows with the line: a replaced word is one edit there. Two
lines within `n` edits share one of `n + 1` segments unchanged. So each line is
indexed by its segments, which have one size for all lines of similar length, and
looks for those of others at the few places where they can have moved to. Only hashes of
segments are compared across the corpus; lines that meet under a hash are then
measured with a banded edit distance.

Lines that many others meet under one hash are measured in blocks inside a row,
so no pair of lines ever becomes a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mealframe.llm.prefilter import likely_in
from mealframe.sources.tables import cut_lineage

MIN_CHARS = 30
EDITS = 1
LEAST_WORDS = 6
# From so many words on, two may differ. Only lines up to that length are also compared by characters.
SPELT_WORDS = 16
BLOCK_LINES = 256
COUNTED = "etaoinsrhldcumfpgwybvk"


def word_edits(words: Column) -> Column:
    """Words that may differ in a line of so many: 1 below 16, and one more each time the length doubles."""
    return F.greatest(F.lit(1), F.floor(F.log2(words)).cast("int") - 2)


def as_symbols(line: Column) -> Column:
    """The line with one character for each word, chosen by the word's hash from 48,000."""
    code = lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(0xC000)) + 0x1000)
    return F.decode(F.unhex(F.array_join(F.transform(F.split(line, " "), code), "")), "UTF-16BE")


def _band(length: Column) -> Column:
    """The number of the band that a length is in: two bands for every doubling."""
    return F.floor(F.log2(length) * 2)


def _cuts(spark: SparkSession, allowed: Callable[[Column], Column]) -> DataFrame:
    """Which segments the lines `at` each band have or look for; a small table.

    All lines of a band have segments of one size, the first half counted from the start of
    the line and the others, with negative offsets, from its end. `until` is the greatest
    length that looks for a segment.
    """
    starts = lambda band: F.ceil(F.pow(F.lit(2.0), band / 2)).cast("int")
    bands = spark.range(60).select(F.col("id").alias("band"), starts(F.col("id")).alias("least"),
                                   (starts(F.col("id") + 1) - 1).alias("most")).where("least <= most")
    sized = (bands.withColumn("edits", allowed(F.col("least"))).where("most > edits")
             .select("*", F.expr("cast(least div (edits + 1) as int)").alias("size"),
                     F.explode(F.expr("sequence(0, edits)")).alias("number")))
    # Of the segments without an edit, one has as many edits before it as there are segments before it.
    moves = F.expr("sequence(-least(number, edits - number), least(number, edits - number))")
    moved = sized.select("*", F.explode(moves).alias("moved"))
    offset = F.expr("if(number * 2 <= edits, size * number + moved, -size * (edits - number + 1) - moved)")
    # The edits of a pair are those of its shorter line, which may be in a band below.
    lookers = bands.select(F.col("band").alias("at"), F.col("least").alias("from"))
    return (moved.join(lookers, F.expr("at = band or at > band and from <= most + edits"))
            .select("at", "band", "number", "size", offset.alias("offset"), F.expr("most + edits").alias("until"),
                    F.expr("at = band and moved = 0").alias("indexed")))


def segment_keys(lines: DataFrame, allowed: Callable[[Column], Column]) -> DataFrame:
    """`hash`, `key` and `indexed`: hashes of each line's own segments, which are indexed, and of those it looks for.

    `lines` has `parts`, the text of a line or the array of its words, and their number as
    `length`. `allowed` gives the edits for a length, the same for all lengths of a band.
    """
    cut = F.substring if isinstance(lines.schema["parts"].dataType, StringType) else F.slice
    start = F.expr("if(offset < 0, length + offset, offset) + 1")
    cuts = F.broadcast(_cuts(lines.sparkSession, allowed))
    key = F.xxhash64("band", "number", cut("parts", start, F.col("size")))
    # As a generated column, a key is computed once, however often filters use it.
    return (lines.select("hash", "parts", "length", _band(F.col("length")).alias("at")).join(cuts, "at")
            .where("length <= until").select("hash", F.explode(F.array(key)).alias("key"), "indexed"))


def _letter_parities(line: Column) -> Column:
    """One bit per common letter, set when it occurs an odd number of times; an edit flips two at most."""
    out = F.lit(0).cast("long")
    for i, letter in enumerate(COUNTED):
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        out = out.bitwiseOR(F.shiftleft((count % 2).cast("long"), i))
    return out


def comparable(lines: DataFrame, allowed: Callable[[Column], Column]) -> DataFrame:
    """Lines that may be within the allowed edits of another, under each key that they share with one.

    `lines` has `line`, `hash`, `at`, a sortable place, and what `segment_keys` asks for; of
    equal lines the first place counts. `allowed` gives the edits for the length of a pair's
    shorter line. Returns `key`, `hash`, `at`, `letters` and `line`, which has one character
    for each word where lines are compared by words.
    """
    same_key = Window.partitionBy("key")
    met = segment_keys(lines, allowed).withColumns({
        "low": F.min("hash").over(same_key), "high": F.max("hash").over(same_key),
        "any": F.bool_or("indexed").over(same_key)}).where("`any` and low < high")
    meeting = cut_lineage(met.select("key", "hash").distinct(), "line-meetings")
    hashes = meeting.select("hash").distinct()
    texts = (likely_in(lines, "hash", hashes, "hash").groupBy("hash")
             .agg(F.min("at").alias("at"), F.min("line").alias("line")).join(hashes, "hash", "left_semi"))
    if isinstance(lines.schema["parts"].dataType, StringType):
        texts = texts.withColumn("letters", _letter_parities(F.col("line")))
    else:
        texts = texts.withColumns({"line": as_symbols(F.col("line")), "letters": F.lit(0).cast("long")})
    return meeting.join(cut_lineage(texts, "line-texts"), "hash")


def near_earlier(probes: DataFrame, others: DataFrame, allowed: Callable[[Column], Column],
                 block_lines: int = BLOCK_LINES) -> DataFrame:
    """The hashes of `probes` within the allowed edits of an earlier line among `others`."""
    crowds = others.groupBy("key").agg(F.ceil(F.count("*") / block_lines).alias("blocks"))
    blocks = (others.join(crowds, "key").groupBy("key", F.pmod("hash", "blocks").alias("block"))
              .agg(F.collect_list(F.struct("at", "letters", "line")).alias("others")))
    edits = lambda o: allowed(F.least(F.char_length(o["line"]), F.char_length("line")))
    return probes.join(blocks.select("key", "others"), "key").where(F.exists("others", lambda o: (
        (o["at"] < F.col("at"))
        & (F.bit_count(o["letters"].bitwiseXOR(F.col("letters"))) <= 2 * edits(o))
        & (F.call_function("levenshtein", o["line"], F.col("line"), edits(o)) >= 0)))).select("hash")


def near_repeats(measures: list[tuple[DataFrame, Callable[[Column], Column]]]) -> DataFrame:
    """The hashes of lines that are near an earlier line that stays, by any of the measures.

    Each measure is a table of `comparable` lines with its allowed edits. Lines near no
    earlier line stay; lines near one of those go. The few that are only near lines
    whose own fate is open are compared again among themselves, until none is left, so
    a chain of small changes keeps a line for every stretch of it.
    """
    def near(pairs, name):
        found = [near_earlier(probes, others, allowed) for probes, others, allowed in pairs]
        return cut_lineage(reduce(DataFrame.union, found).distinct(), name)

    unsettled = near([(lines, lines, allowed) for lines, allowed in measures], "near-lines")
    gone = [unsettled.limit(0)]
    while not unsettled.isEmpty():
        split = []
        for lines, allowed in measures:
            waiting = cut_lineage(lines.join(unsettled, "hash", "left_semi"), "lines-waiting")
            staying = (lines.join(waiting.select("key").distinct(), "key", "left_semi")
                       .join(unsettled, "hash", "left_anti"))
            split.append((waiting, staying, allowed))
        gone.append(near(split, "lines-gone"))
        measures = [(waiting.join(gone[-1], "hash", "left_anti"), allowed) for waiting, _, allowed in split]
        unsettled = near([(lines, lines, allowed) for lines, allowed in measures], "near-lines")
    return reduce(DataFrame.union, gone)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_chars: int = MIN_CHARS, edits: int | None = None, max_share: float = 1.0,
                           dropped_col: str | None = None) -> DataFrame:
    """`docs` with every line removed that an earlier line equals or nearly equals.

    Lines are separated by line feeds and ordered by document id and place. Lines
    of fewer than `min_chars` characters always stay. A line goes when its text
    occurred before, or when the first place of its text comes after that of a
    line that stays and is nearly the same: at most `edits` characters away or, by default,
    one character or as many words as `word_edits` gives. Words are what spaces
    separate; lines of fewer than six are compared by characters only. A document in which more than `max_share` of
    the characters would go is a copy rather than a text with boilerplate: it is
    left whole, for a comparison of documents to decide on.

    All rows and columns stay. Null and empty texts are unchanged. Rows equal in
    id and text count as one document and keep the same lines. `dropped_col`
    names an added column with the number of lines removed.
    """
    fixed = EDITS if edits is None else edits
    own = F.xxhash64(F.col(id_col), F.col(text_col))
    every = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), own.alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
    lines = every.withColumn("length", F.char_length("line")).where(
        F.col("length") >= max(min_chars, fixed + 1)).select(
        "line", "length", F.xxhash64("line").alias("hash"), F.crc32("line").alias("check"), "doc", "place",
        F.struct("id", "doc", "place").alias("at"))
    by_characters = lambda length: F.lit(fixed)
    spelt = lines.withColumn("parts", F.col("line"))
    if edits is None:
        # One character can change two words, as many as longer lines may differ in.
        spelt = spelt.where(F.octet_length(F.substring_index("line", " ", SPELT_WORDS)) == F.octet_length("line"))
    measures = [(comparable(spelt, by_characters), by_characters)]
    if edits is None:
        # As a generated column, the words are split once for all segments of a line.
        worded = lines.select("hash", "at", "line", F.explode(F.array(F.split("line", " "))).alias("parts"))
        worded = worded.withColumn("length", F.size("parts")).where(F.col("length") >= LEAST_WORDS)
        measures.append((comparable(worded, word_edits), word_edits))
    near = near_repeats(measures).withColumn("near", F.lit(True))
    firsts = lines.groupBy("hash", "check").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    repeated = cut_lineage(firsts.join(near, "hash", "left").where("n > 1 or near").drop("n"), "repeated-lines")
    gone = (likely_in(lines.drop("line"), "hash", repeated, "hash").join(repeated, ["hash", "check"])
            .where("near or at != first").groupBy("doc")
            .agg(F.collect_set("place").alias("__places")))
    kept_line = lambda line, i: ~F.array_contains("__places", i)
    parts = F.split(text_col, "\n")
    rebuilt = F.array_join(F.filter(parts, kept_line), "\n")
    trimmed = F.col("__places").isNotNull() & (
        F.char_length(rebuilt) >= (1 - max_share) * F.char_length(text_col))
    out = docs.withColumn("__doc", own).join(gone.withColumnRenamed("doc", "__doc"), "__doc", "left")
    columns = [F.when(trimmed, rebuilt).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c)
               for c in docs.columns if c != dropped_col]
    if dropped_col:
        columns.append(F.when(trimmed, F.size("__places")).otherwise(0).alias(dropped_col))
    return out.select(*columns)
