"""SentencePiece encoding and decoding as joins with the table of pieces.

A text becomes words that begin at a space mark. For models that weigh their
pieces, each distinct word is spelt out once: its substrings up to the longest
piece join the table of pieces, the matches are the edges of the word's lattice,
and a fold over the edges finds the path with the highest sum of scores. The words'
pieces then go back to their places in the documents.

Models built by merging pairs repeat their merges in the order of rank, which needs
nothing but the word and the pieces. Most distinct words occur only once or twice, so
these are spelt where they stand, and no text or word is moved.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.sources.tables import cut_lineage

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MAX_PIECES = 1 << 20
WORSE = -1e300
# Words that a task remembers with their pieces, and the length up to which it does.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1 << 18, 40


def read_pieces(spark: SparkSession, model_file: str) -> DataFrame:
    """The pieces of a model file: `piece`, `id`, `score` and `byte` (hex, for byte pieces only).

    Models built by merging pairs number their merges instead of weighing them: a
    piece's score is minus its rank. Whole scores throughout tell such a model.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.vocab_size() > MAX_PIECES:
        raise ValueError(f"a vocabulary of {model.vocab_size()} pieces is too large to broadcast")
    rows = [(model.id_to_piece(i), i, float(model.get_score(i)),
             model.id_to_piece(i)[3:5] if model.is_byte(i) else None)
            for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i))]
    return spark.createDataFrame(rows, "piece string, id int, score double, byte string")


def _best_path(word: str, edges: str):
    """SQL for the pieces of the best path through a word's lattice.

    `edges` holds (stop, start, score, ids) in order. The state is, for each
    number of characters read, the best score and the edge that reached it; the
    path is then read backwards from the end.
    """
    none = f"named_struct('score', {WORSE}D, 'start', -1, 'ids', cast(array() as array<int>))"
    zero = "named_struct('score', 0D, 'start', -1, 'ids', cast(array() as array<int>))"
    step = (f"if(size(reached) = e.stop, concat(reached, array({none})), reached)")
    better = "reached[e.start].score + e.score > element_at(r, -1).score"
    reached = F.expr(f"""aggregate({edges}, array({zero}), (reached, e) ->
        transform(array({step}), r -> if({better}, concat(slice(r, 1, size(r) - 1), array(named_struct(
            'score', reached[e.start].score + e.score, 'start', e.start, 'ids', e.ids))), r))[0])""")
    path = F.expr(f"""aggregate(sequence(1, char_length({word})),
        named_struct('at', char_length({word}), 'parts', cast(array() as array<array<int>>)),
        (s, i) -> if(s.at <= 0, s, named_struct('at', reached[s.at].start,
                                                'parts', concat(s.parts, array(reached[s.at].ids)))),
        s -> flatten(reverse(s.parts)))""")
    return reached, path


def merge_pairs(word: str, scores: dict[str, float]) -> list[str]:
    """The parts of a word after all merges: always the best-scored pair next, the first of equal ones."""
    n = len(word)
    stop, before = list(range(1, n + 1)), list(range(-1, n))
    waiting: list[tuple[float, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        score = scores.get(word[left:stop[right]])
        if score is not None:
            heappush(waiting, (-score, left, right, stop[right]))

    for i in range(n - 1):
        offer(i, i + 1)
    while waiting:
        _, left, right, end = heappop(waiting)
        if stop[left] != right or stop[right] != end:
            continue  # one of the two has been merged since
        stop[left], stop[right], before[end] = end, -1, left
        if end < n:
            offer(left, end)
        if before[left] >= 0:
            offer(before[left], left)
    parts, at = [], 0
    while at < n:
        parts.append(word[at:stop[at]])
        at = stop[at]
    return parts


def _merged_texts(texts: DataFrame, pieces: DataFrame, id_col: str) -> DataFrame:
    """`texts` holds the id and the text; words are looked up or spelt within each task."""
    rows = pieces.collect()
    shared = texts.sparkSession.sparkContext.broadcast((
        {r.piece: r.score for r in rows if r.byte is None}, {r.piece: r.id for r in rows if r.byte is None},
        {int(r.byte, 16): r.id for r in rows if r.byte is not None}))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids, bytes_ = shared.value
        words, known = re.compile(f"{SPACE}+[^{SPACE}]*"), {}
        for batch in batches:
            found, ends = array("i"), array("i", [0])
            for text in batch.column(1):
                for match in words.finditer(SPACE + text.as_py().replace(" ", SPACE)) if text.as_py() else ():
                    word = match[0]
                    spelt = known.get(word)
                    if spelt is None:
                        spelt = array("i")
                        for part in merge_pairs(word, scores):
                            spelt.extend([ids[part]] if part in ids else [bytes_[b] for b in part.encode()])
                        if len(word) <= REMEMBERED_LENGTH:
                            if len(known) >= REMEMBERED_WORDS:
                                known.clear()
                            known[word] = spelt
                    found.extend(spelt)
                ends.append(len(found))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [id_col, "ids"])

    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(spell, f"`{id_col}` {kind}, ids array<int>")


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """`word` and the `ids` on its best path for every distinct word.

    Characters without a piece become their bytes' pieces.
    """
    longest, lowest = pieces.where("byte is null").agg(F.max(F.char_length("piece")), F.min("score")).first()
    bytes_ = pieces.where("byte is not null").agg(F.map_from_entries(F.collect_list(
        F.struct(F.upper("byte"), "id"))).alias("bytes"))
    spans = words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("start")).select(
        "word", "start", F.explode(F.expr(f"sequence(1, least({longest}, char_length(word) - start))")).alias("n"))
    parts = spans.withColumn("piece", F.expr("substring(word, start + 1, n)"))
    spelt = F.expr("transform(sequence(1, octet_length(piece)), i -> bytes[substring(hex(piece), 2 * i - 1, 2)])")
    edges = (parts.join(F.broadcast(pieces.where("byte is null")), "piece", "left").where("id is not null or n = 1")
             .crossJoin(F.broadcast(bytes_))
             .select("word", F.struct(
                 (F.col("start") + F.col("n")).alias("stop"), "start",
                 F.coalesce("score", F.lit(lowest - UNKNOWN_PENALTY)).alias("score"),
                 F.when(F.col("id").isNotNull(), F.array("id")).otherwise(spelt).alias("ids")).alias("edge")))
    reached, path = _best_path("word", "edges")
    return (edges.groupBy("word").agg(F.array_sort(F.collect_list("edge")).alias("edges"))
            .withColumn("reached", reached).select("word", path.alias("ids")))


def encode(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`<id_col>` and `ids`, the pieces of the whole text, for every row.

    A space mark is put before the text, as the models expect. Null and empty
    texts have no pieces. Of equal sums of scores the path with the longer last
    piece wins. Repeated rows are encoded each.
    """
    if pieces.where("byte is null").agg(F.bool_and(F.col("score") == F.floor("score"))).first()[0]:
        return _merged_texts(docs.select(id_col, text_col), pieces, id_col)
    marked = F.concat(F.lit(SPACE), F.replace(F.col(text_col), F.lit(" "), F.lit(SPACE)))
    words = F.when(F.octet_length(text_col) > 0,
                   F.regexp_extract_all(marked, F.lit(f"{SPACE}+[^{SPACE}]*"), F.lit(0)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words.alias("words"))
    rows = cut_lineage(rows, "piece-words")
    placed = rows.select("row", F.posexplode("words").alias("place", "word"))
    spelt = cut_lineage(encode_words(placed.select("word").distinct(), pieces), "spelt-words")
    whole = placed.join(spelt, "word").groupBy("row").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("place", "ids")))["ids"]).alias("ids"))
    return rows.select("row", "id").join(whole, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))


def decode(encoded: DataFrame, pieces: DataFrame, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """`encoded` with the text that its pieces spell. A space mark of the original text reads as a space."""
    rows = cut_lineage(encoded.withColumn("__row", F.monotonically_increasing_id()), "encoded")
    spelling = pieces.select(F.col("id").alias("__id"), F.coalesce(F.upper("byte"), F.hex("piece")).alias("hex"))
    texts = (rows.select("__row", F.posexplode(ids_col).alias("place", "__id")).join(F.broadcast(spelling), "__id")
             .groupBy("__row").agg(F.array_join(F.array_sort(F.collect_list(F.struct("place", "hex")))["hex"], "")
                                   .alias("hex")))
    marked = F.replace(F.unhex("hex").cast("string"), F.lit(SPACE), F.lit(" "))
    texts = texts.select("__row", F.substring(marked, 2, 1 << 30).alias("__text"))
    return rows.join(texts, "__row", "left").withColumn(text_col, F.coalesce("__text", F.lit(""))).drop("__row", "__text")
