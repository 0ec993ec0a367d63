"""Best-fit packing of documents into training sequences under conflict rules.

A sequence never holds two documents of one source or of one cluster of
duplicates, so that no context window repeats itself or speaks with one voice.
Documents are dealt into groups of bounded bytes, and each group is packed in
one task: largest piece first, into the open sequence with the least room that
still takes it and has nothing it conflicts with.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_BYTES = 8192
GROUP_BYTES = 4 << 20
PIECE_COLUMNS = ["sequence", "offset", "id", "start", "n_bytes", "text"]


class OpenSequences:
    """Sequences ordered by free room, each with bitmaps of its sources and clusters."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.order: list[tuple[int, int]] = []
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible sequence; returns it and the piece's offset."""
        at = bisect_left(self.order, (size, -1))
        while at < len(self.order):
            room, number = self.order[at]
            if not (self.sources[number] & source or self.clusters[number] & cluster):
                del self.order[at]
                break
            at += 1
        else:
            room, number = self.capacity, len(self.sources)
            self.sources.append(0)
            self.clusters.append(0)
        self.sources[number] |= source
        self.clusters[number] |= cluster
        insort(self.order, (room - size, number))
        return number, self.capacity - room


def cut(data: bytes, capacity: int) -> list[tuple[int, int]]:
    """Spans of at most `capacity` bytes that cover `data` and split no UTF-8 character."""
    spans, start = [], 0
    while len(data) - start > capacity:
        end = start + capacity
        while end > start + 1 and data[end] & 0xC0 == 0x80:
            end -= 1
        spans.append((start, end))
        start = end
    return [*spans, (start, len(data))]


def _bits(values: pd.Series) -> list[int]:
    """A bit for each value that occurs more than once; 0 for null and single values."""
    repeated = values[values.notna() & values.duplicated(keep=False)]
    bit = {v: 1 << i for i, v in enumerate(repeated.unique())}
    return [bit.get(v, 0) if pd.notna(v) else 0 for v in values]


def _packer(capacity: int):
    def pack(docs: pd.DataFrame) -> pd.DataFrame:
        if docs.empty:
            return pd.DataFrame(columns=PIECE_COLUMNS)
        texts = [(t or "").encode() for t in docs["text"]]
        pieces = [(end - start, row, start, end) for row, data in enumerate(texts)
                  for start, end in cut(data, capacity)]
        pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
        sources, clusters = _bits(docs["source"]), _bits(docs["cluster"])
        bins, out = OpenSequences(capacity), []
        ids, base = docs["id"].tolist(), int(docs["pack"].iloc[0]) << 32
        for size, row, start, end in pieces:
            number, offset = bins.place(size, sources[row], clusters[row])
            out.append((base + number, offset, ids[row], start, size, texts[row][start:end].decode()))
        return pd.DataFrame(out, columns=PIECE_COLUMNS)
    return pack


def _with_clusters(pack):
    """`pack` for documents whose clusters come beside them, as rows of `id` and `cluster`."""
    def pack_both(docs: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        cluster = docs["id"].map(members.drop_duplicates("id").set_index("id")["cluster"])
        return pack(docs.assign(cluster=cluster.where(cluster.notna(), docs["cluster"])))
    return pack_both


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   cluster=None, capacity: int = SEQUENCE_BYTES, group_bytes: int = GROUP_BYTES,
                   members: DataFrame | None = None) -> DataFrame:
    """Pack whole texts into sequences of at most `capacity` UTF-8 bytes.

    Returns one row per piece: `sequence`, `offset` (bytes before it there),
    `<id_col>`, `start` (bytes before it in its document), `n_bytes` and `text`.
    A text longer than a sequence is cut between characters; its pieces in order
    of `start` give the text again. `cluster` is a column that is equal for
    duplicates, by default a hash of the text. `members`, a table of `<id_col>` and
    `cluster`, overrides it for the ids that it holds; its rows travel to the documents,
    so the texts still move once. Null sources and clusters conflict
    with nothing. Null and empty texts are placed as pieces without bytes.
    Repeated rows are packed as often as they occur. An empty table gives an
    empty table. Documents are dealt by a hash of id and text, so a source that
    holds a third of all rows is spread evenly over the tasks.
    """
    cluster = F.xxhash64(text_col) if cluster is None else cluster
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(source_col).cast("string").alias("source"), cluster.cast("string").alias("cluster"))
    total = docs.agg(F.sum(F.octet_length(text_col) + F.lit(256))).first()[0] or 0
    groups = max(1, math.ceil(total / group_bytes))
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    pieces = f"sequence long, offset int, id {kind}, start long, n_bytes int, text string"
    if members is None:
        dealt = rows.withColumn("pack", F.pmod(F.xxhash64("id", "text"), F.lit(groups)))
        packed = dealt.groupBy("pack").applyInPandas(_packer(capacity), pieces)
    else:
        by_id = F.pmod(F.xxhash64("id"), F.lit(groups))
        dealt = rows.withColumn("pack", F.when(F.col("id").isNull(), F.pmod(F.xxhash64("text"), F.lit(groups)))
                                .otherwise(by_id))
        beside = members.select(F.col(id_col).cast(kind).alias("id"), F.col("cluster").cast("string")).where(
            "id is not null").withColumn("pack", by_id)
        packed = dealt.groupBy("pack").cogroup(beside.groupBy("pack")).applyInPandas(
            _with_clusters(_packer(capacity)), pieces)
    return packed.withColumnRenamed("id", id_col)
