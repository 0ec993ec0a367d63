"""Near-duplicate documents through bottom-k sketches of one hash function.

A document is the set of its five-word shingles, and its sketch the `k` smallest
hashes of that set. Documents of equal sets count once from here on. Inverted
lists of the retained hashes gather documents that may be alike, the union of
two sketches estimates how alike they are, and the whole sets decide.

Documents that share boilerplate, and large families of copies, never meet as
one row per pair. Each list only ties its members to the list's first document;
what is tied together forms a family, and families are compared inside tasks, in
blocks of bounded bytes, which return no more links than they have documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealframe.llm.components import connected_components
from mealframe.llm.prefilter import likely_in
from mealframe.llm.shingles import shingle_sets
from mealframe.sources.tables import cut_lineage

SIMILARITY = 0.85
SKETCH = 64
ESTIMATE = 128
BLOCK_BYTES = 8 << 20
MISS_DEVIATIONS = 6.0


def least_overlap(k: int, similarity: float) -> int:
    """Shared values that two sketches of `k` have at least, six standard deviations below the mean."""
    return max(1, math.floor(k * similarity - MISS_DEVIATIONS * math.sqrt(k * similarity * (1 - similarity))))


def shingle_sketches(docs: DataFrame, id_col: str, text_col: str, k: int = SKETCH) -> DataFrame:
    """Per row: `id`, `n_shingles`, `set_id` (SHA-256 of the whole set) and `sketch` (its k smallest hashes)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, kept = [], [], []
            for hashes in shingle_sets(batch.column(1).to_pylist()):
                sizes.append(len(hashes))
                names.append(hashlib.sha256(hashes.tobytes()).digest())
                kept.append(hashes[:k].view(np.int64))
            lengths = np.cumsum([0] + [len(x) for x in kept])
            values = pa.array(np.concatenate(kept) if kept else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), values)],
                ["id", "n_shingles", "set_id", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sketch, "id long, n_shingles long, set_id binary, sketch array<long>")


def candidate_families(sets: DataFrame, k: int, similarity: float) -> DataFrame:
    """Group documents so that any two as similar as asked for are in one family.

    `sets` has one row per distinct shingle set. Two similar documents share at
    least `need` retained values. So a document with fewer values that occur
    elsewhere has no partner, and of the others two partners always meet in the
    lists of their `shared - need + 1` rarest values. Returns `node`, `root`.
    """
    need = F.least(F.lit(least_overlap(k, similarity)), F.ceil(F.col("n_shingles") * similarity))
    postings = sets.select("id", need.cast("int").alias("need"), F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    rarest = (postings.join(shared, "value").groupBy("id", "need")
              .agg(F.array_sort(F.collect_list(F.struct("n", "value")))["value"].alias("shared"))
              .where("size(shared) >= need")
              .select("id", F.explode(F.expr("slice(shared, 1, size(shared) - need + 1)")).alias("value")))
    rarest = cut_lineage(rarest, "sketch-postings")
    first = rarest.groupBy("value").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return connected_components(rarest.join(first, "value").select("id", "first"), "id", "first")


def _union_estimates(sketches: np.ndarray, one: np.ndarray, k: int) -> np.ndarray:
    """Estimated similarity of a sketch to each row of `sketches`, from the k smallest values of both.

    Rows are sorted and padded with the largest number; values are ranks of hashes.
    """
    pad = np.iinfo(np.int64).max
    at = np.searchsorted(one, sketches)
    both = (one[np.minimum(at, len(one) - 1)] == sketches) & (sketches != pad)
    rank = np.arange(1, sketches.shape[1] + 1) + at - (np.cumsum(both, axis=1) - both)
    lengths = (sketches != pad).sum(axis=1)
    union = np.minimum(k, lengths + len(one) - both.sum(axis=1))
    return (both & (rank <= k)).sum(axis=1) / np.maximum(union, 1)


def _links(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar documents that suffice to connect all that are connected.

    With two sides, only documents of different sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    pad = np.iinfo(np.int64).max
    whole = np.concatenate(sets)
    ranks = np.unique(whole, return_inverse=True)[1].astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    sketches = np.full((len(sets), min(ESTIMATE, int(sizes.max()))), pad, np.int64)
    for i, (b, n) in enumerate(zip(begins, sizes)):
        take = min(n, sketches.shape[1])
        sketches[i, :take] = ranks[b:b + take]
    least = least_overlap(ESTIMATE, percent / 100) / ESTIMATE
    two_sided = len(np.unique(sides)) > 1
    group, found = np.arange(len(sets)), []
    mark = np.zeros(int(ranks.max()) + 1, bool)
    for i in range(len(sets) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        others = np.arange(i + 1, end)
        others = others[group[others] != group[i]]
        if two_sided:
            others = others[sides[others] != sides[i]]
        if not len(others):
            continue
        own = ranks[begins[i]:begins[i] + sizes[i]]
        others = others[_union_estimates(sketches[others], own[:ESTIMATE], ESTIMATE) >= least]
        mark[own] = True
        for j in others:
            if group[j] == group[i]:
                continue
            common = int(np.count_nonzero(mark[ranks[begins[j]:begins[j] + sizes[j]]]))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                group[group == group[j]] = group[i]
                found.append((int(ids[i]), int(ids[j])))
        mark[own] = False
    return found


def _comparer(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, family in rows.groupby("family", sort=False):
            if len(family) > 1:
                links += _links(family["id"].to_numpy(), list(shingle_sets(family["text"].tolist())),
                                family["side"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")
    return compare


def verified_links(docs: DataFrame, families: DataFrame, similarity: float,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Links `a`, `b` between documents of one family whose whole sets are similar enough.

    `docs` has `id` and `text`, once per id. Small families travel together in
    tasks of about `block_bytes`. A larger family is dealt into blocks of that
    size, and every pair of its blocks is compared in a task of its own.
    """
    likely = likely_in(docs, "id", families, "node")
    members = likely.join(families.select(F.col("node").alias("id"), F.col("root").alias("family")), "id")
    members = cut_lineage(members.select("id", "family", "text"), "family-texts")
    sizes = members.groupBy("family").agg(F.sum(F.octet_length("text") + F.lit(64)).alias("bytes"))
    sizes = cut_lineage(sizes.select("family", "bytes", F.ceil(F.col("bytes") / block_bytes).alias("blocks")),
                        "family-sizes")
    total = sizes.where("blocks = 1").agg(F.sum("bytes")).first()[0] or 0
    shared_tasks = max(1, math.ceil(total / block_bytes))
    dealt = members.join(sizes, "family")
    small = dealt.where("blocks = 1").select(
        F.pmod(F.xxhash64("family"), F.lit(shared_tasks)).alias("task"), F.lit(0).alias("low"),
        F.lit(0).alias("high"), "family", F.lit(0).alias("side"), "id", "text")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    large = (dealt.where("blocks > 1").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.col("family").alias("task"), F.least("own", "other").cast("int").alias("low"),
                     (F.greatest("own", "other") + 1).cast("int").alias("high"), "family",
                     (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "text"))
    return small.unionByName(large).groupBy("task", "low", "high").applyInPandas(
        _comparer(round(similarity * 100)), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, k: int = SKETCH) -> DataFrame:
    """One row per input row with the component of near-duplicates it belongs to.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least `similarity`, a whole number of hundredths. Columns: `<id_col>`,
    `n_shingles`, `component_id` (the smallest id reachable over links) and
    `kept` (whether that is the row's own id).

    Null, empty and wordless texts have no shingles and are linked with nothing.
    Rows with equal texts are always in one component. The id is an integer; a
    row without one is returned with a null component and kept. Where an id is
    repeated, its rows share one component. Other columns are ignored.
    """
    sketches = cut_lineage(shingle_sketches(docs, id_col, text_col, k), "sketches")
    worded = sketches.where("n_shingles > 0 and id is not null")
    sets = worded.groupBy("set_id").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    sets = cut_lineage(sets, "shingle-sets")
    first = worded.join(sets, "set_id").where("id = first").dropDuplicates(["set_id"])
    # Below this many shingles, similar enough means equal.
    least = math.floor(1 / (1 - similarity)) if similarity < 1 else 1 << 62
    families = candidate_families(first.where(F.col("n_shingles") >= least), k, similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    links = verified_links(texts, families, similarity)
    copies = worded.join(sets.where("copies > 1"), "set_id").select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links.unionByName(copies), "a", "b")
    return sketches.select("id", "n_shingles").join(
        components.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"),
        F.coalesce(F.col("root") == F.col("id"), F.lit(True)).alias("kept"))
