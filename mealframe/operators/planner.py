"""Meal planning for a table of plan requests.

Work is shared wherever the result cannot differ:

* Requests are reduced to distinct *planning profiles* (diet rule, allergy rule,
  slot counts and the four day targets). Every request with the same profile
  gets the same day, so each profile is solved once, whatever its popularity.
* Eligibility depends only on the (diet rule, allergy rule) pair, of which there
  are at most 30; unknown diets and allergies map to the unrestricted rule.
* A slot's candidate pool is the top 150 eligible foods by density score whose
  calories fall in the slot's band. Pools are keyed by (rule pair, band), so
  equal bands of different profiles share one pool.
* Few foods can be among the best 150 of any slot's band, however large the catalogue.
  Every task gets those, looks up each slot's candidates in an index of them and uses
  them on the spot, so pools are neither stored nor moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from mealframe.functions.rules import (
    ALLERGEN_CATEGORIES, BAND_HIGH, BAND_LOW, BREAKFAST_HIGH, CANDIDATES_PER_SLOT,
    DAY_NAMES, DEFAULT_PLAN_DAYS, DIET_CATEGORIES, FOODS_PER_MEAL, FOODS_PER_SNACK,
    KNOWN_ALLERGIES, KNOWN_DIETS, MEAL_SLOTS, SNACK_SHARE, UNRESTRICTED,
)
from mealframe.operators.range_index import RangeIndex, reachable
from mealframe.operators.search import plan_day
from mealframe.sources.tables import cut_lineage
from mealframe.operators.targets import (
    PROFILE_COLUMNS, TARGET_COLUMNS, with_formula_targets, with_profile_defaults,
)

RULE = ["diet_rule", "allergy_rule"]
PROFILE_KEY = RULE + ["n_meals", "n_snacks"] + TARGET_COLUMNS
BAND = RULE + ["band_lo", "band_hi"]
# Bands compared with the best foods of their rule pair in one array operation.
MATCHED_AT_ONCE = 256
# Up to so many foods that some slot can want, about 30 MB, go to every task.
MOST_SHARED_FOODS = 500_000
# A band ends at so many times its start or later.
BAND_SPREAD = min(BAND_HIGH, BREAKFAST_HIGH) / BAND_LOW
# Foods that a task holds at once while it looks for those that some slot can want.
SCREENED_AT_ONCE = 100_000
# Slots whose candidates leave a task together.
SLOTS_AT_ONCE = 500
# Days that a task solves before it hands their foods on.
DAYS_AT_ONCE = 200
MACROS = ["energy_kcal", "protein_g", "fat_g", "carbs_g"]
SLOT_TARGETS = ["slot_kcal", "slot_protein_g", "slot_fat_g", "slot_carbs_g"]


# --------------------------------------------------------------------------- requests

def request_profiles(plan_requests: DataFrame) -> DataFrame:
    """Flatten requests, apply profile defaults and attach serving-formula targets."""
    flat = plan_requests.select(
        "request_id", "requested_at", "days", "start_date",
        *[F.col("user." + c).alias(c) for c in PROFILE_COLUMNS])
    return with_formula_targets(with_profile_defaults(flat))


def _rule_of(col: str, listed: dict) -> Column:
    return F.when(F.col(col).isin(list(listed)), F.col(col)).otherwise(F.lit(UNRESTRICTED))


def with_plan_key(profiles: DataFrame) -> DataFrame:
    """Add the columns that fully determine a day plan."""
    return profiles.withColumns({
        "diet_rule": _rule_of("diet_type", DIET_CATEGORIES),
        "allergy_rule": _rule_of("food_allergy", ALLERGEN_CATEGORIES),
        "n_meals": F.least(F.greatest(F.col("meals_per_day"), F.lit(0)), F.lit(len(MEAL_SLOTS))),
        "n_snacks": F.greatest(F.col("snacks_per_day"), F.lit(0)),
    })


def plan_days(profiles: DataFrame) -> DataFrame:
    """Add the day count (7 when null) and the start date (request date when null)."""
    return profiles.withColumns({
        "n_days": F.coalesce(F.col("days"), F.lit(DEFAULT_PLAN_DAYS)),
        "plan_start": F.coalesce(F.col("start_date"), F.to_date("requested_at")),
    })


# --------------------------------------------------------------------------- slots

_SLOT_TYPE = "struct<slot:string,base:double,n_foods:int>"


def _slot_array() -> Column:
    meals = F.array(*[F.struct(F.lit(name).alias("slot"), F.lit(share).alias("base"),
                               F.lit(FOODS_PER_MEAL).alias("n_foods"))
                      for name, share in MEAL_SLOTS])
    meals = F.slice(meals, F.lit(1), F.col("n_meals"))
    snacks = F.when(
        F.col("n_snacks") >= 1,
        F.transform(F.sequence(F.lit(1), F.col("n_snacks")),
                    lambda i: F.struct(F.concat(F.lit("snack_"), i.cast("string")).alias("slot"),
                                       F.lit(SNACK_SHARE).alias("base"),
                                       F.lit(FOODS_PER_SNACK).alias("n_foods"))),
    ).otherwise(F.array().cast(f"array<{_SLOT_TYPE}>"))
    return F.concat(meals.cast(f"array<{_SLOT_TYPE}>"), snacks)


def expand_slots(keyed: DataFrame) -> DataFrame:
    """One row per slot with its order, normalised share and the four slot targets."""
    with_slots = keyed.withColumn("_slots", _slot_array())
    total = F.aggregate("_slots", F.lit(0.0), lambda acc, s: acc + s["base"])
    with_slots = with_slots.withColumn("_total", total)
    out = with_slots.select("*", F.posexplode("_slots").alias("slot_order", "_s"))
    share = F.col("_s.base") / F.col("_total")
    out = out.withColumns({
        "slot_order": F.col("slot_order").cast("int"),
        "slot": F.col("_s.slot"),
        "share": share,
        "n_foods": F.col("_s.n_foods"),
    })
    out = out.withColumns({
        "slot_kcal": F.col("target_kcal") * F.col("share"),
        "slot_protein_g": F.col("target_protein_g") * F.col("share"),
        "slot_fat_g": F.col("target_fat_g") * F.col("share"),
        "slot_carbs_g": F.col("target_carbs_g") * F.col("share"),
    })
    return with_bands(out.drop("_slots", "_total", "_s"))


def with_bands(slots: DataFrame) -> DataFrame:
    """Calorie band of each slot; breakfast also stops at 1.2 x its target."""
    hi = F.when(F.col("slot") == "breakfast",
                F.least(F.lit(BAND_HIGH) * F.col("slot_kcal"),
                        F.lit(BREAKFAST_HIGH) * F.col("slot_kcal")))
    return slots.withColumns({
        "band_lo": F.lit(BAND_LOW) * F.col("slot_kcal"),
        "band_hi": hi.otherwise(F.lit(BAND_HIGH) * F.col("slot_kcal")),
    })


def profile_slots(requests_keyed: DataFrame) -> DataFrame:
    """Slots of each distinct planning profile (requests reduced first)."""
    return expand_slots(requests_keyed.select(*PROFILE_KEY).distinct())


# --------------------------------------------------------------------------- eligibility

def _literal_lists(rules: dict) -> Column:
    return F.create_map(*[x for k, v in rules.items()
                          for x in (F.lit(k), F.array(*[F.lit(i) for i in v]))])


def diet_allows(diet_rule: Column, category: Column) -> Column:
    """Listed diets keep their categories (a null category fails); others keep all."""
    listed = F.element_at(_literal_lists(DIET_CATEGORIES), diet_rule)
    return F.when(diet_rule == F.lit(UNRESTRICTED), F.lit(True)).otherwise(
        F.coalesce(F.array_contains(listed, category), F.lit(False)))


def allergy_allows(allergy_rule: Column, category: Column) -> Column:
    """Listed allergies drop their categories; a null category is never dropped."""
    listed = F.element_at(_literal_lists(ALLERGEN_CATEGORIES), allergy_rule)
    return F.when(allergy_rule == F.lit(UNRESTRICTED), F.lit(True)).otherwise(
        F.coalesce(~F.array_contains(listed, category), F.lit(True)))


def eligible_foods(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows replicated per rule pair they are allowed under.

    The fan-out is fixed: at most 6 diet rules x 5 allergy rules per food.
    """
    diet_rules = [UNRESTRICTED] + list(DIET_CATEGORIES)
    allergy_rules = [UNRESTRICTED] + list(ALLERGEN_CATEGORIES)
    out = (catalogue
           .select("fdc_id", "food_category_id", "nutrient_density_score", *MACROS)
           .withColumn("diet_rule", F.explode(F.array(*[F.lit(d) for d in diet_rules])))
           .where(diet_allows(F.col("diet_rule"), F.col("food_category_id")))
           .withColumn("allergy_rule", F.explode(F.array(*[F.lit(a) for a in allergy_rules])))
           .where(allergy_allows(F.col("allergy_rule"), F.col("food_category_id"))))
    return out


def eligible_counts(catalogue: DataFrame) -> DataFrame:
    """Foods per known (diet, allergy) pair, 30 rows, zeros included."""
    spark = catalogue.sparkSession
    pairs = spark.createDataFrame([(d, a) for d in KNOWN_DIETS for a in KNOWN_ALLERGIES],
                                  "diet_type string, food_allergy string")
    pairs = with_plan_key(pairs.withColumns({"meals_per_day": F.lit(3), "snacks_per_day": F.lit(1)}))
    counts = eligible_foods(catalogue).groupBy(*RULE).agg(F.count(F.lit(1)).alias("foods"))
    return (pairs.join(F.broadcast(counts), RULE, "left")
            .select("diet_type", "food_allergy",
                    F.coalesce(F.col("foods"), F.lit(0)).cast("long").alias("foods")))


# --------------------------------------------------------------------------- candidates

def _top_per(df: DataFrame, keys: list[str], k: int, name: str = "_r") -> DataFrame:
    """Top k rows per key by (score desc, fdc_id asc). Spark plans a group limit
    before the shuffle, so a key holding many rows is cut down map-side."""
    order = [F.col("nutrient_density_score").desc(), F.col("fdc_id").asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def _in_band(df: DataFrame) -> DataFrame:
    return df.where((F.col("energy_kcal") >= F.col("band_lo"))
                    & (F.col("energy_kcal") <= F.col("band_hi")))


def dyadic_cover(bands: DataFrame, levels: int, width: float) -> DataFrame:
    """Canonical cover of each band's inner bins by (level, bin) pairs.

    Level-0 bins are `width` kcal wide and level j bins 2^j times wider. The bins
    strictly between the two edge bins are covered by maximal aligned blocks:
    at most two per level below the top, plus every top-level block inside.
    """
    b_lo = F.floor(F.col("band_lo") / F.lit(width))
    b_hi = F.floor(F.col("band_hi") / F.lit(width))
    size = F.pow(F.lit(2.0), F.col("level"))
    per_level = bands.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    per_level = per_level.withColumns({
        "_f": F.ceil((b_lo + 1) / size).cast("long"),
        "_l": (F.floor(b_hi / size) - 1).cast("long"),
        "_pf": F.ceil((b_lo + 1) / (size * 2)).cast("long"),
        "_pl": (F.floor(b_hi / (size * 2)) - 1).cast("long"),
    })
    top = F.col("level") == levels - 1
    cand = F.when(top & (F.col("_f") <= F.col("_l")), F.sequence("_f", "_l")) \
        .when(top, F.array().cast("array<long>")) \
        .otherwise(F.array(F.col("_f"), F.col("_f") + 1, F.col("_l") - 1, F.col("_l")))
    keep = F.filter(cand, lambda c: (c >= F.col("_f")) & (c <= F.col("_l")) & (
        top | ~((F.floor(c / 2) >= F.col("_pf")) & (F.floor(c / 2) <= F.col("_pl")))))
    return (per_level.select(*BAND, "level", F.explode(F.array_distinct(keep)).alias("bin"))
            .withColumn("level", F.col("level").cast("int")))


def _matched_schema(bands: DataFrame, eligible: DataFrame, cols: list[str]) -> StructType:
    fields = [bands.schema[c] for c in BAND] + [eligible.schema[c] for c in cols]
    return StructType(fields + [StructField("candidate_rank", IntegerType()),
                                StructField("_settled", BooleanType())])


def _best_foods(eligible: DataFrame, most: int) -> DataFrame:
    """About the `most` densest foods of each rule pair, or all where there are fewer.

    A sketch of the scores gives each pair a threshold, and the foods above it are
    the first of its ranking without any sort. Foods tied at the threshold stay out.
    """
    shares = [2 ** (-i / 4) for i in range(1, 101)]
    sketch = eligible.groupBy(*RULE).agg(F.count("*").alias("_size"), F.percentile_approx(
        "nutrient_density_score", F.array(*[F.lit(1 - s) for s in shares]), 100_000).alias("_scores"))
    small_enough = F.array_position(F.transform(
        F.array(*[F.lit(s) for s in shares]), lambda s: s * F.col("_size") <= most), True)
    cut = sketch.select(*RULE, "_size", F.get("_scores", small_enough - 1).alias("_cut"))
    return eligible.join(F.broadcast(cut), RULE).where(
        (F.col("_size") <= most) | (F.col("nutrient_density_score") > F.col("_cut"))).drop("_size", "_cut")


def _head_matcher(shared, k: int, cols: list[str]):
    """Per band: the first k head entries inside the band, in rank order.

    A band is settled when k entries match, or when its rule pair has no more
    eligible foods than the head holds. An unsettled band yields one marker row
    with null candidate fields so the exact second pass can pick it up.
    """
    def match(batches):
        heads = shared.value
        for pdf in batches:
            parts = []
            groups = ((key, grp.iloc[i:i + MATCHED_AT_ONCE]) for key, grp in pdf.groupby(RULE, sort=False)
                      for i in range(0, len(grp), MATCHED_AT_ONCE))
            for key, grp in groups:
                size, arrays = heads.get(key, (0, None))
                lo = grp["band_lo"].to_numpy()[:, None]
                hi = grp["band_hi"].to_numpy()[:, None]
                if arrays is None:
                    mask = np.zeros((len(grp), 0), dtype=bool)
                else:
                    kcal = arrays["energy_kcal"][None, :]
                    mask = (kcal >= lo) & (kcal <= hi)
                rank = np.cumsum(mask, axis=1, dtype=np.int32)
                settled = (rank[:, -1] >= k if rank.shape[1] else np.zeros(len(grp), bool)) \
                    | (size == mask.shape[1])
                rows, pos = np.nonzero(mask & (rank <= k) & settled[:, None])
                found = pd.DataFrame({c: grp[c].to_numpy()[rows] for c in BAND})
                for c in cols:
                    found[c] = arrays[c][pos] if arrays is not None else []
                found["candidate_rank"] = rank[rows, pos] if len(rows) else []
                found["_settled"] = True
                # one marker row per band that found nothing or needs the second pass
                empty = np.ones(len(grp), dtype=bool)
                empty[rows] = False
                markers = pd.DataFrame({c: grp[c].to_numpy()[empty] for c in BAND})
                for c in cols:
                    markers[c] = None
                markers["candidate_rank"] = None
                markers["_settled"] = settled[empty]
                parts += [found, markers]
            frame = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
                columns=BAND + cols + ["candidate_rank", "_settled"])
            frame["fdc_id"] = frame["fdc_id"].astype("Int64")
            frame["candidate_rank"] = frame["candidate_rank"].astype("Int32")
            for c in cols[1:]:
                frame[c] = frame[c].astype("float64")
            frame["_settled"] = frame["_settled"].astype(bool)
            yield frame[BAND + cols + ["candidate_rank", "_settled"]]
    return match


def band_candidates(eligible: DataFrame, bands: DataFrame, k: int = CANDIDATES_PER_SLOT,
                    screen: int = 50, width: float = 8.0, levels: int = 12) -> DataFrame:
    """Exact top-k eligible foods by density score inside each calorie band.

    First pass: about the `screen * k` best foods of each rule pair (at most 30 x
    screen x k rows, so a safe broadcast) are matched against every band. A band
    that finds k foods there is done, since no other food can outrank them.
    Second pass, for the remaining bands: the band is split into two edge bins
    and a dyadic cover of inner bins; each inner bin contributes its own top k
    and each edge bin its in-band foods (pre-reduced to the top k per distinct
    calorie value, since equal calories are all in or all out). The per-band work
    is bounded by about 2 x levels x k rows, whatever the catalogue size.
    """
    cols = ["fdc_id", "nutrient_density_score", *MACROS]
    # Both inputs feed several branches below; store them once.
    eligible = cut_lineage(eligible.select(*RULE, *cols), "eligible")
    bands = cut_lineage(bands.select(*BAND), "bands")
    # The head of each rule pair is small by construction. It is shipped to every
    # task as rank-ordered arrays, and each band takes its first k in-band entries
    # in one vectorised pass.
    sizes = eligible.groupBy(*RULE).agg(F.count(F.lit(1)).alias("_size"))
    head = _best_foods(eligible, screen * k).toPandas().sort_values(
        ["nutrient_density_score", "fdc_id"], ascending=[False, True])
    heads = {key: {c: g[c].to_numpy() for c in cols}
             for key, g in head.groupby(RULE, sort=False)}
    counts = {(r[0], r[1]): r[2] for r in sizes.collect()}
    shared = bands.sparkSession.sparkContext.broadcast(
        {key: (n, heads.get(key)) for key, n in counts.items()})
    matched = cut_lineage(bands.mapInPandas(_head_matcher(shared, k, cols),
                                            _matched_schema(bands, eligible, cols)), "matched")
    first_pass = matched.where(F.col("fdc_id").isNotNull()).select(
        *BAND, *cols, "candidate_rank")
    open_bands = matched.where(~F.col("_settled")).select(*BAND)
    if open_bands.limit(1).count() == 0:
        return first_pass

    binned = eligible.select(*RULE, *cols).withColumn(
        "_bin0", F.floor(F.col("energy_kcal") / F.lit(width)).cast("long"))
    per_level = (binned
                 .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
                 .withColumn("bin", F.floor(F.col("energy_kcal")
                                            / (F.lit(width) * F.pow(F.lit(2.0), F.col("level"))))
                             .cast("long")))
    level_tops = _top_per(per_level, RULE + ["level", "bin"], k).drop("_r", "_bin0")
    value_tops = _top_per(binned, RULE + ["_bin0", "energy_kcal"], k).drop("_r")

    inner_keys = dyadic_cover(open_bands, levels, width)
    inner = inner_keys.join(level_tops, RULE + ["level", "bin"]).select(*BAND, *cols)
    edge_keys = open_bands.select(*BAND, F.explode(F.array_distinct(F.array(
        F.floor(F.col("band_lo") / F.lit(width)).cast("long"),
        F.floor(F.col("band_hi") / F.lit(width)).cast("long")))).alias("_bin0"))
    edges = _in_band(edge_keys.join(value_tops, RULE + ["_bin0"])).select(*BAND, *cols)
    second_pass = inner.unionByName(edges)

    ranked = _top_per(second_pass, BAND, k, "candidate_rank")
    ranked = ranked.withColumn("candidate_rank", F.col("candidate_rank").cast("int"))
    return first_pass.unionByName(ranked.select(*first_pass.columns))


POOL_FIELDS = ["candidate_rank", "fdc_id", "nutrient_density_score", *MACROS]
POOL_ITEM = StructType([StructField("candidate_rank", IntegerType()), StructField("fdc_id", LongType()),
                        *[StructField(c, DoubleType()) for c in POOL_FIELDS[2:]]])


def with_pools(slots: DataFrame, catalogue: DataFrame, k: int = CANDIDATES_PER_SLOT,
               most_shared: int = MOST_SHARED_FOODS) -> DataFrame:
    """`slots` with their candidates, best first, as an array in `pool`; slots without any leave.

    Candidates are looked up where the slot is. Only a catalogue with more than
    `most_shared` foods that some slot can want needs joins.
    """
    shared = shared_foods(catalogue, k, most_shared)
    if shared is None:
        found = band_candidates(eligible_foods(catalogue), slots.select(*BAND).distinct(), k)
        return slots.join(found.groupBy(*BAND).agg(
            F.sort_array(F.collect_list(F.struct(*POOL_FIELDS))).alias("pool")), BAND)
    places = [slots.columns.index(c) for c in BAND]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        foods = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, SLOTS_AT_ONCE):
                part = batch.slice(start, SLOTS_AT_ONCE)
                found = [foods.candidates((diet, allergy), low, high) for diet, allergy, low, high in zip(
                    *(part.column(i).to_pylist() for i in places))]
                sizes = [len(f) for f in found]
                at = np.concatenate(found)
                ranks = np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in sizes])
                values = [ranks, foods.fdc[at], *(pa.array(v[at], from_pandas=True) for v in (foods.scores, *foods.macros))]
                items = pa.StructArray.from_arrays([pa.array(v) for v in values], POOL_FIELDS)
                pools = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), items)
                yield pa.RecordBatch.from_arrays([*part.columns, pools], [*part.schema.names, "pool"])

    wanted = slots.dropna(subset=BAND).repartition(_solving_tasks(slots.sparkSession))
    schema = StructType([*slots.schema.fields, StructField("pool", ArrayType(POOL_ITEM))])
    return wanted.mapInArrow(look_up, schema).where(F.size("pool") > 0)


def slot_pools(slots: DataFrame, catalogue: DataFrame, k: int = CANDIDATES_PER_SLOT) -> DataFrame:
    """Candidate rows for every slot: slot columns plus ranked foods."""
    return with_pools(slots, catalogue, k).select(*slots.columns, F.inline("pool"))


def band_counts(slots: DataFrame, catalogue: DataFrame, width: float = 1.0) -> DataFrame:
    """Number of eligible foods inside each slot's band (zero included).

    Calorie values and band ends are put in one order, cut into bins of `width`, and the
    foods before every end are counted in it. A band holds the foods before its upper
    end less those before its lower one, so the work grows with foods and bands, not
    with the bands that hold a food.
    """
    bands = slots.select(*BAND).distinct()
    values = eligible_foods(catalogue).where("energy_kcal is not null").groupBy(
        *RULE, F.col("energy_kcal").alias("at"), F.lit(1).alias("turn")).agg(F.count("*").alias("n"))
    # Foods at either end are inside: of equal values, lower ends come first and upper ends last.
    ends = F.explode(F.array(F.struct(F.col("band_lo").alias("at"), F.lit(0).alias("turn")),
                             F.struct(F.col("band_hi").alias("at"), F.lit(2).alias("turn"))))
    points = values.unionByName(bands.select(*RULE, ends.alias("end")).select(*RULE, "end.*").distinct().withColumn(
        "n", F.lit(0))).withColumn("bin", F.floor(F.col("at") / F.lit(width)))
    points = cut_lineage(points, "band-points")
    # Tables of foods or bands are far larger in memory than their files suggest, so none is broadcast.
    earlier = Window.partitionBy(*RULE).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = points.groupBy(*RULE, "bin").agg(F.sum("n").alias("n")).select(
        *RULE, "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("below"))
    inside = F.sum("n").over(Window.partitionBy(*RULE, "bin").orderBy("at", "turn"))
    before = (points.withColumn("inside", inside).where("turn != 1").join(bins.hint("merge"), [*RULE, "bin"])
              .select(*RULE, "at", "turn", (F.col("inside") + F.col("below")).alias("before")))
    side = lambda turn, end: before.where(F.col("turn") == turn).select(
        *RULE, F.col("at").alias(end), F.col("before").alias(f"before_{end}")).hint("merge")
    counts = bands.join(side(0, "band_lo"), [*RULE, "band_lo"]).join(side(2, "band_hi"), [*RULE, "band_hi"]).select(
        *BAND, F.greatest(F.lit(0), F.col("before_band_hi") - F.col("before_band_lo")).alias("n_in_band"))
    return slots.join(counts.hint("merge"), BAND, "left").withColumn(
        "n_in_band", F.coalesce(F.col("n_in_band"), F.lit(0)).cast("long"))


# --------------------------------------------------------------------------- selection

_PICK_FIELDS = [
    StructField("slot_order", IntegerType()),
    StructField("slot", StringType()),
    StructField("item_order", IntegerType()),
    StructField("candidate_rank", IntegerType()),
    StructField("fdc_id", LongType()),
    StructField("penalty", DoubleType()),
]


def _key_fields(df: DataFrame) -> list[StructField]:
    return [df.schema[c] for c in PROFILE_KEY]


def _solver(exclude_used: bool):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((pdf["candidate_rank"].to_numpy(), pdf["slot_order"].to_numpy()))
        slot_order = pdf["slot_order"].to_numpy()[order]
        ranks = pdf["candidate_rank"].to_numpy()[order]
        fdc = pdf["fdc_id"].to_numpy()[order]
        X = np.stack([pdf[m].to_numpy(dtype=np.float64)[order] for m in MACROS])
        slot_names = pdf["slot"].to_numpy()[order]
        info_cols = {c: pdf[c].to_numpy()[order] for c in ["n_foods", *SLOT_TARGETS]}
        cuts = np.flatnonzero(np.diff(slot_order)) + 1
        bounds = zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(order)]]))
        slots = []
        for a, b in bounds:
            info = {c: v[a] for c, v in info_cols.items()}
            info["slot_order"], info["slot"] = int(slot_order[a]), slot_names[a]
            slots.append((info, fdc[a:b], ranks[a:b], X[:, a:b]))
        key = {c: pdf[c].iloc[0] for c in PROFILE_KEY}
        rows = []
        by_order = {info["slot_order"]: (f, r) for info, f, r, _ in slots}
        for info, chosen, pen in plan_day(slots, exclude_used):
            s_fdc, s_ranks = by_order[info["slot_order"]]
            for item, c in enumerate(sorted(chosen, key=lambda x: s_ranks[x]), 1):
                rows.append((*[key[c2] for c2 in PROFILE_KEY], info["slot_order"], info["slot"],
                             item, int(s_ranks[c]), int(s_fdc[c]), float(pen)))
        cols = PROFILE_KEY + [f.name for f in _PICK_FIELDS]
        return pd.DataFrame(rows, columns=cols)

    return solve


def choose_sets(pools: DataFrame, exclude_used: bool = True, per_bucket: int = 16,
                ) -> DataFrame:
    """Best food set per profile slot, one row per chosen food.

    Each profile's pools (slots x at most 150 rows) form one group; with
    `exclude_used` the slots are chosen in order and never reuse a food.
    """
    cols = PROFILE_KEY + ["slot_order", "slot", "n_foods", *SLOT_TARGETS,
                          "candidate_rank", "fdc_id", *MACROS]
    schema = StructType(_key_fields(pools) + _PICK_FIELDS)
    data = pools.select(*cols).withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in MACROS})
    # Profiles are distinct here, so hashing them into buckets of about
    # `per_bucket` profiles gives groups of bounded size with no hot bucket, and
    # saves the per-group overhead of one Python call per profile.
    spark = pools.sparkSession
    n_profiles = pools.select(*PROFILE_KEY).distinct().count()
    buckets = max(1, n_profiles // per_bucket)
    data = data.withColumn("_bucket", F.pmod(F.xxhash64(*PROFILE_KEY), F.lit(buckets)))
    # The search is CPU-bound on small inputs, so spread buckets over a fixed
    # number of partitions instead of letting adaptive execution merge them by
    # bytes; the grouping below reuses this partitioning.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = data.repartition(max(n, spark.sparkContext.defaultParallelism), "_bucket")
    solve = _solver(exclude_used)

    def solve_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [solve(g) for _, g in pdf.groupby(PROFILE_KEY, sort=False)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
            columns=[f.name for f in schema.fields])

    return data.groupBy("_bucket").applyInPandas(solve_bucket, schema)


def _rule_pairs() -> list[tuple[str, str]]:
    return [(d, a) for d in [UNRESTRICTED, *DIET_CATEGORIES] for a in [UNRESTRICTED, *ALLERGEN_CATEGORIES]]


def _wanted(foods: pd.DataFrame, k: int) -> pd.DataFrame:
    """The foods, in rank order, that can be among the best `k` of a band for some rule pair."""
    foods = foods.sort_values(["nutrient_density_score", "fdc_id"], ascending=[False, True])
    kcal, allowed = foods["energy_kcal"].to_numpy(np.float64), foods["allowed"].to_numpy()
    wanted = np.zeros(len(foods), bool)
    for i in range(len(_rule_pairs())):
        own = np.flatnonzero((allowed >> i) & 1)
        wanted[own[reachable(kcal[own], k, BAND_SPREAD)]] = True
    return foods[wanted]


class SharedFoods:
    """Foods in rank order, with an index per rule pair that is built when first asked for."""

    def __init__(self, foods: pd.DataFrame, k: int):
        self.fdc, self.allowed = foods["fdc_id"].to_numpy(np.int64), foods["allowed"].to_numpy()
        self.scores = foods["nutrient_density_score"].to_numpy(np.float64)
        self.macros = foods[MACROS].to_numpy(np.float64).T
        self.k = k
        self.indexes: dict[tuple[str, str], tuple[np.ndarray, RangeIndex]] = {}

    def candidates(self, rule: tuple[str, str], low: float, high: float) -> np.ndarray:
        """Places of the best foods in a calorie band, best first."""
        if rule not in self.indexes:
            own = np.flatnonzero((self.allowed >> _rule_pairs().index(rule)) & 1)
            self.indexes[rule] = own, RangeIndex(self.macros[0, own], self.k)
        own, index = self.indexes[rule]
        return own[index.top(low, high)]


def shared_foods(catalogue: DataFrame, k: int, most_shared: int = MOST_SHARED_FOODS) -> Broadcast | None:
    """The `SharedFoods` that slots can want, for every task; None where there are more than `most_shared`.

    Every part of the catalogue is screened where it is, so what is left hardly grows with it.
    """
    allowed = F.lit(0)
    for i, (diet, allergy) in enumerate(_rule_pairs()):
        fits = (diet_allows(F.lit(diet), F.col("food_category_id"))
                & allergy_allows(F.lit(allergy), F.col("food_category_id")))
        allowed = allowed.bitwiseOR(F.when(fits, F.lit(1 << i)).otherwise(F.lit(0)))
    foods = catalogue.select("fdc_id", "nutrient_density_score", *MACROS, allowed.alias("allowed"))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= SCREENED_AT_ONCE + len(held[0]):
                held = [_wanted(pd.concat(held), k)]
                size = len(held[0])
        if held:
            yield _wanted(pd.concat(held), k)

    wanted = cut_lineage(foods.mapInPandas(screen, foods.schema), "wanted-foods")
    if wanted.count() > most_shared:
        return None
    return catalogue.sparkSession.sparkContext.broadcast(SharedFoods(_wanted(wanted.toPandas(), k), k))


def _solving_tasks(spark: SparkSession) -> int:
    """Looking up and solving take CPU time, not bytes, so slots and days go to a fixed number of tasks."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _solved(days: pa.RecordBatch, foods: SharedFoods, exclude_used: bool) -> pa.RecordBatch:
    """The chosen foods of each of `days`, which holds `PROFILE_KEY` and the day's slots."""
    places, picks = [], []
    diets, allergies, wanted = (days.column(c).to_pylist() for c in (*RULE, "slots"))
    for place, (*rule, slots) in enumerate(zip(diets, allergies, wanted)):
        pools = []
        for info in slots:
            found = foods.candidates(tuple(rule), info["band_lo"], info["band_hi"])
            pools.append((info, foods.fdc[found], np.arange(1, len(found) + 1), np.nan_to_num(foods.macros[:, found])))
        ids = {info["slot_order"]: fdc for info, fdc, _, _ in pools}
        for info, chosen, pen in plan_day(pools, exclude_used):
            for item, at in enumerate(sorted(chosen), 1):
                places.append(place)
                picks.append((info["slot_order"], info["slot"], item, int(at) + 1, int(ids[info["slot_order"]][at]), pen))
    keys = [days.column(c).take(pa.array(places, pa.int64())) for c in PROFILE_KEY]
    types = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
    columns = list(zip(*picks)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns, types)],
                                      PROFILE_KEY + [f.name for f in _PICK_FIELDS])


def solved_parts(batches: Iterator[pa.RecordBatch], foods: SharedFoods, exclude_used: bool) -> Iterator[pa.RecordBatch]:
    """The foods of a few days at a time, so a task's memory does not grow with its days."""
    for batch in batches:
        for start in range(0, batch.num_rows, DAYS_AT_ONCE):
            yield _solved(batch.slice(start, DAYS_AT_ONCE), foods, exclude_used)


def solve_days(slots: DataFrame, catalogue: DataFrame, k: int = CANDIDATES_PER_SLOT,
               most_shared: int = MOST_SHARED_FOODS, exclude_used: bool = True) -> DataFrame:
    """Best food sets of every profile's day; one row per chosen food.

    With `exclude_used`, no food is used twice in a day. Each task looks a slot's
    candidates up in an index and solves the day at once, so no candidate is stored
    or moved. Only a catalogue with more than `most_shared` foods that some slot can
    want needs joins.
    """
    shared = shared_foods(catalogue, k, most_shared)
    if shared is None:
        found = band_candidates(eligible_foods(catalogue), slots.select(*BAND).distinct(), k)
        return choose_sets(cut_lineage(slots.join(found, BAND), "slot-pools"), exclude_used)
    schema = StructType(_key_fields(slots) + _PICK_FIELDS)
    slot = ["slot_order", "slot", "n_foods", *SLOT_TARGETS, "band_lo", "band_hi"]
    days = (slots.dropna(subset=PROFILE_KEY).repartition(_solving_tasks(slots.sparkSession), *PROFILE_KEY).groupBy(*PROFILE_KEY)
            .agg(F.sort_array(F.collect_list(F.struct(*slot))).alias("slots")))

    return days.select(*PROFILE_KEY, "slots").mapInArrow(
        lambda batches: solved_parts(batches, shared.value, exclude_used), schema)


def greedy_sets(pools: DataFrame) -> DataFrame:
    """Walk each pool in rank order, taking foods that keep kcal <= 1.15 x target.

    `pools` has a row per candidate or, from `with_pools`, a row per slot. Pools hold at
    most 150 foods, so the walk is an `aggregate` over a sorted array.
    """
    item = "struct<candidate_rank:int,fdc_id:bigint,energy_kcal:double>"
    fields = lambda c: F.struct(c("candidate_rank").alias("candidate_rank"), c("fdc_id").alias("fdc_id"),
                                F.coalesce(c("energy_kcal"), F.lit(0.0)).alias("energy_kcal"))
    slot = [*PROFILE_KEY, "slot_order", "slot", "n_foods", "slot_kcal"]
    grouped = (pools.select(*slot, F.transform("pool", lambda x: fields(x.getField)).alias("_pool"))
               if "pool" in pools.columns else
               pools.groupBy(*slot).agg(F.sort_array(F.collect_list(fields(F.col))).alias("_pool")))
    init = F.struct(F.array().cast(f"array<{item}>").alias("taken"), F.lit(0.0).alias("total"))

    def step(acc, x):
        fits = ((F.size(acc["taken"]) < F.col("n_foods"))
                & (acc["total"] + x["energy_kcal"] <= F.lit(1.15) * F.col("slot_kcal")))
        return F.when(fits, F.struct(F.concat(acc["taken"], F.array(x)).alias("taken"),
                                     (acc["total"] + x["energy_kcal"]).alias("total"))
                      ).otherwise(acc)

    walked = grouped.withColumn("_taken", F.aggregate("_pool", init, step)["taken"])
    walked = walked.withColumn("_taken", F.when(F.size("_taken") == 0,
                                                F.slice("_pool", 1, 1)).otherwise(F.col("_taken")))
    out = walked.select(*PROFILE_KEY, "slot_order", "slot",
                        F.posexplode("_taken").alias("pick_order", "_t"))
    return out.select(*PROFILE_KEY, "slot_order", "slot",
                      (F.col("pick_order") + 1).cast("int").alias("pick_order"),
                      F.col("_t.fdc_id").alias("fdc_id"),
                      F.lit("greedy_fallback").alias("method"))


# --------------------------------------------------------------------------- days

def day_names(day_index: Column) -> Column:
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.element_at(names, (day_index % F.lit(len(DAY_NAMES))) + 1)


def expand_days(per_request: DataFrame) -> DataFrame:
    """Repeat each request's rows over its days, with date and weekday name."""
    days = F.when(F.col("n_days") >= 1, F.sequence(F.lit(0), F.col("n_days") - 1)) \
        .otherwise(F.array().cast("array<int>"))
    out = per_request.withColumn("day_index", F.explode(days))
    return out.withColumns({
        "date": F.date_add(F.col("plan_start"), F.col("day_index")),
        "day_name": day_names(F.col("day_index")),
    })
