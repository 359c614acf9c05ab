"""Size-aware Jaccard join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact (up to 64-bit hash collisions) and works in steps
that each cut the data before anything is paired:

1. Documents with equal sets form one class and count once from then on.
2. A set can only have a partner if enough of its shingles occur in another
   set.  Looking up the smallest hashes of each set, a little over the part in
   which two similar sets may differ, rules out most classes.
3. For the rest, shingles are put in order of frequency.  Similar sets must
   share some of their rarest shingles.  *Small* sets enumerate the pairs of
   their rarest shingles and meet on equal pairs; *large* sets are found by
   scanning inverted lists of single shingles.  The boundary between small and
   large is where the estimated cost of both together is lowest.
4. The sets of one inverted list are compared with one hub each, and linked
   ones merge into components; after that only pairs that lie in different
   components are compared.  A group of near copies so costs about as many
   comparisons as it has members, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanmetrics.llm import arrow_text
from urbanmetrics.llm.components import connected_components
from urbanmetrics.llm.storage import free_names, materialise
from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.session import ship_package

#: Share of a set, in percent, looked up beyond the part in which partners may differ.
SPARE_PERCENT = 10
#: Stands in place of a class for shingles that a batch has found in several classes.
KNOWN = -(1 << 63)


def _needed(n, percent: int):
    """Fewest shingles that a set of ``n`` shares with any partner."""
    return -(-percent * n // 100)


def _spare(n):
    return np.minimum(-(-SPARE_PERCENT * n // 100), n)


def _fingerprint(values: np.ndarray) -> int:
    both = np.array([values.sum(dtype=np.uint64), np.bitwise_xor.reduce(values)], np.uint64)
    mixed = arrow_text.mix(both + np.uint64(len(values)))
    return int((mixed[0] ^ (mixed[1] << np.uint64(1))).astype(np.int64))


def _sketch_batches(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in arrow_text.slices(batch, "text")
                    for s in arrow_text.shingle_sets(part.column("text"), width)]
            sizes = np.array([len(s) for s in sets], np.int64)
            codes = np.array([_fingerprint(s) if len(s) else 0 for s in sets], np.int64)
            looked = np.minimum(sizes - _needed(sizes, percent) + _spare(sizes), sizes)
            keys = np.concatenate([s[:n] for s, n in zip(sets, looked.tolist())] or [np.zeros(0, np.uint64)])
            owner = np.repeat(np.arange(len(sets)), looked)
            # Sets that share a shingle within this batch are counted here, and the shingle goes on once.
            order = np.argsort(keys, kind="stable")
            ranked, members = keys[order], codes[owner[order]]
            opens = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][:len(ranked)])
            if len(opens):
                shared = np.minimum.reduceat(members, opens) != np.maximum.reduceat(members, opens)
                runs = np.diff(np.r_[opens, len(ranked)])
                inside = np.repeat(shared, runs)
                counted = np.bincount(owner[order[inside]], minlength=len(sets))
                alone = order[opens[~shared]]
                known = ranked[opens[shared]]
            else:
                counted, alone, known = np.zeros(len(sets), np.int64), order, ranked
            alone = np.sort(alone)
            ends = np.searchsorted(owner[alone], np.arange(len(sets) + 1))
            lists = pa.ListArray.from_arrays(
                pa.array(np.r_[ends, ends[-1] + len(known)].astype(np.int32)),
                pa.array(np.concatenate([keys[alone], known]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("doc_id"), pa.nulls(1, batch.column("doc_id").type)]),
                pa.concat_arrays([batch.column("row_key"), pa.nulls(1, pa.int64())]),
                pa.array(np.r_[sizes, -1]), pa.array(np.r_[codes, KNOWN]), pa.array(np.r_[counted, 0]), lists,
            ], names=["doc_id", "row_key", "n_shingles", "class_id", "n_shared", "lookups"])
    return run


def _set_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                sets = arrow_text.shingle_sets(part.column("text"), width)
                same = [i for i, (s, code) in enumerate(zip(sets, part.column("class_id").to_pylist()))
                        if len(s) and _fingerprint(s) == code]
                kept = [sets[i] for i in same]
                ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
                values = np.concatenate(kept) if kept else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("class_id").take(pa.array(same, pa.int64())),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))],
                    names=["class_id", "shingles"])
    return run


def _similar_sets(rows: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """The shingle sets of the classes that may have a partner."""
    # Batches pass a shingle on once each, so the rows of one shingle are few and fit a window.
    keys = sketches.select("class_id", F.explode("lookups").alias("shingle"))
    of_shingle = Window.partitionBy("shingle")
    elsewhere = (keys.withColumn("low", F.min("class_id").over(of_shingle))
                 .withColumn("high", F.max("class_id").over(of_shingle))
                 .where((F.col("low") != F.col("high")) & (F.col("class_id") != KNOWN)))
    counts = (elsewhere.select("class_id", F.lit(1).alias("n"))
              .union(sketches.where("n_shared > 0").select("class_id", F.col("n_shared").cast("int")))
              .groupBy("class_id").agg(F.sum("n").alias("n_shared")))
    classes = sketches.where("n_shingles > 0").groupBy("class_id").agg(
        F.min(F.struct("doc_id", "row_key")).alias("first"), F.first("n_shingles").alias("n"))
    enough = F.ceil(F.ceil(F.col("n") * percent / 100) * SPARE_PERCENT / 100)
    picked = classes.join(counts, "class_id").where(F.col("n_shared") >= enough).select("class_id", "first.row_key")
    found = rows.join(picked, "row_key").dropDuplicates(["row_key"]).select("class_id", "text")
    return found.mapInArrow(_set_batches(width), "class_id long, shingles array<long>")


def _ranked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Per class its shared shingles, rarest first; classes with too few of them are left out."""
    flat = sets.select("class_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = materialise(flat.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1"), "shingle-counts")
    ranked = flat.join(often, "shingle").groupBy("class_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("often", "shingle"))).alias("ranked"))
    return ranked.where((F.size("ranked") * 100 >= F.col("n") * percent))


def _boundary(ranked: DataFrame) -> int:
    """The set size from which scanning lists is cheaper than enumerating pairs."""
    size = F.floor(F.log("n") / F.log(F.lit(1.25)))
    pairs = F.col("n_rare") * (F.col("n_rare") + 1) / 2
    scan = F.col("n_rare") * 2  # a row in the list and a comparison with the list's hub
    costs = (ranked.groupBy(size.alias("size")).agg(F.sum(pairs).alias("pairs"), F.sum(scan).alias("scan"))
             .orderBy("size").collect())  # one row for each power of 1.25
    best = min(range(len(costs) + 1), default=0, key=lambda k: sum(r["pairs"] for r in costs[:k]) + sum(
        r["scan"] for r in costs[max(k - 1, 0):]))
    return int(1.25 ** costs[best]["size"]) if best < len(costs) else 1 << 62


def _postings(ranked: DataFrame, percent: int) -> DataFrame:
    """One row for each class and key on which similar classes are sure to meet."""
    needed = F.ceil(F.col("n") * percent / 100)
    ranked = (ranked.withColumn("n_common", F.size("ranked"))
              .withColumn("n_rare", (F.col("n_common") - needed + 1).cast("int")))
    boundary = _boundary(ranked)
    small, fringe = F.col("n") < boundary, F.col("n") < -(-boundary * percent // 100)
    codes = F.transform("ranked", lambda x: x["shingle"])
    longer = F.slice(codes, F.lit(1), F.col("n_rare") + 1)
    pairs = F.flatten(F.transform(longer, lambda x, i: F.transform(
        F.slice(longer, i + 2, F.size(longer)), lambda y: F.xxhash64(x, y))))
    singles = F.slice(codes, F.lit(1), F.col("n_rare"))
    none = F.array().cast("array<long>")
    return ranked.select("class_id", "n", "n_common", F.explode(F.concat(
        F.when(small, pairs).otherwise(none), F.when(~fringe, singles).otherwise(none))).alias("code"))


def _reaches(common, sizes, percent: int):
    """Whether sets of ``sizes`` elements together are similar with ``common`` ones in both."""
    return common * (100 + percent) >= sizes * percent


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with the exact number of shingles in both sets and the sum of their sizes."""
    left = sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
        (F.size("of_a") + F.size("of_b")).alias("sizes"))


def _links(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every component of the similarity graph.

    The hub of a list is the set with the largest share of common shingles,
    which a group's original has.  Two other members ``x`` and ``y`` share at
    most what both share with the hub, plus what both have in common with any
    set outside it; most pairs that the hub leaves apart fail this bound.
    """
    member = F.struct((F.col("n_common") * 1000 / F.col("n")).cast("int").alias("share"), "n_common", "class_id", "n")
    hubs = postings.groupBy("code").agg(F.max(member).alias("hub"), F.count("*").alias("size")).where("size > 1")
    hubs = materialise(hubs.select("code", F.col("hub.class_id").alias("hub"), F.col("hub.n").alias("hub_n"),
                                   F.col("hub.n_common").alias("hub_common")), "hubs")
    members = materialise(postings.join(hubs, "code").where("class_id <> hub").drop("code").distinct(), "hub-members")
    near = members.where(_reaches(F.least("n_common", "hub_common"), F.col("n") + F.col("hub_n"), percent))
    compared = materialise(_overlaps(near.select(F.col("class_id").alias("a"), F.col("hub").alias("b")), sets),
                           "hub-overlaps")
    links = compared.where(_reaches(F.col("common"), F.col("sizes"), percent)).select("a", "b")
    roots = materialise(connected_components(links), "hub-components")
    placed = (members.join(compared.select(F.col("a").alias("class_id"), F.col("b").alias("hub"), "common"),
                           ["class_id", "hub"], "left")
              .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
              .select("hub", "class_id", "n", F.coalesce("root", "class_id").alias("root"),
                      F.coalesce("common", F.lit(0)).alias("inside"),
                      F.when(F.col("common").isNull(), F.col("n_common")).otherwise(F.col("n_common") - F.col("common"))
                      .alias("outside"), F.col("common").isNotNull().alias("known"), "n_common"))
    split = materialise(placed.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                        .where("low <> high").select("hub"), "split-groups")
    apart = materialise(placed.join(split, "hub"), "open-members")
    x, y = apart.alias("x"), apart.alias("y")
    bound = F.when(F.expr("x.known and y.known"), F.expr("least(x.inside, y.inside) + least(x.outside, y.outside)")) \
        .otherwise(F.expr("least(x.n_common, y.n_common)"))
    across = x.join(y, "hub").where((F.col("x.root") < F.col("y.root")) & _reaches(bound, F.expr("x.n + y.n"), percent)) \
        .select(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b")).distinct()
    found = _overlaps(across, sets).where(_reaches(F.col("common"), F.col("sizes"), percent)).select("a", "b")
    return links.union(found)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                          min_percent: int = 80) -> DataFrame:
    """Each document's shingle count and the smallest id among all documents it is linked with.

    Args:
        width: words in a shingle; words are runs of anything but ASCII white
            space, with A-Z lower-cased.  A shorter text is one shingle.
        min_percent: least Jaccard similarity of linked documents, in percent.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``,
    ``class_id`` (equal for equal shingle sets) and ``row_key`` (a hash of id and
    text).  Missing and empty texts
    have no shingles and stay alone, with their own id as component.  Rows with
    a missing id take part and get their component's smallest id, or null where
    no id is known.  Repeated ids are separate documents.  Extra columns are
    ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    id_type = dict(rows.dtypes)["doc_id"]
    sketches = materialise(rows.mapInArrow(
        _sketch_batches(width, min_percent),
        f"doc_id {id_type}, row_key long, n_shingles long, class_id long, n_shared long, lookups array<long>"), "sketches")
    sets = materialise(_similar_sets(rows, sketches, width, min_percent), "shingle-sets")
    ranked = materialise(_ranked_sets(sets, min_percent), "ranked-shingles")
    postings = materialise(_postings(ranked, min_percent), "postings")
    roots = connected_components(_links(postings, sets, min_percent))
    members = sketches.where("n_shingles >= 0").drop("lookups", "n_shared")
    classes = (members.where("n_shingles > 0").groupBy("class_id").agg(F.min("doc_id").alias("low"))
               .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
               .withColumn("root", F.coalesce("root", "class_id")))
    classes = materialise(classes, "classes")
    lowest = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    named = materialise(classes.join(lowest, "root").select("class_id", "component_id"), "components-named")
    return (members.join(named, "class_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"), "class_id", "row_key"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       min_percent: int = 80) -> DataFrame:
    """The documents left when each near-duplicate group keeps one, with all their columns.

    The one with the group's smallest id stays.  Documents without shingles and
    groups in which no document has an id stay whole; so do rows that repeat the
    id that stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, width, min_percent)
    leaving = groups.where("component_id is not null and not (doc_id <=> component_id)").select("row_key")
    row_key, = free_names(docs.columns, "row_key")
    keyed = docs.withColumn(row_key, F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")))
    leaving = materialise(leaving.distinct().withColumnRenamed("row_key", row_key), "leaving")
    return keyed.join(bounded_broadcast(leaving), row_key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
