"""Near-duplicate groups by MinHash signatures, banding and verification.

1. Documents with equal shingle sets form one class.  A class's signature holds
   the minima of 160 universal hash functions over its shingles.
2. Each five minima form a band; classes that agree on a band share a bucket.  Of
   two sets with a similarity of 0.85, one pair in 10**8 shares none.
3. A bucket's *hub* is the class that shares most buckets with others, which
   the original of edited copies does.  The others are compared with the hub
   only: first by signature, then by their full sets.
4. Alternating large-star and small-star steps merge linked classes.
5. What a hub left apart is compared with the hub's other classes, in blocks of
   bounded size.  Each class passes on one link to each component it reaches,
   not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanmetrics.llm import arrow_text
from urbanmetrics.llm.components import connected_components
from urbanmetrics.llm.storage import materialise
from urbanmetrics.session import ship_package

BANDS, ROWS = 32, 5
#: Standard deviations by which a signature may fall short before a pair is ruled out.
TOLERANCE = 6
#: Shingles, and classes, of each side in a block of comparisons.
BLOCK_SHINGLES, BLOCK_CLASSES = 1 << 17, 128


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands of the universal hash functions ``(a * x + b) mod 2**64``."""
    seeds = arrow_text.mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[::2] | np.uint64(1), seeds[1::2]


def signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over each set; sets lie one after another and none is empty."""
    found = np.empty((BANDS * ROWS, len(begins)), np.uint64)
    for k, (a, b) in enumerate(zip(*_hash_functions())):
        found[k] = np.minimum.reduceat(shingles * a + b, begins)
    return found


def band_codes(minima: np.ndarray) -> np.ndarray:
    """One row for each set: a code for each band."""
    codes = np.empty((minima.shape[1], BANDS), np.uint64)
    for band in range(BANDS):
        code = np.full(minima.shape[1], band + 1, np.uint64)
        for row in minima[band * ROWS:(band + 1) * ROWS]:
            code = arrow_text.mix(code ^ row)
        codes[:, band] = code
    return codes


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                sets = arrow_text.shingle_sets(part.column("text"), width)
                sizes = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(sizes)
                classes, bands, marks = np.zeros(len(sets), np.int64), np.zeros((0, BANDS), np.uint64), b""
                first = np.zeros(0, np.int64)
                if len(filled):
                    begins = np.cumsum(sizes[filled]) - sizes[filled]
                    minima = signatures(np.concatenate(sets), begins)
                    sums = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)[filled]
                    bands = band_codes(minima)
                    classes[filled] = arrow_text.mix(arrow_text.mix(sums) ^ bands[:, 0]).view(np.int64)
                    # A class that occurs several times in a slice passes on its signature once.
                    first = np.sort(np.unique(classes[filled], return_index=True)[1])
                    bands, marks = bands[first], (minima[:, first].T >> np.uint64(40)).astype(np.uint8).tobytes()
                given = np.zeros(len(sets), np.int64)
                given[filled[first]] = 1
                missing = pa.array(given == 0)
                ends = np.concatenate([[0], np.cumsum(given)])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("row_key"), pa.array(sizes), pa.array(classes),
                    pa.ListArray.from_arrays(pa.array((ends * BANDS).astype(np.int32)), pa.array(bands.ravel().view(np.int64))),
                    pa.Array.from_buffers(pa.binary(), len(sets), [
                        None, pa.py_buffer((ends * BANDS * ROWS).astype(np.int32)), pa.py_buffer(marks)]),
                    missing], names=["doc_id", "row_key", "n_shingles", "class_id", "bands", "marks", "repeated"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                sets = arrow_text.shingle_sets(part.column("text"), width)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("class_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))],
                    names=["class_id", "shingles"])
    return run


def _similar(common, sizes, percent: int):
    """Whether sets of ``sizes`` elements together are similar with ``common`` ones in both."""
    return common * (100 + percent) >= sizes * percent


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """Distinct rows ``hub``, ``class_id`` of classes that share a bucket with their hub."""
    codes = classes.select("class_id", F.explode("bands").alias("code"))
    full = codes.groupBy("code").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialise(codes.join(full, "code"), "shared-buckets")
    weights = shared.groupBy("class_id").agg(F.sum("size").alias("weight"))
    hubs = shared.join(weights, "class_id").groupBy("code").agg(F.max(F.struct("weight", "class_id")).alias("hub"))
    return (shared.join(hubs.select("code", F.col("hub.class_id").alias("hub")), "code")
            .where("class_id <> hub").select("hub", "class_id").distinct())


def _alike(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures don't rule out a link."""
    share, size = percent / 100, BANDS * ROWS
    least = size * share - TOLERANCE * np.sqrt(size * share * (1 - share))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, size)
                               for c in ("of_hub", "of_class"))
                yield batch.select(["hub", "class_id"]).filter(pa.array((left == right).sum(axis=1) >= least))

    marks = classes.select("class_id", "marks")
    return (pairs.join(marks.withColumnRenamed("marks", "of_class"), "class_id")
            .join(marks.select(F.col("class_id").alias("hub"), F.col("marks").alias("of_hub")), "hub")
            .select("hub", "class_id", "of_hub", "of_class").mapInArrow(compare, "hub long, class_id long"))


def _link_blocks(percent: int):
    """Link the classes that are apart from their hub with other components, a block at a time."""
    def run(table: pa.Table) -> pa.Table:
        apart = table.column("apart").to_numpy(zero_copy_only=False)
        size, root, name = (table.column(c).to_numpy() for c in ("n", "root", "class_id"))
        lists = table.column("shingles").combine_chunks()
        bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        rows, others = np.flatnonzero(apart), np.flatnonzero(~apart)
        own = np.concatenate([values[bounds[k]:bounds[k + 1]] for k in rows] or [values[:0]])
        known, column = np.unique(own, return_inverse=True)
        holds = np.zeros((len(known), len(rows)), bool)
        holds[column, np.repeat(np.arange(len(rows)), size[rows])] = True
        links = {}
        for k in others.tolist():
            near = np.flatnonzero((root[rows] != root[k]) & (size[rows] * 100 >= size[k] * percent)
                                  & (size[k] * 100 >= size[rows] * percent))
            if len(near):
                other = values[bounds[k]:bounds[k + 1]]
                place = np.minimum(np.searchsorted(known, other), len(known) - 1)
                common = holds[place[known[place] == other]].sum(axis=0)[near]
                for row in near[_similar(common, size[rows[near]] + size[k], percent)].tolist():
                    links[row, root[k]] = k
        return pa.table({"a": name[rows[[row for row, _ in links]]] if links else name[:0],
                         "b": name[list(links.values())] if links else name[:0]})
    return run


def _remaining_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes of one neighbourhood that lie in different components.

    ``placed`` has ``hub``, ``class_id``, ``root`` and ``hub_root``.  Classes
    apart from their hub meet all classes of the neighbourhood.  Both sides are
    dealt into parts by hash; two parts at a time meet in a task.
    """
    sized = placed.join(sets.select("class_id", F.size("shingles").cast("long").alias("n")), "class_id")
    sized = materialise(sized.withColumn("apart", F.col("root") != F.col("hub_root")), "placed-classes")

    def parts(which: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(which, F.col("n"))) / BLOCK_SHINGLES),
                          F.ceil(F.count_if(which) / BLOCK_CLASSES), F.lit(1)).cast("int")

    dealt = sized.groupBy("hub").agg(parts(F.col("apart")).alias("parts_apart"), parts(F.lit(True)).alias("parts_all"),
                                     F.count_if("apart").alias("n_apart")).where("n_apart > 0")
    sized = sized.join(dealt.drop("n_apart"), "hub")

    def share(count: str) -> Column:
        return F.pmod(F.xxhash64("class_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["hub", "part", "other_part", "class_id", "root", "n"]
    left = sized.where("apart").select("*", share("parts_apart").alias("part"), every("parts_all").alias("other_part"))
    right = sized.select("*", share("parts_all").alias("other_part"), every("parts_apart").alias("part"))
    met = left.select(*columns, F.lit(True).alias("apart")).union(right.select(*columns, F.lit(False).alias("apart")))
    return (met.join(sets, "class_id").groupBy("hub", "part", "other_part")
            .applyInArrow(_link_blocks(percent), "a long, b long"))


def minhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                   min_percent: int = 85) -> DataFrame:
    """Groups of documents linked by similar sets of ``width``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    shorter text is one shingle.  Documents link when the Jaccard similarity of
    their full sets is at least ``min_percent`` percent, which must be 80 or
    more: the bands would miss too many links below.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id among all documents reached by links) and ``kept`` (whether
    that is the row's own id).  Missing and empty texts have no shingles and stay
    alone.  Rows with a missing id take part, but aren't kept where another row of
    their group has an id; repeated ids are separate documents, and a repeated
    row is kept as often as it occurs.  Extra columns are ignored; an empty table
    gives an empty result.
    """
    if min_percent < 80:
        raise ValueError("min_percent must be at least 80")
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sketches = materialise(rows.mapInArrow(
        _sketch_batches(width), f"doc_id {kind}, row_key long, n_shingles long, class_id long, bands array<long>, "
                                "marks binary, repeated boolean"), "signatures")
    classes = sketches.where("not repeated").select("class_id", "row_key", "bands", "marks").dropDuplicates(["class_id"])
    classes = materialise(classes, "signature-classes")
    pairs = materialise(_neighbourhoods(classes), "neighbourhoods")

    partners = pairs.select("class_id").union(pairs.select("hub")).distinct()
    chosen = classes.join(partners, "class_id").select("class_id", "row_key")
    texts = rows.join(chosen, "row_key").dropDuplicates(["row_key"]).select("class_id", "text")
    sets = materialise(texts.mapInArrow(_full_sets(width), "class_id long, shingles array<long>"), "full-sets")

    of_hub = sets.select(F.col("class_id").alias("hub"), F.col("shingles").alias("of_hub"))
    near = _alike(pairs, classes, min_percent).join(sets, "class_id").join(of_hub, "hub")
    links = materialise(near.where(_similar(F.size(F.array_intersect("shingles", "of_hub")),
                                            F.size("shingles") + F.size("of_hub"), min_percent))
                        .select(F.col("hub").alias("a"), F.col("class_id").alias("b")), "hub-links")
    roots = materialise(connected_components(links), "hub-groups").withColumnRenamed("node", "class_id")
    placed = (pairs.join(roots, "class_id", "left")
              .join(roots.select(F.col("class_id").alias("hub"), F.col("root").alias("hub_root")), "hub", "left")
              .select("hub", "class_id", F.coalesce("root", "class_id").alias("root"),
                      F.coalesce("hub_root", "hub").alias("hub_root")))
    links = links.union(materialise(_remaining_links(placed, sets, min_percent), "remaining-links"))
    roots = connected_components(links).withColumnRenamed("node", "class_id")

    members = sketches.select("doc_id", "n_shingles", "class_id")
    lowest = members.where("n_shingles > 0").groupBy("class_id").agg(F.min("doc_id").alias("low"))
    lowest = materialise(lowest.join(roots, "class_id", "left").withColumn("root", F.coalesce("root", "class_id")), "class-roots")
    named = lowest.join(lowest.groupBy("root").agg(F.min("low").alias("component_id")), "root")
    found = members.join(materialise(named.select("class_id", "component_id"), "named-groups"), "class_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
