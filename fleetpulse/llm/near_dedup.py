"""Near-duplicate documents by MinHash in an LSH forest.

A document is the set of its word shingles. Texts with equal sets are one class from
the start. Of each class a MinHash signature is kept, and the signatures stand in
several orders, each starting with other values. Documents that share a prefix in one
order are in one region; a region with too many is told apart by a longer prefix, so
the depth follows the data. Within a region each document is compared with those most
like it, first with one, then with all that are still in other components. What a
longer prefix has parted meets again: first some members of each component, which
joins most of a large group, then every two members still in different components.
A pair is left out only when its marks prove that the sets differ too much. Links are
confirmed on the full sets, and components of linked documents are near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import corpus_table, stored
from fleetpulse.llm.textarrays import chunks, code_points, lower_ascii, mix, span_hashes, word_hashes, words
from fleetpulse.operators.graph import connected_components

#: Values of a signature. Order i of ORDERS starts at value i * LEAST_DEPTH.
VALUES, ORDERS, LEAST_DEPTH = 64, 16, 4
#: Prefix lengths tried for a region until it has at most REGION documents.
DEPTHS, REGION = (4, 8, 16, 64), 256
#: Members of a component that stand for it when a crowded region is dealt out anew.
STANDING = 64
#: Bytes of text worked on at once.
BATCH_BYTES = 1 << 18


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes.

    Words are runs without white space, with A-Z in lower case. A text with fewer than
    ``size`` words has one shingle of all of them; without words it has none.
    """
    for chunk in chunks(texts, BATCH_BYTES):
        points, bounds = code_points(chunk)
        starts, ends, of_text = words(points, bounds, (points != 32) & ((points < 9) | (points > 13)))
        own = word_hashes(lower_ascii(points), starts, ends)
        joined = np.zeros(max(len(own), 1), np.uint64)
        for k in range(size):
            joined[: len(own) - k] = mix(joined[: len(own) - k] * np.uint64(31) + own[k:]) if k <= len(own) else 0
        for first, last in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
            if last - first >= size:
                yield np.unique(joined[first : last - size + 1])
            else:
                yield mix(span_hashes(own, np.array([first]), np.array([last])))[: last - first]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """VALUES minima of each set, none of them empty."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    seeds = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).reshape(VALUES, 2)
    result = np.empty((len(sets), VALUES), ">u4")
    for i, (factor, term) in enumerate(seeds):
        result[:, i] = np.minimum.reduceat((flat * (factor | np.uint64(1)) + term) >> np.uint64(32), starts)
    return result


def _marks(own: np.ndarray) -> bytes:
    """Bits, two to four for each shingle, that are set where an odd number of shingles fall.

    Two sets differ in at least as many shingles as their marks differ in bits. The two
    halves of the marks, combined by exclusive or, are the marks of half the width.
    """
    width = max(64, 1 << (2 * len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def sketch(text: Column, size: int) -> Column:
    """Number of shingles, two checksums of the set, its signature and its marks (both null for an empty set)."""

    @F.arrow_udf("n_shingles long, key_a long, key_b long, signature binary, marks binary")
    def sketched(texts: pa.Array) -> pa.Array:
        sizes, keys, signatures, marks = [], [], [], []
        for chunk in chunks(texts, BATCH_BYTES):
            sets = list(shingle_sets(chunk, size))
            full = [s for s in sets if len(s)]
            made = iter(_signatures(full)) if full else iter(())
            sizes += map(len, sets)
            keys += [(int(s.sum()), int(np.bitwise_xor.reduce(mix(s)))) if len(s) else (0, 0) for s in sets]
            signatures += [next(made).tobytes() if len(s) else None for s in sets]
            marks += [_marks(s) if len(s) else None for s in sets]
        a, b = np.array(keys, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.array(signatures, pa.binary()), pa.array(marks, pa.binary())], ["n_shingles", "key_a", "key_b", "signature", "marks"])

    return sketched(text)


def shingles(text: Column, size: int) -> Column:
    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        sets = [np.zeros(0, np.uint64), *shingle_sets(texts, size)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([len(s) for s in sets]), pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))

    return hashed(text)


def regions(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``region, doc_id`` for every region with two documents or more, in all orders; and the same for regions that needed a longer prefix, before that."""
    width = 4 * LEAST_DEPTH

    def region(order: Column, depth: int) -> Column:
        start = order * width + 1
        turned = F.concat(F.substring("signature", start, F.lit(4 * depth)), F.substring("signature", F.lit(1), F.greatest(start + 4 * depth - 4 * VALUES - 1, F.lit(0))))
        return F.xxhash64(order, F.lit(depth), turned)

    orders = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda order: F.struct(order.alias("_order"), region(order, LEAST_DEPTH).alias("region")))
    keyed, found = classes.select("doc_id", F.explode(orders).alias("_at")).select("doc_id", "_at.*"), []
    for depth, deeper in zip(DEPTHS, [*DEPTHS[1:], None], strict=True):
        sizes = keyed.groupBy("region").agg(F.count("*").alias("_size")).filter("_size > 1")
        sized = stored(keyed.join(sizes, "region"), "near_dedup")
        found.append(sized.filter(F.col("_size") <= REGION).select("region", "doc_id"))
        left = sized.filter(F.col("_size") > REGION)
        crowded = left.select("region", "doc_id") if depth == LEAST_DEPTH else crowded
        if left.isEmpty():
            break
        if deeper:  # only now are signatures read again, and only those of crowded regions
            keyed = left.select("doc_id", "_order").join(classes.select("doc_id", "signature"), "doc_id").select("doc_id", "_order", region(F.col("_order"), deeper).alias("region"))
        else:  # equal signatures: every order deals the documents out anew, which links them across the parts
            found.append(left.select(F.xxhash64("region", F.pmod(F.xxhash64("_order", "doc_id"), F.ceil(F.col("_size") / REGION))).alias("region"), "doc_id"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result, crowded


def dealt_out(crowded: DataFrame) -> DataFrame:
    """New regions from crowded ones: about STANDING members of each component, in parts of about REGION documents.

    ``crowded`` has region, doc_id and component.
    """
    chance = F.xxhash64("region", "doc_id")
    sizes = crowded.groupBy("region", "component").agg(F.count("*").alias("_n"))
    standing = crowded.join(sizes, ["region", "component"]).filter(F.pmod(chance, F.ceil(F.col("_n") / STANDING)) == 0)
    parts = sizes.groupBy("region").agg(F.ceil(F.sum(F.least("_n", F.lit(STANDING))) / REGION).alias("_parts"), F.count("*").alias("_components")).filter("_components > 1")
    part = F.pmod(F.xxhash64(chance), F.col("_parts"))
    return standing.join(parts, "region").select(F.xxhash64("region", part).alias("region"), "doc_id", "component")


def all_across(crowded: DataFrame) -> DataFrame:
    """New regions from crowded ones, in which every two members of different components meet.

    ``crowded`` has region, doc_id and component. A region's largest component and its other
    members are dealt into blocks, and each pair of blocks is a new region, but for those
    of the largest component alone.
    """
    sizes = crowded.groupBy("region", "component").agg(F.count("*").alias("_n"))
    whole = sizes.groupBy("region").agg(F.max(F.struct("_n", "component")).alias("_largest"), F.sum("_n").alias("_all"), F.count("*").alias("_components")).filter("_components > 1")
    # Blocks grow with the root of the region, and so does the number of copies of a row.
    block = F.greatest(F.lit(REGION), 8 * F.sqrt("_all"))
    blocks = whole.select("region", F.col("_largest.component").alias("_main"), F.ceil(F.col("_largest._n") / block).alias("_mains"), F.ceil((F.col("_all") - F.col("_largest._n")) / block).alias("_others"))
    main = F.col("component") == F.col("_main")
    placed = crowded.join(blocks, "region").withColumn("_own", F.pmod(F.xxhash64("doc_id"), F.when(main, F.col("_mains")).otherwise(F.col("_others"))))
    mains, others = (F.sequence(F.lit(0).cast("long"), F.col(c) - 1) for c in ("_mains", "_others"))

    def met(kind: int, a: Column, b: Column) -> Column:
        return F.xxhash64("region", F.lit(kind), a, b)

    of_main = F.transform(others, lambda other: met(0, F.col("_own"), other))
    among_others = F.transform(F.filter(others, lambda other: other != F.col("_own")), lambda other: met(1, F.least("_own", other), F.greatest("_own", other)))
    of_other = F.concat(F.transform(mains, lambda own: met(0, own, F.col("_own"))), among_others)
    return placed.select(F.explode(F.when(main, of_main).otherwise(of_other)).alias("region"), "doc_id", "component")


def _alike(n_shingles: np.ndarray, component: np.ndarray, marks: list[bytes], partners: int | None, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each member of a region, the members before it in other components that may be alike; at most ``partners`` of each width of marks. Members come by component."""
    widths = np.array([len(m) for m in marks])
    for width in np.unique(widths).tolist():
        # Sets of the wanted likeness have marks of the same width or of the next one.
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        wide = widths[near] > width
        own = np.empty((len(near), width), np.uint8)
        own[~wide] = np.frombuffer(b"".join(marks[i] for i in near[~wide].tolist()), np.uint8).reshape(-1, width)
        if wide.any():
            halves = np.frombuffer(b"".join(marks[i] for i in near[wide].tolist()), np.uint8).reshape(-1, 2, width)
            own[wide] = halves[:, 0] ^ halves[:, 1]
        bits, sizes = own.view(np.uint64), n_shingles[near]
        before = np.searchsorted(component[near], component[near])
        for i in np.flatnonzero(before).tolist():
            k = before[i]
            differ = np.maximum(np.bitwise_count(bits[:k] ^ bits[i]).sum(axis=1, dtype=np.int64), np.abs(sizes[:k] - sizes[i]))
            total = sizes[:k] + sizes[i]
            possible = (100 + percent) * differ <= (100 - percent) * total
            best = np.flatnonzero(possible & ~wide[:k] if wide[i] else possible)
            if partners is not None and len(best) > partners:
                best = best[np.argsort(differ[best] / total[best], kind="stable")[:partners]]
            yield int(near[i]), near[best]


def _region_pairs(batches: Iterator[pa.RecordBatch], partners: int | None, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of each region to compare in full. Rows come by region and component."""
    held: list[pa.Table] = []

    def pairs(table: pa.Table) -> pa.RecordBatch:
        region, doc, component, sizes = (table[c].to_numpy() for c in ("region", "doc_id", "component", "n_shingles"))
        marks = table["marks"].to_pylist()
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        cuts = np.flatnonzero(np.concatenate(([True], region[1:] != region[:-1], [True])))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if component[start] == component[end - 1]:
                continue
            for i, best in _alike(sizes[start:end], component[start:end], marks[start:end], partners, percent):
                left.append(doc[start + best])
                right.append(np.full(len(best), doc[start + i]))
        a, b = np.concatenate(left), np.concatenate(right)
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        table = pa.concat_tables(held)
        region = table["region"].to_numpy()
        whole = int(np.searchsorted(region, region[-1]))  # the last region may go on
        if whole:
            yield pairs(table.slice(0, whole))
        held = [table.slice(whole)]
    if held:
        yield pairs(pa.concat_tables(held))


def _pairs(members: DataFrame, classes: DataFrame, partners: int | None, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` to compare among ``members[region, doc_id, component]``; without ``partners`` all that may be alike."""
    rows = members.join(classes.select("doc_id", "n_shingles", "marks"), "doc_id").select("region", "doc_id", "component", "n_shingles", "marks")
    by_region = rows.repartition("region").sortWithinPartitions("region", "component", "doc_id")
    return by_region.mapInArrow(lambda batches: _region_pairs(batches, partners, percent), "a long, b long").distinct()


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have at least ``percent`` of their union in common."""
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"_{c}")) for c in "ab")
    common = F.size(F.array_intersect("_a", "_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("_common"), (F.size("_a") + F.size("_b")).alias("_sizes"))
    return both.filter(100 * F.col("_common") >= percent * (F.col("_sizes") - F.col("_common"))).select("a", "b")


def joined_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components[node, component]`` after ``links[a, b]`` between their nodes. Only the components that are linked meet again."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(components.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")), end)
    moved = connected_components(ends.select(F.col("_a").alias("a"), F.col("_b").alias("b"))).select(F.col("node").alias("component"), F.col("component").alias("_now"))
    return components.join(moved, "component", "left").select("node", F.coalesce("_now", "component").alias("component"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns per row: doc_id, n_shingles, component_id (the least doc_id of the component)
    and kept (whether that is its own). Texts without words are linked with nothing.
    Rows with the same doc_id share a component. Other columns are ignored.
    """
    sketches = stored(documents.select("doc_id", sketch(F.col("text"), shingle_words).alias("_s")).select("doc_id", "_s.*"), "near_dedup")
    key = ["n_shingles", "key_a", "key_b"]
    full = sketches.filter("n_shingles > 0")
    classes = stored(full.groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"), F.min("marks").alias("marks")), "near_dedup")
    near, crowded = regions(classes)
    near = stored(near, "near_dedup")
    involved = stored(near.unionByName(crowded).select("doc_id").distinct(), "near_dedup")
    texts = documents.select("doc_id", "text").join(involved, "doc_id", "left_semi")
    sets = stored(texts.select("doc_id", shingles(F.col("text"), shingle_words).alias("shingles")).dropDuplicates(["doc_id"]), "near_dedup")
    components = involved.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    tested = None
    # One partner for each document joins most of a large group by few pairs; then none is left out that is still apart.
    for across, partners in ((dealt_out, 1), (all_across, 1), (all_across, None)):
        known = near.unionByName(crowded.withColumn("crowded", F.lit(True)), allowMissingColumns=True).join(components.withColumnRenamed("node", "doc_id"), "doc_id")
        members = known.filter("crowded IS NULL").drop("crowded").unionByName(across(known.filter("crowded").drop("crowded")))
        candidates = _pairs(members, classes, partners, percent)
        fresh = stored(candidates if tested is None else candidates.join(tested, ["a", "b"], "left_anti"), "near_dedup")
        tested = fresh if tested is None else tested.unionByName(fresh)
        new = stored(linked(fresh, sets, percent), "near_dedup")
        if not new.isEmpty():
            components = stored(joined_components(components, new), "near_dedup")
    joined = classes.join(components, classes["doc_id"] == components["node"], "left").select(*key, F.coalesce("component", "doc_id").alias("component_id"))
    found = sketches.drop("signature", "marks").join(joined, key, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all documents by shingles of four words."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"), shingle_words=4)
