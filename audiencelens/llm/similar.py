"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Texts with the same set of shingles count as one. Bands of minimum hashes put sets
that may be similar into groups. Groups are compared in tiles of bounded size:
within a tile, sets are ordered by size, so each meets only those of a band of sizes;
bit counts of hashed bitmaps bound their overlap from above, and what remains is
decided by intersecting the sorted sets. A set that is already linked to a part of
its tile isn't compared with that part again.

A group beyond the size of a tile is first split by rare shingles. Two sets that are
similar enough share one of the rarest shingles of each, whichever shingles those are,
so texts that have only common ones alike, such as pages of one template, part here. What
stays together is dealt to several tiles, with a few pivots in all of
them. That links nearly all of a large group of near copies. Only the sets that are
still apart from most of their group then meet the whole of it, so such a group costs
little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.components import connected_components
from audiencelens.llm.storage import written
from audiencelens.llm.words import distinct_sets, mixed, shingles, slices, text_bytes, words
from audiencelens.runtime import bounded_broadcast

BAND_ROWS = 8
LOST = 1e-6
TILE_SETS = 1_024
TILE_SHINGLES = 2_000_000
PIVOTS = 16  # expected number in each large group
ALL = 0  # side of the sets of a tile that are all to be compared
BITMAP_WORDS = 16
SLOTS = 1 << 20  # counters by which shingles of large groups are ordered


def band_count(percent: int) -> int:
    """Bands needed for a linked pair to share none with a chance of one in a
    million, at the lowest similarity that links."""
    return int(np.ceil(np.log(LOST) / np.log1p(-((percent / 100) ** BAND_ROWS))))


def band_keys(own: np.ndarray, bands: int) -> np.ndarray:
    """One key per band for a set of hashes; sets of equal minima share it."""
    seeds = mixed(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64))
    factors, masks = seeds.astype(np.uint32) | np.uint32(1), (seeds >> np.uint64(32)).astype(np.uint32)
    low = np.empty(len(seeds), np.uint32)
    high = (own >> np.uint64(32)).astype(np.uint32)
    step = max(1, 32_768 // len(own))
    for k in range(0, len(low), step):
        low[k : k + step] = ((high ^ masks[k : k + step, None]) * factors[k : k + step, None]).min(axis=1)
    rows = mixed(low.astype(np.uint64) + seeds).reshape(bands, BAND_ROWS)
    return mixed(rows.sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def _sets(batches: Iterator[pa.RecordBatch], size: int):
    """Rows and shingle sets of each slice of a batch."""
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, distinct_sets(*shingles(words(*text_bytes(part["text"])), size))


def _identity(own: np.ndarray) -> int:
    """A 64-bit name for a set, by which equal sets are known."""
    return int(mixed(mixed(own).sum(dtype=np.uint64) + np.uint64(len(own))).astype(np.int64)) if len(own) else 0


def _named(batches, size: int, bands: int):
    for part, sets in _sets(batches, size):
        keys = [band_keys(own, bands).view(np.int64) if len(own) else np.zeros(0, np.int64) for own in sets]
        ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_identity(s) for s in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
            names=["doc_id", "n_shingles", "set_id", "bands"],
        )


def _packed_sets(batches, size: int):
    for part, sets in _sets(batches, size):
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], part["tile"], part["side"], pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["doc_id", "tile", "side", "own"],
        )


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
    for row, own in zip(out, sets):
        row[(own % np.uint64(row.size)).astype(np.int64)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def tile_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of a tile that similar pairs join.

    Pairs are compared across sides only, unless the side is ``ALL``.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes, sides = [sets[k] for k in order], sizes[order], sides[order]
    maps, alone = _bitmaps(sets), sides.max() == ALL
    left = np.ones(len(sets), bool)  # not yet reached
    out = []
    for first in range(len(sets)):
        if not left[first]:
            continue
        left[first], queue = False, [first]
        while queue and left.any():
            k = queue.pop()
            low = int(np.searchsorted(sizes, -(-percent * sizes[k] // 100)))
            high = int(np.searchsorted(sizes, 100 * sizes[k] // percent, side="right"))
            near = low + np.flatnonzero(left[low:high])
            if not alone:
                near = near[sides[near] != sides[k]]
            # Each bit that one side alone has is an element outside the overlap.
            only = np.bitwise_count(maps[k] & ~maps[near]).sum(axis=1, dtype=np.int64)
            other = np.bitwise_count(maps[near] & ~maps[k]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[k] - only, sizes[near] - other)
            near = near[100 * most >= percent * (sizes[k] + sizes[near] - most)]
            for n in near:
                both = len(np.intersect1d(sets[k], sets[n], assume_unique=True))
                if 100 * both >= percent * (sizes[k] + sizes[n] - both):
                    left[n] = False
                    queue.append(n)
                    out.append((int(order[k]), int(order[n])))
    return out


def _linked(table: pa.Table, percent: int) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(b.as_py(), np.uint64) for b in table["own"]]
    links = tile_links(sets, table["side"].to_numpy(), percent)
    return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})


def _large(groups: DataFrame) -> DataFrame:
    """The groups that take more than one tile, with that number."""
    blocks = F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int")
    return groups.groupBy("component").agg(F.count("*").alias("sets"), blocks.alias("blocks")).where("blocks > 1")


def _numbers(end: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), end.cast("int") - 1))


def _own(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _tiles(groups: DataFrame, large: DataFrame) -> DataFrame:
    """Deal each group to tiles: doc_id, tile, side. The pivots of a large group
    are in each of its tiles, any other set is in one."""
    dealt = groups.join(bounded_broadcast(large), "component", "left")
    pivot = F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.col("sets")) < PIVOTS
    block = F.coalesce(_own(F.col("blocks")), F.lit(0))
    once = dealt.select("doc_id", "component", block.alias("block"))
    pivots = dealt.where(pivot).select("doc_id", "component", "blocks", _own(F.col("blocks")).alias("own"), _numbers(F.col("blocks")).alias("block"))
    every = once.unionByName(pivots.where("block <> own").select("doc_id", "component", "block"))
    return every.select("doc_id", F.xxhash64("component", "block").alias("tile"), F.lit(ALL).alias("side"))


def _rest_tiles(groups: DataFrame, large: DataFrame, classes: DataFrame) -> DataFrame:
    """Tiles in which the sets that are apart from most of their large group meet
    the whole of it: doc_id, tile, side."""
    labels = classes.select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    members = groups.join(bounded_broadcast(large), "component").join(labels, "doc_id", "left")
    members = written(members.withColumn("label", F.coalesce("label", "doc_id")), "similar")
    sizes = members.groupBy("component", "label").agg(F.count("*").alias("size"))
    most = sizes.groupBy("component").agg(F.max_by("label", F.struct("size", "label")).alias("most"), F.max("size").alias("size"))
    met = members.join(bounded_broadcast(written(most, "similar")), "component").where("size < sets")
    met = met.withColumn("rests", F.ceil(F.col("blocks") * (1 - F.col("size") / F.col("sets"))).cast("int"))
    whole = met.select("doc_id", "component", _numbers(F.col("rests")).alias("rest"), _own(F.col("blocks")).alias("block"), F.lit(2).alias("side"))
    rest = met.where("label <> most").select(
        "doc_id", "component", _own(F.col("rests")).alias("rest"), _numbers(F.col("blocks")).alias("block"), F.lit(1).alias("side")
    )
    return whole.unionByName(rest).select("doc_id", F.xxhash64("component", "rest", "block").alias("tile"), "side")


def _links(texts: DataFrame, tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Links found in the tiles: a, b."""
    full = texts.join(bounded_broadcast(tiles), "doc_id").select("doc_id", "tile", "side", "text")
    sets = full.mapInArrow(lambda b: _packed_sets(b, size), "doc_id long, tile long, side int, own binary")
    return sets.groupBy("tile").applyInArrow(lambda t: _linked(t, percent), "a long, b long")


def _key_links(keyed: DataFrame) -> DataFrame:
    """Links that join the sets which share a key: a, b. ``keyed`` has doc_id and key.

    The smallest set of each key stands for it. A set is linked to the smallest of its
    keys' smallest sets, and that one to the others, which most of a group of near copies
    have in common. So such a group has about one link per set, not one per key of each.
    """
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("last")).where("low <> last")
    lows = keyed.join(shared, "key").groupBy("doc_id").agg(F.collect_set("low").alias("lows"))
    near = F.array_min("lows").alias("a")
    return lows.select(near, F.explode(F.array_union("lows", F.array("doc_id"))).alias("b")).where("a <> b").distinct()


def _slots(component: np.ndarray, own: np.ndarray) -> np.ndarray:
    return (mixed(own ^ mixed(component.astype(np.uint64))) % np.uint64(SLOTS)).astype(np.int64)


def _slot_counts(batches, size: int):
    """How many sets of a group have a shingle, by a slot that few shingles share."""
    total = np.zeros(SLOTS, np.int64)
    for part, sets in _sets(batches, size):
        for component, own in zip(part["component"].to_numpy(), sets):
            np.add.at(total, _slots(np.array([component]), own), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])


def _rare_shingles(batches, size: int, percent: int, counts: np.ndarray):
    """The rarest shingles of each set, so many that a similar set must share one.

    If a set shares ``percent`` per cent of its union with another, it lacks at most the
    rest of its own shingles there. Both sets order shingles alike, so the first that they
    share is among the first ones of each.
    """
    for part, sets in _sets(batches, size):
        components = part["component"].to_numpy()
        keys = []
        for component, own in zip(components, sets):
            order = np.lexsort((own, counts[_slots(np.array([component]), own)]))
            first = len(own) - -(-percent * len(own) // 100) + 1
            keys.append(mixed(own[order[:first]] ^ mixed(np.array([component]).astype(np.uint64))).view(np.int64))
        ids = np.repeat(part["doc_id"].to_numpy(), [len(k) for k in keys])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(keys))], names=["doc_id", "key"])


def _split_groups(texts: DataFrame, groups: DataFrame, large: DataFrame, size: int, percent: int) -> DataFrame:
    """The groups, with the large ones split into those that share rare shingles."""
    members = groups.join(bounded_broadcast(large.select("component")), "component")
    full = texts.join(bounded_broadcast(members.select("doc_id", "component")), "doc_id").select("doc_id", "component", "text")
    slots = full.mapInArrow(lambda b: _slot_counts(b, size), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    keyed = full.mapInArrow(lambda b: _rare_shingles(b, size, percent, counts), "doc_id long, key long")
    parts = connected_components(_key_links(written(keyed, "similar"))).withColumnRenamed("node", "doc_id")
    split = members.drop("component").join(parts, "doc_id").select(groups.columns)
    return groups.join(bounded_broadcast(large.select("component")), "component", "left_anti").select(groups.columns).unionByName(split)


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts.

    Two documents are linked when the shingles of ``size`` words that they share are
    at least ``percent`` per cent of those that either has. Returns one row per
    document: doc_id, n_shingles, and component_id, the smallest doc_id that its
    links lead to, its own included.

    Null and empty texts have no shingles and are linked to nothing; a text of fewer
    words than ``size`` is one shingle. Repeated rows are each returned. Rows without
    doc_id get the component_id of the documents they are linked to, or null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bands = band_count(percent)
    named = written(
        texts.mapInArrow(lambda b: _named(b, size, bands), "doc_id long, n_shingles long, set_id long, bands array<long>"), "similar"
    )
    # From here on, each set goes by the smallest doc_id that has it.
    known = named.where("n_shingles > 0 and doc_id is not null")
    firsts = known.groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("n_shingles")
    )
    firsts = written(firsts, "similar")

    groups = connected_components(_key_links(firsts.select(F.col("first").alias("doc_id"), F.explode("bands").alias("key"))))
    groups = groups.withColumnRenamed("node", "doc_id").join(firsts.select(F.col("first").alias("doc_id"), "n_shingles"), "doc_id")
    groups = written(groups, "similar")
    large = written(_large(groups), "similar")
    if not large.isEmpty():
        groups = written(_split_groups(texts, groups, large, size, percent), "similar")
        large = written(_large(groups), "similar")

    classes = connected_components(_links(texts, written(_tiles(groups, large), "similar"), size, percent))
    if not large.isEmpty():
        rest = written(_rest_tiles(groups, large, classes), "similar")
        more = _links(texts, rest, size, percent)
        classes = connected_components(more.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    classes = classes.withColumnRenamed("node", "first")
    by_set = firsts.select("set_id", "first").join(classes, "first", "left")
    by_set = written(by_set.select("set_id", F.coalesce("component", "first").alias("component_id")), "similar")
    lone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return named.drop("bands").join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce(lone, "component_id").alias("component_id")
    )
