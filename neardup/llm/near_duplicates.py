"""Near-duplicate groups of documents through an LSH forest.

Each tree of the forest is one order of all documents, sorted by a sequence of
MinHash values.  Similar documents share a long prefix in some of the orders
and so stand next to each other.  Neighbours are the candidates, however long
their common prefix is beyond a minimum: crowded regions are told apart deep in
the sequence, sparse ones near its start.

Documents with the same set of shingles are one node.  Candidates become links
only after their full sets are compared.  In a crowd of near copies a document
may stand between others that are just too different from it.  Where such
regions hold several groups, all their documents are therefore compared: in
regions of up to some hundred documents by sketches of their sets, with the full
sets deciding where sketches allow a link, and in larger ones by counting the
shared shingles of whole blocks of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import spans
from neardup.llm.columns import free_name
from neardup.operators.components import component_labels
from neardup.plans.context import read_table
from neardup.session import scratch_path

# A link needs 100 * intersection >= percent * union; this is the percentage unless another one is given.
PERCENT = 85
SHINGLE_WORDS = 3
TREES = 12
# MinHash values in a tree's sequence, of 16 bits each, and how many of them neighbours must share.
DEPTH = 8
MIN_PREFIX = 3
# Neighbours on each side that a document is compared with in each tree.
REACH = 3

# Documents of the largest region that is compared by sketches, and bytes of a set's sketch.
WIDE_REACH = 512
SKETCH_BYTES = 512
# In larger regions: shingles in a block of documents, and the least that a document counts as.
BLOCK_SHINGLES = 8_000_000
LEAST_SHINGLES = 2000
# Standard errors by which a sketch may understate the similarity of two linked sets.
SKETCH_ERRORS = 4

_SEEDS = np.random.default_rng(11).integers(1, 2**32, (2, TREES * DEPTH), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: spans.Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams, ordered by text, and where each text's part starts.

    A-Z count as lower case. A text of fewer words has one shingle of all of them.
    """
    starts, ends, owner = spans.word_ranges(texts)
    words = spans.range_hashes(spans.lower_ascii(texts.data), starts, ends)
    hashes, first = spans.window_hashes(words, owner, n)
    counts = spans.counts_by(owner, len(texts))
    firsts = np.cumsum(counts) - counts
    extra, extra_owner = [], []
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        whole = np.full(len(short), size, dtype=np.uint64)
        for i in range(size):
            whole = spans.mix(whole * np.uint64(31) + words[firsts[short] + i])
        extra.append(whole)
        extra_owner.append(short)
    hashes, owner = np.concatenate([hashes, *extra]), np.concatenate([owner[first], *extra_owner])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sketches(n: int):
    """For each text: its set's size, a 128-bit fingerprint of the set, and the MinHash sequence of every tree."""

    def sketch(column: pa.Array) -> pa.Array:
        parts = []
        for part in spans.slices(column):
            hashes, edges = shingle_sets(spans.texts_of(part), n)
            filled = np.flatnonzero(np.diff(edges))
            values = np.zeros((len(part), TREES * DEPTH), dtype=">u2")
            prints = np.zeros((2, len(part)), dtype=np.uint64)
            if len(filled):
                prints[0, filled] = np.add.reduceat(spans.mix(hashes), edges[filled])
                prints[1, filled] = np.add.reduceat(spans.mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), edges[filled])
                low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
                for i, (a, b) in enumerate(_SEEDS.T):
                    mixed = (low * a) ^ (high * b)
                    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                    least = np.minimum.reduceat(mixed, edges[filled])
                    values[filled, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
            parts.append((np.diff(edges), prints[0].view(np.int64), prints[1].view(np.int64), values))
        size, one, two, values = (np.concatenate(x) for x in zip(*parts)) if parts else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, TREES * DEPTH), ">u2"))
        offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * TREES * DEPTH * 2)
        orders = pa.Array.from_buffers(pa.binary(), len(values), [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())])
        return pa.StructArray.from_arrays([pa.array(size.astype(np.int64)), pa.array(one), pa.array(two), orders],
                                          ["n_shingles", "print_a", "print_b", "orders"])

    return arrow_udf(sketch, "struct<n_shingles:long,print_a:long,print_b:long,orders:binary>").asNondeterministic()


def _neighbours(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most ``REACH`` apart that share a tree and a prefix; rows come sorted."""
    kept = None
    for batch in batches:
        table = batch if kept is None else pa.concat_batches([kept, batch])
        old = len(table) - len(batch)
        kept = table.slice(max(0, len(table) - REACH))
        tree, node, size = (table[c].to_numpy() for c in ("tree", "node", "n_shingles"))
        order = np.frombuffer(b"".join(table["order"].to_pylist()), dtype=np.uint16).reshape(-1, DEPTH)
        prefix = order[:, :MIN_PREFIX].astype(np.int64) @ np.array([1 << 32, 1 << 16, 1]) + (tree.astype(np.int64) << 48)
        found = [np.zeros((2, 0), dtype=np.int64)]
        for step in range(1, min(REACH, len(table) - 1) + 1):
            a, b = slice(max(0, old - step), -step), slice(max(old, step), None)
            near = (prefix[a] == prefix[b]) & _sizes_allow(size[a], size[b], percent)
            found.append(np.sort([node[a][near], node[b][near]], axis=0))
        pairs = np.concatenate(found, axis=1)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _sizes_allow(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Sets of too different sizes can't be similar enough."""
    return 100 * np.minimum(a, b) >= percent * np.maximum(a, b)


def _tree_rows(nodes: DataFrame) -> DataFrame:
    """A row ``tree, order, prefix, node, n_shingles`` for each node and tree, with the node's other columns."""
    rows = nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    rows = rows.withColumn("order", F.expr(f"substring(orders, tree * {2 * DEPTH} + 1, {2 * DEPTH})")).drop("orders")
    return rows.withColumn("prefix", F.substring("order", 1, 2 * MIN_PREFIX))


def candidates(nodes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Distinct pairs ``a < b`` of nodes that are close neighbours in a tree."""
    rows = _tree_rows(nodes).select("tree", "order", "node", "n_shingles")
    ordered = rows.repartitionByRange("tree", "order", "node").sortWithinPartitions("tree", "order", "node")
    return ordered.mapInArrow(lambda batches: _neighbours(batches, percent), "a long, b long").distinct()


def set_sketches(column: pa.Array) -> pa.Array:
    """Of each set, a byte for each of ``SKETCH_BYTES`` bins: 0 if empty, else a code of its least hash."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    hashes = spans.mix(column.flatten().to_numpy().astype(np.int64).view(np.uint64))
    place = owner * SKETCH_BYTES + (hashes >> np.uint64(40)).astype(np.int64) % SKETCH_BYTES
    least = np.full(len(column) * SKETCH_BYTES, 2**32, dtype=np.uint64)
    np.minimum.at(least, place, hashes & np.uint64(2**32 - 1))
    codes = np.where(least < 2**32, least % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)
    offsets = pa.array(np.arange(len(column) + 1, dtype=np.int32) * SKETCH_BYTES)
    return pa.Array.from_buffers(pa.binary(), len(column), [None, offsets.buffers()[1], pa.py_buffer(codes.tobytes())])


def sketches_allow(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Could the set of sketch ``one`` be linked with those of the sketches ``others``?

    The share of equal bins estimates the similarity. Its error falls with the
    number of filled bins and vanishes when every shingle has a bin of its own.
    """
    at = np.flatnonzero(one)
    there = others[:, at]
    filled = len(at) + np.count_nonzero(others, axis=1) - np.count_nonzero(there, axis=1)
    similar = np.count_nonzero(there == one[at], axis=1) / filled
    least = percent / 100
    union = (size + sizes) / (1 + least)
    error = np.sqrt(least * (1 - least) / filled * np.clip(1 - filled / union, 1 / filled, 1))
    return similar >= least - SKETCH_ERRORS * error


def _across_groups(block: pa.Table, percent: int) -> pa.Table:
    """Pairs of different groups in one block of neighbours whose sketches allow a link.

    A block holds ``WIDE_REACH`` rows of its own and those of the next block.
    """
    block = block.combine_chunks()
    node, group, size, own = (block[c].to_numpy() for c in ("node", "group", "n_shingles", "own"))
    region = np.unique(block["region"].to_numpy(), return_inverse=True)[1]
    sketch = np.frombuffer(b"".join(block["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, SKETCH_BYTES)
    place = np.arange(len(node))
    found = [np.zeros((2, 0), dtype=np.int64)]
    for i in np.flatnonzero(own):
        others = np.flatnonzero((region == region[i]) & (group != group[i]) & (~own | (place > i)) & _sizes_allow(size, size[i], percent))
        if len(others):
            others = others[sketches_allow(sketch[i], sketch[others], size[i], size[others], percent)]
            found.append(np.sort([np.full(len(others), node[i]), node[others]], axis=0))
    pairs = np.concatenate(found, axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def _mixed_regions(rows: DataFrame) -> DataFrame:
    """``tree, prefix``, number of documents ``n`` and least node ``first`` of the regions that hold several groups."""
    regions = rows.groupBy("tree", "prefix").agg(F.count("*").alias("n"), F.min("node").alias("first"),
                                                 F.min("group").alias("least"), F.max("group").alias("most"))
    return regions.where("least < most").drop("least", "most")


def crowded_candidates(nodes: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Distinct pairs ``a < b`` of different groups in regions of up to ``WIDE_REACH`` documents.

    Such a region lies within two adjacent blocks, so all its pairs are compared.
    """
    rows = _tree_rows(nodes)
    # In smaller regions, close neighbours are all there are.
    regions = _mixed_regions(rows).where(F.col("n").between(REACH + 2, WIDE_REACH))
    rows = rows.join(regions, ["tree", "prefix"], "left_semi")
    ordered = rows.repartitionByRange("tree", "order", "node").sortWithinPartitions("tree", "order", "node")
    # The id holds the partition and, in its lower 33 bits, the place there.
    placed = _write(ordered.select("node", "group", "n_shingles", F.xxhash64("tree", "prefix").alias("region"),
                                   F.monotonically_increasing_id().alias("id")), "crowded")
    part = F.shiftright("id", 33)
    before = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row for each partition
    block = F.floor((F.col("before") + F.col("id").bitwiseAND(2**33 - 1)) / WIDE_REACH)
    ranked = placed.withColumn("part", part).join(F.broadcast(before), "part").withColumn("block", block)
    sketched = sets.join(placed.select("node").distinct(), "node", "left_semi").select(
        "node", arrow_udf(set_sketches, "binary")("shingles").alias("sketch"))
    blocks = ranked.join(sketched, "node").withColumn("own", F.explode(F.array(F.lit(True), F.lit(False))))
    blocks = blocks.select(F.when(F.col("own"), F.col("block")).otherwise(F.col("block") - 1).alias("block"),
                           "own", "region", "node", "group", "n_shingles", "sketch")
    return blocks.groupBy("block").applyInArrow(lambda block: _across_groups(block, percent), "a long, b long").distinct()


def _shared_counts(one: pa.ListArray, two: pa.ListArray) -> np.ndarray:
    """How many shingles each set of ``one`` shares with each of ``two``."""
    sides = []
    for sets in (one, two):
        row = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy(zero_copy_only=False))
        value = sets.flatten().to_numpy()
        new = np.ones(len(value), dtype=bool)
        new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
        order = np.argsort(value[new], kind="stable")
        sides.append((value[new][order], row[new][order]))
    (value_a, row_a), (value_b, row_b) = sides
    common = np.intersect1d(value_a, value_b)
    from_a, from_b = np.searchsorted(value_a, common), np.searchsorted(value_b, common)
    n_a, n_b = np.searchsorted(value_a, common, "right") - from_a, np.searchsorted(value_b, common, "right") - from_b
    shared = np.zeros((len(one), len(two)), dtype=np.float32)

    def places(start: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())

    # Frequent shingles are counted by matrix products, the others pair by pair.
    frequent = n_a * n_b > shared.size / 100
    dense = np.flatnonzero(frequent)
    for part in np.split(dense, range(2048, len(dense), 2048)):
        a, b = np.zeros((len(one), len(part)), dtype=np.float32), np.zeros((len(two), len(part)), dtype=np.float32)
        a[row_a[places(from_a[part], n_a[part])], np.repeat(np.arange(len(part)), n_a[part])] = 1
        b[row_b[places(from_b[part], n_b[part])], np.repeat(np.arange(len(part)), n_b[part])] = 1
        shared += a @ b.T
    rare = np.flatnonzero(~frequent)
    ends = np.cumsum(n_a[rare] * n_b[rare]) // 2_000_000
    for part in np.split(rare, np.flatnonzero(np.diff(ends)) + 1):
        times = np.repeat(n_b[part], n_a[part])
        a = np.repeat(row_a[places(from_a[part], n_a[part])], times)
        b = row_b[places(np.repeat(from_b[part], n_a[part]), times)]
        np.add.at(shared.reshape(-1), a * len(two) + b, np.float32(1))
    return shared


def _links_of_blocks(rows: pa.Table, percent: int) -> pa.Table:
    """Pairs of groups that a link between two blocks of documents joins; a row tells which block it is in, or both."""
    rows = rows.combine_chunks()
    one, two = rows.filter(rows["in_a"]).combine_chunks(), rows.filter(rows["in_b"]).combine_chunks()
    found = [np.zeros((0, 2), dtype=np.int64)]
    if len(one) and len(two):
        sets = [x["shingles"].combine_chunks() for x in (one, two)]
        sets = [x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in sets]
        size_a, size_b = (x.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for x in sets)
        group_a, group_b = one["group"].to_numpy(), two["group"].to_numpy()
        for i, shared in enumerate(_shared_counts(*sets)):
            at = np.flatnonzero(((100 + percent) * shared.astype(np.int64) >= percent * (size_a[i] + size_b)) & (group_b != group_a[i]))
            if len(at):
                others = np.unique(group_b[at])
                found.append(np.sort(np.stack([np.full(len(others), group_a[i]), others], axis=1), axis=1))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def crowd_links(nodes: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs ``a < b`` of groups with a link between them, from all pairs of documents in regions above ``WIDE_REACH``.

    Regions of different trees that share documents are one crowd, so that a
    pair is compared once. Its documents are dealt to blocks of bounded size, and
    each two blocks are compared. Groups that fill blocks of their own are not
    compared with themselves.
    """
    rows = _tree_rows(nodes)
    regions = _mixed_regions(rows).where(F.col("n") > WIDE_REACH)
    together = _write(rows.join(regions, ["tree", "prefix"]).select(F.col("node").alias("a"), F.col("first").alias("b")), "together")
    if together.isEmpty():
        return together
    crowds = component_labels(together)
    weight = F.greatest("n_shingles", F.lit(LEAST_SHINGLES))
    members = _write(nodes.join(crowds.withColumnRenamed("label", "crowd"), "node").select(
        "crowd", "group", "node", weight.alias("weight")), "crowds")
    groups = members.groupBy("crowd", "group").agg(F.sum("weight").alias("weight"))
    groups = groups.withColumn("own", F.when(F.col("weight") > BLOCK_SHINGLES, F.col("group")))
    counts = groups.groupBy("crowd", "own").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"))
    dealt = members.drop("weight").join(groups.drop("weight"), ["crowd", "group"]).join(
        counts.withColumnRenamed("crowd", "c").withColumnRenamed("own", "o"),
        (F.col("crowd") == F.col("c")) & F.col("own").eqNullSafe(F.col("o")))
    dealt = dealt.select("node", "group", F.struct("crowd", "own", F.pmod(F.xxhash64("node"), "blocks").alias("nth")).alias("block"))
    blocks = counts.select("crowd", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("nth"))
    blocks = blocks.select("crowd", "own", F.struct("crowd", "own", "nth").alias("block"))
    pairs = blocks.toDF("crowd", "own_a", "block_a").join(blocks.toDF("crowd", "own_b", "block_b"), "crowd").where(
        (F.col("block_a") <= F.col("block_b")) & ~F.coalesce(F.col("own_a") == F.col("own_b"), F.lit(False)))
    sides = pairs.select("block_a", "block_b", F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block"))
    both = dealt.join(sides, "block").withColumn("in_a", F.col("block") == F.col("block_a")).withColumn(
        "in_b", F.col("block") == F.col("block_b"))
    found = both.join(sets, "node").select("block_a", "block_b", "in_a", "in_b", "group", "shingles").groupBy(
        "block_a", "block_b").applyInArrow(lambda rows: _links_of_blocks(rows, percent), "a long, b long")
    return found.distinct()


def _write(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back: a lost executor doesn't repeat the work before."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.select("a", "b").join(one, "a").join(two, "b").where(
        100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _sets(n: int):
    def shingles(column: pa.Array) -> pa.Array:
        parts = []
        for part in spans.slices(column):
            hashes, edges = shingle_sets(spans.texts_of(part), n)
            parts.append(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(hashes.view(np.int64))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return arrow_udf(shingles, "array<long>")


def components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
               text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every document.

    Documents whose shingle sets are ``percent`` similar are linked; ``component_id`` is the smallest
    id that links reach, and ``kept`` marks the document that has it. A null or
    wordless text has no shingle and is linked with nothing. Rows that repeat
    an id with one text share the verdict; a row without an id is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = _write(texts.select("id", _sketches(shingle_words)("text").alias("s")).select("id", "s.*"), "sketches")
    same = ["print_a", "print_b", "n_shingles"]
    nodes = _write(sketches.where("n_shingles > 0 and id is not null").groupBy(*same).agg(
        F.min("id").alias("node"), F.first("orders").alias("orders")), "nodes")
    pairs = _write(candidates(nodes, percent), "candidates")
    # Sets are kept for the documents that share a prefix with any other one.
    prefixes = _tree_rows(nodes)
    crowded = prefixes.groupBy("tree", "prefix").count().where("count > 1")
    shared = prefixes.join(crowded, ["tree", "prefix"], "left_semi")
    involved = texts.join(shared.select("node").distinct(), F.col("id") == F.col("node"), "left_semi")
    sets = _write(involved.dropDuplicates(["id"]).select(
        F.col("id").alias("node"), _sets(shingle_words)("text").alias("shingles")), "shingle-sets")
    links = _write(confirmed(pairs, sets, percent), "links")
    groups = component_labels(links)
    grouped = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("label", "node")).drop("label")
    rest = _write(crowded_candidates(grouped, sets, percent).join(pairs, ["a", "b"], "left_anti"), "wider-pairs")
    links = groups.select(F.col("node").alias("a"), F.col("label").alias("b")).union(
        _write(confirmed(rest, sets, percent), "links")).union(_write(crowd_links(grouped, sets, percent), "crowd-links"))
    groups = component_labels(links)
    labels = nodes.join(groups, "node", "left").select(*same, F.coalesce("label", "node").alias("component"))
    found = sketches.join(labels, same, "left")
    component = F.coalesce("component", "id")
    return found.select("id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by 3-word shingles."""
    found = components(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def keep_first(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row, the one with the smallest id, of each near-duplicate component by 5-word shingles that are 80% similar.

    Rows count one by one, so that repeats of an id and rows without one lose their copies too.
    """
    row = free_name(docs, "row")
    rows = _write(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    found = components(rows, shingle_words=5, id_col=row, percent=80).select(F.col("id").alias("node"), "component_id")
    found = found.join(rows.select(F.col(row).alias("node"), "doc_id"), "node")
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node"))["node"].alias("first"))
    gone = found.join(first, "component_id").where("node != first").select(F.col("node").alias(row))
    return rows.join(gone, row, "left_anti").drop(row)
