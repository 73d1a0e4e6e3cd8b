"""Near duplicates: documents whose sets of five-word shingles overlap by 80% or more.

An exact similarity join by prefix filtering. All shingles have one order, rare
ones first. Two sets that overlap enough must share a shingle among the first
few of each, so only documents that meet there are compared:

1. Shingles are counted in a table of fixed size, which gives the order. (Any
   order gives the same links; rare first gives few meetings.)
2. Documents with equal sets are one class, represented by its smallest id.
3. For each shingle in the representatives' prefixes, the document in which it
   stands earliest is the hub. Every other document that has it joins that hub's
   group, so each pair that can be linked meets in a group.
4. Within a group, short sketches of the sets (how many shingles fall in each range
   of hashes) rule out most documents: sketches that differ too much prove that the
   sets do. Whole sets are then compared, but for pairs that are connected already
   or whose sizes rule a link out. Large groups are split into blocks that all
   hold the hub. If some documents are not connected with it then, each two parts of
   the group meet in a block of their own, so no task holds more than a block.
5. Links are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.components import connected_components
from bronzewing.llm.tables import documents, stored
from bronzewing.llm.words import Words, binary_array, hashed_runs, mixed, word_slices

SHINGLE_WORDS = 5
COUNT_BITS = 20
COUNT_BLOCK = 4096
BLOCK_BYTES = 8 << 20


def _shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted by hash: texts, hashes, first index by text.

    A text with fewer words than a shingle has one shingle of them all.
    """
    text = words.text_of_word()
    runs = hashed_runs(words.hash, SHINGLE_WORDS)
    owner = text[: len(runs)]
    whole = owner == text[SHINGLE_WORDS - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    runs, owner = runs[whole], owner[whole]
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        alone = [hashed_runs(words.hash[words.first[t] : words.first[t + 1]], sizes[t])[0] for t in short]
        alone = mixed(np.array(alone, dtype=np.uint64) + sizes[short].astype(np.uint64))
        runs, owner = np.concatenate([runs, alone]), np.concatenate([owner, short])
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    runs, owner = runs[new], owner[new]
    return owner, runs, np.searchsorted(owner, np.arange(words.n_texts + 1))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each hash bucket occur; a table of 4 MB."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
        for _, words in word_slices(batches, "text"):
            total += np.bincount(_bucket(_shingle_sets(words)[1]), minlength=len(total)).astype(np.uint32)
        yield table_rows({k: x for k, x in enumerate(total.reshape(-1, COUNT_BLOCK)) if x.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), dtype=np.uint32)
        yield table_rows(sums)

    def table_rows(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"block": pa.array(blocks, pa.int32()), "counts": pa.array([x.tobytes() for x in blocks.values()], pa.binary())})

    schema = "block int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    total = np.zeros((1 << COUNT_BITS) // COUNT_BLOCK * COUNT_BLOCK, dtype=np.uint32).reshape(-1, COUNT_BLOCK)
    for row in parts.collect():
        total[row.block] = np.frombuffer(row.counts, dtype=np.uint32)
    return total.ravel()


def _set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set, whatever the order of its shingles."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64)])
    return mixed(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketches(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set how many shingles each range of hashes has, and where its ranges begin.

    A set of n has the largest power of two up to n / 4 as its number of ranges. The
    differences of two sketches add up to no more than the shingles that the sets don't share.
    """
    sizes = np.diff(first)
    bits = np.maximum(np.log2(np.maximum(sizes, 4)).astype(np.int64) - 2, 0)
    begins = np.concatenate([[0], np.cumsum(1 << bits)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = (shingles >> np.uint64(32)).astype(np.int64) >> (32 - bits[owner])
    return np.minimum(np.bincount(begins[owner] + place, minlength=begins[-1]), 255).astype(np.uint8), begins


def set_summaries(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, sketch) of each document's set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in word_slices(batches, "text"):
            _, shingles, first = _shingle_sets(words)
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "n_shingles": pa.array(np.diff(first), pa.int64()),
                    "set_key": pa.array(_set_keys(shingles, first)),
                    "sketch": binary_array(*_sketches(shingles, first)),
                }
            )

    return docs.mapInArrow(read, "doc_id long, n_shingles long, set_key long, sketch binary")


def rare_shingles(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """(set_key, place, shingle): the first shingles of each set, rare ones first."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for _, words in word_slices(batches, "text"):
            owner, shingles, first = _shingle_sets(words)
            sizes = np.diff(first)
            order = np.lexsort((shingles, counts[_bucket(shingles)], owner))
            least = -(-4 * sizes // 5)  # shingles in common with a set that is linked
            place = np.arange(len(owner)) - first[owner]
            picked = place < (sizes - least + 1)[owner]
            yield pa.record_batch(
                {
                    "set_key": pa.array(_set_keys(shingles, first)[owner[picked]]),
                    "place": pa.array(place[picked], pa.int32()),
                    "shingle": pa.array(shingles[order][picked].view(np.int64)),
                }
            )

    return docs.select("text").mapInArrow(read, "set_key long, place int, shingle long")


def _sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles): each whole set as 32-bit hashes.

    Two different shingles are taken for one with odds of one in 2**32, for the
    few that a pair doesn't share; everything else uses 64 bits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in word_slices(batches, "text"):
            _, shingles, first = _shingle_sets(words)
            yield pa.record_batch({"doc_id": part["doc_id"], "shingles": binary_array((shingles >> np.uint64(32)).astype(np.uint32), first)})

    return docs.mapInArrow(read, "doc_id long, shingles binary")


def linked_within(ids: list[int], sets: list[np.ndarray], roots: list[int]) -> list[tuple[int, int]]:
    """Links that connect all documents of a group that links of the group can connect.

    roots: what each is connected with already; equal values are one component.
    Compares documents with all outside their own component, until those not yet
    compared are all in the largest one. It may change on the way.
    """
    owner = np.repeat(np.arange(len(sets)), sizes := np.array([len(x) for x in sets]))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    component = np.unique(np.array(roots), return_inverse=True)[1]
    found, has = [], np.zeros(len(values), dtype=bool)
    compared, waiting = np.zeros(len(sets), dtype=bool), [0]
    while len(waiting):
        k = waiting[0]
        compared[k] = True
        able = (component != component[k]) & (5 * np.minimum(sizes, sizes[k]) >= 4 * np.maximum(sizes, sizes[k]))
        if able.any():
            has[codes[first[k] : first[k + 1]]] = True
            common = np.bincount(owner[has[codes]], minlength=len(sets))
            has[codes[first[k] : first[k + 1]]] = False
            for j in np.flatnonzero(able & (5 * common >= 4 * (sizes + sizes[k] - common))):
                if component[j] != component[k]:
                    found.append((ids[k], ids[j]))
                    component[component == component[j]] = component[k]
        waiting = np.flatnonzero(~compared & (component != np.bincount(component).argmax()))
    return found


def with_possible_partner(sketches: list[np.ndarray], sizes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Which sets of a group may have a link to another component within it, as far as their sketches tell.

    Sets of the largest component are only met by the others, which must then all be compared.
    """
    found = np.zeros(len(sizes), dtype=bool)
    _, codes, counts = np.unique(roots, return_inverse=True, return_counts=True)
    largest = (codes == counts.argmax()) & (counts.max() > 1)
    widths = np.array([len(x) for x in sketches])
    for width in np.unique(widths):  # linked sets have as many ranges, or twice as many
        here = np.flatnonzero((widths == width) | (widths == 2 * width))
        folded = np.stack([np.asarray(sketches[k], dtype=np.int16).reshape(width, -1).sum(axis=1, dtype=np.int16) for k in here])
        n = sizes[here]
        for k in range(len(here)):
            if largest[here[k]] or (found[here[k]] and not largest.any()):
                continue
            apart = np.abs(folded - folded[k]).sum(axis=1, dtype=np.int64)
            near = 9 * apart <= n + n[k]  # 100 * common >= 80 * union, with common = (n + n' - apart) / 2
            near &= codes[here] != codes[here[k]]
            if near.any():
                found[here[k]] = True
                found[here[near]] = True
    return found


def _groups(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[list[tuple]]:
    """The rows of each (hub, block), which follow each other, as lists of the columns' values."""
    key, group = None, []
    for batch in batches:
        for row_key, row in zip(
            zip(batch["hub"].to_pylist(), batch["block"].to_pylist(), strict=True),
            zip(*(batch[c].to_pylist() for c in columns), strict=True),
            strict=True,
        ):
            if row_key != key:
                if len(group) > 1:
                    yield group
                key, group = row_key, []
            group.append(row)
    if len(group) > 1:
        yield group


def _by_group(members: DataFrame) -> DataFrame:
    """The rows of each (hub, block) in one partition and in order, the hub's first."""
    ordered = F.col("doc_id") != F.col("hub")
    return members.repartition("hub", "block").sortWithinPartitions("hub", "block", ordered, "doc_id")


def _possible(members: DataFrame) -> DataFrame:
    """The rows (hub, block, doc_id, root, n_shingles, sketch) less those without a possible link in their block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ("hub", "block", "doc_id", "root", "n_shingles", "sketch")):
            *keys, sizes, sketches = zip(*group, strict=True)
            keep = with_possible_partner([np.frombuffer(x, dtype=np.uint8) for x in sketches], np.array(sizes), np.array(keys[3]))
            if keep.any():
                yield pa.record_batch([pa.array(np.array(x)[keep], pa.int64()) for x in keys], names=["hub", "block", "doc_id", "root"])

    return _by_group(members).mapInArrow(read, "hub long, block long, doc_id long, root long")


def _paired(split: DataFrame, merged: DataFrame, block_bytes: int) -> DataFrame:
    """The members of large groups with their root, in a block for each two parts of a group.

    A part takes half a block, and holds documents that are connected with the hub or others.
    Two parts that are both connected with it need no block.
    """
    rows = split.join(merged.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rows = rows.withColumn("root", F.coalesce("component", "doc_id")).drop("component")
    rows = rows.join(rows.where("doc_id = hub").select("hub", F.col("root").alias("hub_root")), "hub")
    apart = F.col("root") != F.col("hub_root")

    def parts(which: Column) -> Column:
        return F.ceil(F.sum(F.when(which, F.col("n_shingles"))) * 8 / block_bytes)

    sizes = rows.groupBy("hub").agg(parts(apart).alias("n_apart"), parts(~apart).alias("n_linked")).where("n_apart > 0")
    rows = rows.join(sizes.withColumn("n", F.col("n_apart") + F.col("n_linked")), "hub")
    of = F.xxhash64("doc_id")
    rows = rows.withColumn("part", F.when(apart, F.pmod(of, F.col("n_apart"))).otherwise(F.col("n_apart") + F.pmod(of, F.col("n_linked"))))
    others = F.sequence(F.lit(0).cast("long"), F.when(apart, F.col("n")).otherwise(F.col("n_apart")) - 1)
    pairs = F.transform(F.filter(others, lambda x: x != F.col("part")), lambda x: F.least(x, "part") * F.col("n") + F.greatest(x, "part"))
    return rows.select("hub", "doc_id", "root", "n_shingles", "sketch", F.explode(pairs).alias("block"))


def _links(members: DataFrame) -> DataFrame:
    """Links (a, b) within each (hub, block) of the rows (hub, block, doc_id, root, shingles)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ("doc_id", "shingles", "root")):
            ids, sets, roots = map(list, zip(*group, strict=True))
            if found := linked_within(ids, [np.frombuffer(x, dtype=np.uint32) for x in sets], roots):
                yield pa.record_batch(dict(zip("ab", map(pa.array, zip(*found, strict=True)), strict=True)))

    return _by_group(members).mapInArrow(read, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    component_id is the smallest id that links reach; two documents are linked if
    their shingles in common are at least 80% of those of either. Letters A-Z
    count as lower case. A text with one to four words has one shingle; one without
    words, or null, has none and is linked with nothing. Rows with a null id come
    back as components of their own, with a null component_id. Ids are integers;
    rows that repeat an id and its text count as copies. Other columns aren't read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    summaries = stored(set_summaries(docs), "shingle-sets")
    usable = summaries.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    rare = rare_shingles(docs.where("doc_id is not null"), shingle_counts(docs))
    hubs = (
        rare.groupBy("shingle")
        .agg(F.min(F.struct("place", "set_key")).alias("least"), F.min("set_key").alias("one"), F.max("set_key").alias("other"))
        .where("one <> other")
        .select("shingle", F.col("least.set_key").alias("hub_key"))
    )
    met = rare.join(hubs, "shingle").select("hub_key", "set_key").distinct()
    met = met.join(classes, "set_key").select("hub_key", F.col("class_id").alias("doc_id"))
    met = met.join(classes.select(F.col("set_key").alias("hub_key"), F.col("class_id").alias("hub")), "hub_key")
    members = stored(met.join(usable.drop("set_key"), "doc_id").drop("hub_key"), "groups")

    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") * 4 / block_bytes).alias("blocks"))
    split = stored(members.join(blocks.where("blocks > 1"), "hub"), "split-groups")
    whole = members.join(blocks.where("blocks <= 1"), "hub").withColumn("block", F.lit(0).cast("long"))
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = split.withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("hub"), everywhere).otherwise(own)))
    first = _possible(whole.unionByName(dealt).withColumn("root", F.col("doc_id")))
    sets = _sets(docs.where("doc_id is not null"))
    links = stored(_links(sets.join(first, "doc_id")), "links")
    merged = connected_components(links)
    if not split.isEmpty():
        more = _links(sets.join(_possible(_paired(split.drop("blocks"), merged, block_bytes)), "doc_id"))
        merged = connected_components(links.unionByName(more))
    joined = classes.join(merged.withColumnRenamed("node", "class_id"), "class_id", "left")
    joined = joined.select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    found = summaries.join(joined, "set_key", "left")
    alone = F.col("n_shingles") == 0
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))).alias("component_id"),
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each component, columns unchanged: the one with the smallest id."""
    gone = similar_documents(docs, id_col, text_col).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone.distinct(), docs[id_col] == gone["_gone"], "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return similar_documents(documents(spark, data_dir))
