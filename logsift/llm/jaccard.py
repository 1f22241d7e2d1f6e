"""Exact join of documents by the Jaccard similarity of their word n-grams.

N-grams are hashed into groups, in two ways:

- Meeting. If two sets differ in at most d n-grams and are dealt into more than d
  groups, at least one group is equal in both. Documents therefore meet where the
  contents of a group agree. No linked pair is missed, and two unrelated documents
  rarely agree in a whole group. N-grams that many texts share are left out of the
  groups first: that can only bring two sets closer, so it misses no pair either,
  and documents that share a popular passage do not meet through it.
- Bounding. The sizes of 64 groups make a point per document. The overlap of two
  sets is at most the sum of the smaller coordinates, and a tree over the points,
  each node holding the upper corner of its box, leaves out whole boxes at once.
  Pairs that pass are verified on the n-grams themselves.

Equal sets are one class from the start, and only classes are compared. Classes
that meet, directly or through others, form a loose cluster. Their points alone are
compared first, which splits it into clusters that may really hold links; only the
texts of these are shuffled. A small cluster is solved in one task. A large one is cut
into blocks: all blocks are first compared with a few pivot documents, and only
documents outside the largest component found so far are then compared with
everything in the cluster, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.tables import map_arrow, stored
from logsift.llm.words import TextBlock, mix, text_blocks, window_hashes
from logsift.session import bounded_broadcast

GROUPS = 64
LEAF = 16
# Documents of a cluster that one task holds at a time.
BLOCK_DOCS = 128
# Points of a cluster that one task holds at a time, twice.
BLOCK_POINTS = 2048
# Documents, about, that all others of a large cluster are compared with first.
PIVOTS = 16
# N-grams in at least COMMON_TEXTS texts and in one of COMMON_SHARE texts count as common.
COMMON_TEXTS = 10
COMMON_SHARE = 1000
# N-grams are first counted in 2**CELL_BITS cells, of which PART_CELLS are added up at a time.
CELL_BITS = 22
PART_CELLS = 1 << 14
_BAND_RATIO = 1.3


def gram_sets(block: TextBlock, length: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending.

    A text with fewer than `length` words has its whole word sequence as the one
    element; a text without words has none.
    """
    words = block.hasher()(block.start, block.end)
    grams = window_hashes(words, length)
    for first, last in zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True):
        if last - first >= length:
            yield np.unique(grams[first : last - length + 1])
        else:
            yield window_hashes(words[first:last], last - first) if last > first else grams[:0]


def set_class(grams: np.ndarray) -> int:
    """Identity of a set, equal for equal sets."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


class Threshold:
    """Link rule 100 * intersection >= percent * union, in exact integers."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * _BAND_RATIO)))
        self.edges = np.array(edges)

    def needed(self, sizes_sum):
        """Smallest intersection of two linked sets whose sizes add up to `sizes_sum`."""
        return -(-self.percent * sizes_sum // (100 + self.percent))

    def largest(self, size: int) -> int:
        """Size of the largest set that can link to one of `size`."""
        return 100 * size // self.percent

    def signatures(self, grams: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Hashes of the group contents by which this set meets those it may link to.

        `common` holds the n-grams left out of the groups, ascending.

        Sizes are cut into bands, each with its own number of groups, enough for
        any linked pair whose smaller set is in the band. A set takes part in its
        own band and in those of the smaller sets it may link to. Empty groups agree
        too easily and are left out; a set with so many of them that a partner might
        agree in nothing else keeps them.
        """
        n = len(grams)
        if not n:
            return grams
        if len(common):
            at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
            grams = grams[common[at] != grams]
        mixed = mix(grams)
        smallest = -(-self.percent * n // 100)
        low, high = np.searchsorted(self.edges, [smallest, n], "right") - 1
        out = []
        for band in range(low, high + 1):
            top = int(self.edges[band + 1]) - 1
            differ = (100 - self.percent) * (top + self.largest(top)) // (100 + self.percent)
            groups = differ + 1 + (differ + 2) // 5
            # The grams are in order, so the upper bits deal them into consecutive runs.
            group = (grams >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))[: len(group)])
            sums = np.add.reduceat(mixed, starts) if len(starts) else mixed
            filled = group[starts]
            if groups - len(starts) >= groups - differ:
                empty = np.setdiff1d(np.arange(groups, dtype=np.uint64), filled)
                filled, sums = np.concatenate((filled, empty)), np.concatenate((sums, np.zeros(len(empty), np.uint64)))
            out.append(mix(sums + mix(filled + np.uint64(band << 40))))
        return np.concatenate(out)


class CountTree:
    """Points of group counts under boxes; finds the sets that may overlap enough."""

    def __init__(self, points: np.ndarray, threshold: Threshold):
        self.threshold = threshold
        sizes, points = points.sum(1, dtype=np.int64), points.astype(np.int32)
        self.order = np.lexsort((points[:, 0], sizes))
        self.sizes, self.levels, self.ones = sizes[self.order], [points[self.order]], np.ones(GROUPS, np.int32)
        while len(self.levels[-1]) > LEAF:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), LEAF)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Positions of the sets whose overlap with the given one can be large enough."""
        at = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            corners = level if len(at) == len(level) else level[at]
            most = np.minimum(corners, point) @ self.ones
            if not depth:
                return self.order[at[most >= self.threshold.needed(self.sizes[at] + size)]]
            # A union has at least `size` elements.
            at = at[100 * most >= self.threshold.percent * size]
            at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
            at = at[at < len(self.levels[depth - 1])]
        return at


def group_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, how many of its elements fall into each of the groups."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    group = (np.concatenate(sets) >> np.uint64(20)) % np.uint64(GROUPS) if len(row) else row
    return np.bincount(row * GROUPS + group.astype(np.int64), minlength=len(sets) * GROUPS).reshape(-1, GROUPS)


def find_links(
    ids: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, answers: np.ndarray, threshold: Threshold
) -> list[tuple[int, int]]:
    """Links between asking and answering sets, enough of them to connect all that are linked."""
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    held, points, links = np.flatnonzero(answers), group_counts(sets), []
    tree = CountTree(points[held], threshold)
    for i in np.flatnonzero(asks).tolist():
        for j in held[tree.search(points[i].astype(np.int32), len(sets[i]))].tolist():
            if ids[i] == ids[j] or root(i) == root(j):
                continue
            small, large = sorted((sets[i], sets[j]), key=len)
            places = np.minimum(np.searchsorted(large, small), len(large) - 1)
            if np.count_nonzero(large[places] == small) >= threshold.needed(len(small) + len(large)):
                parent[root(i)] = root(j)
                links.append((int(ids[i]), int(ids[j])))
    return links


def near_points(ids: np.ndarray, points: np.ndarray, threshold: Threshold) -> list[tuple[int, int]]:
    """Links that connect all sets whose points allow them enough overlap."""
    tree, label, links = CountTree(points, threshold), np.arange(len(ids)), []
    for i, size in enumerate(points.sum(1, dtype=np.int64).tolist()):
        if (label == label[i]).all():
            break
        near = tree.search(points[i].astype(np.int32), size)
        near = near[label[near] != label[i]]
        for name, at in zip(*np.unique(label[near], return_index=True), strict=True):
            links.append((int(ids[i]), int(ids[near[at]])))
            label[label == name] = label[i]
    return links


def _point_links(percent: int) -> Callable:
    """Compares points: (cluster, cell, class, counts), cells in order, to links (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threshold, cell, rows = Threshold(percent), None, []

        def solve() -> list[tuple[int, int]]:
            ids, counts = zip(*rows, strict=True)
            points = np.frombuffer(b"".join(counts), np.uint32).reshape(-1, GROUPS)
            return near_points(np.array(ids), points, threshold)

        for batch in batches:
            links = []
            for cluster, number, class_id, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (cluster, number) != cell:
                    links += solve() if rows else []
                    cell, rows = (cluster, number), []
                rows.append((class_id, counts))
            yield _link_batch(links)
        if rows:
            yield _link_batch(solve())

    return run


def _split_clusters(members: DataFrame, percent: int) -> DataFrame:
    """(class, cluster): the loose clusters of `members` (class, cluster, counts), split where no link can be.

    Every two blocks of a cluster's points are compared in a task of their own.
    """
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_POINTS).cast("int").alias("blocks"))
    large = bounded_broadcast(stored(blocks.where("blocks > 1"), "clusters"))[0]
    placed = members.join(large, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    cells = placed.select("cluster", cell.alias("cell"), "class", "counts")
    cells = cells.repartition("cluster", "cell").sortWithinPartitions("cluster", "cell")
    near = connected_components(map_arrow(cells, _point_links(percent), "a long, b long"))
    return near.select(F.col("node").alias("class"), F.col("component").alias("cluster"))


def _meeting_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (signature, class) in order: each class with the first one of its signature."""
    last_signature = last_lead = None
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, classes = (column.to_numpy() for column in batch.columns)
        opens = np.concatenate(([signature[0] != last_signature], signature[1:] != signature[:-1]))
        opened = np.maximum.accumulate(np.where(opens, np.arange(len(opens)), -1))
        lead = np.where(opened >= 0, classes[opened], last_lead if last_lead is not None else 0)
        last_signature, last_lead = signature[-1], lead[-1]
        met = lead != classes
        pairs = pa.table({"a": lead[met], "b": classes[met]}).group_by(["a", "b"]).aggregate([])
        yield from pairs.to_batches()


def _cell_links(length: int, percent: int) -> Callable:
    """Solves cells: (cluster, cell, class, text, asks, answers), cells in order, to links (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threshold, cell, rows = Threshold(percent), None, []

        def solve() -> list[tuple[int, int]]:
            ids, sets, asks, answers = zip(*rows, strict=True)
            return find_links(np.array(ids), list(sets), np.array(asks), np.array(answers), threshold)

        for batch in batches:
            links = []
            sets = [s for _, block in text_blocks(batch.column(3), lower=True) for s in gram_sets(block, length)]
            keys, (classes, asks, answers) = zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True), (
                batch.column(i).to_pylist() for i in (2, 4, 5)
            )
            for key, class_id, grams, ask, answer in zip(keys, classes, sets, asks, answers, strict=True):
                if key != cell:
                    links += solve() if rows else []
                    cell, rows = key, []
                # Where ids repeat, a row may carry the text of another class.
                if set_class(grams) == class_id:
                    rows.append((class_id, grams, ask, answer))
            yield _link_batch(links)
        if rows:
            yield _link_batch(solve())

    return run


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _solve(cells: DataFrame, length: int, percent: int) -> DataFrame:
    cells = cells.select("cluster", "cell", "class", "text", "asks", "answers")
    cells = cells.repartition("cluster", "cell").sortWithinPartitions("cluster", "cell")
    return stored(map_arrow(cells, _cell_links(length, percent), "a long, b long"), "links")


def cluster_links(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links within clusters; `texts` has class, cluster and text."""
    blocks = F.ceil(F.count("*") / BLOCK_DOCS).cast("int")
    # At most one row per BLOCK_DOCS texts.
    large = texts.groupBy("cluster").agg(blocks.alias("blocks"), F.ceil(F.count("*") / PIVOTS).alias("per_pivot"))
    large = stored(large.where("blocks > 1"), "clusters")
    placed = texts.join(bounded_broadcast(large)[0], "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    whole = F.col("blocks") == 1
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pivots = placed.where(~whole & (F.pmod(F.xxhash64("class", F.lit(2)), "per_pivot") == 0)).withColumn("cell", every_block)
    first = placed.withColumns({"asks": whole, "answers": F.lit(True)}).unionByName(
        pivots.withColumns({"asks": F.lit(True), "answers": F.lit(False)})
    )
    links = _solve(first, length, percent)
    if large.isEmpty():
        return links

    found = connected_components(links).withColumnRenamed("node", "class")
    members = placed.where(~whole).join(found, "class", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "class")), "cluster-members")
    main = members.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    main = main.groupBy("cluster").agg(F.max(F.struct("n", "component"))["component"].alias("main"))
    main = bounded_broadcast(stored(main, "clusters"))[0]
    # Two linked documents are both in the main component, or one of them is in the rest.
    rest = stored(members.join(main, "cluster").where("component <> main").drop("main"), "cluster-rest")
    chunks = rest.groupBy("cluster").agg(blocks.alias("chunks"))
    chunks = bounded_broadcast(stored(chunks, "clusters"))[0]
    cell = (F.col("chunk") * F.col("blocks") + F.col("cell")).cast("int")
    asking = rest.join(chunks, "cluster").withColumn("chunk", F.pmod(F.xxhash64("class", F.lit(1)), "chunks"))
    asking = asking.withColumn("cell", every_block)
    held = members.join(chunks, "cluster").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    second = asking.withColumns({"asks": F.lit(True), "answers": F.lit(False), "cell": cell}).unionByName(
        held.withColumns({"asks": F.lit(False), "answers": F.lit(True), "cell": cell})
    )
    return links.unionByName(_solve(second, length, percent))


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _full_cells(texts: DataFrame, length: int, least: int) -> np.ndarray:
    """Cells whose n-grams are, taken together, found at least `least` times.

    Every task counts in an array of its own, and the arrays are added part by part.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for _, block in text_blocks(batch.column(1), lower=True):
                np.add.at(counts, _cells(np.concatenate(list(gram_sets(block, length)))), np.uint32(1))
        for part, some in enumerate(counts.reshape(-1, PART_CELLS)):
            if most := some.max():
                # In the smallest integers that hold them.
                data = some.astype(np.min_scalar_type(most)).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([data])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total = sums.setdefault(part, np.zeros(PART_CELLS, np.int64))
                total += np.frombuffer(data, f"u{len(data) // PART_CELLS}")
        for part, total in sums.items():
            full = np.flatnonzero(total >= least) + part * PART_CELLS
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64())], ["cell"])

    tallies = map_arrow(texts, tally, "part int, counts binary").repartition("part")
    return map_arrow(tallies, add, "cell long").toPandas()["cell"].to_numpy(np.int64)


def common_grams(docs: DataFrame, length: int) -> np.ndarray:
    """N-grams found in many of the texts, ascending; `docs` has doc_id and text.

    All texts count. N-grams are first counted in cells of hashed n-grams, a table of
    fixed size; only those in cells that reach the limit are then counted one by one.
    As each is in one of COMMON_SHARE texts, there are at most COMMON_SHARE times as
    many as a text has on average.
    """
    least = max(COMMON_TEXTS, docs.count() // COMMON_SHARE)
    cells = _full_cells(docs, length, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.zeros(1 << CELL_BITS, bool)
        full[cells] = True
        for batch in batches:
            for _, block in text_blocks(batch.column(1), lower=True):
                grams = np.concatenate(list(gram_sets(block, length)))
                found, n = np.unique(grams[full[_cells(grams)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

    counts = map_arrow(docs, run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = counts.where(F.col("n") >= least).select("gram").toPandas()["gram"]
    return np.sort(grams.to_numpy(np.int64).view(np.uint64))


def near_duplicate_classes(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles and component_id.

    Two documents link when `percent` of the union of their n-gram sets is in both;
    `component_id` is the smallest doc_id reachable by links, the own one included.
    A-Z count as a-z. A null or wordless text has an empty set and links to nothing.
    Repeated rows and ids return once per row; rows without a doc_id link only to
    equal sets. Sets are told apart by 64-bit hashes.
    """

    rows = docs.select(docs["doc_id"], docs["text"])
    common = common_grams(rows, length)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threshold = Threshold(percent)
        for batch in batches:
            for at, block in text_blocks(batch.column(1), lower=True):
                sets = list(gram_sets(block, length))
                signatures = [threshold.signatures(s, common) for s in sets]
                ends = np.cumsum([0, *map(len, signatures)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)),
                        pa.array([set_class(s) for s in sets], pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([point.tobytes() for point in group_counts(sets).astype(np.uint32)], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(np.concatenate(signatures).view(np.int64))
                        ),
                    ],
                    ["doc_id", "class", "n_shingles", "counts", "signatures"],
                )

    measured = map_arrow(rows, measure, "doc_id long, class long, n_shingles long, counts binary, signatures array<long>")
    sets = stored(measured, "sets")
    filled = sets.where("n_shingles > 0")
    meetings = filled.select(F.explode("signatures").alias("signature"), "class")
    meetings = meetings.repartition("signature").sortWithinPartitions("signature", "class")
    met = connected_components(map_arrow(meetings, _meeting_links, "a long, b long"))
    classes = filled.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("counts").alias("counts"))
    classes = stored(classes, "classes")
    loose = classes.join(met.select(F.col("node").alias("class"), F.col("component").alias("cluster")), "class")
    clusters = _split_clusters(stored(loose.select("class", "cluster", "counts"), "loose-clusters"), percent)
    members = stored(classes.select("class", "doc_id").join(clusters, "class"), "members")
    texts = stored(rows.join(bounded_broadcast(members)[0], "doc_id").select("class", "cluster", "text"), "texts")
    linked = connected_components(cluster_links(texts, length, percent)).withColumnRenamed("node", "class")
    linked = classes.select("class", "doc_id").join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = stored(linked.join(stored(smallest, "components"), "component").select("class", "component_id"), "components")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(of_class, "class").select("doc_id", "n_shingles", "component_id").unionByName(alone)
