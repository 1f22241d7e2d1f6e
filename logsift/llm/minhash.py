"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has 128 coordinates. In each round every n-gram is hashed into a random
coordinate and keeps it if its value is the smallest there; later rounds only fill what
earlier ones left empty, and a last series of rounds places all n-grams into one given
coordinate each. So every coordinate fills, however small the set, and the share of
equal coordinates of two sketches stays as close to the sets' Jaccard similarity as
for independent draws.

Documents whose sketches agree in a whole band meet. At a similarity of 0.8 a pair
misses all bands with a chance of 5 in 10^8. Whole sketches are compared where
documents meet, and pairs that cannot be similar enough are dropped, again with
a chance of error far below one in a million. What is left forms small clusters, which
are verified on the full sets of n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.jaccard import cluster_links, gram_sets, set_class
from logsift.llm.tables import map_arrow, stored
from logsift.llm.words import mix, text_blocks
from logsift.session import bounded_broadcast

SIZE = 128
BAND = 4
# Sketches that meet in one band and are compared by one task at a time.
BLOCK_ROWS = 4096
_SEEDS = mix(np.arange(1, 2 * SIZE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_EMPTY = np.uint64(2**64 - 1)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of `SIZE` coordinates for each non-empty set of 64-bit hashes."""
    grams, lengths = np.concatenate(sets), np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), lengths)
    out = np.full((len(sets), SIZE), _EMPTY)
    flat = out.reshape(-1)
    for seed in _SEEDS[:SIZE]:
        values = mix(grams ^ seed)
        at = row * SIZE + (values % np.uint64(SIZE)).astype(np.int64)
        free = flat[at] == _EMPTY
        np.minimum.at(flat, at[free], values[free])
        open_rows = (out == _EMPTY).any(1)[row]
        if not open_rows.all():
            grams, row = grams[open_rows], row[open_rows]
        if not len(row):
            return out
    for coordinate, seed in enumerate(_SEEDS[SIZE:]):
        free = out[row, coordinate] == _EMPTY
        np.minimum.at(flat, row[free] * SIZE + coordinate, mix(grams[free] ^ seed))
    return out


def band_hashes(rows: np.ndarray) -> np.ndarray:
    """One hash per band of every sketch."""
    bands = rows.reshape(len(rows), SIZE // BAND, BAND)
    out = np.arange(1, SIZE // BAND + 1, dtype=np.uint64)[None]
    for i in range(BAND):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return out


def least_agreement(percent: int) -> int:
    """Equal coordinates that a pair at the threshold reaches but for one case in billions."""
    share = percent / 100
    return int(SIZE * share - 6.5 * (SIZE * share * (1 - share)) ** 0.5)


def _bytes(column: pa.Array) -> np.ndarray:
    """Sketches stored as one byte a coordinate."""
    data = np.frombuffer(column.cast(pa.binary(SIZE)).buffers()[1], np.uint8)
    return data[column.offset * SIZE : (column.offset + len(column)) * SIZE].reshape(-1, SIZE)


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _shared_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From distinct (band, class) in order: the rows whose band occurs more than once."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [column.to_numpy() for column in batch.columns]
        if last is not None:
            rows = [np.concatenate((kept, column)) for kept, column in zip(last[:2], rows, strict=True)]
        same = rows[0][1:] == rows[0][:-1]
        shared = np.append(same, False)
        shared[1:] |= same
        if last is not None:
            shared[0] |= last[2]
        # The last row waits for its successor.
        last = [column[-1:] for column in rows] + [bool(shared[-1])]
        found = np.flatnonzero(shared[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(column[found]) for column in rows], ["band", "class"])
    if last is not None and last[2]:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in last[:2]], ["band", "class"])


def _leader_links(least: int) -> Callable:
    """From (band, class, sketch) in order: links (a, b) of similar sketches to the band's first one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, leader, sketch = None, 0, np.zeros(SIZE, np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            bands, classes, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _bytes(batch.column(2))
            opens = np.concatenate(([band is None or bands[0] != band], bands[1:] != bands[:-1]))
            # Position 0 is the leader carried over from the last batch.
            first = np.maximum.accumulate(np.where(opens, np.arange(1, len(opens) + 1), 0))
            leaders, with_carried = np.append(leader, classes), np.concatenate((sketch[None], rows))
            like = ((with_carried[first] == rows).sum(1) >= least) & (leaders[first] != classes)
            band, leader, sketch = bands[-1], leaders[first[-1]], with_carried[first[-1]].copy()
            pairs = pa.table([leaders[first][like], classes[like]], ["a", "b"]).group_by(["a", "b"]).aggregate([])
            yield from pairs.to_batches()

    return run


def _cell_links(least: int) -> Callable:
    """From (band, cell, class, component, asks, sketch) in order: links of asking sketches to other components."""

    def solve(classes: np.ndarray, labels: np.ndarray, asks: np.ndarray, rows: np.ndarray) -> list[tuple[int, int]]:
        links, labels, held = [], labels.copy(), ~asks
        ids, label, sketch = classes[held], labels[held], rows[held]
        for i in np.flatnonzero(asks):
            own = label[ids == classes[i]]
            own = own[0] if len(own) else labels[i]
            other = np.flatnonzero(label != own)
            near = other[(sketch[other] == rows[i]).sum(1) >= least]
            for name, at in zip(*np.unique(label[near], return_index=True), strict=True):
                links.append((classes[i], ids[near[at]]))
                label[label == name] = own
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns[:5]] + [_bytes(batch.column(5))]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
            ends = np.flatnonzero((columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])) + 1
            links = [link for s, e in zip([0, *ends[:-1]], ends, strict=False) for link in solve(*(c[s:e] for c in columns[2:]))]
            held = [column[ends[-1] if len(ends) else 0 :].copy() for column in columns]
            yield _pairs(*np.array(links, np.int64).reshape(-1, 2).T)
        if held is not None:
            yield _pairs(*np.array(solve(*held[2:]), np.int64).reshape(-1, 2).T)

    return run


def similar_sketches(classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all classes whose sketches share a band and are similar enough.

    `classes` has class, bands and sketch. Where a band gathers classes of several
    components after a comparison with its first class, those outside its largest
    component are compared with all others, in blocks of bounded size.
    """
    least = least_agreement(percent)
    bands = classes.select(F.explode("bands").alias("band"), "class").repartition("band").sortWithinPartitions("band", "class")
    shared = map_arrow(bands, _shared_bands, "band long, class long")
    met = stored(shared.join(classes.select("class", "sketch"), "class").select("band", "class", "sketch"), "meetings")
    in_order = met.repartition("band").sortWithinPartitions("band", "class")
    links = stored(map_arrow(in_order, _leader_links(least), "a long, b long"), "links")

    found = connected_components(links).withColumnRenamed("node", "class")
    met = met.join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))
    met = stored(met, "meetings")
    mixed = met.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band")
    mixed = mixed.agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    blocks, chunks = (F.ceil(n / BLOCK_ROWS).cast("int") for n in (F.col("n"), F.col("n") - F.col("main.n")))
    mixed = mixed.where("parts > 1").select("band", F.col("main.component").alias("main"), blocks.alias("blocks"), chunks.alias("chunks"))
    placed = met.join(mixed, "band").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    held = placed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("asks", F.lit(False))
    asking = placed.where("component <> main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asking = asking.withColumn("chunk", F.pmod(F.xxhash64("class", F.lit(1)), "chunks")).withColumn("asks", F.lit(True))
    cell = (F.col("chunk") * F.col("blocks") + F.col("block")).cast("long").alias("cell")
    columns = ["band", cell, "class", "component", "asks", "sketch"]
    cells = held.select(*columns).unionByName(asking.select(*columns))
    cells = cells.repartition("band", "cell").sortWithinPartitions("band", "cell")
    return links.unionByName(map_arrow(cells, _cell_links(least), "a long, b long"))


def minhash_classes(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles and component_id.

    Two documents link when `percent` of the union of their word n-gram sets is in both;
    `component_id` is the smallest doc_id reachable by links, the own one included.
    A-Z count as a-z. A text with fewer than `length` words is one n-gram; a null or
    wordless text has an empty set and links to nothing. Repeated rows and ids return
    once per row; rows without a doc_id link only to equal sets. Links are found with the
    chance of error stated above and confirmed on the full sets.
    """
    rows = docs.select(docs["doc_id"], docs["text"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in text_blocks(batch.column(1), lower=True):
                sets = list(gram_sets(block, length))
                filled = [s for s in sets if len(s)]
                rows = sketches(filled) if filled else np.zeros((0, SIZE), np.uint64)
                place = np.cumsum([0] + [len(s) > 0 for s in sets])
                short = (rows >> np.uint64(40)).astype(np.uint8).tobytes()
                ends = pa.array(place * (SIZE // BAND), pa.int32())
                arrays = [
                    batch.column(0).slice(at, len(sets)),
                    pa.array([set_class(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(band_hashes(rows).ravel().view(np.int64))),
                    pa.array([short[SIZE * a : SIZE * b] for a, b in zip(place[:-1], place[1:], strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "class", "n_shingles", "bands", "sketch"])

    schema = "doc_id long, class long, n_shingles long, bands array<long>, sketch binary"
    sets = stored(map_arrow(rows, measure, schema), "sketches")
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    classes = stored(classes, "classes")
    clusters = connected_components(similar_sketches(classes, percent))
    clusters = clusters.select(F.col("node").alias("class"), F.col("component").alias("cluster"))
    members = stored(classes.select("class", "doc_id").join(clusters, "class"), "members")
    texts = stored(rows.join(bounded_broadcast(members)[0], "doc_id").select("class", "cluster", "text"), "texts")

    linked = connected_components(cluster_links(texts, length, percent)).withColumnRenamed("node", "class")
    linked = classes.select("class", "doc_id").join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = stored(linked.join(smallest, "component").select("class", "component_id"), "components")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(of_class, "class").select("doc_id", "n_shingles", "component_id").unionByName(alone)
