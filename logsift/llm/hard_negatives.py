"""Exact mining of hard negatives with candidate lists shared by clusters of anchors.

Rows are grouped by direction around a few centres. For a group of candidates and a
cluster of anchors, every candidate has an angular bound: its length times the cosine
of its angle to the cluster's centre less the cluster's widest angle. No anchor of the
cluster can score more with it, per unit of the anchor's length. Candidates are
sorted by this bound once per cluster, and every member walks down the list until
the bound certifies that nothing further down can enter its answer.

Two walks are made: the first finds each anchor's positives, the second the negatives
in the score window of each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import map_arrow, stored

# Candidates, and anchors, that one task holds at a time.
BLOCK_ROWS = 8192
MAX_CENTRES = 256
# Sampled rows per centre that place the centres and give first bounds on the scores.
SAMPLE_PER_CENTRE = 16
# Candidates that a cluster's members score between two looks at the bound.
_STRIDE = 512
_SLACK = 1e-9


def _matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Rows of integers as doubles, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), dims))
    for i, row in enumerate(vectors.to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else vectors.to_numpy()):
        out[i, : len(row)] = row
    return out


def _directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector keeps the length 0."""
    lengths = np.sqrt((rows**2).sum(1))
    return rows / np.maximum(lengths, 1e-300)[:, None], lengths


def _angles(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centres.T, -1, 1))


def centre_directions(sample: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """`n` unit vectors around which the sampled rows gather (spherical k-means)."""
    units, _ = _directions(sample)
    centres = units[:n].copy()
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        moved, lengths = _directions(sums)
        centres = np.where(lengths[:, None] > 0, moved, centres)
    return centres


def walk(
    anchors: dict[str, np.ndarray], held: dict[str, np.ndarray], centre: np.ndarray, same_label: bool, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `k` best candidates in each score window of the members of one anchor cluster.

    `anchors` has id, label, v, and the windows' ends low and high (one column per
    window); `held` has id, label and v. Returns scores and ids of the shape (anchors,
    windows, k), scores of missing ones being -inf. Equal scores go to the smaller id.
    """
    units, lengths = _directions(anchors["v"])
    widest = _angles(units, centre[None]).max()
    towards, sizes = _directions(held["v"])
    bounds = sizes * np.cos(np.maximum(0, _angles(towards, centre[None])[:, 0] - widest))
    order = np.argsort(-bounds, kind="stable")
    n, windows = anchors["low"].shape
    scores, ids = np.full((n, windows, k), -np.inf), np.full((n, windows, k), np.iinfo(np.int64).max)
    active = np.arange(n)
    for at in range(0, len(order), _STRIDE):
        most = lengths[active] * bounds[order[at]]
        worst = np.maximum(scores[active, :, -1], anchors["low"][active]).min(1)
        active = active[most + _SLACK * (1 + np.abs(most)) >= worst]
        if not len(active):
            break
        part = order[at : at + _STRIDE]
        found = anchors["v"][active] @ held["v"][part].T
        fits = (anchors["label"][active, None] == held["label"][part]) == same_label
        fits &= anchors["id"][active, None] != held["id"][part]
        for w in range(windows):
            inside = fits & (found >= anchors["low"][active, w, None]) & (found <= anchors["high"][active, w, None])
            better = np.flatnonzero((inside & (found >= scores[active, w, -1, None])).any(1))
            rows = active[better]
            merged = np.concatenate((scores[rows, w], np.where(inside[better], found[better], -np.inf)), 1)
            names = np.concatenate((ids[rows, w], np.broadcast_to(held["id"][part], (len(rows), len(part)))), 1)
            best = np.lexsort((names, -merged), axis=-1)[:, :k]
            scores[rows, w] = np.take_along_axis(merged, best, 1)
            ids[rows, w] = np.take_along_axis(names, best, 1)
    return scores, ids


class _Lists:
    """Candidates grouped by direction, ready to be asked."""

    def __init__(self, vectors: DataFrame):
        n, dims = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
        self.dims, n_centres = max(dims, 1), int(min(MAX_CENTRES, max(1, n // BLOCK_ROWS)))
        drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_centres * SAMPLE_PER_CENTRE).toArrow()
        sample = {"id": drawn["vec_id"].to_numpy(), "label": drawn["label"].to_numpy(), "v": _matrix(drawn["v"], self.dims)}
        self.sample, dims = sample, self.dims
        centres = centre_directions(sample["v"], n_centres) if n else np.zeros((1, dims))

        def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                units, lengths = _directions(_matrix(batch["v"], dims))
                angles = _angles(units, centres)
                nearest = angles.argmin(1) if len(angles) else np.zeros(0, int)
                away = angles[np.arange(len(angles)), nearest]
                added = [pa.array(nearest, pa.int32()), pa.array(away), pa.array(lengths)]
                names = ["vec_id", "label", "v", "list", "angle", "length"]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

        schema = "vec_id long, label long, v array<long>, list int, angle double, length double"
        self.rows, self.centres = stored(map_arrow(vectors, group, schema), "candidates"), centres
        # One row per centre.
        self.sizes = self.rows.groupBy("list").agg(F.max("angle"), F.max("length"), F.count("*")).orderBy("list").collect()

    def ask(self, anchors: DataFrame, windows: Callable, same_label: bool, k: int) -> DataFrame:
        """(anchor_id, asked, vec_id, score): at most `k` rows per task, anchor and window, the best of all among them.

        `anchors` has vec_id, label, v and scores; `windows` turns an array of scores
        into the lower and upper ends of the windows.
        """
        dims, centres, sample = self.dims, self.centres, self.sample
        lists, widest, longest, n_rows = (np.array(column) for column in zip(*self.sizes, strict=True))
        blocks = -(-n_rows // BLOCK_ROWS)

        def unpack(table: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
            out = {"id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(), "v": _matrix(table["v"], dims)}
            if "scores" in table.schema.names:
                given = table["scores"].to_pylist()
                width = max(map(len, given), default=0)
                # An anchor with fewer windows gets empty ones.
                low, high = np.full((len(given), width), np.inf), np.full((len(given), width), -np.inf)
                for i, row in enumerate(given):
                    low[i, : len(row)], high[i, : len(row)] = windows(np.array(row, object))
                out |= {"low": low, "high": high}
            return out

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Send anchors to the lists that may hold an answer."""
            for batch in batches:
                if not batch.num_rows:
                    continue
                asked = unpack(batch)
                units, lengths = _directions(asked["v"])
                angles = _angles(units, centres)
                near = angles.argmin(1)
                most = lengths[:, None] * longest * np.cos(np.maximum(0, angles[:, lists] - widest))
                # The sample's own answers bound what is needed from below.
                found = asked["v"] @ sample["v"].T
                fits = (asked["label"][:, None] == sample["label"]) == same_label
                fits &= asked["id"][:, None] != sample["id"]
                needed = np.full(len(found), np.inf)
                for low, high in zip(asked["low"].T, asked["high"].T, strict=True):
                    inside = np.where(fits & (found >= low[:, None]) & (found <= high[:, None]), found, -np.inf)
                    inside = np.pad(inside, ((0, 0), (0, k)), constant_values=-np.inf)
                    needed = np.minimum(needed, np.maximum(low, -np.partition(-inside, k - 1, 1)[:, k - 1]))
                at, to = np.nonzero(most + _SLACK * (1 + np.abs(most)) >= needed[:, None])
                taken = batch.take(pa.array(at))
                added = [pa.array(near[at], pa.int32()), pa.array(lists[to], pa.int32())]
                yield pa.RecordBatch.from_arrays([*taken.columns, *added], [*batch.schema.names, "cluster", "list"])

        def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
            out = []
            if len(asked) and len(held):
                candidates, members, clusters = unpack(held), unpack(asked), asked["cluster"].to_numpy()
                for cluster in np.unique(clusters):
                    some = {name: values[clusters == cluster] for name, values in members.items()}
                    scores, ids = walk(some, candidates, centres[cluster], same_label, k)
                    row, window, place = np.nonzero(scores > -np.inf)
                    out.append((some["id"][row], window, ids[row, window, place], scores[row, window, place].astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 4
            return pa.table(dict(zip(("anchor_id", "asked", "vec_id", "score"), columns, strict=True)))

        schema = "vec_id long, label long, v array<long>, scores array<long>"
        sent = stored(map_arrow(anchors.select("vec_id", "label", "v", "scores"), route, f"{schema}, cluster int, list int"), "asked")
        # One row per centre.
        asking = dict(sent.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS)).collect())
        parts = {int(name): (int(n), int(asking.get(int(name), 0))) for name, n in zip(lists, blocks, strict=True)}
        n_blocks, n_slices = (
            F.element_at(F.create_map(*(F.lit(x) for name in parts for x in (name, parts[name][i]))), F.col("list")) for i in (0, 1)
        )

        def dealt(n, seed: int):
            return F.pmod(F.xxhash64("vec_id", F.lit(seed)), n).cast("int")

        def every(n):
            return F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))

        sent = sent.withColumn("slice", dealt(n_slices, 1)).withColumn("block", every(n_blocks))
        held = self.rows.select("vec_id", "label", "v", "list", dealt(n_blocks, 2).alias("block")).withColumn("slice", every(n_slices))
        key = ["list", "block", "slice"]
        answers = sent.groupBy(*key).cogroup(held.groupBy(*key))
        return answers.applyInArrow(answer, "anchor_id long, asked long, vec_id long, score long")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as one of its positives.

    Both tables have vec_id, label (integers) and v (array of longs), `anchors` being
    rows of `vectors`. A row's score is its inner product with the anchor, which must
    stay below 2^53. An anchor's positives are the `n_positives` best other rows of its
    label; each positive's negatives are the `n_negatives` best rows of other labels
    that score from `low_percent` to `high_percent` of the positive. Higher scores come
    first, ties by smaller vec_id. Returns anchor_id, positive_id, rank (of the
    negative, from 1), negative_id, positive_score, negative_score.

    Rows with a null in any column take no part; a shorter vector counts as filled up
    with zeros. Repeated rows count once each, repeated anchors once.
    """
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("v")]
    whole = "vec_id is not null and label is not null and v is not null"
    vectors = vectors.where(whole).select(*columns)
    anchors = stored(anchors.where(whole).select(*columns).dropDuplicates(["vec_id"]), "anchors")
    lists = _Lists(vectors)
    if not lists.sizes:
        return anchors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )

    def best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        ranked = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    one_window = anchors.withColumn("scores", F.array(F.lit(0).cast("long")))
    positives = best(lists.ask(one_window, lambda _: (-np.inf, np.inf), True, n_positives), ["anchor_id"], n_positives)
    in_order = F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score")))
    positives = stored(positives.groupBy("anchor_id").agg(in_order.alias("positives")), "positives")

    def near(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -(-low_percent * score // 100), high_percent * score // 100

    asking = anchors.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = lists.ask(asking.withColumn("scores", F.col("positives.score")), near, False, n_negatives)
    negatives = best(found, ["anchor_id", "asked"], n_negatives)
    positive = F.col("positives")[F.col("asked").cast("int")]
    return negatives.join(positives, "anchor_id").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
