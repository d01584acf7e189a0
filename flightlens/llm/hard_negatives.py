"""Hard negatives for contrastive training, mined with a packed R-tree.

The vectors are dealt into tiles by the sort-tile-recursive rule, and each tile
packs its own pages the same way, one label to a page.  A page's bounding box
gives an interval for the inner product of any anchor with its vectors.  An
anchor visits pages from the greatest upper bound down and skips those whose
interval misses its score window or lies strictly below the k-th score so far.
Anchors travel to the tiles in batches, so a task holds one tile and one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.vectors import common_length, whole_vectors
from flightlens.llm.words import mix
from flightlens.sources.sinks import cut_lineage

SCALE = 256.0
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of its positive's score.
LOW_PERCENT, HIGH_PERCENT = 50, 95
PAGE_ROWS, PAGE_AXES = 256, 3
SMALL_TILE, LARGE_TILE = 2_048, 65_536
#: Anchors whose page bounds are computed together.
ANCHOR_ROWS = 256

ROW_SCHEMA = "row long, id long, label long, asks boolean, vector array<int>"
Answer = Callable[["PageTree", pa.RecordBatch], pa.RecordBatch]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.int64)


def _pages(vectors: np.ndarray, rows: np.ndarray, axes: list[int]) -> Iterator[np.ndarray]:
    """Sort by the first axis, cut into slabs, and go on inside each with the next."""
    pages = -(-len(rows) // PAGE_ROWS)
    if pages <= 1:
        yield rows
        return
    slabs = max(2, int(np.ceil(pages ** (1 / len(axes)))))
    for slab in np.array_split(rows[np.argsort(vectors[rows, axes[0]], kind="stable")], slabs):
        yield from _pages(vectors, slab, axes[1:] or axes)


class PageTree:
    """The vectors of one tile in pages of one label, with their bounding boxes.

    Inside a page rows stand by falling id, so that of equal scores the last
    has the smallest id.
    """

    def __init__(self, batches: list[pa.RecordBatch]):
        row, ids, label = (np.concatenate([b[name].to_numpy() for b in batches]) for name in ("row", "id", "label"))
        vectors = np.concatenate([_matrix(b["vector"]) for b in batches])
        axes = np.argsort(-vectors.std(0))[:PAGE_AXES].tolist()
        order = np.lexsort((-row, -ids))
        pages = [p for own in np.unique(label) for p in _pages(vectors, order[label[order] == own], axes)]
        pages = [p[np.lexsort((-row[p], -ids[p]))] for p in pages]
        self.edges = np.cumsum([0] + [len(p) for p in pages]).tolist()
        order = np.concatenate(pages)
        self.row, self.id, self.whole = row[order], ids[order], vectors[order]
        self.vectors = self.whole.astype(float)
        self.label = np.array([label[p[0]] for p in pages])
        self.low = np.array([vectors[p].min(0) for p in pages], float)
        self.high = np.array([vectors[p].max(0) for p in pages], float)
        self.peak = int(np.abs(vectors).max(initial=0))

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each anchor with each page's box."""
        up, down = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def scores(self, page: int, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; doubles hold them while they stay below 2^53."""
        rows = slice(self.edges[page], self.edges[page + 1])
        exact = self.peak * int(np.abs(anchor).max(initial=0)) * len(anchor) < 1 << 53
        return self.vectors[rows] @ anchor.astype(float) if exact else self.whole[rows] @ anchor

    def nearest(self, anchor: np.ndarray, own_row: int, pages: np.ndarray, upper: np.ndarray, count: int) -> list[tuple]:
        """The ``count`` best rows of ``pages`` as (-score, id, row), the anchor's own row left out."""
        best: list[tuple] = []
        for page in pages[np.argsort(-upper[pages], kind="stable")].tolist():
            if len(best) == count and upper[page] < -best[-1][0]:
                break
            scores = self.scores(page, anchor)
            last = np.argsort(scores, kind="stable")[-count - 1 :]
            at = last + self.edges[page]
            found = zip((-scores[last]).tolist(), self.id[at].tolist(), self.row[at].tolist())
            best = sorted(best + [x for x in found if x[2] != own_row])[:count]
        return best

    def inside(
        self, anchor: np.ndarray, pages: np.ndarray, lower: np.ndarray, upper: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
    ) -> list[list[tuple]]:
        """Per score window ``[low, high]``, the ``count`` best rows of ``pages`` in it, as (-score, id, row)."""
        top = np.full((len(low), count), -np.inf)
        found: list[list[tuple]] = [[] for _ in low]
        for page in pages[np.argsort(-upper[pages], kind="stable")].tolist():
            least = np.maximum(low, top[:, 0])
            if upper[page] < least.min():
                break
            if not ((lower[page] <= high) & (upper[page] >= least)).any():
                continue
            scores = self.scores(page, anchor)
            order = np.argsort(scores, kind="stable")
            place = np.searchsorted(scores[order], high, side="right")[:, None] - np.arange(1, count + 1)
            at = order[np.maximum(place, 0)]
            good = (place >= 0) & (scores[at] >= least[:, None])
            top = np.sort(np.hstack([top, np.where(good, scores[at], -np.inf)]), axis=1)[:, -count:]
            for window, k in zip(*np.nonzero(good)):
                row = at[window, k]
                found[window].append((-scores[row].item(), self.id[self.edges[page] + row].item(), self.row[self.edges[page] + row].item()))
        return [sorted(f)[:count] for f in found]


def _columns(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    values = np.array(rows, object).reshape(-1, len(names)).T
    return pa.record_batch({name: pa.array(v.astype(np.int64)) for name, v in zip(names, values)})


FOUND = ["anchor", "anchor_id", "row", "id", "score"]
FOUND_NEGATIVE = ["anchor", "anchor_id", "positive", "positive_id", "positive_score", "row", "id", "score"]


def _positives(tree: PageTree, batch: pa.RecordBatch) -> pa.RecordBatch:
    anchors = _matrix(batch["vector"])
    upper = tree.intervals(anchors)[1]
    out = []
    for k, (row, own, label) in enumerate(zip(*(batch[c].to_pylist() for c in ("row", "id", "label")))):
        best = tree.nearest(anchors[k], row, np.flatnonzero(tree.label == label), upper[k], POSITIVES)
        out += [(row, own, other, other_id, -score) for score, other_id, other in best]
    return _columns(out, FOUND)


def _negatives(tree: PageTree, batch: pa.RecordBatch) -> pa.RecordBatch:
    anchors = _matrix(batch["vector"])
    lower, upper = tree.intervals(anchors)
    out = []
    for k, (row, own, label, positives) in enumerate(zip(*(batch[c].to_pylist() for c in ("row", "id", "label", "positives")))):
        low = np.array([-(-LOW_PERCENT * p["score"] // 100) for p in positives])
        high = np.array([HIGH_PERCENT * p["score"] // 100 for p in positives])
        best = tree.inside(anchors[k], np.flatnonzero(tree.label != label), lower[k], upper[k], low, high, NEGATIVES)
        for p, rows in zip(positives, best):
            out += [(row, own, p["row"], p["id"], p["score"], other, other_id, -score) for score, other_id, other in rows]
    return _columns(out, FOUND_NEGATIVE)


def _ask_tiles(tiles: DataFrame, anchors: DataFrame, count: int, answer: Answer, names: list[str]) -> DataFrame:
    """Send every anchor to every tile.  A task reads a tile's vectors first,
    then answers the anchors as they stream by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, tree = None, [], None
        for batch in batches:
            key = batch["tile"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]) if len(key) else []
            for begin, end in zip(edges[:-1], edges[1:]):
                if key[begin] // 2 != tile:
                    tile, held, tree = key[begin] // 2, [], None
                if key[begin] % 2 == 0:
                    held.append(batch.slice(begin, end - begin))
                    continue
                if tree is None and held:
                    tree, held = PageTree(held), []
                for k in range(begin, end if tree else begin, ANCHOR_ROWS):
                    yield answer(tree, batch.slice(k, min(ANCHOR_ROWS, end - k)))

    asked = anchors.withColumn("asks", F.lit(True)).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    both = tiles.withColumn("asks", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    dealt = both.repartitionById(count, F.col("tile")).sortWithinPartitions("tile", "asks")
    return dealt.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _tiled(rows: DataFrame, count: int) -> DataFrame:
    """Add the tile of each row: slabs of equal size along the axis with the
    widest spread, each cut along the second widest.  Rows that equal a cut are
    spread over the tiles that it parts, so a vector that fills a third of the
    table doesn't fill one tile."""
    spread = rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(F.var_pop("x").alias("spread"))
    widest = [r["axis"] for r in spread.orderBy(F.desc("spread"), "axis").head(2)]
    first, second = widest[0], widest[-1]
    slabs = int(np.ceil(np.sqrt(count)))
    per_slab = [len(part) for part in np.array_split(np.arange(count), slabs)]

    def cuts(axis: int, shares: np.ndarray) -> Column:
        return F.percentile_approx(F.col("vector")[axis], [float(s) for s in shares], 10_000)

    def pick(values: np.ndarray, at: np.ndarray, chance: np.ndarray) -> np.ndarray:
        least, most = (np.searchsorted(at, values, side=s) for s in ("left", "right"))
        return least + (chance % (most - least + 1).astype(np.uint64)).astype(np.int64)

    shares = np.cumsum(per_slab)[:-1] / count
    outer = np.array(rows.agg(cuts(first, shares)).first()[0] if slabs > 1 else [])

    def slab_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors, chance = _matrix(batch["vector"]), mix(batch["row"].to_numpy().astype(np.uint64) + np.uint64(1))
        return pick(vectors[:, first], outer, chance), vectors[:, second], mix(chance)

    def slabbed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slab, x, _ = slab_of(batch)
            yield pa.record_batch({"slab": slab, "x": x})

    most = max(per_slab)
    steps = {n: [k / n for k in range(1, n)] for n in set(per_slab) if n > 1}
    found = rows.mapInArrow(slabbed, "slab long, x long").groupBy("slab").agg(
        *[F.percentile_approx("x", steps[n], 10_000).alias(f"n{n}") for n in steps]
    ).collect() if most > 1 else []
    inner = {r["slab"]: np.array(r[f"n{per_slab[r['slab']]}"]) for r in found if per_slab[r["slab"]] > 1}
    begin = np.cumsum([0] + per_slab)

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slab, x, chance = slab_of(batch)
            own = begin[slab]
            for s in np.unique(slab):
                if s in inner:
                    own[slab == s] += pick(x[slab == s], inner[s], chance[slab == s])
            yield batch.append_column("tile", pa.array(own.astype(np.int32)))

    return rows.mapInArrow(tile, f"{ROW_SCHEMA}, tile int")


def _best(found: DataFrame, group: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores per group, ties by smaller id, with their rank."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    anchors: str,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    scale: float = SCALE,
) -> DataFrame:
    """For every row that the condition ``anchors`` picks, its most similar rows
    of the same label and, for each of these, rows of other labels that score
    nearly as high.

    Scores are inner products of ``floor(scale * component)``.  An anchor has
    up to POSITIVES positives, and each up to NEGATIVES negatives between
    LOW_PERCENT and HIGH_PERCENT of its score; equal scores go by smaller id.
    Rows with a null id or label, or without a usable vector (see
    ``whole_vectors``), take no part.  Rows that repeat an id count each.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    length = common_length(rows, vector_column)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, vectors = whole_vectors(batch.column(3), length, scale)
            ends = np.arange(len(own) + 1, dtype=np.int32) * length
            taken = [batch.column(k).take(pa.array(own)) for k in range(3)]
            yield pa.record_batch([*taken, pa.ListArray.from_arrays(ends, vectors.reshape(-1).astype(np.int32))], ["id", "label", "asks", "vector"])

    known = rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.coalesce(F.expr(anchors), F.lit(False)).alias("asks"),
        F.col(vector_column).alias("vector"),
    )
    whole = known.mapInArrow(pack, "id long, label long, asks boolean, vector array<int>")
    whole = cut_lineage(whole.select(F.monotonically_increasing_id().alias("row"), "*"))
    total = whole.count() if length else 0
    if not total:
        return rows.sparkSession.createDataFrame([], schema)
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    count = max(-(-total // LARGE_TILE), min(-(-total // SMALL_TILE), 4 * tasks))
    tiles = cut_lineage(_tiled(whole, count))
    asking = whole.where("asks")
    positives = _best(_ask_tiles(tiles, asking, count, _positives, FOUND), ["anchor"], POSITIVES)
    lists = positives.groupBy("anchor").agg(F.collect_list(F.struct("row", "id", "score")).alias("positives"))
    asking = cut_lineage(asking.join(lists, asking["row"] == lists["anchor"]).drop("anchor"))
    found = _ask_tiles(tiles, asking, count, _negatives, FOUND_NEGATIVE)
    return _best(found, ["anchor", "positive"], NEGATIVES).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
