"""Whitening of embeddings along their leading principal components.

The covariance matrix is never built.  A pass over the stored vectors centres
them and multiplies them with a few directions at once, and the eigenvectors come
from such products alone, by the Jacobi-Davidson method: Rayleigh-Ritz picks the
best vectors of a growing subspace, and each of them that is not yet exact gets
a correction from its projected correction equation, which MINRES solves in a few
inner steps.  Vectors found are locked, and the search ends when all residuals
have reached double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.vectors import common_length, packed, unpacked, whole_vectors
from flightlens.sources.sinks import cut_lineage

COMPONENTS = 4
SCALE = 256.0
#: Residual, as a share of the largest eigenvalue, at which a vector is exact.
EXACT = 1e-13
INNER_STEPS = 4
#: Directions beyond those asked for that take part in the search; they separate close eigenvalues.
EXTRA = 4
LARGEST_BASIS = 60
Product = Callable[[np.ndarray], np.ndarray]


def _minres(times: Product, against: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``P (A - shift) P t = right`` for several columns side by side, where
    P projects out the columns of ``against``.  One product serves a step of all
    columns."""

    def project(x: np.ndarray) -> np.ndarray:
        return x - against @ (against.T @ x)

    start = np.linalg.norm(right, axis=0)
    tried = [right / start]
    table = np.zeros((right.shape[1], INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        rest = project(times(tried[step]) - tried[step] * shifts)
        for _ in range(2):
            for k, earlier in enumerate(tried):
                part = (earlier * rest).sum(0)
                rest = rest - earlier * part
                table[:, k, step] += part
        length = np.linalg.norm(rest, axis=0)
        table[:, step + 1, step] = length
        tried.append(rest / np.maximum(length, np.finfo(float).tiny))
    aim = np.zeros(INNER_STEPS + 1)
    aim[0] = 1
    weights = np.stack([np.linalg.lstsq(t, aim * s, rcond=None)[0] for t, s in zip(table, start)], axis=1)
    return sum(v * w for v, w in zip(tried, weights))


def _new_directions(basis: np.ndarray, offered: np.ndarray) -> np.ndarray:
    """Unit vectors at right angles to ``basis`` and each other that span what ``offered`` adds to it."""
    known = basis
    for x in offered.T:
        for _ in range(3):
            x = x / max(np.linalg.norm(x), np.finfo(float).tiny)
            x = x - known @ (known.T @ x)
        if np.linalg.norm(x) > 0.5 and known.shape[1] < len(known):
            known = np.column_stack([known, x / np.linalg.norm(x)])
    return known[:, basis.shape[1] :]


def leading_eigenvectors(times: Product, length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and
    their unit eigenvectors as columns, given only its products with a few vectors."""
    size = min(length, wanted + EXTRA)
    wanted = min(wanted, length)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((length, size)))[0]
    images = times(basis)
    while True:
        values, inner = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        best = np.argsort(-values)[:size]
        values, vectors, turned = values[best], basis @ inner[:, best], images @ inner[:, best]
        residuals = turned - vectors * values
        exact = np.linalg.norm(residuals, axis=0) <= EXACT * max(values[0], 0)
        if exact[:wanted].all() or basis.shape[1] == length:
            return values[:wanted], vectors[:, :wanted]
        # Exact vectors are locked: they stay in the basis and are projected out of all corrections.
        right = residuals[:, ~exact]
        right = vectors @ (vectors.T @ right) - right
        corrections = _minres(times, vectors, values[~exact], right)
        if basis.shape[1] + corrections.shape[1] > LARGEST_BASIS:
            basis, images = vectors, turned
        new = _new_directions(basis, corrections)
        if not new.shape[1]:
            new = _new_directions(basis, np.random.default_rng(basis.shape[1]).standard_normal((length, 1)))
        basis, images = np.hstack([basis, new]), np.hstack([images, times(new)])


@dataclass
class Whitening:
    """What is learned from ``count`` distinct vectors: their component ``sums``,
    unit ``directions`` (columns) by falling variance, the ``variances``, the
    share of the whole variance that each explains, and how far the whitened
    vectors' covariance is from the identity."""

    length: int
    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float
    scale: float


def _added_up(vectors: DataFrame, length: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of a matrix that ``of`` makes from a batch of them;
    tasks send one row per matrix row, added up by Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(unpacked(batch.column(0), length)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.record_batch({"place": np.arange(len(total)), "part": list(total)})

    width = of(np.zeros((1, length), np.int64)).shape[1]
    sums = [F.sum(F.col("part")[k]).alias(f"c{k}") for k in range(width)]
    rows = vectors.mapInArrow(partial, f"place long, part array<{kind}>").groupBy("place").agg(*sums).toPandas()
    return rows.sort_values("place").to_numpy()[:, 1:]


def fit_whitening(
    rows: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS, scale: float = SCALE
) -> Whitening | None:
    """Learn from each distinct usable vector once (see ``whole_vectors``), or
    return None where they do not vary.

    Only as many directions as have any variance are kept.  With equal
    eigenvalues, any directions that span their space may come back.
    """
    length = common_length(rows, vector_column)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whole_vectors(batch.column(0), length, scale)[1]
            if len(found):
                yield pa.record_batch({"vector": packed(found)})

    if not length:
        return None
    vectors = cut_lineage(rows.select(vector_column).mapInArrow(pack, "vector binary").distinct())
    count = vectors.count()
    if count < 2:
        return None
    sums = _added_up(vectors, length, lambda x: x.sum(0)[:, None], "long")[:, 0].astype(np.int64)
    centre = sums / count

    def times(directions: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - centre
            return centred.T @ (centred @ directions)

        return _added_up(vectors, length, product, "double").astype(float) / count

    whole = float(_added_up(vectors, length, lambda x: ((x - centre) ** 2).sum(0)[:, None], "double").sum()) / count
    if not whole:
        return None
    variances, directions = leading_eigenvectors(times, length, components)
    kept = variances > 1e-12 * whole
    variances, directions = variances[kept], directions[:, kept]
    unit = directions / np.sqrt(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - centre) @ unit
        return np.vstack([white.sum(0), white.T @ white])

    total = _added_up(vectors, length, moments, "double").astype(float) / count
    error = np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(len(variances))).max()
    return Whitening(length, count, sums, directions, variances, variances / whole, float(error), scale)


WHITENED_SCHEMA = (
    "{id} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whiten(rows: DataFrame, fitted: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened value, and the exact
    ``deviation``, the sum of (n * x - S)^2 over all dimensions.

    Rows without a usable vector are left out; rows with a null or repeated id
    are kept as they are.  A deviation beyond the range of a long is null.
    Without a fitted model there are no rows.
    """
    schema = WHITENED_SCHEMA.format(id=f"`{id_column}`")
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    unit = fitted.directions / np.sqrt(fitted.variances)
    count = len(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, x = whole_vectors(batch.column(1), fitted.length, fitted.scale)
            apart = x * fitted.count - fitted.sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(1), pa.int64(), mask=~fits)
            yield pa.record_batch(
                {
                    id_column: batch.column(0).take(pa.array(np.repeat(own, count))),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(own)),
                    "n": np.full(len(own) * count, fitted.count),
                    "deviation": deviation.take(pa.array(np.repeat(np.arange(len(own)), count))),
                    "whitened": ((x - fitted.sums / fitted.count) @ unit).reshape(-1),
                    "explained": np.tile(fitted.explained, len(own)),
                    "identity_error": np.full(len(own) * count, fitted.identity_error),
                }
            )

    return rows.select(F.col(id_column).cast("long"), vector_column).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every row of ``embeddings``."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return whiten(rows, fit_whitening(rows))
