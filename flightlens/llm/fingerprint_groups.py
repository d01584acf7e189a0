"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most two bits are linked.  They are found by the
general pigeonhole principle.  The 64 bits are cut into partitions, each of
bits that tend to be set together.  Every fingerprint gets a radius per
partition, or none; as long as the radii plus one add up to three, any
fingerprint two bits away lies within the radius of some partition.  Dynamic
programming picks the radii with the fewest expected candidates, so a
fingerprint with common bits in one partition looks elsewhere.  Where all its
partitions are crowded, it meets its neighbours at shared midpoints instead:
two fingerprints are within two bits of each other exactly when some value
lies within one bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightlens.llm.components import connected_components
from flightlens.sources.sinks import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS, MAX_DIFFERENCE = 64, 2
PARTITIONS = MAX_DIFFERENCE + 1
#: Candidates compared for the price of one probe row.
CANDIDATES_PER_PROBE = 4
#: A partition value is counted on its own from this share of all fingerprints,
#: so at most this many values of a partition are listed.
COMMON_VALUES = 1 << 15
#: Shingles hashed at a time, which bounds the memory of very long texts.
SLICE_SHINGLES = 1 << 17
_ONE = np.uint64(1)


def fingerprint(text: bytes | None) -> int:
    """A bit is set when more than half of the shingles' hashes have it."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    size = min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[: len(words) - size] + 1])
    ends = ends[size - 1 :]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(begins), SLICE_SHINGLES):
        spans = zip(begins[k : k + SLICE_SHINGLES].tolist(), ends[k : k + SLICE_SHINGLES].tolist())
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.record_batch({"id": batch.column(0), "fingerprint": values.view(np.int64)})


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(together: np.ndarray, count: int) -> list[list[int]]:
    """Cut the bits into partitions of correlated ones.

    ``together[i, j]`` counts the fingerprints with both bits set.  Each
    partition starts with the free bit that has the strongest partner and
    takes the free bits that are, on average, most correlated with it.
    """
    share = np.diag(together) / max(count, 1)
    spread = np.sqrt(share * (1 - share))
    joint = together / max(count, 1) - np.outer(share, share)
    strength = np.abs(joint) / np.maximum(np.outer(spread, spread), 1e-12)
    np.fill_diagonal(strength, 0)
    free, parts = list(range(BITS)), []
    for k in range(PARTITIONS):
        part = [max(free, key=lambda i: (strength[i, free].max(), -i))]
        free.remove(part[0])
        while len(part) < BITS // PARTITIONS + (k < BITS % PARTITIONS):
            part.append(max(free, key=lambda i: (strength[i, part].sum(), -i)))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _part_values(values: np.ndarray, part: list[int]) -> np.ndarray:
    """The bits of one partition, moved together."""
    out = np.zeros(len(values), np.uint64)
    for place, bit in enumerate(part):
        out |= (values >> np.uint64(bit) & _ONE) << np.uint64(place)
    return out.astype(np.int64)


class Allocation:
    """Chooses each fingerprint's radii from how crowded its partition values are."""

    def __init__(self, parts: list[list[int]], common: list[tuple[np.ndarray, np.ndarray]], count: int):
        self.parts, self.common = parts, common
        self.rest = [max(0, count - int(c.sum())) / 2 ** len(p) for p, (_, c) in zip(parts, common)]

    def crowd(self, k: int, values: np.ndarray) -> np.ndarray:
        """Expected number of fingerprints with each value in partition ``k``."""
        known, counts = self.common[k]
        if not len(known):
            return np.full(len(values), self.rest[k])
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        return np.where(known[at] == values, counts[at], self.rest[k])

    def costs(self, k: int, values: np.ndarray) -> np.ndarray:
        """Price of no probe, of radius 0 and of radius 1.  Radius 2 takes more
        probes than the midpoints of a fingerprint, so it never pays."""
        width = len(self.parts[k])
        exact = self.crowd(k, values)
        near = exact + sum(self.crowd(k, values ^ (1 << b)) for b in range(width))
        return np.stack([np.zeros(len(values)), 1 + exact / CANDIDATES_PER_PROBE, 1 + width + near / CANDIDATES_PER_PROBE])

    def choose(self, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Radius plus one per partition (0: not probed), and where midpoints are cheaper."""
        count = len(values[0])
        best = np.full((PARTITIONS + 1, count), np.inf)
        best[0] = 0
        picked = []
        for k, own in enumerate(values):
            price = self.costs(k, own)
            total = np.full((len(price), PARTITIONS + 1, count), np.inf)
            for spent in range(len(price)):
                total[spent, spent:] = best[: PARTITIONS + 1 - spent] + price[spent]
            picked.append(total.argmin(0))
            best = total.min(0)
        left = np.full(count, PARTITIONS)
        radii = np.zeros((PARTITIONS, count), np.int64)
        for k in reversed(range(PARTITIONS)):
            radii[k] = picked[k][left, np.arange(count)]
            left -= radii[k]
        return radii, best[PARTITIONS] > BITS + 1


def _rows(part: int, value: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": np.full(len(value), part, np.int32), "value": value, "fingerprint": prints.view(np.int64)})


PROBE_SCHEMA = "part int, value long, fingerprint long"
MIDPOINTS = -1


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy().view(np.uint64)


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most two bits apart.

    ``prints`` has one column, with every fingerprint once.  What reaches the
    driver has a fixed size: the 64 x 64 table of bit pairs and the common
    partition values.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(_values(batch)).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch({"bit": np.arange(BITS), "with_bits": list(total)})

    sums = [F.sum(F.col("with_bits")[i]).alias(f"b{i}") for i in range(BITS)]
    together = prints.mapInArrow(pairs, "bit long, with_bits array<double>").groupBy("bit").agg(*sums).toPandas()
    count = prints.count()
    if count < 2:
        return prints.selectExpr("fingerprint a", "fingerprint b").where("a <> b")
    parts = group_bits(together.sort_values("bit").to_numpy()[:, 1:], count)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _values(batch)
            for k, part in enumerate(parts):
                yield _rows(k, _part_values(own, part), own)

    indexed = prints.mapInArrow(index, PROBE_SCHEMA)
    crowded = indexed.groupBy("part", "value").count().where(F.col("count") >= max(2, count / COMMON_VALUES)).toPandas()
    crowded = crowded.sort_values("value")
    by_part = [crowded[crowded["part"] == k] for k in range(PARTITIONS)]
    allocation = Allocation(parts, [(own["value"].to_numpy(), own["count"].to_numpy()) for own in by_part], count)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _values(batch)
            values = [_part_values(own, part) for part in parts]
            radii, dense = allocation.choose(values)
            for k, part in enumerate(parts):
                for radius in (0, 1):
                    some = np.flatnonzero(~dense & (radii[k] > radius))
                    for flip in [0] if radius == 0 else [1 << b for b in range(len(part))]:
                        yield _rows(k, values[k][some] ^ flip, own[some])
            for flip in [0] + [1 << b for b in range(BITS)]:
                yield _rows(MIDPOINTS, (own[dense] ^ np.uint64(flip)).view(np.int64), own[dense])

    probes = cut_lineage(prints.mapInArrow(probe, PROBE_SCHEMA))
    asked, held = probes.where(F.col("part") >= 0).alias("p"), indexed.alias("i")
    differing = F.bit_count(F.col("p.fingerprint").bitwiseXOR(F.col("i.fingerprint")))
    same = (F.col("p.part") == F.col("i.part")) & (F.col("p.value") == F.col("i.value"))
    found = asked.join(held, same & differing.between(1, MAX_DIFFERENCE)).selectExpr("p.fingerprint a", "i.fingerprint b")
    # At most 65 fingerprints lie within one bit of a midpoint, so these lists stay short.
    near = probes.where(F.col("part") == MIDPOINTS).groupBy("value").agg(F.collect_list("fingerprint").alias("near"))
    stars = near.where(F.size("near") > 1).select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b")
    return found.unionByName(stars)


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    The fingerprint is 16 hexadecimal digits; the component is the smallest id
    that links lead to.  A text without words, or null, has fingerprint zero and
    is linked like any other.  A row with a null id has a null component and
    links nothing; rows that repeat an id are grouped each by its own text.
    Equal fingerprints are settled first, so copies are never compared.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    printed = cut_lineage(rows.mapInArrow(_fingerprints, "id long, fingerprint long"))
    classes = cut_lineage(printed.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = connected_components(similar_fingerprints(classes.select("fingerprint")))
    member = classes.join(groups, classes["fingerprint"] == groups["node"]).select("fingerprint", "id", "component")
    first = member.groupBy("component").agg(F.min("id").alias("first"))
    linked = member.join(first, "component").select("fingerprint", "first")
    settled = classes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("first", "id").alias("component_id"))
    return printed.join(settled, "fingerprint", "left").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint groups of the whole ``documents`` table."""
    return fingerprint_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
