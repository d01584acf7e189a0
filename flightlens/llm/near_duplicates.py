"""Near-duplicate documents by SetSketch registers, banding and exact checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.words import Chunk, chunks, mix, odd_multipliers, window_hashes
from flightlens.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: 24 bands of 4 registers miss a pair of similarity 0.75 once in ten thousand.
BANDS, BAND_REGISTERS = 24, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Register scale: a value is the logarithm, to this base, of an exponential minimum.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Shingles that one comparison task holds from each of its two blocks.
BLOCK_SHINGLES = 1_500_000


def shingle_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a chunk's documents, ordered by document,
    and the document of each.  A text with fewer words than a shingle counts
    as one shingle; a text without words has none."""
    hashes, start = chunk.windows(SHINGLE_WORDS)
    owner = chunk.owner[start]
    short = np.flatnonzero((chunk.counts > 0) & (chunk.counts < SHINGLE_WORDS))
    if len(short):
        whole = [
            window_hashes(chunk.hashes[chunk.first[d] : chunk.first[d] + chunk.counts[d]], int(chunk.counts[d]))[0]
            for d in short
        ]
        hashes = np.concatenate([hashes, mix(np.array(whole, np.uint64) + chunk.counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SetSketch registers of several sets laid end to end (zeros for an empty set).

    Register i of a set is the smallest of one exponential value per element,
    kept as a truncated logarithm.  Registers of a union are the larger of
    the two sets' registers, and two sets agree in a register about as often
    as their Jaccard similarity.
    """
    out = np.zeros((len(sizes), REGISTERS), np.uint16)
    filled = np.flatnonzero(sizes)
    if len(filled):
        first = (np.cumsum(sizes) - sizes)[filled]
        for i, factor in enumerate(odd_multipliers(REGISTERS, seed=7)):
            low = np.minimum.reduceat(hashes * factor, first) >> np.uint64(11)
            value = -np.log1p(-(low + 0.5) / 2.0**53) / RATE
            out[filled, i] = np.clip(np.floor(1 - np.log(value) / math.log(BASE)), 0, TOP)
    return out


def estimate(registers: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of one set with several others,
    from how many registers are larger, smaller and equal and both set sizes."""
    above = (registers > others).sum(1)
    below = (registers < others).sum(1)
    u, v = size / (size + sizes), sizes / (size + sizes)
    left, right = u * u * (REGISTERS - above), v * v * (REGISTERS - below)
    root = np.sqrt((left - right) ** 2 + 4.0 * above * below * (u * v) ** 2)
    return (left + right - root) / (2 * REGISTERS * u * v)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a digest of the whole set and its band values."""
    bands = np.arange(BANDS, dtype=np.uint64) << np.uint64(7)
    for batch in batches:
        for chunk in chunks(batch.column(1), lower=True):
            hashes, owner = shingle_sets(chunk)
            sizes = np.bincount(owner, minlength=len(chunk.counts))
            filled = np.flatnonzero(sizes)
            low, high = np.zeros((2, len(sizes)), np.uint64)
            keys = mix(sketch(hashes, sizes).view(np.uint64) + mix(bands + np.uint64(1)))
            if len(filled):
                first = (np.cumsum(sizes) - sizes)[filled]
                low[filled] = np.add.reduceat(hashes, first)
                high[filled] = np.add.reduceat(mix(hashes + np.uint64(1)), first)
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch.column(0)[chunk.rows],
                    "n_shingles": sizes.astype(np.int64),
                    "digest": pa.array(low.view(np.int64)),
                    "digest2": pa.array(high.view(np.int64)),
                    "bands": pa.ListArray.from_arrays(offsets, keys[filled].reshape(-1).view(np.int64)),
                }
            )


def _links_of_family(sets: list[np.ndarray], registers: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between documents of one family that are enough to connect all
    documents similar to each other.

    A pair already connected needs no check.  Others are first estimated from
    the registers; the estimate rules a pair out only five standard errors
    below the threshold.  What remains is counted exactly on the full sets.
    """
    sizes = np.array([len(s) for s in sets])
    share = SIMILARITY_PERCENT / 100
    cutoff = share - 5 * math.sqrt(share * (1 - share) / REGISTERS)
    group = np.arange(len(sets))
    postings = None
    for x in range(1, len(sets)):
        able = left[:x] & right[x] | left[x] & right[:x]
        able &= (group[:x] != group[x]) & (np.minimum(sizes[:x], sizes[x]) >= share * np.maximum(sizes[:x], sizes[x]))
        near = np.flatnonzero(able)
        near = near[estimate(registers[x], sizes[x], registers[near], sizes[near]) >= cutoff]
        if not len(near):
            continue
        if len(near) <= 8:
            common = np.array([np.isin(sets[x], sets[y], assume_unique=True).sum() for y in near])
        else:
            if postings is None:
                every = np.concatenate(sets)
                order = np.argsort(every, kind="stable")
                postings = every[order], np.repeat(np.arange(len(sets)), sizes)[order]
            begin, end = (np.searchsorted(postings[0], sets[x], side=s) for s in ("left", "right"))
            spans = end - begin
            at = np.repeat(begin - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            common = np.bincount(postings[1][at], minlength=len(sets))[near]
        for y in near[100 * common >= SIMILARITY_PERCENT * (sizes[x] + sizes[near] - common)]:
            if group[y] != group[x]:
                group[group == group[x]] = group[y]
                yield x, int(y)


def _compare(table: pa.Table) -> pa.Table:
    """Find the links inside the families, or parts of a family, of one task."""
    table = table.sort_by([("family", "ascending"), ("id", "ascending")]).combine_chunks()
    ids, family = table["id"].to_numpy(), table["family"].to_numpy()
    left, right = table["is_left"].to_numpy(), table["is_right"].to_numpy()
    sets: list[np.ndarray] = []
    registers = [np.zeros((0, REGISTERS), np.uint16)]
    for batch in table.select(["text"]).to_batches():
        for chunk in chunks(batch.column(0), lower=True):
            hashes, owner = shingle_sets(chunk)
            sizes = np.bincount(owner, minlength=len(chunk.counts))
            registers.append(sketch(hashes, sizes))
            sets += np.split(hashes, np.cumsum(sizes)[:-1])
    regs = np.concatenate(registers)
    a, b = [], []
    edges = np.flatnonzero(np.r_[True, family[1:] != family[:-1], True]) if len(ids) else []
    for lo, hi in zip(edges[:-1], edges[1:]):
        for x, y in _links_of_family(sets[lo:hi], regs[lo:hi], left[lo:hi], right[lo:hi]):
            a.append(ids[lo + x])
            b.append(ids[lo + y])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _blocks(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal the documents of each family to comparison tasks of bounded size.

    Small families share a task.  A family above the bound is cut into blocks
    and every two blocks meet in one task, so each pair is still compared.
    """
    members = families.join(sizes.withColumnRenamed("id", "node"), "node")
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    totals = cut_lineage(totals.withColumn("parts", F.ceil(F.col("total") / BLOCK_SHINGLES)))
    small = totals.where("parts = 1").agg(F.sum("total")).first()[0] or 0
    bins = 1 + 2 * small // BLOCK_SHINGLES
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return (
        members.join(totals.select("component", "parts"), "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select(
            F.col("node").alias("id"),
            F.col("component").alias("family"),
            F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(-1 - F.col("component")).alias("bin"),
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
            (F.col("part") <= F.col("other")).alias("is_left"),
            (F.col("part") >= F.col("other")).alias("is_right"),
        )
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose word shingles overlap by three quarters or more.

    Returns ``(doc_id, n_shingles, component_id, kept)``: the size of the
    document's shingle set, the smallest id that links lead to, and whether
    the document is that one.

    1. Documents with equal sets form a class; one of each class goes on.
    2. Registers, cut into bands, bring classes together that may be similar.
       Classes that share a band value, directly or through others, form a
       family.
    3. Inside each family, tasks of bounded size estimate and then exactly
       check pairs, skipping those already connected.
    4. Connected components of the links give the groups.

    A null or empty text has no shingles and is linked with nothing.  Rows
    with a null id are returned as kept with a null component.  Ids are whole
    numbers; rows that repeat an id count as one document with several texts.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    sketched = cut_lineage(
        source.mapInArrow(_sketches, "id long, n_shingles long, digest long, digest2 long, bands array<long>")
    )
    linkable = sketched.where("n_shingles > 0 and id is not null")
    same = ["n_shingles", "digest", "digest2"]
    classes = linkable.groupBy(*same).agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))
    classes = cut_lineage(classes)
    banded = classes.select(F.col("rep").alias("a"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b < top").select("band", "b")
    families = connected_components(banded.join(shared, "band").select("a", "b"))
    tasks = _blocks(families, classes.select(F.col("rep").alias("id"), "n_shingles"))
    links = (
        tasks.join(source, "id")
        .groupBy("bin", "low", "high")
        .applyInArrow(_compare, "a long, b long")
    )
    groups = connected_components(links).withColumnRenamed("node", "rep")
    by_class = classes.select(*same, "rep").join(groups, "rep", "left").select(*same, F.coalesce("component", "rep").alias("component"))
    return (
        sketched.join(by_class, same, "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
