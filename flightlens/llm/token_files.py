"""Token ids of a corpus as compact binary files in document order.

A file image holds the ids of consecutive documents.  The ids are cut into
blocks; each block is turned into four byte planes (all lowest bytes, then all
second bytes, ...), and each plane is compressed with zstandard.  Planes of
the high bytes are almost constant and nearly vanish.  An index at the front
gives the compressed size of every plane, so one block can be read alone.

    magic 'IDPLANE1' | ids (u64) | ids per block (u64) | plane sizes (u32 each) | planes

Images are rows of a Parquet table, so writing, retries and reading work on
any storage that Spark reaches.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightlens.sources.sinks import checkpoint_base

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
#: Ids after which a file image is closed; a document is never cut.
IMAGE_IDS = 1 << 20
END_ID = 1
PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\s0-9a-z]+")
#: Words, and pieces, whose ids one worker remembers, over all its tasks, before it starts afresh.
REMEMBERED = 1_000_000
TEXTS_AT_ONCE = 4000
STORED = "shard int, first_start long, doc_ids array<long>, lengths array<int>, image binary"


def pack_ids(ids: np.ndarray, level: int = 3) -> bytes:
    """File image of unsigned 32-bit ids."""
    compress = zstandard.ZstdCompressor(level=level).compress
    planes = [
        compress(np.ascontiguousarray(ids[k : k + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)[:, byte]).tobytes())
        for k in range(0, len(ids), BLOCK_IDS)
        for byte in range(4)
    ]
    return b"".join([MAGIC, struct.pack("<QQ", len(ids), BLOCK_IDS), np.array([len(p) for p in planes], "<u4").tobytes(), *planes])


def unpack_ids(image: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of a file image, or of some of its blocks."""
    if image[:8] != MAGIC:
        raise ValueError("not a token id file")
    count, size = struct.unpack_from("<QQ", image, 8)
    blocks = -(-count // size)
    sizes = np.frombuffer(image, "<u4", 4 * blocks, 24)
    starts = 24 + 16 * blocks + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    expand = zstandard.ZstdDecompressor().decompress
    out = [np.zeros(0, np.uint32)]
    for block in range(first_block, blocks if last_block is None else min(last_block, blocks)):
        length = min(size, count - block * size)
        bytes_of = np.empty((length, 4), np.uint8)
        for byte in range(4):
            k = 4 * block + byte
            bytes_of[:, byte] = np.frombuffer(expand(image[starts[k] : starts[k + 1]], length), np.uint8)
        out.append(bytes_of.reshape(-1).view("<u4"))
    return np.concatenate(out)


class WordEncoder:
    """Ids by the tokenizers library, asked once per distinct piece.

    For tokenizers that lower-case, drop white space and never merge across
    PIECES, the ids of a text are those of its white-space separated words, and
    the ids of a plain ASCII word are those of its pieces.  Texts are cut into
    words in bulk; only words not met before are looked at one by one.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._library = Tokenizer.from_str(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._pieces: dict[bytes, bytes] = {}
        self._words: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text (binary UTF-8), as little-endian 32-bit integers end to end."""
        if len(self._words) >= REMEMBERED or len(self._pieces) >= REMEMBERED:
            self._words.clear()
            self._pieces.clear()
        cut = pc.ascii_split_whitespace(pc.fill_null(texts, b"").view(pa.string()))
        found = cut.flatten().view(pa.binary()).dictionary_encode()
        distinct = found.dictionary.to_pylist()
        self._learn([word for word in distinct if word not in self._words])
        ids = pa.array(map(self._words.__getitem__, distinct), pa.large_binary()).take(found.indices)
        if not len(ids):
            return [b""] * len(texts)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[cut.offsets.to_numpy()].tolist()
        data = ids.buffers()[2].to_pybytes() if ids.buffers()[2] else b""
        return [data[begin:end] for begin, end in zip(ends, ends[1:])]

    def _learn(self, words: list[bytes]) -> None:
        cut = [PIECES.findall(w.lower()) if w.isascii() and b"<|" not in w else [w] * bool(w) for w in words]
        missing = list(set().union(*cut).difference(self._pieces))
        found = self._library.encode_batch_fast([p.decode("utf-8", "replace") for p in missing], add_special_tokens=False)
        self._pieces.update((p, array("I", e.ids).tobytes()) for p, e in zip(missing, found))
        self._words.update((word, b"".join(map(self._pieces.__getitem__, one))) for word, one in zip(words, cut))


@lru_cache(maxsize=1)
def _word_encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, end it with END_ID and store file images at ``path``.

    Shards are ranges of ascending document ids.  ``tokenizer_file`` is a JSON
    file of a lower-casing tokenizer that drops white space, read on the
    driver.  A null or empty text is stored as its end alone; rows without an
    id come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(shared.value)
        end = np.array([END_ID], "<u4").tobytes()
        start = size = 0
        shard, ids, parts = None, [], []

        def image() -> pa.RecordBatch:
            row = [shard], [start], [ids], [[len(p) // 4 for p in parts]], [pack_ids(np.frombuffer(b"".join(parts), "<u4"))]
            kinds = pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()
            names = ["shard", "first_start", "doc_ids", "lengths", "image"]
            return pa.record_batch([pa.array(v, k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                piece = batch.slice(begin, TEXTS_AT_ONCE)
                shard = piece.column(2)[0].as_py()
                for doc, tokens in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1))):
                    ids.append(doc)
                    parts.append(tokens + end)
                    size += len(parts[-1]) // 4
                    if size >= IMAGE_IDS:
                        yield image()
                        start, size, ids, parts = start + size, 0, [], []
        if ids:
            yield image()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(pack, STORED).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every stored document; ``start`` counts the
    ids of all documents before it."""
    images = spark.read.schema(STORED).parquet(path)
    totals = images.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (s, x) -> s + x)")).alias("size"))
    sizes = sorted((r.shard, r.size) for r in totals.collect())
    before, total = {}, 0
    for shard, size in sizes:
        before[shard] = total
        total += size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, docs, lengths, image = (batch.column(k)[row].as_py() for k in range(5))
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(docs, pa.int64()),
                        "start": before[shard] + start + offsets[:-1].astype(np.int64),
                        "ids": pa.BinaryArray.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(offsets * 4), pa.py_buffer(unpack_ids(image))]),
                    }
                )

    return images.mapInArrow(read, "doc_id long, start long, ids binary")


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of ``documents`` to a new folder in shared storage and
    report every document as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{checkpoint_base(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"), path)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
