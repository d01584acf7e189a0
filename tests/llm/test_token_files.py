"""File images round trip; ids and offsets equal the tokenizers library's."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightlens.llm import token_files as tf

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, tf.BLOCK_IDS, 2 * tf.BLOCK_IDS + 7])
def test_image_round_trip(size):
    ids = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
    image = tf.pack_ids(ids)
    assert (tf.unpack_ids(image) == ids).all()
    assert (tf.unpack_ids(image, 1, 2) == ids[tf.BLOCK_IDS : 2 * tf.BLOCK_IDS]).all()
    with pytest.raises(ValueError):
        tf.unpack_ids(b"other" + image)


def test_stored_ids_equal_the_library(spark, tmp_path):
    rng = random.Random(6)
    letters = ["a", "B", "é", "É", "é", "J̌", "Σ", "ς", "中", "👍", " ", "\n", "\x0b", "\x1c", "\x85", "　", "7", "'s", "!", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "Word"]
    texts = [None, "", " \n", "It's HERE <|ENDOFTEXT|>"] + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(300)]
    docs = [(7 * i, t) for i, t in enumerate(texts)]
    shuffled = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    shuffled.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in tf.stored_token_ids(spark, str(tmp_path)).collect()}
    library, start = Tokenizer.from_file(FILE), 0
    for i, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_empty_table(spark, tmp_path):
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), FILE, f"{tmp_path}/none")
    assert tf.read_token_files(spark, f"{tmp_path}/none").collect() == []
