"""Own ids and texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from flightlens.llm import byte_tokens as bt
from flightlens.llm.word_automaton import WordAutomaton, build

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    odd = [None, "", " ", "\n\n  a\t", "it's we'll I'D", "x" * 5000, "ab" * 3000, "a <|endoftext|> b<|endoftext|>", "<|endoftext|"]
    letters = "aAbe é€ß中文👍🏽́  \x1c\x85\x00​٣½'’.,!?# \n\t\r\x0b"
    return odd + ["".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(400)]


def test_ids_and_texts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(FILE)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in bt.decode_ids(bt.encode_texts(docs, FILE), FILE).collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == expected, text
        assert found[i].text == library.decode(expected, skip_special_tokens=False)


def test_latin_pattern_cuts_like_the_general_one():
    rng = random.Random(3)
    every = [chr(k) for k in range(256)]
    for _ in range(3000):
        text = "".join(rng.choices(every + list("  aB1'\n") * 20, k=12))
        assert bt.pieces_of(text) == bt.PIECES.findall(text)


def test_digests_and_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, "the cat"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in bt.tokenized_documents(spark, str(tmp_path)).collect()}
    ids = Tokenizer.from_file(FILE).encode("the cat").ids
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found == {1: (2, digest(",".join(map(str, ids))), digest("the cat")), 2: (0, digest(""), digest(""))}
    assert bt.round_trip(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_automaton_holds_exactly_its_words():
    rng = random.Random(4)
    words = {bytes(rng.choices(b"abc\xc3", k=rng.randrange(1, 7))): [rng.randrange(99)] * rng.randrange(1, 4) for _ in range(800)}
    automaton = WordAutomaton(build(words))
    tried = set(words) | {w[:-1] for w in words} | {w + b"a" for w in words}
    assert all(automaton.get(w) == words.get(w) for w in tried)
    shared = build({bytes([x]) + b"shared ending": [1] for x in range(100)})
    assert len(shared) < 100 * 40
    assert WordAutomaton(build({})).get(b"a") is None
