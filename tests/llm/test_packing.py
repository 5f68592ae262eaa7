"""Token ids against the tokenizer library, and packed sequences back to texts."""

import os

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from transitlake.llm.packing import Encoder, pack, place, sequences, token_pieces

TEXTS = [
    None, "", " ", "a b", "a  b", " lead", "tail ", "a \n b\n\nc", "it's 's we'll", "x <|endoftext|> y", "naïve 日本語\t\tx", "12 345abc !!! ??",
    "a b 　 c", "word " * 700, "y" * 5000, "The cat, the dog. The end.\nNext line",
]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_library(tokenizer):
    library, encoder = tokenizers.Tokenizer.from_file(tokenizer), Encoder(tokenizer)
    for text in TEXTS:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == expected


def test_long_white_space_gives_the_ids_of_the_library(tokenizer):
    library, encoder = tokenizers.Tokenizer.from_file(tokenizer), Encoder(tokenizer)
    for text in (" " * 1_000_000, "a" + "\n" * 999 + "b", "a\n" + "\t " * 200_000 + "b c", "x" + "\u00a0" * 50_000, "y" * 200_000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_document(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, offset int")
    packed = pack(token_pieces(docs, tokenizer, 64), 64)
    whole = {r["sequence_id"]: np.frombuffer(r["tokens"], "<u4").tolist() for r in sequences(packed).collect()}
    assert all(len(tokens) <= 64 for tokens in whole.values())
    library, got = tokenizers.Tokenizer.from_file(tokenizer), {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert len(got.setdefault(r["doc_id"], [])) == r["start"]
        got[r["doc_id"]] += whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
    assert got == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    assert pack(token_pieces(docs.where(F.lit(False)), tokenizer, 64), 64).count() == 0


def test_bins_are_nearly_full():
    lengths = np.random.default_rng(4).integers(1, 1025, 5000)
    where, offset = place(lengths, 1024)
    filled = np.bincount(where, lengths)
    assert filled.max() <= 1024 and where.max() + 1 <= 1.02 * lengths.sum() / 1024
    order = np.lexsort((offset, where))
    ends = (offset + lengths)[order]
    assert all(a == b or b == 0 for a, b in zip(ends[:-1], offset[order][1:]))


def test_plain_texts_do_not_load_the_whole_tokenizer(tokenizer):
    encoder = Encoder(tokenizer)
    encoder.encode("The cat, the dog.")
    assert "whole" not in vars(encoder)
    encoder.encode("x <|endoftext|> y")
    assert "whole" in vars(encoder)
