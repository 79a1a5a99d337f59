import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from amity.llm import bpe_stream

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
rng = random.Random(5)
# texts made up for the test: white space, marks, special words, and parts far longer than any window
TEXTS = [None, "", " ", "Hello  world \n\n next", "it's I'll   ", "a b  c", "<|endoftext|> x<|endoftext|>", "\n \n",
         "é漢字🙂 ok", "x" * 5000, " " * 3000, "abcab" * 900, "漢字" * 999, "word " * 30_000, "a\x85b \x1c c",
         "".join(rng.choices("etaoinshr", k=9000)), "".join(rng.choices("dDr re'ation ", k=9000))]


def made_up_definition(n_merges: int) -> str:
    """A tokenizer over all bytes whose merges are random pairs of earlier tokens of a and b."""
    tokens, merges = ["a", "b"], []
    while len(merges) < n_merges:
        left, right = rng.choice(tokens), rng.choice(tokens)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    letters = bpe_stream.letter_bytes()
    vocab = {t: i for i, t in enumerate([*letters, *tokens[2:]])}
    tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def test_ids_leave_early_and_are_those_of_the_whole_text():
    for _ in range(150):
        definition = made_up_definition(rng.randrange(1, 12))
        library, vocabulary = Tokenizer.from_str(definition), bpe_stream.Vocabulary(definition)
        longest = max(map(len, vocabulary.token_bytes))
        for _ in range(20):
            text = "".join(rng.choices("ab", k=rng.randrange(1, 80)))
            transducer, ids = bpe_stream.Transducer(vocabulary), []
            for i, letter in enumerate(text.encode()):
                ids += transducer.feed(bytes([letter]), last=i == len(text) - 1)
                assert len(transducer.held) <= vocabulary.lookahead + longest
            assert ids == library.encode(text).ids


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_encoding_and_decoding_equal_the_library(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(TEXTS), (1, "")], "doc_id long, text string").withColumn("ids", F.lit("x"))
    encoded = docs.select("doc_id", "text", bpe_stream.encode(F.col("text"), path).alias("packed"))
    rows = encoded.withColumn("back", bpe_stream.decode(F.col("packed"), path)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.packed, "<u4").tolist() == ids, repr(row.text)[:40]
        assert row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")
    assert encoded.limit(0).count() == 0
    vocabulary = bpe_stream.Vocabulary(bpe_stream.read_definition(path))
    for _ in range(200):  # ids in any order, whose bytes are no text
        ids = [rng.randrange(50_257) for _ in range(rng.randrange(20))]
        decoder = bpe_stream.TextDecoder(vocabulary)
        text = "".join(decoder.feed([i]) for i in ids) + decoder.feed([], last=True)
        assert text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_texts_encoded_together_equal_the_library(monkeypatch):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), bpe_stream.Encoder(bpe_stream.Vocabulary(bpe_stream.read_definition(path)))
    monkeypatch.setattr(bpe_stream, "TOGETHER", 5000)
    monkeypatch.setattr(bpe_stream, "REMEMBERED", 3000)
    letters = [*"  \n\n\t\x85\xa0\u3000\x1faab1é漢½²_+<.,'s!?\"-", "the", "<|endoftext|>", "'ll"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(20_000)]
    texts += [None, "a\0 b", "word " * 2000]
    rng.shuffle(texts)
    ids = encoder.encode_all(pa.array(texts)).to_pylist()
    for text, packed in zip(texts, ids, strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)
    assert len(encoder.encode_all(pa.array([], pa.string()))) == 0


def test_other_tokenizers_are_refused():
    definition = json.loads(made_up_definition(3))
    with pytest.raises(ValueError):
        bpe_stream.Vocabulary(json.dumps(definition | {"normalizer": {"type": "Lowercase"}}))
