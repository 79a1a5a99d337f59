import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from amity.llm import token_files

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
# texts made up for the test, with white space, marks and special words that a shortcut could get wrong
TEXTS = [None, "", " ", "Hello  world \n\n next", "it's I'll   ", "a b  c", "12345 67", "<|endoftext|> x",
         "\n \n", "é漢字🙂 ok", "x" * 5000, "tab\t tab", "word " * 3000, " lead", "a\x85b \x1c c"]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    manifest = token_files.write_token_files(docs.repartition(4), path, str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(manifest).collect())
    start = 0
    for row, (i, text) in zip(rows, enumerate(TEXTS), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(row) == (3 * i, start, len(ids), zlib.crc32(ids.tobytes())), repr(text)[:40]
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), path, str(tmp_path / "none"))
    assert token_files.read_token_files(empty).count() == 0
