import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from amity.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
rng = random.Random(7)
# texts made up for the test: odd characters, special words as plain text, long runs and repeats
TEXTS = [None, "", " ", "hello", "Unbelievable  tokenisation, 12345!", "漢字 é🙂 \n\tx", "<|endoftext|> <s> <0x41>",
         "has a ▁ mark", "a\0b", "=" * 3000, " " * 500 + "x", "the cat sat on the mat " * 40, "1" * 700 + " ٣"]


def test_common_ends_equal_a_plain_comparison():
    for _ in range(2000):
        size = rng.randrange(1, 60)
        share = rng.random()
        ends = [sorted({*(i for i in range(1, size) if rng.random() < share), size}) for _ in range(2)]
        common = sorted(set(ends[0]) & set(ends[1]))
        cuts = token_alignment.common_ends(*(np.array(e, dtype=np.int64) for e in ends))
        assert cuts == tuple([e.index(end) + 1 for end in common] for e in ends)


def test_long_equal_stretches_between_shifts():
    # more equal ends in a row than are compared at once, then one side has tokens of its own
    left = [*range(1, 400), 450, *range(500, 1200), 1300]
    right = [*range(1, 400), 420, 430, *range(500, 1200), 1250, 1300]
    cuts, other_cuts = token_alignment.cuts_of(np.array(left), np.array(right))
    common = sorted({*left} & {*right})
    assert [left[i - 1] for i in cuts] == [right[i - 1] for i in other_cuts] == common


def plain_groups(text, a, pieces):
    """Groups of ids by walking over both lists of tokens, in the order of the text."""
    if not text:
        return []
    encoding = a.encode(" " + text, add_special_tokens=False)
    letters = token_alignment.bpe_stream.letter_bytes()
    left = [(i, bytes(letters[c] for c in token)) for i, token in zip(encoding.ids, encoding.tokens)]
    right = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if not b"".join(t for _, t in left) == b"".join(t for _, t in right) == b" " + text.encode():
        return []
    groups, seen = [([], [])], [0, 0]
    sides = [left[::-1], right[::-1]]
    while sides[0] or sides[1]:
        side = 0 if seen[0] <= seen[1] else 1
        token, data = sides[side].pop()
        groups[-1][side].append(token)
        seen[side] += len(data)
        if seen[0] == seen[1]:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_groups_links_and_counts_equal_brute_force(spark):
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    library, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    texts = [*TEXTS, TEXTS[3]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("a", F.lit("clashing name"))
    aligned = token_alignment.aligned(docs.repartition(3), *files)
    rows = {r.doc_id: r for r in token_alignment.with_corpus_counts(aligned).collect()}
    assert len(rows) == len(texts)
    groups = [plain_groups(text, library, pieces) for text in texts]
    links = [Counter((a, b) for left, right in own for a in left for b in right) for own in groups]
    counts = Counter(link for own in links for link in own)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    for i, (own, found) in enumerate(zip(groups, links)):
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        assert rows[i].groups == text, repr(texts[i])[:40]
        assert (rows[i].n_a, rows[i].n_b) == tuple(sum(len(g[side]) for g in own) for side in (0, 1))
        assert (rows[i].n_groups, rows[i].n_links) == (len(own), sum(found.values()))
        assert rows[i].count_sum == sum(n * counts[link] for link, n in found.items())
        assert rows[i].n_best == sum(n for link, n in found.items() if counts[link] == highest[link[0]])
    assert token_alignment.with_corpus_counts(aligned.limit(0)).count() == 0
