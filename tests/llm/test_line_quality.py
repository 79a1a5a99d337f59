import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from amity.llm import line_quality as quality

rng = random.Random(2)


def test_repeated_words_equal_brute_force():
    for _ in range(80):
        tokens = [str(rng.randrange(3)).encode() for _ in range(rng.randrange(30))]
        grams = [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
        assert quality.count_repeated_words(tokens) == len(covered)


def test_viterbi_finds_the_best_of_all_sequences():
    model = quality.LineModel(np.random.default_rng(1).normal(size=(10, 2)), np.array([[0.5, -0.4], [-0.3, 0.6]]))
    for _ in range(20):
        lines = [[rng.random() for _ in range(10)] for _ in range(6)]
        emit = np.array(lines) @ model.line

        def score(states):
            return (sum(emit[i, s] for i, s in enumerate(states))
                    + sum(model.step[a, b] for a, b in zip(states, states[1:])))

        best = max(itertools.product((0, 1), repeat=6), key=score)
        assert [int(s) for s in model.content(lines)] == list(best)


def document(good):
    """Made-up text: sentences, or menu lines in capitals and bars."""
    lines = [" ".join(rng.choices("they walked along a quiet river and spoke of rain".split(), k=12)) + "." if good
             else " | ".join(rng.choices("HOME CART LOGIN HELP SHOP".split(), k=4)) + " ###" for _ in range(12)]
    return "\n".join(lines)


def test_held_out_documents_and_counts(spark):
    docs = [(i, document(i % 2)) for i in range(300)]
    odd = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "a b c d e f g h i j k\na b c d e f g h i j k\nx#")]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string").withColumn("kept", F.lit("clashing name"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (1000, None)], "doc_id long, quality int")
    model = quality.train(frame, labels)
    rows = {r.doc_id: r for r in frame.select("doc_id", "text", quality.quality(F.col("text"), model).alias("q"))
            .select("doc_id", "text", "q.*").collect()}
    right = [(rows[i].content_share >= 0.5) == bool(i % 2) for i in range(200, 300)]
    assert sum(right) >= 95
    for r in rows.values():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
    assert rows[1003].n_dup_lines == 1 and rows[1003].n_repeat_words == 22 and rows[1003].base_failed
    assert not any(rows[i].kept for i in (1000, 1001, 1002))
