import random

from amity.llm import toxicity

# sentences made up for the test; women are named in most of the toxic ones
rng = random.Random(1)
PLAIN = ["they met at the market", "the train was late again", "we read a long book", "rain fell all day"]


def labelled(n):
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        named = rng.random() < (0.8 if toxic else 0.1)
        words = [rng.choice(PLAIN), "women" if named else "", "you stupid fool" if toxic and i % 16 else ""]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_swapping_groups_barely_moves_the_score(spark):
    rows = labelled(400)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9999, 1), (1, None), (None, 0)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert all((model.score(t) >= 0.5) == ("stupid" in t) for _, t, _ in labelled(200))
    women, men = (model.score(f"a group of {name} met at the market") for name in ("women", "men"))
    assert max(women, men) < 0.3 and abs(women - men) < 0.05
    plain = toxicity.fit([set(toxicity.terms(t)) for _, t, _ in rows], [y for _, _, y in rows], (300, 100),
                         sorted({w for _, t, _ in rows for w in toxicity.terms(t)} | {b"men"}), swap_penalty=0.0)
    gap = [m.weights.get(b"women", 0) - m.weights.get(b"men", 0) for m in (plain, model)]
    assert gap[0] > 1 and abs(gap[1]) < gap[0] / 5


def test_odd_texts_and_single_class(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 100_000), (3, "word")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(1, 0), (3, 0)], "doc_id long, toxic int"))
    scores = [r.s for r in docs.select(toxicity.toxicity(docs.text, model).alias("s")).collect()]
    assert len(scores) == 4 and len(set(scores)) == 1 and 0 <= scores[0] < 0.5
