"""Message decoding, tokens, cleaning, scoring and labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from amity.operators import messages as msg
from amity.operators import sentiment as sent
from amity.plans import message_jobs
from tests import reference_text as ref
from tests.helpers import data_dir

# Made-up payloads for the test, covering each reject reason.
PAYLOADS = [
    (0, 0, '{"id": 1, "text": "RT @ana GOOD! http://example.com/x"}'),
    (0, 1, 'oops'),
    (0, 2, '{"id": 2, "text": "cut off'),
    (0, 3, '{"limit": 1}'),
    (0, 4, '{"id": 3, "text": null}'),
    (0, 5, '{"id": 4, "text": 5}'),
    (0, 6, '[1, 2]'),
    (0, 7, '{"id": "x", "text": "caf\\u00e9 don\'t #Launch #launched"}'),
    (0, 7, '{"id": "x", "text": "caf\\u00e9 don\'t #Launch #launched"}'),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(v, "tweets", p, o) for p, o, v in PAYLOADS]
    return (spark.createDataFrame(rows, "value string, topic string, kafka_partition int, "
                                        "kafka_offset long")
            .withColumn("kafka_timestamp", F.current_timestamp()))


def test_decode_and_rejects_cover_every_position(records):
    decoded = {(r.kafka_offset): (r.message_id, r.text) for r in msg.decode_messages(records)
               .collect()}
    assert decoded == {0: (1, "RT @ana GOOD! http://example.com/x"),
                       7: (None, "café don't #Launch #launched")}
    reasons = {r.kafka_offset: r.reason for r in msg.message_rejects(records).collect()}
    assert reasons == {1: "malformed", 2: "malformed", 3: "missing_text", 4: "null_text",
                       5: "missing_text", 6: "malformed"}


def test_tokens_and_hashtags(records):
    tokens = {r.kafka_offset: list(r.tokens)
              for r in msg.tokenize_messages(msg.decode_messages(records)).collect()}
    assert tokens[0] == ["rt", "@ana", "good", "!", "http://example.com/x"]
    assert tokens[7] == ["café", "do", "n't", "#", "launch", "#", "launched"]
    tagged = msg.carries_terms(msg.decode_messages(records), ["#LAUNCH"]).collect()
    assert [r.kafka_offset for r in tagged] == [7]


@pytest.fixture(scope="module")
def lexicon(spark):
    # Invented lexicon for the test.
    return spark.createDataFrame(
        [("good", "valence", 2.0), ("love", "valence", 3.0), ("bad", "valence", -2.0),
         ("never", "negator", -0.75), ("really", "booster", 0.3), ("the", "stop", 0.0)],
        "token string, kind string, weight double")


@pytest.mark.parametrize("text,compound,label", [
    ("RT @ana GOOD! http://example.com/x", 0.4588, "Positive"),
    ("not good", 0.4588, "Positive"),
    ("never good", -0.3612, "Negative"),
    ("really bad", -0.5106, "Negative"),
    ("the", 0.0, "Neutral"),
])
def test_scores_of_small_texts(spark, lexicon, text, compound, label):
    messages = spark.createDataFrame([(0, 0, text)],
                                     "kafka_partition int, kafka_offset long, text string")
    cleaned = msg.clean_tokens(msg.tokenize_messages(messages), lexicon=lexicon)
    for path in (sent._scores_by_map, sent._scores_by_join):
        row = path(cleaned, lexicon).first()
        assert row.compound == pytest.approx(compound, abs=1e-4)
        got = messages.sparkSession.range(1).select(
            sent.sentiment_label(F.lit(row.compound)).alias("s")).first().s
        assert got == label


def test_label_boundaries_are_neutral(spark):
    got = [r.s for r in spark.createDataFrame([(0.3,), (-0.2,), (0.3001,), (-0.2001,)], "c double")
           .select(sent.sentiment_label(F.col("c")).alias("s")).collect()]
    assert got == ["Neutral", "Neutral", "Positive", "Negative"]


@pytest.fixture(scope="module")
def odd_messages(spark):
    path = data_dir("odd")
    records = spark.read.parquet(f"{path}/tweet_records.parquet")
    lexicon = spark.read.parquet(f"{path}/sentiment_lexicon.parquet")
    return msg.decode_messages(records), lexicon


def test_tokenizer_matches_plain_rules(odd_messages):
    messages, _ = odd_messages
    got = msg.tokenize_messages(messages.select(*msg.POSITION, "text")).join(
        messages, msg.POSITION).collect()
    assert got
    for r in got:
        assert list(r.tokens) == ref.tokenize(r.text), r.text


def test_cleaning_and_scores_match_plain_rules(odd_messages):
    messages, lexicon = odd_messages
    lex = {r.token: (r.kind, r.weight) for r in lexicon.collect()}
    stops = {t for t, (k, _) in lex.items() if k == "stop"}
    cleaned = msg.clean_tokens(msg.tokenize_messages(messages), lexicon=lexicon)
    texts = {(r.kafka_partition, r.kafka_offset): r.text for r in messages.collect()}
    tokens = {(r.kafka_partition, r.kafka_offset): list(r.tokens) for r in cleaned.collect()}
    for key, text in texts.items():
        assert tokens[key] == ref.clean(ref.tokenize(text), stops)
    joined = msg.clean_tokens(msg.tokenize_messages(messages), lexicon=lexicon, fits=False)
    assert {(r.kafka_partition, r.kafka_offset): list(r.tokens) for r in joined.collect()} == tokens
    for path in (sent._scores_by_map, sent._scores_by_join):
        for r in path(cleaned, lexicon).collect():
            want = ref.score(tokens[(r.kafka_partition, r.kafka_offset)], lex)
            assert (r.neg, r.neu, r.pos, r.compound) == pytest.approx(want, abs=1e-9)


def test_batch_jobs_agree(spark):
    path = data_dir("sf0.01")
    scores = message_jobs.sentiment_scores(spark, path)
    labels = message_jobs.sentiment_labels(spark, path)
    joined = scores.join(labels, msg.POSITION)
    assert joined.count() == scores.count() == labels.count()
    bad = joined.where(sent.sentiment_label(F.col("compound")) != F.col("sentiment")).count()
    assert bad == 0


def test_payloads_that_are_more_or_less_than_one_object(spark):
    # made-up payloads: text after the object, two objects, and look-alikes
    bad = ['{"text":"a"} junk', '{"text":"a"}{"text":"b"}', '{"text":"a"},{"text":"b"}',
           '{"text":"a"},"b":2', '{"text":"a"}]', '{"text":"a"}}', '["text"]', "", None]
    good = ['{"text":"a"}', '  {"text": "a"}  ', '{"text":"a","more":{"text":"b"}}']
    rows = [(v, "t", 0, i, None) for i, v in enumerate(bad + good)]
    got = msg.classify_records(spark.createDataFrame(rows, msg.RECORD_SCHEMA)).collect()
    reasons = {r.kafka_offset: r.reason for r in got}
    assert [reasons[i] for i in range(len(rows))] == ["malformed"] * len(bad) + [None] * len(good)


def test_lexicon_with_a_repeated_token_scores_alike_on_both_paths(spark):
    # a made-up lexicon that gives one token two weights
    lexicon = spark.createDataFrame(
        [("good", "valence", 1.5), ("good", "valence", 2.0), ("the", "stop", 0.0), ("the", "stop", 0.0)],
        "token string, kind string, weight double")
    records = spark.createDataFrame([('{"text":"the good day"}', "t", 0, 1, None)], msg.RECORD_SCHEMA)
    tokenized = msg.tokenize_messages(msg.decode_messages(records))
    scores = []
    for fits in (True, False):
        cleaned = msg.clean_tokens(tokenized, lexicon=lexicon, fits=fits)
        scores.append([tuple(r) for r in sent.sentiment_scores(cleaned, lexicon, fits=fits)
                       .select("neg", "neu", "pos", "compound").collect()])
    assert scores[0] == scores[1] and scores[0][0][3] > 0


def test_payloads_with_repeated_keys_decode(spark):
    # made-up payloads: a repeated key anywhere is valid JSON, its last value counts
    good = {'{"text":"a","k":1,"k":2}': ("a", None), '{"text":"a","text":"b","id":3}': ("b", 3),
            '{"id":7,"text":"a","u":{"k":1,"k":2}}': ("a", 7)}
    bad = {'{"k":1,"k":2}': "missing_text", '{"text":null,"k":1,"k":2}': "null_text", '{"text":"a","k":1,"k":': "malformed",
           "{'text':'a'}": "malformed", '{"text":"a"} x': "malformed", '{"text":"a"}, "w":{"text":"b"}': "malformed"}
    records = spark.createDataFrame([(v, "t", 0, i, None) for i, v in enumerate([*good, *bad])], msg.RECORD_SCHEMA)
    assert {(r.kafka_offset, r.text, r.message_id) for r in msg.decode_messages(records).collect()} == {
        (i, *fields) for i, fields in enumerate(good.values())}
    assert {r.value: r.reason for r in msg.message_rejects(records).collect()} == bad
