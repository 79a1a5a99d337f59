"""Stream jobs: stream equals batch, restarts neither lose nor repeat rows."""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from amity.operators import messages as msg
from amity.plans import message_jobs
from amity.streaming import messages as stream
from amity.streaming import reviews as review_stream
from amity.plans.reference import reference_sql
from tests.helpers import assert_same, data_dir, duck


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_records(spark):
    """The odd records as three files, the later ones added on restart.

    Each file has other partitions of the topic, in no order of time, as when
    partitions are read at different speeds.
    """
    records = spark.read.parquet(f"{data_dir('odd')}/tweet_records.parquet")
    rows = records.collect()
    folder = tempfile.mkdtemp(prefix="amity-stream-")
    parts = [[r for r in rows if (r.kafka_partition or 0) % 3 == i] for i in range(3)]
    parts[2] += parts[0][:50]  # delivered again
    staged = []
    for i, part in enumerate(parts):
        staged_path = os.path.join(folder, f"staged-{i}")
        spark.createDataFrame(part, records.schema).coalesce(1).write.parquet(staged_path)
        staged.append(staged_path)
    return records, staged, folder


def _publish(staged_path, inbox, i):
    os.makedirs(inbox, exist_ok=True)
    [name] = [n for n in os.listdir(staged_path) if n.endswith(".parquet")]
    os.link(os.path.join(staged_path, name), os.path.join(inbox, f"part-{i}.parquet"))


def test_sentiment_stream_restarts_without_loss_or_repeats(spark, split_records):
    records, staged, folder = split_records
    inbox, out = os.path.join(folder, "inbox-sent"), os.path.join(folder, "sentiment")
    lexicon = spark.read.parquet(f"{data_dir('odd')}/sentiment_lexicon.parquet")
    checkpoint = os.path.join(out, "_checkpoint")
    for i, path in enumerate(staged):
        _publish(path, inbox, i)
        source = stream.read_records(spark, inbox, max_files_per_trigger=1)
        stream.start_sentiment(source, lexicon, out, checkpoint, once=True).awaitTermination()
        if i == 0:
            first = stream.read_scored(spark, out).count()
            assert 0 < first
    scored = stream.read_scored(spark, out)
    assert scored.count() == scored.select(*msg.POSITION).distinct().count()
    batch_cols = [*msg.POSITION, "text"]
    assert _rows(scored, batch_cols) == _rows(msg.decode_messages(records), batch_cols)
    counts = {r.sentiment: r.n_messages for r in stream.read_label_counts(spark, out).collect()}
    assert sum(counts.values()) == scored.count()
    by_label = {r.sentiment: r["count"] for r in scored.groupBy("sentiment").count().collect()}
    assert counts == by_label
    rejects = stream.read_rejects(spark, out)
    assert _rows(rejects, [*msg.POSITION, "reason"]) == _rows(msg.message_rejects(records),
                                                              [*msg.POSITION, "reason"])


def test_replayed_batch_replaces_its_output(spark, split_records):
    _, staged, folder = split_records
    out = os.path.join(folder, "replay")
    counts = []
    for attempt in range(2):
        # a fresh checkpoint replays batch 0 into the same output folder
        q = stream.start_decode(stream.read_records(spark, staged[0], file_glob="*.parquet"),
                                out, os.path.join(folder, f"replay-ck-{attempt}"), once=True)
        q.awaitTermination()
        counts.append(stream.read_messages(spark, out).count())
    assert counts[0] == counts[1] > 0


def test_rejects_only(spark, split_records):
    records, staged, folder = split_records
    out = os.path.join(folder, "rejects-only")
    stream.start_rejects(stream.read_records(spark, os.path.join(folder, "staged-*"), file_glob="*.parquet"),
                         out, f"{out}/_checkpoint", once=True).awaitTermination()
    cols = [*msg.POSITION, "reason"]
    assert _rows(stream.read_rejects(spark, out), cols) == _rows(msg.message_rejects(records), cols)
    assert not os.path.exists(os.path.join(out, "messages"))


def test_relay_and_hashtag_counts_restart(spark, split_records):
    records, staged, folder = split_records
    inbox = os.path.join(folder, "inbox-tags")
    relay_out, counts_out = os.path.join(folder, "relay"), os.path.join(folder, "tags")
    for i, path in enumerate(staged):
        _publish(path, inbox, i)
        source = stream.read_records(spark, inbox, max_files_per_trigger=1)
        stream.start_topic_relay(source, ["#launch"], f"{relay_out}/data",
                                 f"{relay_out}/_checkpoint", once=True).awaitTermination()
        source = stream.read_records(spark, inbox, max_files_per_trigger=1)
        stream.start_hashtag_counts(source, ["#launch", "#nothing"], f"{counts_out}/data",
                                    f"{counts_out}/_checkpoint", once=True).awaitTermination()
    valid = msg.classify_records(msg.unique_records(records)).where(F.col("reason").isNull())
    expected = msg.carries_terms(valid, ["#launch"])
    relayed = stream.read_relay(spark, f"{relay_out}/data")
    assert _rows(relayed, [*msg.POSITION, "value"]) == _rows(expected, [*msg.POSITION, "value"])
    counts = {r.term: r.n_messages
              for r in stream.read_hashtag_counts(spark, f"{counts_out}/data",
                                                  ["#launch", "#nothing"]).collect()}
    assert counts == {"#launch": expected.count(), "#nothing": 0}


def test_stream_jobs_equal_batch_jobs(spark):
    path = data_dir("sf0.01")
    streamed = message_jobs.stream_sentiment(spark, path)
    batch = message_jobs.sentiment_scores(spark, path).join(
        message_jobs.sentiment_labels(spark, path), msg.POSITION)
    cols = [*msg.POSITION, "neg", "neu", "pos", "compound", "sentiment"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    decoded = message_jobs.decode_messages(spark, path)
    records = spark.read.parquet(f"{path}/tweet_records.parquet")
    assert _rows(decoded, decoded.columns) == _rows(msg.decode_messages(records), decoded.columns)
    rejects = message_jobs.message_rejects(spark, path)
    total = records.select(*msg.POSITION).distinct().count()
    assert decoded.count() + rejects.count() == total
    tags = {r.term: r.n_messages for r in message_jobs.tracked_hashtag_counts(spark, path)
            .collect()}
    relayed = message_jobs.stream_topic_relay(spark, path)
    assert tags == {"#launch": relayed.count()}
    labels = message_jobs.sentiment_label_counts(spark, path)
    assert labels.agg(F.sum("n_messages")).first()[0] == decoded.count()


def test_hashtag_reports_after_restarts_equal_plain_sums(spark, split_records):
    _, staged, folder = split_records
    inbox, out = os.path.join(folder, "inbox-moods"), os.path.join(folder, "moods")
    lexicon = spark.read.parquet(f"{data_dir('odd')}/sentiment_lexicon.parquet")
    for i, path in enumerate(staged):
        _publish(path, inbox, i)
        source = stream.read_records(spark, inbox, max_files_per_trigger=1)
        stream.start_hashtag_log(source, out, f"{out}/_checkpoint", lexicon, once=True).awaitTermination()
    labels = {tuple(r)[:2]: tuple(r)[2:] for r in message_jobs.stream_sentiment(spark, data_dir("odd")).select(
        *msg.POSITION, "sentiment", "compound", "text").collect()}
    days, times = defaultdict(list), defaultdict(list)
    records = spark.read.parquet(f"{data_dir('odd')}/tweet_records.parquet").dropDuplicates(msg.POSITION).collect()
    for r in records:
        label = labels.get((r.kafka_partition, r.kafka_offset))
        if label:
            written = re.fullmatch("[A-Za-z]{3} (.*)", json.loads(r.value).get("created_at") or "")
            at = datetime.strptime(written[1], "%b %d %H:%M:%S %z %Y") if written else None
            for tag in {t.lower() for t in re.findall(r"#\w+", label[2])}:
                days[at and at.astimezone(timezone.utc).date(), tag].append(label)
                times[tag] += [at.astimezone(timezone.utc).replace(tzinfo=None)] if at else []
    log = stream.read_hashtag_log(spark, out)
    got = {(r.day, r.hashtag): tuple(r)[2:] for r in msg.by_day_and_hashtag(log).collect()}
    assert got.keys() == days.keys() and len(got) > 50
    for key, own in days.items():
        n = len(own), sum(o[0] == "Positive" for o in own), sum(o[0] == "Negative" for o in own)
        assert got[key][:3] == n and got[key][3] == pytest.approx(sum(o[1] for o in own) / len(own))

    want, gap = set(), timedelta(hours=30)
    for tag, written in times.items():
        runs = []
        for at in sorted(written):
            if runs and at - runs[-1][-1] <= gap:
                runs[-1].append(at)
            else:
                runs.append([at])
        want |= {(tag, run[0], run[-1], len(run)) for run in runs}
    bursts = msg.hashtag_bursts(log, 30 * 3600).selectExpr(
        "hashtag", "cast(started_at as timestamp_ntz)", "cast(ended_at as timestamp_ntz)", "n_messages").collect()
    assert {tuple(r) for r in bursts} == want and len(bursts) == len(want)
    assert max(n for *_, n in want) > 1


def test_terms_in_any_case_are_one(spark):
    counts = message_jobs.tracked_hashtag_counts(spark, data_dir("odd"), ("#Launch", "#launch")).collect()
    assert [r.term for r in counts] == ["#launch"] and counts[0].n_messages > 0


def test_reviews_are_loaded_once_over_restarts(spark):
    folder = tempfile.mkdtemp(prefix="amity-reviews-")
    reviews = spark.read.parquet(f"{data_dir('odd')}/reviews.parquet")
    businesses = spark.read.parquet(f"{data_dir('odd')}/businesses.parquet")
    part = F.pmod(F.xxhash64("review_id"), F.lit(3))
    deliveries = [reviews.where(part == 1), reviews.where(part <= 1), reviews]  # most arrive again
    inbox, out = f"{folder}/inbox", f"{folder}/table"
    seen = 0
    for i, delivery in enumerate(deliveries):
        delivery.coalesce(1).write.parquet(f"{folder}/staged-{i}")
        _publish(f"{folder}/staged-{i}", inbox, i)
        source = review_stream.read_review_stream(spark, inbox, max_files_per_trigger=1)
        review_stream.start_review_load(source, businesses, out, f"{folder}/checkpoint", once=True).awaitTermination()
        loaded = review_stream.read_loaded_reviews(spark, out)
        assert loaded.count() == delivery.select("review_id").distinct().count() > seen
        seen = loaded.count()
    assert_same(loaded, duck(data_dir("odd")), reference_sql("load_reviews"))
    accepted = review_stream.read_loaded_reviews(spark, out, "accepted")
    assert 0 < accepted.count() == loaded.where("reason IS NULL").count() < seen


def test_ids_of_loaded_reviews_are_kept_on_disk(spark):
    folder = tempfile.mkdtemp(prefix="amity-reviews-")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.createDataFrame([("r1", "u", "b", 3.0)], review_stream.REVIEW_SCHEMA).write.parquet(f"{folder}/inbox")
    load = review_stream.start_review_load(
        review_stream.read_review_stream(spark, f"{folder}/inbox"), spark.createDataFrame([("b",)], "business_id string"),
        f"{folder}/table", f"{folder}/checkpoint", once=True)
    load.awaitTermination()
    assert any(name.startswith("rocksdb") for name in load.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_unusable_reviews_have_a_reason(spark):
    reviews = spark.createDataFrame(
        [("r1", "u", "b", 3.0), ("r2", "u", "b", None), ("r3", "u", "b", float("nan")), ("r4", "u", "B", None)],
        review_stream.REVIEW_SCHEMA)
    directory = spark.createDataFrame([("b",), ("b",)], "business_id string")
    assert _rows(review_stream.judged_reviews(reviews, directory).fillna("", ["reason"]), ["review_id", "reason"]) == [
        ("r1", ""), ("r2", "no_stars"), ("r3", "no_stars"), ("r4", "unknown_business")]
