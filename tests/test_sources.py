"""Line parsers and output writers: hand-made lines and round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from amity.operators import words
from amity.plans import exports
from amity.sources import lines, sinks
from tests.helpers import data_dir


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_adjacency_lines(spark):
    # made-up lines, including malformed ones
    df = _lines(spark, ["1\t2,3,2", "4\t", "5", "x\t1", "6\t7,y"])
    got = [(r.user_id, list(r.friends)) for r in lines.parse_adjacency(df).collect()]
    assert got == [(1, [2, 3, 2]), (4, []), (5, []), (None, [1]), (6, [7, None])]
    assert lines.adjacency_parse_failures(df).first().n_failed == 2


def test_profile_and_double_colon_lines(spark):
    prof = lines.parse_profiles(_lines(spark, ["7,Ána,Ash,1 Elm St,,OH,1,NO,ana1, 2/9/1987 "]))
    row = prof.first()
    assert (row.user_id, row.first_name, row.city, row.dob) == (7, "Ána", None, " 2/9/1987 ")
    rev = lines.parse_separated(_lines(spark, ["r1::u1::b1::4.0", "r2::u2::b2::"]),
                                lines.REVIEW_SCHEMA).collect()
    assert [tuple(r) for r in rev] == [("r1", "u1", "b1", 4.0), ("r2", "u2", "b2", None)]
    rat = lines.parse_separated(_lines(spark, ["1::7::5::978300760"]), lines.RATING_SCHEMA).first()
    assert tuple(rat) == (1, 7, 5.0)


def test_vector_lines(spark):
    mat = lines.parse_item_matrix(_lines(spark, ["7 0 5 3", "8"])).collect()
    assert [(r.item_id, list(r.ratings)) for r in mat] == [(7, [0.0, 5.0, 3.0]), (8, [])]
    lab = lines.parse_labeled(_lines(spark, ["1,1.5,,1.0E-4,2"])).first()
    assert (lab.row_id, list(lab.features), lab.label) == (1, [1.5, None, 0.0001], 2)


def test_key_value_round_trip_in_order(spark):
    folder = tempfile.mkdtemp(prefix="amity-sink-")
    scores = spark.createDataFrame([("a", 9), ("b", 8), ("c", 8), ("d", 1)], "key string, n long")
    path = os.path.join(folder, "scores")
    sinks.write_key_value(scores, F.col("key"), F.col("n"), path, sort=[F.desc("n"), F.col("key")])
    back = lines.read_scores(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == [("a", 9), ("b", 8), ("c", 8), ("d", 1)]
    out = os.path.join(folder, "top")
    exports.export_top_n_with_ties(spark, path, out, n=2)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p)).read() for p in parts)
    assert text.splitlines() == ["a\t9", "b\t8", "c\t8"]


def test_exports_write_readable_outputs(spark):
    folder = tempfile.mkdtemp(prefix="amity-export-")
    path = data_dir("sf0.001")
    exports.export_mutual_friend_counts_nonzero(spark, path, os.path.join(folder, "csv"))
    csv = spark.read.option("header", True).csv(os.path.join(folder, "csv"))
    assert csv.columns == ["user_a", "user_b", "n_mutual"] and csv.count() > 0
    exports.export_word_count(spark, path, os.path.join(folder, "wc"))
    wc = lines.read_scores(spark, os.path.join(folder, "wc"))
    lines_df = spark.read.parquet(f"{path}/text_lines.parquet")
    assert wc.count() == words.word_count(lines_df).count()
    exports.export_cluster_examples(spark, path, os.path.join(folder, "clusters"),
                                    model_path=os.path.join(folder, "model"))
    assert any(n.startswith("cluster=") for n in os.listdir(os.path.join(folder, "clusters")))
    assert os.path.isdir(os.path.join(folder, "model"))
    exports.export_classifier_comparison(spark, path, os.path.join(folder, "acc"))
    acc = spark.read.text(os.path.join(folder, "acc")).collect()
    assert sorted(r.value.split("\t")[0] for r in acc) == ["decision_tree", "naive_bayes"]


def test_command_line_writes_a_job_output(spark):
    from amity.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="amity-cli-"), "top")
    main(["top_mutual_pairs", "--data", data_dir("sf0.001"), "--out", out, "k=3"])
    lines_out = spark.read.text(out).collect()
    assert len(lines_out) == 3 and all("\t" in r.value for r in lines_out)
