import hashlib
import random

from pyspark.sql import functions as F

from amity.llm import secret_scan

rng = random.Random(3)
WORDS = ["configuration", "international", "responsibility", "communication", "the", "and", "house", "development"]


def text(i):
    """Made-up prose with a long word and, in every third text, a made-up key."""
    prose = " ".join(rng.choice(WORDS) for _ in range(30))
    key = hashlib.sha1(str(i).encode()).hexdigest()
    return f"{prose} {rng.choice(WORDS)}-{rng.choice(WORDS)}" + (f' api_key = "{key}" {prose}' if i % 3 == 0 else "")


def test_forest_keeps_keys_and_drops_words(spark):
    docs = spark.createDataFrame([(i, f"src/app{i % 5}/main.py", text(i)) for i in range(400)],
                                 "doc_id long, path string, text string")
    found = secret_scan.findings(docs)
    truth = F.col("value").rlike("^[0-9a-f]{40}$")
    language = secret_scan.learn_words(docs)
    forest = secret_scan.train(found.withColumn("is_secret", F.when(F.col("doc_id") < 200, truth.cast("int"))), language)
    held = secret_scan.judge(found.where("doc_id >= 200"), language, forest)
    assert held.where(truth).count() == 67 and held.where(~truth).count() > 50
    assert held.where(truth != F.col("is_secret")).count() == 0


def test_findings_with_their_surroundings(spark):
    docs = spark.createDataFrame(
        [(1, None, "key=0123456789abcdef, then 0123456789ABCDEF=="), (2, "a", None), (3, "b", ""), (4, "c", "short")],
        "doc_id long, path string, text string").withColumn("value", F.lit("clashing name"))
    rows = secret_scan.findings(docs).orderBy("place").collect()
    assert [(r.doc_id, r.place, r.value, r.before, r.after) for r in rows] == [
        (1, 0, "0123456789abcdef", "key=", ", then "), (1, 1, "0123456789ABCDEF==", ", then ", "")]
    none = secret_scan.train(secret_scan.findings(docs).withColumn("is_secret", F.lit(1)), secret_scan.learn_words(docs))
    assert none is None
    assert secret_scan.judge(secret_scan.findings(docs), None, None).where("is_secret").count() == 2
