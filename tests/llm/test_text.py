from pyspark.sql import functions as F

from amity.llm.text import labelled_sample


def test_sample_of_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    docs = docs.withColumn("label", F.lit("own")).withColumn("_id", F.lit(7))
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, "toxic", per_class=4).collect()
    assert len(rows) == 8 and all(int(r.text.split()[1]) % 2 == r.label for r in rows)
