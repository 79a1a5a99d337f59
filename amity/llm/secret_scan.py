"""Find secrets in texts and drop the false alarms with a random forest.

``findings`` lists every run of letters, digits and key characters that is long
enough to be a key, with the text around it. Most are long words, numbers or
names. A random forest trained on reviewed findings tells them apart by length,
character transitions, the share of known word parts, the words beside the
value and the path of the document.

Word parts and transitions are learned from the most frequent words of the whole
corpus. The forest is fitted on a bounded sample of reviewed findings. All else is one
pass of DataFrame functions over the texts, without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.text import stored

#: What may be a key: sixteen or more letters, digits, "+", "/", "_" and "-", maybe padded.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
#: Characters kept on either side of a value.
CONTEXT = 60
#: Frequent words that stand for the language of the corpus.
DICTIONARY_WORDS = 5000
#: Reviewed findings of each class that the forest is fitted on.
TRAINING_FINDINGS = 5000
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Places for the neighbouring words and path parts.
HASHED_FEATURES = 64


@dataclass(frozen=True)
class Language:
    """Log chance of each letter (or other character) after another, and known letter triples."""

    steps: list[float]
    triples: set[int]


def findings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``place`` (0, 1, ...), ``value`` and the text ``before`` and ``after``.

    ``docs`` has ``doc_id``, ``path`` and ``text``. Null and empty texts have no
    findings. Repeated rows have their findings repeated.
    """
    around = F.col("_around")
    return (docs.where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", "path", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("_values"),
                    F.split("text", CANDIDATE, -1).alias("_around"))
            .select("doc_id", "path", F.posexplode(F.transform("_values", lambda value, i: F.struct(
                value.alias("value"), F.right(F.get(around, i), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(around, i + 1), F.lit(CONTEXT)).alias("after")))).alias("place", "found"))
            .select("doc_id", "path", "place", "found.*"))


def learn_words(docs: DataFrame, n_words: int = DICTIONARY_WORDS) -> Language:
    """Letter statistics of the ``n_words`` most frequent words in ``text``."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") > 2)
    top = (words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n_words).collect())
    pairs, triples = Counter(), set()
    for word in (r.word for r in top):
        codes = [LETTERS.index(c) for c in word]
        pairs.update(zip(codes, codes[1:]))
        triples.update((a * 26 + b) * 26 + c for a, b, c in zip(codes, codes[1:], codes[2:]))
    firsts = Counter()
    for (a, _), n in pairs.items():
        firsts[a] += n
    return Language([math.log((pairs[a, b] + 0.1) / (firsts[a] + 2.6)) for a in range(26) for b in range(26)], triples)


def _table(values: list) -> Column:
    """A constant array, given as one text so that the plan stays small."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def _features(found: DataFrame, language: Language) -> DataFrame:
    """``found`` with numeric features and the words around each value."""
    low = F.lower("value")
    size = F.length("value")
    codes = F.transform(F.split("_low", ""), lambda c: F.ascii(c) - 97)
    letter = lambda code: (code >= 0) & (code < 26)
    at = lambda i: F.get("_codes", i)
    places = F.sequence(F.lit(0), F.size("_codes") - 3)
    steps, known = _table([round(s, 3) for s in language.steps]), _table(
        [int(i in language.triples) for i in range(26 ** 3)])
    step = F.transform(places, lambda i: F.when(letter(at(i)) & letter(at(i + 1)), F.get(steps, at(i) * 26 + at(i + 1)))
                       .otherwise(-7.0))
    part = F.transform(places, lambda i: F.when(
        letter(at(i)) & letter(at(i + 1)) & letter(at(i + 2)),
        F.get(known, (at(i) * 26 + at(i + 1)) * 26 + at(i + 2))).otherwise(0.0))
    mean = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(places)
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    word = r"[\p{L}\p{N}_]+"
    return (found.withColumn("_low", low).withColumn("_codes", codes)
            .withColumns({
                "size": size.cast("double"), "transitions": mean(step), "word_parts": mean(part),
                "digits": share("[0-9]"), "capitals": share("[A-Z]"),
                "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
                "different": F.size(F.array_distinct("_codes")) / size,
                "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
                "word_before": F.regexp_extract(F.lower("before"), rf"({word})[^\p{{L}}\p{{N}}_]*$", 1),
                "word_after": F.regexp_extract(F.lower("after"), rf"^[^\p{{L}}\p{{N}}_]*({word})", 1),
                "folder": F.regexp_replace(F.coalesce("path", F.lit("")), r"/?[^/]*$", ""),
                "ending": F.regexp_extract(F.coalesce("path", F.lit("")), r"(\.[^./]*)$", 1),
            }).drop("_low", "_codes"))


NUMBERS = ["size", "transitions", "word_parts", "digits", "capitals", "changes", "different", "assigned"]
NAMES = ["word_before", "word_after", "folder", "ending"]


def train(reviewed: DataFrame, language: Language, per_class: int = TRAINING_FINDINGS, seed: int = 7) -> PipelineModel | None:
    """Fit the forest on findings with ``is_secret`` 0 or 1; rows where it is null are not used.

    At most ``per_class`` findings of each class are taken, those with the
    smallest hash. Without findings of both classes there is no forest.
    """
    order = [F.xxhash64("value", "before", "after"), "value", "before", "after"]
    picked = [reviewed.where(F.col("is_secret") == kind).orderBy(*order).limit(per_class) for kind in (0, 1)]
    sample = stored(picked[0].unionAll(picked[1]))
    if sample.select("is_secret").distinct().count() < 2:
        return None
    stages = [FeatureHasher(inputCols=NAMES, outputCol="names", numFeatures=HASHED_FEATURES),
              VectorAssembler(inputCols=[*NUMBERS, "names"], outputCol="features")]
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=40, maxDepth=8, seed=seed)
    ready = _features(sample, language)
    for stage in stages:
        ready = stage.transform(ready)
    return PipelineModel([*stages, forest.fit(stored(ready.select("features", "is_secret")))])


def judge(found: DataFrame, language: Language, forest: PipelineModel | None) -> DataFrame:
    """``found`` with ``score`` (0 to 1, from the forest) and ``is_secret`` (0.5 or more).

    Without a forest every finding stays: its score is 1.
    """
    if forest is None:
        return found.withColumn("score", F.lit(1.0)).withColumn("is_secret", F.lit(True))
    score = vector_to_array("probability")[1]
    return (forest.transform(_features(found, language)).withColumn("score", score)
            .select(*found.columns, "score", (F.col("score") >= 0.5).alias("is_secret")))
