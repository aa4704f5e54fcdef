"""Labels learned from texts: each document gets the label that other documents' texts suggest for it.

A naive Bayes classifier weighs the words that say something about the label. A test of independence finds them, so
that long texts full of common words don't drown the few that tell. To keep a document's own label out of its prediction, the
documents are dealt into folds, and a fold is judged by a model fitted on all others.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
#: Places that words are hashed to. A model holds one number for each place and label.
WORD_PLACES = 1 << 16


def most_common_among_others(counts: list[tuple[str, int]], own: Column) -> Column:
    """The label that most other documents have, ties to the greater; null where no other document has one."""
    if not counts:
        return F.lit(None).cast("string")
    others = F.array(*(F.struct((F.lit(n) - F.coalesce((own == label).cast("int"), F.lit(0))).alias("n"), F.lit(label).alias("label")) for label, n in counts))
    best = F.array_max(others)
    return F.when(best["n"] > 0, best["label"])


def predict_labels(docs: DataFrame, key: str, text: Column, label: str, folds: int = FOLDS) -> DataFrame:
    """`key`, `label` and `predicted`, one of the labels, for each document. Every distinct label takes part in every model, so labels are few.

    Reads `docs` several times; pass a stored table. Where the other folds hold fewer than two labels, the most common one counts.
    """
    counts = [(r[0], r[1]) for r in docs.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(label).collect()]
    numbers = docs.sparkSession.createDataFrame([(name, float(k)) for k, (name, _) in enumerate(counts)], "name string, number double")
    words = F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), lambda w: F.lower(w))
    ready = docs.select(key, label, F.pmod(F.xxhash64(key), F.lit(folds)).alias("fold"), F.coalesce(words, F.array().cast("array<string>")).alias("words"))
    ready = HashingTF(numFeatures=WORD_PLACES, binary=True, inputCol="words", outputCol="features").transform(ready).drop("words")
    known = ready.join(F.broadcast(numbers), F.col(label) == F.col("name")).select("fold", "features", "number")
    in_fold = {(r.fold, r.number) for r in known.select("fold", "number").distinct().collect()}
    judged = None
    for fold in range(folds):
        rows = ready.where(F.col("fold") == fold)
        # A model numbers the labels that it was fitted on from 0, without gaps.
        others = sorted({int(n) for f, n in in_fold if f != fold})
        if len(others) < 2:
            part = rows.withColumn("predicted", most_common_among_others(counts, F.col(label)))
        else:
            place = F.array_position(F.array(*(F.lit(float(n)) for n in others)), F.col("number")) - 1
            learned = known.where(F.col("fold") != fold).withColumn("place", place.cast("double"))
            telling = UnivariateFeatureSelector(labelCol="place", outputCol="telling", selectionMode="fwe").setFeatureType("categorical").setLabelType("categorical").fit(learned)
            if telling.selectedFeatures:
                learned, rows = telling.transform(learned), telling.transform(rows)
            column = "telling" if telling.selectedFeatures else "features"
            model = NaiveBayes(featuresCol=column, labelCol="place", smoothing=0.1).fit(learned)
            names = F.array(*(F.lit(counts[n][0]) for n in others))
            part = model.transform(rows).withColumn("predicted", F.get(names, F.col("prediction").cast("int")))
        part = part.select(key, label, "predicted")
        judged = part if judged is None else judged.unionByName(part)
    return judged
