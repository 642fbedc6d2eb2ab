import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import jobs, toxicity
from shopfloor.llm.quality import held_out
from tests.llm.frames import documents


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.document_toxicity(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = found.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    toxic, ordinary = ([r.predicted for r in rows if r.toxic == x] for x in (1, 0))
    assert len(toxic) > 90 and np.mean(toxic) > 0.75 and np.mean(ordinary) < 0.02
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_only_toxic_words_save_bytes():
    # Made-up insults among made-up words.
    rng = np.random.default_rng(1)
    plain, insults = [f"word{i}" for i in range(300)], ["blarg", "zonk", "fleem"]
    texts = [" ".join(rng.choice(plain, 80)) for _ in range(400)]
    texts = [t if i % 4 else " ".join([t, *rng.choice(insults, 3)]) for i, t in enumerate(texts)]
    codes = [np.unique(toxicity.word_codes(t)) for t in texts]
    labels = np.array([int(i % 4 == 0) for i in range(400)])
    ((ordinary, toxic),) = toxicity.dictionaries(codes, labels, [np.ones(400, bool)])
    assert all(toxicity.evidence(" ".join(rng.choice(plain, 500)), ordinary, toxic) == 0 for _ in range(20))
    for n in (1, 2, 5):
        text = " ".join([*rng.choice(plain, 100), *("Zonk!", "FLEEM", "blarg", "zonk", "fleem")[:n]])
        assert round(toxicity.evidence(text, ordinary, toxic)) == n or n == 5 and toxicity.evidence(text, ordinary, toxic) > 2.5


def test_calibrated_chances_never_fall():
    given = np.array([0.0] * 50 + [1.1] * 10 + [2.0] * 10 + [30.0])
    labels = np.array([0] * 49 + [1] + [0, 1] * 5 + [1] * 10 + [0])
    chances = toxicity.calibrated(given, labels)
    assert len(chances) == toxicity.MOST_WORDS + 1 and (np.diff(chances) >= 0).all() and chances[0] < 0.05 and chances[2] > 0.9


def test_odd_texts_and_labels(spark):
    docs = documents(spark, [None, "", "word " * 50_000, "\x00퟿", "a"]).withColumn("score", F.lit(9)).withColumn("label", F.lit(9))
    labels = spark.createDataFrame([(0, None), (None, 1), (1, 7), (2, 0), (2, 0)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0), labels.unionByName(spark.createDataFrame([(3, 1), (4, 1)], "doc_id long, toxic int"))):
        model = toxicity.train(docs, given)
        scores = [r.s for r in docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(toxicity.toxicity_score(F.col("text"), model)).count() == 0
    assert docs.where(held_out(F.col("doc_id"))).count() < 5
