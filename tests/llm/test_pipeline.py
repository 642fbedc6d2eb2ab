import numpy as np

import corpus_pipeline
from shopfloor.llm import bpe


def test_stages_keep_the_columns_and_drop_what_they_should(spark, sf01):
    docs = start = spark.read.parquet(f"{sf01}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settled(stage(spark, docs, sf01), "stage")
        assert docs.columns == start.columns and docs.dtypes == start.dtypes
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0 and counts[4] > 0
    coded = corpus_pipeline.encode(spark, docs, sf01)
    text = {r.doc_id: r.text for r in docs.collect()}
    own = bpe.encoder(bpe.read_vocabulary())
    rows = coded.collect()
    assert len(rows) == counts[4]
    for row in rows[:100]:
        assert own.decode(row.token_ids).decode() == text[row.doc_id] and row.n_tokens == len(np.frombuffer(row.token_ids, "<u4"))


def test_pipeline_on_an_empty_table(spark, sf01, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf01}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
