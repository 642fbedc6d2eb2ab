from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import bpe, token_counts
from tests.llm.frames import documents


def test_counts_match_all_cuts(spark):
    vocabulary = bpe.read_vocabulary()
    chances = token_counts.log_chances(documents(spark, [None, "", "the the x", "then a theatre"]), vocabulary)
    tokens = dict(zip(bpe.encoder(vocabulary).words, np.frombuffer(chances).tolist()))
    by_rank = {token: -np.log(rank + 2) for rank, token in enumerate(tokens)}
    words = ["the", "then", "thens", " theatre", "x", "é1", "zzzzzzz"]
    for scores in (tokens, by_rank):
        packed = np.array(list(scores.values())).tobytes()
        for word, count in token_counts.counts_by_trie(words, token_counts._scores(vocabulary, packed)).items():
            word = word.encode()
            cuts = ([0, *c, len(word)] for n in range(len(word)) for c in combinations(range(1, len(word)), n))
            parts = ([word[a:b] for a, b in zip(c, c[1:])] for c in cuts)
            assert count == -max((sum(scores[t] for t in p), -len(p)) for p in parts if all(t in scores for t in p))[1]
    rows = documents(spark, [None, "", "the the x"]).select(token_counts.token_count(F.col("text"), vocabulary, chances).alias("n")).collect()
    assert sorted(r.n for r in rows)[:2] == [0, 0] and max(r.n for r in rows) >= 3


def test_chances_follow_the_texts(spark):
    vocabulary = bpe.read_vocabulary()
    texts = [None, "", *["Of this ti Was *** that"] * 30, "zzzzzzz é1"]
    docs = documents(spark, texts).repartition(3)
    chances = token_counts.log_chances(docs, vocabulary)
    run = bpe.encoder(vocabulary)
    counts = Counter(i for t in texts for i in np.frombuffer(run.encode(t or ""), "<u4").tolist())
    total = counts.total() + len(run.words)
    assert np.allclose(np.exp(np.frombuffer(chances)), [(counts[i] + 1) / total for i in range(len(run.words))])
    whole = docs.where("text LIKE 'Of%'").select(token_counts.token_count(F.col("text"), vocabulary, chances).alias("n")).distinct().collect()
    assert [r.n for r in whole] == [6]


def test_counts_do_not_depend_on_what_a_worker_remembers(monkeypatch):
    vocabulary = bpe.read_vocabulary()
    scores = token_counts._scores(vocabulary, np.log(1 / np.arange(2, 2 + len(bpe.encoder(vocabulary).words))).tobytes())
    texts = [bpe.split(t) for t in ["the theatre of then", "", "x" * 300 + " the", "of the é1 zzzzzz", "x" * 300]]
    alone = token_counts.counts_by_trie({p for t in texts for p in t}, scores)
    expected, known = [sum(alone[p] for p in t) for t in texts], {}
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    for size in (1, 2, 5):
        assert [n for at in range(0, 5, size) for n in token_counts._totals(texts[at : at + size], known, scores)] == expected
        assert max(map(len, known), default=0) <= bpe.LONGEST_REMEMBERED
