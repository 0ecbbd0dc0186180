"""The word-pair model as a probability, and its filter in one part and in several."""

import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import language_model

#: Made up for the test: few words, so that pairs repeat up to hundreds of times.
_RNG = np.random.default_rng(5)
TEXTS = [" ".join(f"w{int(k)}" for k in _RNG.zipf(1.4, 60) if k < 500) for _ in range(400)]


def split_filter(monkeypatch):
    """Small tables, so that the filter needs several parts and holds the words too."""
    monkeypatch.setattr(language_model, "LARGEST", 10)
    monkeypatch.setattr(language_model, "BITS", 60)
    monkeypatch.setattr(language_model, "FREQUENT", 20)


@pytest.mark.parametrize("split", [False, True])
def test_words_after_a_word_share_at_most_one(spark, monkeypatch, split):
    if split:
        split_filter(monkeypatch)
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    model, words = language_model.fit(texts)
    assert (model.parts > 1) == split
    seen = Counter(pair for t in TEXTS for pair in zip(["", *t.split()], [*t.split(), ""], strict=True))
    total = Counter()
    for (before, _), n in seen.items():
        total[before] += n
    asked = [(a, b) for a, b in seen if a and b]
    rows = [(k, f"{a} {b}") for k, (a, b) in enumerate(asked)]
    found = language_model._looked_up(spark.createDataFrame(rows, "doc_id long, text string"), model, _second_share, "doc_id long, share double").collect()
    assert len(found) == len(asked)
    shares, raised = Counter(), 0
    for x in found:
        a, b = asked[x.doc_id]
        exact = seen[a, b] / total[a]
        # Now and then the filter takes an n-gram for a member of one more level.
        if 0.4 * exact < x.share < 1.001 * exact:
            shares[a] += x.share
        else:
            raised += 1
    assert raised < 0.03 * len(asked)
    assert 0.8 < np.mean(list(shares.values())) and max(shares.values()) < 1.001


def _second_share(model, doc_ids, found):
    pair, _ = found.shares(model)
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(pair[found.begins[:-1] + 1])], names=["doc_id", "share"])


def test_a_filter_in_parts_reads_texts_as_often_as_a_whole_one(spark, monkeypatch, tmp_path):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(None, None), (7, "")], "doc_id long, text string").repartition(3)
    texts.write.parquet(f"{tmp_path}/texts")
    stored = spark.read.parquet(f"{tmp_path}/texts")

    def run(name):
        folder = tmp_path / name
        folder.mkdir()

        def noted(batches):
            (folder / uuid.uuid4().hex).touch()
            yield from batches
        docs = stored.mapInArrow(noted, stored.schema)
        model, words = language_model.fit(docs)
        scores = language_model.score_texts(docs, model, words).orderBy("doc_id", F.desc("n_tokens")).collect()
        return model, scores, len(list(folder.iterdir()))

    whole, expected, reads = run("whole")
    split_filter(monkeypatch)
    parts, found, reads_in_parts = run("parts")
    assert whole.parts == 1 and parts.parts > 2 and reads == reads_in_parts
    assert len(found) == len(TEXTS) + 2
    for x, y in zip(found, expected, strict=True):
        assert x[:3] == y[:3] and x.base_score == pytest.approx(y.base_score)
        assert x.score == pytest.approx(y.score, rel=0.05, abs=0.2)
