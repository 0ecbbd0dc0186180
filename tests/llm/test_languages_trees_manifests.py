"""Word-by-word languages, shared conversation beginnings and dataset proofs on small rows, odd ones included."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import languages, manifest, prefix_tree


def test_forward_backward_equals_a_plain_loop():
    rng = np.random.default_rng(5)
    evidence, switches = rng.random((37, 3)) + 0.01, rng.normal(size=(3, 3))
    first = np.isin(np.arange(37), [0, 1, 9, 30])
    step, ahead, back = np.exp(switches), np.ones((37, 3)), np.ones((37, 3))
    for k in range(37):
        ahead[k] = evidence[k] * (1 if first[k] else ahead[k - 1] @ step)
    for k in reversed(range(36)):
        back[k] = 1 if first[k + 1] else step @ (evidence[k + 1] * back[k + 1])
    expected = ahead * back / (ahead * back).sum(axis=1, keepdims=True)
    found = np.multiply(*languages.forward_backward(evidence, first, switches))
    assert found / found.sum(axis=1, keepdims=True) == pytest.approx(expected)


def test_languages_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = languages.fit(docs.where("doc_id % 5 > 0"))
    found = languages.label_languages(docs.where("doc_id % 5 = 0"), model).join(docs.select("doc_id", F.col("lang").alias("truth")), "doc_id")
    assert found.where("lang = truth").count() >= 0.98 * found.count() and found.where("score < 0 OR score > 1").count() == 0
    assert found.columns == ["doc_id", "lang", "score", "spans", "truth"]


def test_languages_of_odd_and_mixed_texts(spark):
    # Two languages made up for this test.
    rng = np.random.default_rng(1)
    parts = {"aa": ["kol", "tak", "rok", "ška"], "bb": ["une", "eau", "ile", "oué"]}
    say = lambda lang, n: " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(n))
    rows = [(i, say("ab"[i % 2] * 2, 30), "ab"[i % 2] * 2) for i in range(200)] + [(300, None, "aa"), (301, "x", None)]
    table = "doc_id long, text string, lang string"
    model = languages.fit(spark.createDataFrame(rows, table))
    first, second = say("aa", 20), say("bb", 10)
    asked = [(1, f"({first}. {second}!", "z"), (1, f"({first}. {second}!", "z"), (2, None, "z"), (3, "", "z"), (4, "12 — 3 !", "z"), (None, second.upper(), "z"), (5, (first + "\n") * 5000, "z")]
    found = languages.label_languages(spark.createDataFrame(asked, table), model).collect()
    assert [x.lang for x in found] == ["aa", "aa", "und", "und", "und", "bb", "aa"] and [x.score for x in found[2:5]] == [0, 0, 0]
    cut = 1 + len(first)
    assert [tuple(x) for x in found[0].spans] == [(1, cut, "aa"), (cut + 2, cut + 2 + len(second), "bb")]
    assert found[0].score == pytest.approx(2 / 3, abs=0.05) and len(found[6].spans) == 1
    unlearnt = languages.fit(spark.createDataFrame(rows[:0], table))
    assert {x.lang for x in languages.label_languages(spark.createDataFrame(asked, table), unlearnt).collect()} == {"und"}


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_prefix_tree(spark):
    # Chat turns made up for this test.
    turns = [(1, 0, "user", "hi there"), (1, 1, "bot", "hello"), (2, 0, "user", "hi there"), (2, 1, "bot", "hello"), (3, 0, "user", "hi there"),
             (3, None, None, None), (4, 5, "user", "hi there"), (None, 0, "user", "lost")]
    table = spark.createDataFrame([(*x, 9) for x in turns], "conv_id long, turn long, role string, text string, depth long")
    found = prefix_tree.prefix_tree(table, spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 7, 7, None)], "conv_id long"))
    assert sorted(tuple(x) for x in found.select("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()) == [
        (0, 1, 5, 2, 2, 5, _digest("7")), (1, 1, 3, 1, 1, 5, _digest("4")), (1, 3, 1, 1, 1, 0, _digest("")), (2, 1, 2, 0, 1, 1, _digest("1,2")), (2, 3, 1, 0, 1, 0, _digest("3"))]
    assert {(x.depth, x.conv_id): x.parent_conv_id for x in found.collect()} == {(0, 1): None, (1, 1): 1, (1, 3): 1, (2, 1): 1, (2, 3): 3}
    assert prefix_tree.prefix_tree(table.limit(0)).count() == 0


def test_prefix_tree_with_one_conversation_repeated_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "PIECE", 7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.range(500).select(F.col("id").alias("conv_id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("turn"), F.lit("user").alias("role"),
                                        F.lit("the same words").alias("text"))
        found = {x.depth: x for x in prefix_tree.prefix_tree(turns).collect()}
        assert len(found) == 3 and (found[0].n_leaves, found[0].saved_tokens, found[1].n_children, found[2].n_convs) == (1, 2 * 499 * 3, 1, 500)
        assert found[2].ends_sha256 == _digest(",".join(map(str, range(500)))) and found[2].parent_conv_id == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_proofs_of_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, root string"
    ids = [None, -(1 << 62), -1, *range(20), 64, 70_000, 1 << 62]
    rows = [(i, "s", None, 1, f"text {i}", "x") for i in ids] + [(5, None, "en", None, "", "x"), (7, "s", None, 1, "text 7", "x"), (8, "s", None, 1, "other", "x"), (1, "one", None, None, None, "x")]
    docs = spark.createDataFrame(rows, schema)
    found = manifest.document_proofs(docs).collect()
    assert len(found) == len(rows) and len({x.root for x in found}) == 1
    assert [x.doc_id for x in found if not x.verified] == [8]
    leaves = [_digest(("-" if i is None else f"{len(str(i))}:{i}") + f"1:s-1:1{len(f'text {i}')}:text {i}") for i in ids]
    leaves[ids.index(8)] = min(leaves[ids.index(8)], _digest("1:81:s-1:15:other"))
    runs = [_digest("".join(leaves[a:a + 16])) for a in range(0, len(leaves), 16)]
    assert {x.subroot for x in found if x.source == "s"} == {_digest("".join(runs))}
    assert {x.subroot == x.leaf for x in found if x.source != "s"} == {True}
    received = docs.where("doc_id <> 3").withColumn("text", F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text")))
    assert {3, 4} <= {x.doc_id for x in manifest.document_proofs(docs, received).where("NOT verified").collect()}
    assert manifest.document_proofs(docs.limit(0)).count() == 0
