"""Random-looking keys against ordinary names, spans against a plain search, and long lists of keys."""

import base64
import random
import re
import time
import uuid

from pyspark.sql import functions as F

from cardwatch.llm import secrets, toxicity

NAMES = ("Factory Http Client Request Manager Service Handler Abstract Internal Frame Transaction Persistence Exception Processor Stream Table Reader Config "
         "Builder Provider Context Session Value Index Query Update Batch Worker Thread Listener Adapter Command Template Method Image Folder Memory Buffer").split()


def _reported(spark, texts):
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, _known int").repartition(8)
    found = secrets.find_secrets(rows)
    assert found.columns == ["id", "text", "_known", "spans"]
    return sum(x[0] > 0 for x in found.select(F.size("spans")).collect()) / len(texts)


def test_keys_are_reported_and_names_are_not(spark):
    # Keys made up for this test.
    rng = random.Random(4)
    names = ["".join(rng.choices(NAMES, k=4)) + rng.choice(["", "X1y", "V2"]) for _ in range(400)]
    paths = ["/".join(rng.choices(NAMES, k=4)).lower() + "-2024" for _ in range(400)]
    assert _reported(spark, names) < 0.05 and _reported(spark, paths) < 0.05
    for key in (lambda: str(uuid.UUID(int=rng.getrandbits(128))).upper(), lambda: rng.randbytes(20).hex().upper(),
                lambda: base64.b32encode(rng.randbytes(20)).decode(), lambda: base64.b64encode(rng.randbytes(24)).decode()):
        assert _reported(spark, [f"see {key()} there" for _ in range(400)]) > 0.9


def test_known_spans_equal_a_plain_search(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    forms = {"assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12), "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    found = {x.doc_id: [(s.begin, s.end, s.kind) for s in x.spans if s.kind != "random"] for x in secrets.find_secrets(rows).collect()}
    for doc_id, text in rows.collect():
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (form, group, size)) in enumerate(forms.items()) for m in re.finditer(form, text or "") if len(m[group]) >= size]
        assert found[doc_id] == [(a, b, kind) for a, _, b, kind in sorted(spans)]


def test_a_long_list_of_keys_takes_seconds(spark):
    # Keys made up for this test.
    rng = random.Random(5)
    text = "\n".join(base64.b64encode(rng.randbytes(24)).decode() for _ in range(20_000))
    begin = time.monotonic()
    found = secrets.find_secrets(spark.createDataFrame([(text,)], "text string")).select(F.size("spans")).first()[0]
    assert found > 18_000 and time.monotonic() - begin < 60


def test_toxicity_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"), "doc_id", "left").toPandas()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count() and found.score.between(0, 1).all()
    assert ((found.score >= 0.7) == found.predicted).all() and 0.25 < found.held_out.mean() < 0.42
    new = found[found.held_out & found.toxic.notna()]
    ranks, toxic = new.score.rank(), new.toxic == 1
    assert (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum()) > 0.85
