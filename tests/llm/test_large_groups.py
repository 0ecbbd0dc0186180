"""Many variants of one made-up template: groups equal those of all pairs, without comparing all pairs."""

import numpy as np
import pytest

from cardwatch.llm import near_duplicates


def variants(count: int, most: int) -> list[str]:
    """Texts that differ from one template in up to ``most`` places."""
    rng = np.random.default_rng(4)
    template = [f"t{i}" for i in range(150)]
    texts = []
    for i in range(count):
        words = list(template)
        for place in rng.choice(len(words), rng.integers(0, most + 1), replace=False):
            words[place] = f"v{rng.integers(0, 3)}"
        texts.append(" ".join([*words, f"end{i % 50}"]))
    return texts


def smallest_linked(texts: list[str]) -> list[int]:
    sets = [{tuple(words[i:i + 3]) for i in range(len(words) - 2)} for words in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if group[i] != group[j] and 100 * common >= 85 * (len(one) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    return group


@pytest.mark.parametrize("most", [3, 12])
def test_groups_of_variants(spark, monkeypatch, most):
    monkeypatch.setattr(near_duplicates, "SHARED", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    texts = variants(400, most)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, shingle=3, percent=85).orderBy("doc_id").collect()
    assert [x.component_id for x in found] == smallest_linked(texts)


def test_variants_near_their_hub_need_no_blocks(spark):
    nodes = spark.createDataFrame([(i, 0, i != 7) for i in range(5000)], "node long, component long, settled boolean")
    blocks = near_duplicates._blocks(nodes)
    assert blocks.where("node <> 7").count() == 4999
    assert near_duplicates._blocks(nodes.where("settled")).count() == 0
