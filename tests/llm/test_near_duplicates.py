"""The search for similar texts, compared with all pairs. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from callgate.llm import near_duplicates
from callgate.llm.near_duplicates import CountTree, group_counts, similar_sets, tree_search


def drifting_texts(families, copies, words=120, seed=5):
    """Texts that each change a few words of their family's first one, so that some
    pairs of a family are similar and others are not."""
    dice = random.Random(seed)
    texts = []
    for family in range(families):
        base = [f"w{family}x{i}" for i in range(words)]
        for copy in range(copies):
            text = list(base)
            for _ in range(dice.choice([0, 2, 4, 6, 8])):
                text[dice.randrange(words)] = f"c{copy}y{dice.randrange(10**6)}"
            texts.append(" ".join(text))
    return texts


def components(sets, similarity):
    """The smallest place reachable from each set, over all pairs."""
    label = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= similarity * len(one | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def shingles(text, width):
    words = text.split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def test_tree_finds_every_partner():
    sets = [near_duplicates.token_set(text, 5) for text in drifting_texts(6, 30)]
    tree = CountTree(np.stack([group_counts(s) for s in sets]))
    for one in sets:
        similar = {i for i, other in enumerate(sets) if similar_sets(one, other, 80)}
        assert similar <= set(tree.partners(group_counts(one), 80))


def test_search_yields_one_link_per_joined_component():
    texts = drifting_texts(3, 40)
    sets = [near_duplicates.token_set(text, 5) for text in texts]
    n = len(sets)
    meeting = pa.table({
        "point": [1] * 2 * n, "cell": [0] * 2 * n, "class": [*range(n)] * 2, "label": [*range(n)] * 2,
        "asks": [False] * n + [True] * n, "tokens": [s.tobytes() for s in sets] * 2,
    })
    links = tree_search(80)(meeting).to_pylist()
    label = list(range(n))
    for link in links:
        low, high = sorted((label[link["a"]], label[link["b"]]))
        assert low != high
        label = [low if x == high else x for x in label]
    assert label == components([shingles(text, 5) for text in texts], 80)


@pytest.mark.parametrize("few, block_bytes", [(near_duplicates.FEW, near_duplicates.BLOCK_BYTES), (1, near_duplicates.BLOCK_BYTES), (1, 20_000)])
def test_groups_match_all_pairs_where_a_meeting_holds_several_components(spark, monkeypatch, few, block_bytes):
    searched = []
    search = near_duplicates.tree_search
    monkeypatch.setattr(near_duplicates, "FEW", few)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(near_duplicates, "tree_search", lambda similarity: searched.append(similarity) or search(similarity))
    texts = drifting_texts(4, 40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.similar_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == components([shingles(text, 5) for text in texts], 80)
    assert searched or few > 1  # the links of first members alone do not settle these texts


def test_texts_that_share_only_a_passage_are_settled_by_their_counts(spark, monkeypatch):
    compared, met = [], []
    verified, possible = near_duplicates._verified, near_duplicates._possible
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    monkeypatch.setattr(near_duplicates, "_possible", lambda pairs, *rest: met.append(pairs.count()) or possible(pairs, *rest))
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"t{k}w{i}" for i in range(140)) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.similar_groups(docs).collect()} == set(range(40))
    assert sum(met) > 0 and sum(compared) == 0


def test_packed_counts_keep_the_bound_between_sets_of_other_widths():
    dice = np.random.default_rng(3)
    large = np.unique(dice.integers(0, 2**63, 800).astype(np.uint64))
    small = large[:700]
    packed = [near_duplicates.packed_counts(s) for s in (small, large)]
    assert len(packed[0]) < len(packed[1])
    one, other = near_duplicates.unpacked_counts(packed, len(packed[0]))
    assert one.sum() == len(small) and other.sum() == len(large) and np.minimum(one, other).sum() == len(small)
    crowded = np.arange(1000, dtype=np.uint64) * np.uint64(256)  # all in one group until there are enough groups
    assert np.frombuffer(near_duplicates.packed_counts(crowded), np.uint8).sum() == 1000
