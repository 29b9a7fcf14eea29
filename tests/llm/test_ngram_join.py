import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopmarts.llm import ngram_join
from shopmarts.llm.components import components
from shopmarts.llm.ngram_join import BITMAP_WORDS, bitmap, folded, found_before, leaves, padded, similar_groups, similar_pairs, tree
from shopmarts.llm.work import written
from tests.llm.helpers import documents, lower_ascii, split_words


def shingle_set(text):
    words = split_words(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def variants(seed):
    """Made-up texts with copies, near copies on both sides of the limit, and chains of them."""
    random.seed(seed)
    texts = []
    for _ in range(25):
        words = [f"w{random.randint(0, 400)}" for _ in range(random.choice([3, 5, 7, 9, 30, 120]))]
        for _ in range(random.choice([1, 1, 3, 8])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(random.choice([0, 1, 1, 3])):
                words[random.randrange(len(words))] = f"w{random.randint(0, 400)}"
            if random.random() < 0.3:
                words = words[: max(len(words) - random.randint(1, 6), 1)]
    return texts


@pytest.mark.parametrize(("seed", "part"), [(1, ngram_join.PART), (2, 2)])
def test_groups_equal_all_pairs_compared(spark, monkeypatch, seed, part):
    monkeypatch.setattr(ngram_join, "PART", part)  # with 2, every group of classes is split over tasks
    texts = [*variants(seed), None, "", " \n", "One", "oNE", "one two", "x " * 30_000]
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), links)
    got = similar_groups(documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        i = r.doc_id or 0
        assert (r.n_shingles, r.component_id) == (len(sets[i]), want[i])


def test_many_different_near_copies_of_one_text(spark):
    base = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(f"changed{i}" if k == (7 * i) % 300 else w for k, w in enumerate(base))) for i in range(400)]
    assert {r.component_id for r in similar_groups(documents(spark, rows)).collect()} == {0}


def test_an_empty_table(spark):
    assert similar_groups(documents(spark, [])).count() == 0


def test_signature_tree_loses_no_similar_pair():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, rng.integers(8, 300)).astype(np.uint64)
        sets += [np.unique(np.concatenate((base[: len(base) - k], rng.integers(0, 2**63, k).astype(np.uint64)))) for k in (0, 1, 3)]
    sets.sort(key=len)
    bits, sizes = np.stack([folded(bitmap(s), BITMAP_WORDS) for s in sets]), np.array([len(s) for s in sets])
    whole = tree(leaves(bits, sizes, np.arange(len(sets))))
    found = {(a, b) for i, j in similar_pairs(whole, whole, 80) for a, b in zip(i.tolist(), j.tolist(), strict=True)}
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    assert similar <= found and len(found) < 4 * len(similar)
    one, two = (tree(leaves(bits[k::2], sizes[k::2], np.arange(len(sets))[k::2])) for k in (0, 1))
    across = {(2 * a, 2 * b + 1) for i, j in similar_pairs(one, two, 80) for a, b in zip(i.tolist(), j.tolist(), strict=True)}
    assert {(a, b) if a % 2 == 0 else (b, a) for a, b in similar if (a + b) % 2} <= across


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (-5, 3), (3, -5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(11, 41), 10), **dict.fromkeys(range(101, 150), 100), 3: -5}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_pair_is_found_under_its_first_common_key_only():
    keys = padded(pa.array([[1, 4, 9], [2, 4, 9], [4], []], pa.list_(pa.int64())))
    one, two = np.array([0, 0, 0, 0, 1]), np.array([1, 1, 2, 3, 2])
    assert found_before(np.array([4, 9, 9, 9, 4]), keys, one, two).tolist() == [False, True, True, False, False]


def test_shingles_that_no_other_text_has_are_not_written(spark, monkeypatch):
    sizes = []

    def counted(df, label):
        out = written(df, label)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(ngram_join, "written", counted)
    docs = documents(spark, [(i, " ".join(f"w{i}x{k}" for k in range(100))) for i in range(20)])
    assert ngram_join.similar_groups(docs).where("doc_id = component_id").count() == 20
    assert max(sizes) == 20


def test_keys_without_pairs_left_out_are_read_once(spark, monkeypatch):
    sizes = []

    def counted(df, label):
        out = written(df, label)
        if label == "mixed-keys":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(ngram_join, "written", counted)
    halves = [" ".join(f"w{i}x{k}" for k in range(50)) for i in range(20)]
    docs = documents(spark, [(i, f"{halves[i]} {halves[(i + 1) % 20]}") for i in range(20)])
    assert ngram_join.similar_groups(docs).where("doc_id = component_id").count() == 20
    assert sizes[0] > 0 and sizes[1:] == [0]
