import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopmarts.llm.factorisation import LEVELS, STATISTICS, WORD_BITS, FactorisationMachine, features, fit_machine, quality_scores
from shopmarts.llm.hashing import slices
from tests.llm.helpers import documents


def text_of(rng, good):
    """Made-up prose, or the same words shouted and repeated."""
    words = [rng.choice(["river", "stone", "walks", "under", "the", "and", "old", "light", "bridge", "quiet"]) for _ in range(rng.randint(20, 80))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words[:9] for _ in range(3))


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(4)
    rows = [(i, text_of(rng, i % 4 != 0)) for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    return rows, fit_machine(documents(spark, rows), labels)


def test_score_equals_the_sum_over_all_pairs_of_features():
    rng = np.random.default_rng(1)
    size = (1 << WORD_BITS) + (STATISTICS + 1) * LEVELS
    machine = FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 8)))
    texts = ["", None, "one", "one two two TWO!!\n\ntwo", "é ü 12 $$ " * 50]
    (part,) = slices(pa.array(texts))
    row, feature, value = features(part, [np.array([1.0, np.nan, 0, 7, 1e9])])
    got = machine.score(row, feature, value)
    for i in range(len(texts)):
        x = [(int(f), float(v)) for r, f, v in zip(row, feature, value, strict=True) if r == i]
        pairs = sum(float(machine.vectors[a] @ machine.vectors[b]) * u * v for (a, u), (b, v) in combinations(x, 2))
        assert got[i] == pytest.approx(0.3 + sum(machine.weights[f] * v for f, v in x) + pairs, abs=1e-4)


def test_texts_it_has_not_seen_are_told_apart(spark, trained):
    rows, machine = trained
    got = {r.doc_id: r.predicted for r in quality_scores(documents(spark, rows), machine).where("doc_id >= 300").collect()}
    assert len(got) == 200 and sum(p == (i % 4 != 0) for i, p in got.items()) >= 196


def test_scores_do_not_depend_on_the_texts_around(spark, trained):
    rows, machine = trained
    odd = [(None, None), (1, ""), (1, ""), (2, " \n\t"), (3, "word " * 200_000), (4, "\x00$"), *rows[:40]]
    together = {(r.doc_id, round(r.score, 6)) for r in quality_scores(documents(spark, odd, 1), machine).collect()}
    apart = {(r.doc_id, round(r.score, 6)) for r in quality_scores(documents(spark, odd, 7), machine).collect()}
    assert together == apart and all(0 <= s <= 1 for _, s in together)
    assert quality_scores(documents(spark, odd), machine).count() == len(odd)


def test_metadata_may_be_missing(spark):
    docs = spark.createDataFrame([(i, "same words here", None if i % 3 == 0 else float(10 ** (i % 2 * 4))) for i in range(200)], "doc_id long, text string, views double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    machine = fit_machine(docs, labels, ["views"])
    got = {r.doc_id: r.score for r in quality_scores(docs, machine, ["views"]).collect()}
    assert all((got[i] > 0.5) == (i % 2 == 1) for i in got if i % 3)


def test_without_labels_every_text_passes(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    machine = fit_machine(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.predicted for r in quality_scores(docs, machine).collect()} == {1}
    assert quality_scores(documents(spark, []), machine).count() == 0
