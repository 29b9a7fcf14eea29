import random
import re
from collections import Counter

import pytest

from shopmarts.llm.quality import fit_quality_model, quality_verdicts
from tests.llm.helpers import documents, split_words


def prose(rng):
    return " ".join(rng.choice(["river", "stone", "walks", "under", "the", "and", "old", "light", "bridge", "quiet"]) + rng.choice(["", "s", "."]) for _ in range(60))


def junk(rng):
    return " ".join(rng.choice(["BUY", "NOW", "CLICK", "WIN", "$$$"]) + rng.choice(["!!", "$", "#"]) + str(rng.randint(0, 9)) for _ in range(60))


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(4)
    rows = [(i, junk(rng) if i % 4 == 0 else prose(rng)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 300)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    return rows, fit_quality_model(documents(spark, rows), labels)


def test_held_out_documents_are_told_apart(spark, trained):
    rows, model = trained
    got = {r.doc_id: r.probability for r in quality_verdicts(documents(spark, rows), model).where("doc_id >= 300").collect()}
    right = sum((p >= 0.5) == (i % 4 != 0) for i, p in got.items())
    assert right >= 0.97 * len(got)


def test_statistics_equal_a_count_by_hand(spark, trained):
    texts = [None, "", "  \n\n ", "one two three", "a b c d e f g a b c d e x", "same line\nsame line\nsame  line\n\n\nsame line", "é# <b>|*$%&> ü\U0001f600\x00", "t " * 30_000, "a b c d e\na b c d e", "r\rr\x0bq"]
    got = quality_verdicts(documents(spark, [*enumerate(texts), (3, texts[3])]), trained[1]).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id] or ""
        words = split_words(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        lines = [line for line in text.split("\n") if split_words(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_without_labels_only_the_rules_count(spark):
    docs = documents(spark, [(1, "ten words make a text that is long enough here now"), (2, "few")])
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.doc_id: r.kept for r in quality_verdicts(docs, model).collect()} == {1: True, 2: False}
    assert quality_verdicts(documents(spark, []), model).count() == 0
