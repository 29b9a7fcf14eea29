import random
from collections import Counter

import pytest

from shopmarts.llm.spelling import spelling_variants, word_occurrences
from tests.llm.helpers import documents


def one_change(word, alphabet):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in alphabet} | {a + c + b[1:] for a, b in cut if b for c in alphabet}
    return made - {word}


def variants_by_hand(words, min_count=2, ratio=10):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= min_count}
    alphabet = set("".join(counts))
    forms, out = {}, {}
    for w, n in counts.items():
        near = [x for x in one_change(w, alphabet) if x in counts]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        out[w] = (n, len(near), forms[w], counts.get(forms[w]))
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] += (root,)
    return out


@pytest.mark.parametrize("alphabet", ["ab", "abcdéÿ", "etaoin"])
def test_same_variants_as_trying_all_changes(spark, alphabet):
    rng = random.Random(alphabet)
    known = ["".join(rng.choices(alphabet, k=rng.randint(7, 11))) for _ in range(300)]
    known += [w[:i] + rng.choice(alphabet) + w[i + rng.randint(0, 1) :] for w in known for i in [rng.randrange(len(w))]]
    words = [w for w in known for _ in range(rng.choice([1, 2, 3, 25, 400]))]
    words += [None, "", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(5)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(table).collect()}
    assert got == variants_by_hand(words)


def test_forms_are_followed_to_the_last(spark):
    words = ["wanderers"] * 1000 + ["wanderer"] * 100 + ["wandere"] * 10 + ["wanderes"] * 3
    got = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got["wandere"] == ("wanderer", "wanderers") and got["wanderes"] == ("wanderers", "wanderers")
    assert got["wanderers"] == (None, "wanderers")


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "Wandering, WANDERINGÉ! wander-ing x" + "y" * 100_000, "ÀÉtrangers2gatherings", "ЖwanderingЖ"]
    got = Counter(r.word for r in word_occurrences(documents(spark, [*enumerate(texts), (2, texts[2])])).collect())
    assert got == Counter({"wandering": 3, "wanderingÉ": 2, "x" + "y" * 100_000: 2, "ÀÉtrangers": 1, "gatherings": 1})


def test_very_long_words_and_empty_tables(spark):
    long = "longword" * 5000
    got = {len(r.word): r.n_near for r in spelling_variants(spark.createDataFrame([(long,), (long,), (long + "s",), (long + "s",)], "word string")).collect()}
    assert got == {40_000: 1, 40_001: 1}
    assert spelling_variants(word_occurrences(documents(spark, []))).count() == 0
