import random
from itertools import combinations

import pytest

from shopmarts.llm.line_dedup import without_repeated_lines
from tests.llm.helpers import documents, lower_ascii, split_words


def expected(rows):
    """Each text without the lines that resemble an earlier one, by a comparison of all pairs."""
    lines = sorted((i, k, frozenset(split_words(lower_ascii(line)))) for i, t in rows if i is not None for k, line in enumerate((t or "").split("\n")))
    lines = [x for x in lines if x[2]]
    gone = {lines[b][:2] for a, b in combinations(range(len(lines)), 2) if 100 * len(lines[a][2] & lines[b][2]) >= 80 * len(lines[a][2] | lines[b][2])}
    return {i: t if t is None else "\n".join(line for k, line in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_remaining_lines_equal_all_pairs_compared(spark, seed):
    rng = random.Random(seed)
    often = ["the", "of", "and", "to", "in", "is", "it", "was", "for", "on"]
    lines = []
    for _ in range(70):
        line = [rng.choice(often) if rng.random() < 0.6 else f"w{rng.randint(0, 150)}" for _ in range(rng.choice([1, 3, 5, 6, 8, 9, 12, 30]))]
        for _ in range(rng.choice([1, 1, 2, 5])):
            lines.append(" ".join(line))
            line = list(line)
            line[rng.randrange(len(line))] = f"w{rng.randint(0, 150)}"
            rng.shuffle(line)
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(len(lines) // 4)]
    rows += [(900, None), (901, ""), (902, "\n\n x \n"), (903, "THE  of\tand"), (904, "long " * 40_000), (905, lines[0] + "\r\n" + lines[1])]
    got = without_repeated_lines(documents(spark, rows))
    assert set(got.columns) == set(documents(spark, rows).columns) | {"n_removed"}
    assert {r.doc_id: r.text for r in got.collect()} == expected(rows)


def test_a_line_with_many_variants_and_copies(spark):
    base = [f"b{i}" for i in range(40)]
    rows = [(i, "Same line everywhere\n" + " ".join(w if k != i % 40 else f"x{i}" for k, w in enumerate(base))) for i in range(300)]
    got = {r.doc_id: r for r in without_repeated_lines(documents(spark, rows)).collect()}
    assert got[0].n_removed == 0 and got[0].text == rows[0][1]
    assert all(got[i].text == "" and got[i].n_removed == 2 for i in range(1, 300))


def test_rows_without_id_and_an_empty_table(spark):
    got = without_repeated_lines(documents(spark, [(None, "a b c"), (1, "a b c"), (2, "a b c"), (2, "a b c")]))
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in got.collect()) == [(0, "a b c", 0), (1, "a b c", 0), (2, "", 1), (2, "", 1)]
    assert without_repeated_lines(documents(spark, [])).count() == 0


def test_a_line_stays_if_only_a_later_one_resembles_it(spark):
    words = [f"w{i}" for i in range(10)]
    a, between, c = words, [*words[:9], "x"], [*words[:8], "x", "y"]
    rows = [(1, " ".join(a)), (2, " ".join(c)), (3, " ".join(between))]
    assert [r.text for r in without_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()] == [rows[0][1], rows[1][1], ""]
