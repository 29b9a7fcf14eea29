import hashlib
import re
from collections import defaultdict

from shopmarts.llm.exact_dedup import exact_groups
from tests.llm.helpers import documents


def expected(rows):
    digest = [hashlib.sha256(re.sub("[ \t-\r]+", " ", t or "").encode()).hexdigest() for _, t in rows]
    groups = defaultdict(list)
    for (i, _), d in zip(rows, digest, strict=True):
        groups[d].append(i)
    first = {d: min((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    return sorted(((i, first[d], len(groups[d]), d) for (i, _), d in zip(rows, digest, strict=True)), key=repr)


def test_groups_equal_a_grouping_by_hand(spark):
    rows = [(i, f"text {i % 7}") for i in range(60)]
    rows += [(100, "a  b"), (101, "a\t\nb"), (102, "a b "), (103, "A b"), (104, None), (105, ""), (106, " "), (107, "a b"), (108, "x" * 300_000)]
    rows += [(101, "a\t\nb"), (None, "a b"), (None, "alone")]
    got = exact_groups(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == expected(rows)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}), "one row of each group stays"
    assert all(r.doc_id == r.keep_id for r in kept)


def test_a_text_that_fills_most_of_the_table(spark):
    rows = [(i, "the same" if i % 3 else f"other {i}") for i in range(900)]
    got = exact_groups(documents(spark, rows), fan_in=4, levels=3).where("keep_id = 1").collect()
    assert len(got) == 600 and {r.group_size for r in got} == {600} and [r.doc_id for r in got if r.kept] == [1]


def test_an_empty_table(spark):
    assert exact_groups(documents(spark, [])).count() == 0
