import pytest

from shopmarts.llm.licenses import NOTICES, license_matches
from tests.llm.helpers import documents

FILLER = "some other words come first here "


def test_every_notice_is_found_with_its_span(spark):
    rows = [(i, FILLER * i + notice + "\n" + FILLER) for i, notice in enumerate(NOTICES.values())]
    got = {r.doc_id: r for r in license_matches(documents(spark, rows)).collect()}
    for i, (name, notice) in enumerate(NOTICES.items()):
        r = got[i]
        assert r.license == name and r.coverage == 1
        assert rows[i][1][r.start : r.end] == r.matched
        assert notice.startswith(r.matched[:10]) and len(r.matched) >= len(notice) - 3


def test_changed_notices_and_other_texts(spark):
    mit = NOTICES["MIT text"].split()
    near = [w for k, w in enumerate(mit) if k % 12 != 5]  # one word in twelve is missing
    far = [w if k % 3 else "other" for k, w in enumerate(mit)]
    rows = [
        (1, "é — " + " ".join(near).upper()), (2, " ".join(far)), (3, None), (4, ""), (5, "A licence is a text."), (6, "x " * 60_000 + NOTICES["MIT"]),
        (7, NOTICES["MIT"] + " " + NOTICES["GPL-3.0"]), (8, NOTICES["MIT"]), (8, NOTICES["MIT"]), (None, NOTICES["MIT"]),
    ]
    got = license_matches(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.license) for r in got) == [(0, "MIT"), (1, "MIT text"), (6, "MIT"), (7, "GPL-3.0"), (7, "MIT"), (8, "MIT"), (8, "MIT")]
    changed = next(r for r in got if r.doc_id == 1)
    assert 0.8 <= changed.coverage < 1 and changed.start == 4


def test_versions_and_clauses_are_told_apart(spark):
    notices = {
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0 name",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 7.": "GPL",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0 name",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0 name",
        "Licensed under CC BY-NC 9.0.": None,
        "Released under the ISC License.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Licensed under CC0 1.0 Universal.": "CC0-1.0 name",
    }
    got = {r.doc_id: r.license for r in license_matches(documents(spark, [(i, f"{FILLER}{x} {FILLER}") for i, x in enumerate(notices)])).collect()}
    assert [got.get(i) for i in range(len(notices))] == list(notices.values())


def test_empty_table_and_short_template(spark):
    assert license_matches(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 words"):
        license_matches(documents(spark, []), {"x": "two words"})
