import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmarts.llm.packing import fillings, packed, packing_plan, token_pieces
from tests.llm.helpers import documents


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for x in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= x]
        if fits:
            rooms[rooms.index(min(fits))] -= x
        else:
            rooms.append(capacity - x)
    return len(rooms)


def fewest(lengths, capacity):
    """The least number of sequences, by trying every assignment."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i]:
                place(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(12))
def test_plan_is_optimal_on_small_cases(seed):
    random.seed(seed)
    lengths = [random.randint(1, 20) for _ in range(9)]
    plan = packing_plan(np.bincount(lengths, minlength=21), 20)
    assert sorted(x for pattern, times in plan for x in pattern * times) == sorted(lengths)
    assert all(sum(pattern) <= 20 for pattern, _ in plan)
    assert sum(times for _, times in plan) == fewest(lengths, 20)


def test_the_first_filling_is_the_fullest():
    assert fillings(np.bincount([*range(494, 500), 250, 250], minlength=1025), 500)[0] == (250, 250)
    random.seed(3)
    for _ in range(60):
        lengths = [random.randint(20, 200) for _ in range(random.randint(1, 14))]
        room = random.randint(20, 400)
        totals = {0}
        for x in lengths:
            totals |= {t + x for t in totals if t + x <= room}
        ways = fillings(np.bincount(lengths, minlength=1025), room)
        assert sum(ways[0]) == max(totals)
        assert all(way.count(x) <= lengths.count(x) for way in ways for x in way)


def test_plan_is_never_worse_than_best_fit():
    random.seed(1)
    for low, high, n in ((1, 1024, 700), (300, 1024, 500), (330, 400, 200), (1, 60, 900)):
        lengths = [random.randint(low, high) for _ in range(n)]
        plan = packing_plan(np.bincount(lengths, minlength=1025))
        assert sum(times for _, times in plan) <= best_fit_decreasing(lengths, 1024)


def test_pieces_hold_all_tokens_and_follow_each_other(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, "one", "It's  here.\n\n ¿Qué?", "word <|endoftext|> word", "long text " * 900, "é中\U0001f600 x"]
    texts += [f"number {i} " * (i % 50) for i in range(120)]
    rows = list(enumerate(texts)) + [(2, "one")]
    got = packed(token_pieces(documents(spark, rows), path, 2).withColumn("crc", F.crc32("ids")), rows_per_bucket=20).collect()
    whole = Tokenizer.from_file(path)
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    assert sum(r.length for r in got) == sum(len(x) for x in ids.values()) + len(ids[2])
    for r in got:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert part == bytes(r.ids) and r.crc == zlib.crc32(part)
        assert r.piece > 0 or r.start == 0
        assert len(ids[r.doc_id]) <= 1024 or r.piece == 0 or r.length == 1024
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (s, at, n), (s2, at2, _) in zip(places, places[1:], strict=False):
        assert at2 == (at + n if s2 == s else 0)
    assert max(at + n for _, at, n in places) <= 1024


def test_empty_and_impossible_tables(spark):
    assert packed(spark.createDataFrame([], "name string, length int, `offset` string")).count() == 0
    with pytest.raises(ValueError, match="length 0"):
        packed(spark.createDataFrame([("a", 0)], "name string, length int"))


def test_a_million_spaces_are_encoded_like_any_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "before" + " " * 1_500_000 + "after<|endoftext|>"
    rows = token_pieces(documents(spark, [(1, text), (2, "short")]), path, 2).where("doc_id = 1").orderBy("piece").collect()
    ids = np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()
    assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]
