"""Packing of tokenised documents into sequences of a fixed length.

How many sequences are needed depends only on how many pieces there are of
each length, a table of at most ``capacity`` rows.  Bin completion solves that
table: the largest remaining length opens a sequence, the fillings for the rest
of it that no other filling dominates are enumerated by branch and bound, and
the best filling is used as often as the counts allow.  The resulting plan, a
few thousand patterns at most, is then dealt out to the pieces in parallel:
each piece's number among those of its length gives its sequence and place.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmarts.llm.work import written

CAPACITY = 1024


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[str, ByteLevelEncoding] = {}


class ByteLevelEncoding:
    """The encoder for a byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        import tiktoken

        spec = json.loads(vocabulary)
        alphabet = byte_level_alphabet()
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.vocabulary = vocabulary
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        #: The bytes of each id.
        self.tokens = {i: token for token, i in ranks.items()}

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a text; strings of special tokens in it become those tokens if ``special``, else they are ordinary text."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # white space so long that matching its end exceeds the fast library's stack
            from tokenizers import Tokenizer

            whole = Tokenizer.from_str(self.vocabulary)
            whole.encode_special_tokens = not special
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)


def byte_level_encoding(vocabulary: str) -> ByteLevelEncoding:
    key = str(hash(vocabulary))
    if key not in _encodings:
        _encodings[key] = ByteLevelEncoding(vocabulary)
    return _encodings[key]


def token_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's token ids, with ``end_id`` after them, in pieces of at most ``capacity``.

    Returns id, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    Only documents with more ids than ``capacity`` are cut; their first piece
    takes what does not fill a whole one.  A null or empty text has only
    ``end_id``.  Other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column(1)
            for at in range(0, len(texts), 256):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(texts[at : at + 256].to_pylist(), at):
                    data = encoding.ids(text or "").astype("<u4").tobytes() + end
                    n = len(data) // 4
                    edges = [0, *range(n % capacity or capacity, n, capacity), n]
                    for k in range(len(edges) - 1):
                        rows.append(row)
                        pieces.append(k)
                        starts.append(edges[k])
                        lengths.append(edges[k + 1] - edges[k])
                        ids.append(data[4 * edges[k] : 4 * edges[k + 1]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=[id_col, "piece", "start", "length", "ids"],
                )

    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


Filling = tuple[int, ...]


def fillings(counts: np.ndarray, room: int, most: int = 4, nodes: int = 400) -> list[Filling]:
    """Undominated ways to fill ``room`` with the lengths that ``counts`` has, least waste first.

    A filling is dominated if one of its pieces can be replaced by a longer one
    that still fits; a single piece as long as the room dominates all others.
    The search tries long pieces first, so its first leaf is the best-fit one.
    It is limited; if it leaves waste, the fullest filling of all comes first.
    """
    if room <= 0:
        return [()]
    if room < len(counts) and counts[room]:
        return [(room,)]
    there = np.flatnonzero(counts[: room + 1])
    if not len(there):
        return [()]
    found: dict[Filling, int] = {}
    stack: list[tuple[Filling, int]] = [((), room)]
    while stack and nodes:
        nodes -= 1
        chosen, free = stack.pop()
        cap = min(free, chosen[-1]) if chosen else free
        fits = [int(x) for x in there[: np.searchsorted(there, cap, side="right")][-6:] if counts[x] > chosen.count(x)]
        if fits:
            stack += [((*chosen, x), free - x) for x in fits]
            continue
        used = set(chosen)
        if not any(counts[x] > chosen.count(x) for y in used for x in there[np.searchsorted(there, y, side="right") : np.searchsorted(there, y + free, side="right")]):
            found[chosen] = free
            if sum(not waste for waste in found.values()) >= most:
                break
    ways = sorted(found, key=lambda f: (found[f], len(f)))[:most] or [best_fit(counts, room)]
    if sum(ways[0]) < room:
        full = fullest(counts, room)
        if sum(full) > sum(ways[0]):
            ways = [full, *ways][:most]
    return ways


def fullest(counts: np.ndarray, room: int) -> Filling:
    """A filling with the largest total that fits, of long pieces where there is a choice."""
    lengths = [int(x) for x in np.flatnonzero(counts[: room + 1])]
    below = (1 << room + 1) - 1
    totals = [1]  # bit t is set if the lengths so far can add up to t
    for x in lengths:
        reached, left, step = totals[-1], min(int(counts[x]), room // x), 1
        while left:
            step = min(step, left)
            reached |= reached << step * x & below
            left -= step
            step *= 2
        totals.append(reached)
    total = totals.pop().bit_length() - 1
    chosen: list[int] = []
    for x, rest in zip(reversed(lengths), reversed(totals), strict=True):
        times = next(k for k in range(min(int(counts[x]), total // x), -1, -1) if rest >> total - k * x & 1)
        chosen += [x] * times
        total -= times * x
    return tuple(chosen)


def best_fit(counts: np.ndarray, room: int) -> Filling:
    """The filling that always takes the longest piece that still fits."""
    chosen: list[int] = []
    while True:
        fits = [x for x in np.flatnonzero(counts[: room + 1])[::-1][: len(chosen) + 1] if counts[x] > chosen.count(x)]
        if not fits:
            return tuple(chosen)
        chosen.append(int(fits[0]))
        room -= int(fits[0])


def packing_plan(counts: np.ndarray, capacity: int = CAPACITY, nodes: int = 20_000) -> list[tuple[Filling, int]]:
    """Patterns of piece lengths and how many sequences use each, for ``counts[length]`` pieces.

    Depth-first bin completion.  The first descent is the best-fit solution and
    becomes the incumbent.  A branch is left as soon as its sequences, plus the
    least number that its remaining tokens need, are no fewer than the
    incumbent's.  The search ends at the lower bound or after ``nodes`` steps;
    each step uses up at least one length, so a descent has at most
    ``capacity`` of them.
    """
    left = counts.astype(np.int64).copy()
    tokens = int((left * np.arange(len(left))).sum())
    least = -(-tokens // capacity)
    plan: list[tuple[Filling, int]] = []
    best: list[tuple[Filling, int]] = []
    fewest = used = 0
    levels: list[list[Filling]] = []

    def options() -> list[Filling]:
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        ways = fillings(left, capacity - longest)
        left[longest] += 1
        return [(longest, *way) for way in reversed(ways)]

    def undo() -> None:
        nonlocal tokens, used
        pattern, times = plan.pop()
        for x in pattern:
            left[x] += times
        tokens += sum(pattern) * times
        used -= times

    if tokens:
        levels.append(options())
    while levels and nodes:
        nodes -= 1
        if not levels[-1]:
            levels.pop()
            if plan:
                undo()
            continue
        pattern = levels[-1].pop()
        times = min(int(left[x]) // pattern.count(x) for x in set(pattern))
        for x in pattern:
            left[x] -= times
        tokens -= sum(pattern) * times
        used += times
        plan.append((pattern, times))
        if fewest and used + -(-tokens // capacity) >= fewest:
            undo()
        elif tokens:
            levels.append(options())
        else:
            best, fewest = list(plan), used
            if fewest == least:
                break
            undo()
    return best


def packed(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY, rows_per_bucket: int = 100_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` in it that each piece gets.

    Lengths must lie between 1 and ``capacity``.  Pieces in one sequence follow
    each other without gaps from offset 0.  Columns of ``pieces`` already named
    ``sequence_id`` or ``offset`` are replaced; repeated rows are packed like
    any others; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    items = written(
        pieces.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("item"), F.col(length_col).cast("int").alias("length"), F.monotonically_increasing_id().alias("row")),
        "pieces",
    )
    found = items.groupBy("length").count().collect()  # at most one row per length
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in found:
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"{n} pieces have length {length}; allowed are 1 to {capacity}")
        counts[length] = n
    keys, sequences, offsets = dealt(packing_plan(counts, capacity), capacity)

    buckets = int(counts.sum()) // rows_per_bucket + 1
    items = items.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = items.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = items.join(starts, ["length", "bucket"]).withColumn(
        "number", F.col("before") + F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1
    )
    tables = spark.sparkContext.broadcast((keys, sequences, offsets))  # a few thousand numbers, however large the input

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = tables.value
        for batch in batches:
            key = batch.column(1).to_numpy().astype(np.int64) << 44 | batch.column(2).to_numpy()
            slot = np.searchsorted(keys, key, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequences[slot] + key - keys[slot]), pa.array(offsets[slot])], names=["item", "sequence_id", "offset"])

    item_type = items.schema["item"].dataType.simpleString()
    out = numbered.select("item", "length", "number").mapInArrow(place, f"item {item_type}, sequence_id long, offset long")
    return out.select("item.*", "sequence_id", "offset")


def dealt(plan: list[tuple[Filling, int]], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The plan as sorted ranges: for each length, which of its pieces go to which sequences and offset.

    A range starts at ``length << 44 | number`` and gives the sequence of its
    first piece; the following pieces go to the following sequences.
    """
    rows: list[tuple[int, int, int]] = []
    next_number = [0] * (capacity + 1)
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length << 44 | next_number[length], sequence, offset))
            next_number[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()
