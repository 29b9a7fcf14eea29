"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers cut the same bytes, so their tokens form a chain of overlaps that
breaks wherever both end a token.  Pointer jumping finds these groups: every token
points to the overlapping one that reaches farthest right, and replacing each
pointer by its target's pointer doubles the distance, until all tokens of a group
point to its last one.

How often two ids overlap is counted over all documents.  Documents stay in
blocks of some megabytes; a block lists its pairs of ids once, and only these
lists are counted and joined, so a pair that every document has is no hot key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmarts.llm.bpe import ragged
from shopmarts.llm.hashing import Slice, slices
from shopmarts.llm.packing import byte_level_encoding
from shopmarts.llm.work import written

#: Bytes of text in a block.
BLOCK_BYTES = 16_000_000
#: How pieces write a space.
SPACE = "▁"


def buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_ink(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a character begins and where one ends that surely is not white space: printable ASCII, and U+00C0 to U+07FF."""
    ascii_ = (data > 0x20) & (data < 0x7F)
    lead = (data >= 0xC3) & (data <= 0xDF)
    return ascii_ | lead, ascii_ | np.append(False, lead)[: len(data)]


class Vocabulary:
    """Encodes segments of text; ``size_of`` has the number of bytes of each id, ``digits`` its decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.size_of = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.size_of) - self.size_of
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        width = len(str(len(tokens)))
        self.digits = np.array([str(i) for i in range(len(tokens))], f"S{width}").view(np.uint8).reshape(-1, width)

    def encode(self, segments: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of texts that begin with a space, where each text's own begin among them, and how many they are."""
        raise NotImplementedError

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.begin[ids], self.size_of[ids])]

    def ids(self, segments: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`encode`, with the number -1 for texts that the tokens' bytes do not add up to."""
        ids, begin, size = self.encode(segments)
        total = np.concatenate(([0], np.cumsum(self.size_of[ids])))
        data, offsets = buffers(segments)
        same = total[begin + size] - total[begin] == np.diff(offsets)
        rows = np.flatnonzero(same)
        differs = self.bytes_of(ids[ragged(begin[rows], size[rows])]) != data[ragged(offsets[rows], np.diff(offsets)[rows])]
        same[np.repeat(rows, np.diff(offsets)[rows])[differs]] = False
        return ids, begin, np.where(same, size, -1)


class ByteLevelVocabulary(Vocabulary):
    """A byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, spec: str):
        self.encoding = byte_level_encoding(spec)
        tokens = self.encoding.tokens
        super().__init__([tokens.get(i, b"") for i in range(max(tokens) + 1)])

    def encode(self, segments: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segments between which no token can reach are encoded as one text."""
        begin, size = np.zeros(len(segments), np.int64), np.zeros(len(segments), np.int64)
        data, offsets = buffers(segments)
        starts, ends = is_ink(data)
        joined = (np.diff(offsets) > 1) & starts[np.minimum(offsets[:-1] + 1, len(data) - 1)] & ends[offsets[1:] - 1]
        data, offsets = buffers(segments.filter(pa.array(joined)))
        found = [self.encoding.ids(data.tobytes().decode(), special=False).astype(np.int64)]
        cuts = np.searchsorted(np.cumsum(self.size_of[found[0]]), offsets, side="right")
        begin[joined], size[joined] = cuts[:-1], np.diff(cuts)
        at = len(found[0])
        for i in np.flatnonzero(~joined).tolist():
            found.append(self.encoding.ids(segments[i].as_py(), special=False).astype(np.int64))
            begin[i], size[i] = at, len(found[-1])
            at += len(found[-1])
        return np.concatenate(found), begin, size


class PieceVocabulary(Vocabulary):
    """A vocabulary of pieces with single bytes as fallback, given as its model file.  It adds the first space itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary has pieces that go on after a space")
        super().__init__([bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])

    def encode(self, segments: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.processor.encode([x[1:] for x in segments.to_pylist()], num_threads=1)
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, size.sum()), np.cumsum(size) - size, size


def segments(part: Slice) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts, each with a space in front, cut where no token of either vocabulary can reach across; and each text's first segment.

    That is before a single space between two characters that surely are not white space.
    """
    data = np.insert(part.data, part.bounds[:-1], 0x20)
    bounds = part.bounds + np.arange(len(part.bounds))
    starts, ends = is_ink(data)
    cut = data == 0x20
    cut[:-1] &= starts[1:]
    cut[1:] &= ends[:-1]
    cut[bounds[:-1]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data))
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return found.dictionary_encode(), np.searchsorted(starts, bounds)


@lru_cache(maxsize=2)
def vocabularies(spec: str, model: bytes) -> tuple[Vocabulary, Vocabulary]:
    """Both vocabularies, built once per Python process."""
    return ByteLevelVocabulary(spec), PieceVocabulary(model)


def token_at(end: np.ndarray) -> np.ndarray:
    """The token that each byte belongs to, for tokens without gaps that end before the bytes ``end``."""
    last = np.zeros(end[-1] if len(end) else 0, np.int32)
    last[end[:-1]] = 1
    return np.cumsum(last, dtype=np.int32)


def last_of_group(end_a: np.ndarray, end_b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B the last token of B in its group, given their ends and :func:`token_at` of both."""
    n = len(end_a)
    far_a = at_a[end_b - 1]
    target = np.concatenate((n + at_b[end_a - 1], np.where(end_a[far_a] > end_b, far_a, n + np.arange(len(end_b)))))
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target[:n] - n, target[n:] - n
        target = farther


def group_digests(digits: np.ndarray, place: np.ndarray, group: np.ndarray, side: np.ndarray, owner: np.ndarray, n: int) -> list[str]:
    """For each of ``n`` texts the SHA-256 of its groups, written like ``a1,a2|b1;a3|b2,b3``; '' for one without tokens.

    Each token has its decimal digits, its place in this order, its group, its
    side (0 for A, 1 for B) and its text.
    """
    text = np.zeros((len(place), digits.shape[1] + 1), np.uint8)
    text[place, :-1] = digits
    order = np.empty_like(place)
    order[place] = np.arange(len(place))
    group, side, owner = group[order], side[order], owner[order]
    separator = np.where(group[1:] != group[:-1], ord(";"), np.where(side[1:] != side[:-1], ord("|"), ord(",")))
    text[:-1, -1] = np.where(owner[1:] != owner[:-1], 0, separator)
    ends = np.searchsorted(owner, np.arange(n + 1)).tolist()
    return [hashlib.sha256(text[x:y].tobytes().replace(b"\0", b"")).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:], strict=True)]


class Aligned:
    """Counts, group digests and overlapping pairs of ids of some texts."""

    def __init__(self, part: Slice, first: Vocabulary, second: Vocabulary):
        n = len(part)
        coded, text_at = segments(part)
        which = coded.indices.to_numpy()
        (ids_a, begin_a, size_a), (ids_b, begin_b, size_b) = first.ids(coded.dictionary), second.ids(coded.dictionary)
        owner = np.repeat(np.arange(n), np.diff(text_at))
        usable = np.diff(part.bounds) > 0
        usable[owner[np.minimum(size_a, size_b)[which] < 0]] = False
        which, owner = which[usable[owner]], owner[usable[owner]]
        a, b = ids_a[ragged(begin_a[which], size_a[which])], ids_b[ragged(begin_b[which], size_b[which])]
        owner_a, owner_b = np.repeat(owner, size_a[which]), np.repeat(owner, size_b[which])
        self.n_a, self.n_b = np.bincount(owner_a, minlength=n), np.bincount(owner_b, minlength=n)
        if not len(a):
            self.n_groups = self.n_links = np.zeros(n, np.int64)
            self.digests, self.owner, self.pair, self.times = [""] * n, owner_a, owner_a, owner_a
            return
        end_a, end_b = np.cumsum(first.size_of[a]), np.cumsum(second.size_of[b])
        at_a, at_b = token_at(end_a), token_at(end_b)
        group_a, group_b = last_of_group(end_a, end_b, at_a, at_b)
        number_a, number_b = np.arange(len(a)), np.arange(len(b))
        is_last = group_b == number_b
        self.n_groups = np.bincount(owner_b[is_last], minlength=n)
        first_of_group = np.maximum.accumulate(np.append(0, np.where(is_last, number_b + 1, 0)[:-1]))
        place = np.concatenate((number_a + first_of_group[group_a], number_b + at_a[end_b[group_b] - 1] + 1))
        digits = np.zeros((len(place), max(first.digits.shape[1], second.digits.shape[1])), np.uint8)
        digits[: len(a), : first.digits.shape[1]], digits[len(a) :, : second.digits.shape[1]] = first.digits[a], second.digits[b]
        self.digests = group_digests(digits, place, np.concatenate((group_a, group_b)), np.repeat([0, 1], [len(a), len(b)]), np.concatenate((owner_a, owner_b)), n)
        begin = at_b[end_a - first.size_of[a]]  # the first token of B that overlaps
        links = at_b[end_a - 1] + 1 - begin
        self.n_links = np.bincount(owner_a, links, minlength=n).astype(np.int64)
        bits = (len(first.size_of) * len(second.size_of)).bit_length()
        pair = np.repeat(a, links) * len(second.size_of) + b[ragged(begin, links)]
        found = np.sort(np.repeat(owner_a, links) << bits | pair)
        new = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        self.owner, self.pair, self.times = found[new] >> bits, found[new] & ((1 << bits) - 1), np.diff(np.append(new, len(found)))


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values, kind))


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def aligned_block(number: int, ids: list[pa.Array], parts: list[Aligned]) -> pa.RecordBatch:
    """The rows of a block.

    ``at`` and ``times`` list a document's pairs as places in the block's own list
    ``pairs``, which only its first row has, with ``n_docs``, how many documents
    of the block have each.
    """
    owned = np.concatenate([np.bincount(p.owner, minlength=len(p.n_a)) for p in parts])
    pairs, at, n_docs = np.unique(np.concatenate([p.pair for p in parts]), return_inverse=True, return_counts=True)
    order = np.argsort(-n_docs, kind="stable")  # small numbers for frequent pairs take less room
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    only_first = np.zeros(len(owned), np.int64)
    only_first[0] = len(pairs)
    columns = [pa.concat_arrays(ids), pa.array(np.full(len(owned), number)), *(pa.array(np.concatenate([getattr(p, c) for p in parts])) for c in COUNTS)]
    columns += [pa.array([d for p in parts for d in p.digests]), lists(place[at], owned, pa.int32()), lists(np.concatenate([p.times for p in parts]), owned, pa.int32())]
    columns += [lists(pairs[order], only_first, pa.int64()), lists(n_docs[order], only_first, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, names=["id", "block", *COUNTS, "groups_sha256", "at", "times", "pairs", "n_docs"])


def aligned_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a piece vocabulary (B) align in each document.

    Both encode the text with a space in front; strings of special tokens count as
    text.  Returns the id; ``n_a`` and ``n_b``, the tokens; ``n_groups``, the parts
    between places where both end a token; ``n_links``, the pairs of overlapping
    tokens; ``n_best``, those whose ids overlap in as many documents as A's id
    does with any; ``count_sum``, the sum of these numbers of documents over all
    links; and ``groups_sha256``, the digest of the groups.

    Null and empty texts have no tokens, nor has a text that either tokenizer
    changes, such as by another form of a character.  Every repeated row is a
    document of its own.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        files = context.broadcast((f.read(), g.read()))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, model = files.value
        first, second = vocabularies(spec, model)
        number = TaskContext.get().partitionId() << 32
        ids, parts, size = [], [], 0
        for batch in batches:
            for part in slices(batch.column(1)):
                ids.append(batch.column(0).slice(part.first, len(part)))
                parts.append(Aligned(part, first, second))
                size += len(part.data)
                if size >= block_bytes:
                    yield aligned_block(number, ids, parts)
                    number, ids, parts, size = number + 1, [], [], 0
        if parts:
            yield aligned_block(number, ids, parts)

    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, block long, {counts}, groups_sha256 string, at array<int>, times array<int>, pairs array<long>, n_docs array<int>")
    found = written(found, "aligned")

    listed = found.where(F.size("pairs") > 0)
    totals = listed.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("n"))
    with_a = Window.partitionBy(F.expr(f"pair DIV {pieces_in(piece_path)}"))
    totals = totals.select("pair", "n", (F.col("n") == F.max("n").over(with_a)).alias("best"))
    known = listed.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("at", "pair")).join(totals, "pair").drop("pair")

    def summed(rows: pa.Table, known: pa.Table) -> pa.Table:
        n, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        n[known["at"].to_numpy()], best[known["at"].to_numpy()] = known["n"].to_numpy(), known["best"].to_numpy()
        sums = []
        for batch in rows.to_batches():
            at, times = batch["at"], batch["times"]
            owner = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy(zero_copy_only=False))
            at, times = at.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            total, is_best = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(total, owner, times * n[at])
            np.add.at(is_best, owner, times * best[at])
            sums.append(pa.table([*(batch[c] for c in ("id", *COUNTS)), pa.array(is_best), pa.array(total), batch["groups_sha256"]], names=[id_col, *COUNTS, "n_best", "count_sum", "groups_sha256"]))
        return pa.concat_tables(sums)

    result = f"`{id_col}` {id_type}, {counts}, n_best long, count_sum long, groups_sha256 string"
    return found.drop("pairs", "n_docs").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(summed, result)


def pieces_in(piece_path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_path).get_piece_size()
