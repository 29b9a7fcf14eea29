"""Byte-pair encoding with a pair occurrence index, and decoding.

For a vocabulary that lower-cases, drops white space and marks word ends.  Each
Arrow batch is reduced to its distinct space-free chunks, whose symbols form one
long array.  An index maps every mergeable pair to all places where it occurs;
the ranks with places are worked off in ascending order, each in one vectorised
step that merges all places and adds the new neighbour pairs to the index.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopmarts.llm.packing import byte_level_alphabet

NONE = np.int32(2**31 - 1)
#: Chunks of printable ASCII take this split; it equals the vocabulary's own rule on them.
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
#: Code points that stand for special tokens, word ends and chunk ends among the symbols.
SPECIAL, WORD_END, CHUNK_END = 0xE000, 0x20, 0x0A


class WordVocabulary:
    """A vocabulary file of the kind described above, ready to encode and decode."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        data = json.loads(spec)
        model = data["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        whole = Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        self.special = list(special)
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.size = max([*vocab.values(), *special.values()]) + 1
        self.first_symbol = np.full(SPECIAL + len(special), -1, np.int32)
        self.last_symbol = self.first_symbol.copy()
        for c in byte_level_alphabet():
            self.first_symbol[ord(c)] = vocab[c]
            self.last_symbol[ord(c)] = vocab[c + suffix]
        for i, token in enumerate(special):
            self.first_symbol[SPECIAL + i] = self.last_symbol[SPECIAL + i] = special[token]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        names = [""] * self.size
        for token, i in {**vocab, **special}.items():
            names[i] = token
        self.names = pa.array(names, pa.large_string())

    def symbols_of(self, chunk: str) -> str:
        """The byte-level symbols of a chunk, with a space after each word."""
        if chunk.isascii() and chunk.isprintable() and "<|" not in chunk:
            return " ".join(ASCII_SPLIT.findall(chunk.lower())) + " "
        out = []
        for part in self.special_split.split(chunk) if self.special_split else [chunk]:
            if part in self.special:
                out.append(chr(SPECIAL + self.special.index(part)))
            elif part:
                out += [word for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part))]
        return " ".join(out) + " "

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; NONE where they don't merge."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks, one after another, and where each chunk's ids begin."""
        text = "\n".join(map(self.symbols_of, chunks)) + "\n"
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self.first_symbol[points]
        symbols[:-1] = np.where(points[1:] == WORD_END, self.last_symbol[points[:-1]], symbols[:-1])
        merge_all(symbols, self)
        chunk = np.cumsum(points == CHUNK_END)
        there = symbols >= 0
        return symbols[there], np.concatenate(([0], np.cumsum(np.bincount(chunk[there], minlength=len(chunks))[: len(chunks)])))


def merge_all(symbols: np.ndarray, vocabulary: WordVocabulary) -> None:
    """Merge ``symbols`` in place; negative entries separate words, merged-away places become -2."""
    n = len(symbols)
    right = np.arange(1, n + 1, dtype=np.int32)
    left = np.arange(-1, n - 1, dtype=np.int32)
    rank = np.full(n, NONE)
    rank[:-1] = vocabulary.rank(symbols[:-1], symbols[1:])
    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def index(at: np.ndarray) -> None:
        at = at[rank[at] != NONE]
        if not len(at):
            return
        of = rank[at]
        order = np.argsort(of, kind="stable")
        at, of = at[order], of[order]
        cuts = np.flatnonzero(of[1:] != of[:-1]) + 1
        for r, some in zip(of[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts), strict=True):
            if r in places:
                places[r].append(some)
            else:
                places[r] = [some]
                heapq.heappush(active, r)

    index(np.arange(n))
    while active:
        r = heapq.heappop(active)
        some = places.pop(r)
        at = some[0] if len(some) == 1 else np.unique(np.concatenate(some))
        at = at[rank[at] == r]
        if not len(at):
            continue
        at.sort()
        if symbols[at[0]] == symbols[right[at[0]]]:  # in a run of equal symbols, every other pair merges
            taken, last = [], -1
            for place in at.tolist():
                if place != last:
                    taken.append(place)
                    last = right[place]
            at = np.array(taken)
        gone = right[at]
        after = right[gone]
        symbols[at] = vocabulary.merged[r]
        symbols[gone] = -2
        rank[gone] = NONE
        right[at] = after
        left[after[after < n]] = at[after < n]
        before = left[at]
        again = np.unique(np.concatenate((at, before[before >= 0])))
        follows = right[again]
        rank[again] = np.where(follows < n, vocabulary.rank(symbols[again], symbols[np.minimum(follows, n - 1)]), NONE)
        index(again)


_vocabularies: dict[int, WordVocabulary] = {}


def vocabulary_of(spec: str) -> WordVocabulary:
    key = hash(spec)
    if key not in _vocabularies:
        _vocabularies[key] = WordVocabulary(spec)
    return _vocabularies[key]


def ragged(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``begin[i] .. begin[i] + sizes[i] - 1`` for every i, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + sizes, sizes)


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", slice_rows: int = 4096) -> DataFrame:
    """Every text's token ids: the id column and ``ids``, an array of int.

    Null, empty and blank texts have no ids.  Strings of special tokens in a
    text become those tokens.  Repeated rows are encoded each; other columns
    are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                chunks = pc.ascii_split_whitespace(part.column(1).cast(pa.large_string()).fill_null(""))
                coded = chunks.flatten().dictionary_encode()
                ids, begin = vocabulary.encode_chunks(coded.dictionary.to_pylist())
                which = coded.indices.to_numpy(zero_copy_only=False)
                sizes = np.diff(begin)[which] if len(which) else np.zeros(0, np.int64)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                offsets = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
                flat = ids[ragged(begin[which], sizes)] if len(which) else np.zeros(0, np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=[id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids: the vocabulary's tokens joined by spaces.

    A null or empty list gives the empty text; ids that the vocabulary lacks are
    left out.  A column already named ``text_col`` is replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        spec = encoded.sparkSession.sparkContext.broadcast(f.read())
    source = encoded.drop(text_col)
    place = source.columns.index(ids_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = vocabulary_of(spec.value).names
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = part.column(place)
                flat = ids.flatten()
                sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
                known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(names))).fill_null(False).to_numpy(zero_copy_only=False)
                ends = np.concatenate(([0], np.cumsum(known)))[np.concatenate(([0], np.cumsum(sizes)))]
                tokens = names.take(flat.filter(pa.array(known)))
                text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), tokens), pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([*part.columns, text.cast(pa.string())], names=[*part.schema.names, text_col])

    return source.mapInArrow(run, f"{schema}, `{text_col}` string")
