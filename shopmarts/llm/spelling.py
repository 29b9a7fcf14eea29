"""Groups of words that differ by one letter, each with the common form of a rare one.

Words are decomposed into grams of variable length: a gram starts at every
letter and is extended while it is frequent, so that common beginnings such as
"th" give longer, more selective grams.  Only the frequent grams have to be known
to do that; this dictionary is pruned by frequency and has a fixed largest size.

A change of one letter affects only the grams that reach it.  For every place
where a word may have been changed, its rarest gram that this change leaves alone
names the inverted list to search.  Both words of a near pair choose the same
list for it, and one list only.  So each word is in two or three lists, and near
words are counted without writing out pairs: in a list they are the words that
are equal when the letter at that place is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.hashing import mixed
from shopmarts.llm.work import written

#: Letters of words: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SHORTEST_GRAM = 3
LONGEST_GRAM = 5
#: A gram is frequent if it begins at more than one of so many letters.
FREQUENT_SHARE = 20_000
NONE = np.uint64(2**64 - 1)

_random = np.random.Generator(np.random.PCG64(20240612))
_LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_occurrences(docs: DataFrame, min_length: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run of at least ``min_length`` letters: the id and ``word``, with A-Z lower-cased.

    Null and empty texts have no rows.
    """
    run = F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{min_length},}}+"), 0))
    lower = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, UPPER.lower()))
    return docs.select(id_col, run.alias("word")).select(id_col, lower.alias("word"))


# ----------------------------------------------------------------- letters


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length: their places in the array, and a matrix with a row of letters for each."""
    if not len(words):
        return
    words = pa.chunked_array([words]).combine_chunks().cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    first = data == 0xC3  # the first of two UTF-8 bytes, for U+00C0 to U+00FF
    letters = data.copy()
    letters[1:][first[:-1]] += 0x40
    letters = letters[~first]
    start = (np.arange(len(data) + 1) - np.concatenate(([0], np.cumsum(first))))[offsets - offsets[0]]
    lengths = np.diff(start)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, letters[start[rows][:, None] + np.arange(length)]


def grams(letters: np.ndarray, size: int) -> np.ndarray:
    """For each place the ``size`` letters from there on as one number; 0 stands for the end of the word."""
    n, length = letters.shape
    padded = np.zeros((n, length + size), np.uint64)
    padded[:, :length] = letters
    code = np.zeros((n, length), np.uint64)
    for k in range(size):
        code = code << np.uint64(8) | padded[:, k : k + length]
    return code


# -------------------------------------------------------------- dictionary


@dataclass
class GramDictionary:
    """The frequent grams in ascending order, and their ranks: 1 for the least frequent."""

    codes: np.ndarray
    ranks: np.ndarray

    def rank(self, codes: np.ndarray) -> np.ndarray:
        """The rank of each gram; 0 for those that are not frequent."""
        if not len(self.codes):
            return np.zeros(codes.shape, np.uint64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at], np.uint64(0))


def gram_dictionary(words: DataFrame, share: int = FREQUENT_SHARE) -> GramDictionary:
    """The frequent grams of all ``words``.

    Each length has fewer than ``share`` of them, because their counts add up to
    at most the number of letters; so the dictionary is small however many words
    there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column(0)):
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                    found, times = np.unique(grams(letters, size), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], names=["gram", "n"])

    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") * share > letters).orderBy("gram").toArrow()
    times = frequent["n"].to_numpy()
    ranks = np.empty(len(times), np.uint64)
    ranks[np.argsort(times, kind="stable")] = np.arange(1, len(times) + 1)
    return GramDictionary(frequent["gram"].to_numpy().astype(np.uint64), ranks)


# ------------------------------------------------------------------- lists


def possible_changes(letters: np.ndarray, dictionary: GramDictionary) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length all places of a change: the list to search, and a key of what the change leaves.

    The first columns leave out one letter each.  The others take the word as
    what a longer one leaves, with the missing letter before each place and at
    the end.
    """
    n, length = letters.shape
    place = np.arange(length)
    order = np.full((n, length), NONE)
    ends_at = np.full((n, length + LONGEST_GRAM + 1), NONE)
    growing = np.ones((n, length), bool)
    for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        code = grams(letters, size)
        rank = dictionary.rank(code)
        done = growing & ((rank == 0) | (size == LONGEST_GRAM) | (place + size > length))
        gram = np.where(done, rank << np.uint64(46) | mixed(code) >> np.uint64(18), NONE)
        order = np.minimum(order, gram)
        ends_at[:, size : size + length] = np.minimum(ends_at[:, size : size + length], gram)
        growing &= ~done
    before = np.minimum.accumulate(ends_at, axis=1)[:, : length + 1]  # rarest gram that ends before each place
    after = np.full((n, length + 1), NONE)
    after[:, :length] = np.minimum.accumulate(order[:, ::-1], axis=1)[:, ::-1]  # rarest one that starts there or later
    lists = np.concatenate((np.minimum(before[:, :length], after[:, 1:]), np.minimum(before, after)), axis=1)

    value = _LETTER[letters]
    left = np.zeros((n, length + 1), np.uint64)
    np.cumsum(value * _PLACE[place & 0xFFFF], axis=1, out=left[:, 1:])
    right = np.zeros((n, length), np.uint64)
    right[:, :-1] = np.cumsum((value[:, 1:] * _PLACE[place[:-1] & 0xFFFF])[:, ::-1], axis=1)[:, ::-1]
    rest = np.concatenate((left[:, :length] + right, np.broadcast_to(left[:, length:], (n, length + 1))), axis=1)
    at = np.concatenate((place, np.arange(length + 1))).astype(np.uint64)
    return lists, mixed(mixed(rest + at * _STEP) + lists)


def near_words(lists: pa.Table, dictionary: GramDictionary) -> pa.RecordBatch:
    """Near words within each of some whole lists: per row how many, and the most frequent one."""
    lists = lists.take(pc.sort_indices(lists, sort_keys=[("n", "descending"), ("word", "ascending")]))
    words, of = lists["word"].combine_chunks(), lists["list"].to_numpy().astype(np.uint64)
    keys, rows, whole, first = [], [], [], []
    for some, letters in by_length(words):
        length = letters.shape[1]
        at, key = possible_changes(letters, dictionary)
        row, column = np.nonzero(at == of[some][:, None])
        keys.append(key[row, column])
        rows.append(some[row])
        whole.append(column >= length)
        # Leaving out any of several equal letters in a row gives the same word; only the first counts for that.
        first.append(~whole[-1] & ((column == 0) | (letters[row, np.minimum(column, length - 1)] != letters[row, np.clip(column - 1, 0, length - 1)])))
    keys, rows, whole, first = map(np.concatenate, (keys, rows, whole, first))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    shared = order[np.append(same, False) | np.append(False, same)]
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    if len(shared):
        shared = shared[np.lexsort((rows[shared], keys[shared]))]
        keys, rows, whole, first = keys[shared], rows[shared], whole[shared], first[shared]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        group = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(keys))))
        changed, longer, is_word = (np.add.reduceat(x.astype(np.int64), begin)[group] for x in (~whole, first, whole))
        np.add.at(near, rows, np.where(whole, longer, changed - 1 + is_word * first))
        top = rows[begin][group]
        np.minimum.at(best, rows, np.where(top == rows, rows[np.minimum(begin + 1, len(rows) - 1)][group], top))
    there = pa.array(np.where(near > 0, best, 0), mask=near == 0)
    return pa.RecordBatch.from_arrays(
        [words, lists["n"].combine_chunks(), pa.array(near), words.take(there), lists["n"].combine_chunks().take(there)],
        names=["word", "n", "n_near", "near", "near_n"],
    )


def whole_groups(batches: Iterator[pa.RecordBatch], by: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Sorted batches joined to tables of about ``rows`` rows that split no group of equal ``by``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        values = table[by].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, word_col: str = "word") -> DataFrame:
    """Every distinct word with its near words and the form it is probably a variant of.

    ``occurrences`` has a row per occurrence of a word in ``word_col``.  Words
    with fewer than ``min_length`` letters or ``min_count`` occurrences are left
    out, and so are nulls.  ``min_length`` must exceed the longest gram.  Words
    are near if one inserted, deleted or replaced letter turns one into the other.

    Returns ``word``; ``n``, its occurrences; ``n_near``, its near words;
    ``form``, the most frequent near word (of equal ones the first in code-point
    order), if it occurs at least ``ratio`` times as often, with ``form_n``; and
    ``root``, where following the forms ends, the word itself if it has none.
    """
    if min_length <= LONGEST_GRAM:
        raise ValueError(f"min_length must be more than {LONGEST_GRAM}")
    words = occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
    words = written(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in by_length(batch.column(0)):
                lists = np.sort(possible_changes(letters, dictionary.value)[0], axis=1)
                new = np.ones(lists.shape, bool)
                new[:, 1:] = lists[:, 1:] != lists[:, :-1]
                row, column = np.nonzero(new)
                found = batch.take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, column].astype(np.int64)), *found.columns], names=["list", "word", "n"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in whole_groups(batches, "list"):
            yield near_words(lists, dictionary.value)

    lists = words.mapInArrow(listed, "list long, word string, n long").repartition("list").sortWithinPartitions("list")
    found = lists.mapInArrow(merged, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = found.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"))
    found = written(found, "forms")
    roots = last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` with every root replaced by its own one until none has any.

    Each round doubles the distance that is followed.  A form is more frequent
    than its word, so there are no cycles.
    """
    while True:
        after = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(forms.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        forms = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms
