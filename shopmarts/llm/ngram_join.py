"""Near-duplicate documents: an exact Jaccard join on word shingles by signature trees.

Documents with equal shingle sets form one class, and classes are compared.

1.  Shingles are ordered by how rare they are.  Two sets that are similar
    enough must share a shingle among the rarest of each, so a class is listed
    under those keys only, and keys with one class are dropped.
2.  Under each key all classes are compared with the first.  This already joins
    most groups of near copies, at a cost linear in their size.
3.  Where a key still holds classes of different groups, a signature tree over
    them finds the pairs that may be similar.  Its nodes hold the bitmaps of
    their sets combined by OR and the range of their sizes; two nodes are
    compared further only if the largest possible overlap suffices.
    A first pass returns only pairs that connect groups which no other pair
    connects yet, so a group of near copies gives about as many pairs as members.
    The second pass returns all pairs between the groups that are still apart,
    and reads only the keys under which the first one left pairs out.
4.  Every pair found is verified on its full shingle sets.

No step lists the pairs within a group of near copies, and none drops a pair
that could join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.components import components
from shopmarts.llm.hashing import mixed, shingles, slices, word_hashes
from shopmarts.llm.work import written

#: Shingle hashes are counted by their leading bits; the bits that mark classes whose sets are needed.
COUNT_BITS, MARK_BITS = 18, 21
#: The fewest 64-bit words of a set's bitmap; children per tree node; classes of one key in one task.
BITMAP_WORDS, FANOUT, PART = 8, 8, 50_000
#: So many keys of each class are at hand to tell whether a pair is found under an earlier key too.
FIRST_KEYS = 32


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The position of each text with words and its distinct shingle hashes in ascending order."""
    for part in slices(texts):
        words, first = word_hashes(part)
        hashes, begin = shingles(words, first, width)
        for i in np.flatnonzero(np.diff(begin)).tolist():
            found = np.sort(hashes[begin[i] : begin[i + 1]])
            yield part.first + i, found[np.concatenate(([True], found[1:] != found[:-1]))]


def class_of(hashes: np.ndarray) -> int:
    """A 64-bit hash of a set; sets get the same one by chance once in 2**64 pairs."""
    return int((mixed(hashes + np.uint64(0x632BE59BD9B4E019)).sum() + np.uint64(len(hashes))).view(np.int64))


def needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap that a set of this size has with any similar set."""
    return -(-percent * size // 100)


# ---------------------------------------------------------------- signature trees


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit for each hash, by its lowest bits, in at least four times as many bits as hashes."""
    words = max(BITMAP_WORDS, 1 << max((len(hashes) - 1).bit_length() - 4, 0))
    bits = np.zeros(words * 64, bool)
    bits[hashes % np.uint64(words * 64)] = True
    return np.packbits(bits).view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps as they would be with fewer words."""
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] | bits[..., half:]
    return bits


class Level:
    """Tree nodes side by side.

    For each node: the bitmaps of its sets combined by OR, the range of their
    sizes, the most shingles that any of them has beyond one per bit, and the
    range of the groups that they belong to.
    """

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, spare: np.ndarray, first: np.ndarray, last: np.ndarray):
        self.bits, self.low, self.high, self.spare, self.first, self.last = bits, low, high, spare, first, last

    def __len__(self) -> int:
        return len(self.low)

    def part(self, start: int, end: int) -> Level:
        return Level(*(x[start:end] for x in (self.bits, self.low, self.high, self.spare, self.first, self.last)))

    def parents(self) -> Level:
        cuts = np.arange(0, len(self), FANOUT)
        least, most = (lambda x: np.minimum.reduceat(x, cuts)), (lambda x: np.maximum.reduceat(x, cuts))
        return Level(np.bitwise_or.reduceat(self.bits, cuts), least(self.low), most(self.high), most(self.spare), least(self.first), most(self.last))

    def possible(self, other: Level, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether node i here and node j there may hold similar sets of different groups.

        A common shingle sets a common bit, and at most ``spare`` of a set's
        shingles share a bit with another one of it.
        """
        overlap = np.bitwise_count(self.bits[i] & other.bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(self.spare[i], other.spare[j])
        apart = (self.first[i] != other.last[j]) | (self.last[i] != other.first[j])
        fits = (100 * self.high[i] >= percent * other.low[j]) & (100 * other.high[j] >= percent * self.low[i])
        return apart & fits & ((100 + percent) * overlap >= percent * (self.low[i] + other.low[j]))


    def likely(self, other: Level, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """The tighter test for single sets: a bit that only one of them has stands for a shingle the other lacks."""
        one, two = self.bits[i], other.bits[j]
        return enough(self.low[i], other.low[j], *(np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (one & ~two, two & ~one)), percent)


def enough(n: np.ndarray, m: np.ndarray, only_one: np.ndarray, only_two: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes n and m can be similar if so many shingles at least are in one of them only."""
    return (100 + percent) * np.minimum(n - only_one, m - only_two) >= percent * (n + m)


def leaves(bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> Level:
    return Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), groups, groups)


def tree(level: Level) -> list[Level]:
    """The levels above single sets, which should be in order of size, up to one root."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].parents())
    return levels


def similar_pairs(one: list[Level], two: list[Level], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two trees that may be similar, by descending both at once; each pair once if the trees are one."""
    same = one is two
    height = max(len(one), len(two))
    one, two = [*one, *[one[-1]] * (height - len(one))], [*two, *[two[-1]] * (height - len(two))]
    a, b = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
    stack = [(height - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, i, j = stack.pop()
        keep = one[depth].possible(two[depth], i, j, percent)
        i, j = i[keep], j[keep]
        if not depth:
            keep = one[0].likely(two[0], i, j, percent)
            yield i[keep], j[keep]
            continue
        for at in range(0, len(i), 256):
            left = (i[at : at + 256, None] * FANOUT + a).ravel()
            right = (j[at : at + 256, None] * FANOUT + b).ravel()
            there = (left < len(one[depth - 1])) & (right < len(two[depth - 1]))
            if same:
                there &= left <= right if depth > 1 else left < right
            stack.append((depth - 1, left[there], right[there]))


# ---------------------------------------------------------------- the join


def similar_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of near duplicates that each row belongs to.

    Two texts are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; words are compared
    without regard to ASCII case.  A text with fewer words has its whole
    sequence as its one shingle; one without words, like null, has none and is
    linked with nothing.  Returns one row per input row: the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Repeated rows are linked like any equal texts; null ids take part but never
    name a group that has others.  Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, found in shingle_sets(batch.column(1), width):
                sizes[row], classes[row] = len(found), class_of(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(classes, mask=sizes == 0)], names=["id", "n_shingles", "class"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch.column(1)):
                found, _ = shingles(*word_hashes(part), width)
                counts += np.bincount((found >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["bucket", "n"])

    described = written(source.mapInArrow(describe, f"id {id_type}, n_shingles long, class long"), "shingle-classes")
    counts = source.mapInArrow(tally, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # 2**COUNT_BITS rows at most
    frequency = np.zeros(1 << COUNT_BITS, np.int64)
    frequency[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    rank = np.empty(1 << COUNT_BITS, np.uint64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(1 << COUNT_BITS, dtype=np.uint64)
    ranks = spark.sparkContext.broadcast(rank)

    def rare_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, rest = ranks.value, np.uint64(64 - COUNT_BITS)
        seen: set[int] = set()
        for batch in batches:
            keys, classes = [], []
            for _, found in shingle_sets(batch.column(1), width):
                if (name := class_of(found)) not in seen:
                    seen.add(name)
                    ordered = np.sort(rank[found >> rest] << rest | found & np.uint64((1 << int(rest)) - 1))
                    keys.append(ordered[: len(found) - needed(len(found), percent) + 1])
                    classes.append(name)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(classes, np.int64), [len(k) for k in keys]))], names=["key", "class"]
                )

    listed = source.mapInArrow(rare_keys, "key long, class long")
    same_key = Window.partitionBy("key")
    shared = listed.select("*", F.min("class").over(same_key).alias("first"), F.max("class").over(same_key).alias("last")).where("first < last").drop("last")
    members = written(shared, "shared-shingles")

    def of_classes(used: DataFrame, full: bool) -> DataFrame:
        """Size and bitmap of each class in ``used``, or its shingles if ``full``, written.

        Texts are read again; a fixed number of bits marks the classes wanted,
        so that with more classes than bits some others are returned as well.
        """
        marks = np.zeros(1 << MARK_BITS, bool)
        marks[used.select(F.expr(f"int(class & {len(marks) - 1})").alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True  # 2**MARK_BITS rows at most
        marked = spark.sparkContext.broadcast(np.packbits(marks))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            marks = np.unpackbits(marked.value).view(bool)
            seen: set[int] = set()
            for batch in batches:
                rows = []
                for _, found in shingle_sets(batch.column(1), width):
                    name = class_of(found)
                    if marks[name & (len(marks) - 1)] and name not in seen:
                        seen.add(name)
                        rows.append((name, len(found), (found if full else bitmap(found)).tobytes()))
                if rows:
                    names, sizes, data = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(data, pa.binary())], names=["class", "size", "data"])

        return written(source.mapInArrow(read, "class long, size long, data binary").dropDuplicates(["class"]), "shingle-sets")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs of classes whose shingle sets are similar enough, written."""
        plausible = written(compared_pairs(pairs, bitmaps, percent, exact=False), "plausible-pairs")
        sets = of_classes(plausible.select(F.explode(F.array("a", "b")).alias("class")), full=True)
        return written(compared_pairs(plausible, sets, percent, exact=True), "similar-pairs")

    bitmaps = of_classes(members, full=False)
    left_out = None
    links = verified(members.where("class != first").select(F.col("first").alias("a"), F.col("class").alias("b")).distinct())
    groups = components(links)

    for spanning in (True, False):
        grouped = members.join(groups, F.col("class") == F.col("node"), "left").select("key", "class", F.coalesce("component", "class").alias("group"))
        mixed_keys = (
            grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"), F.sum(F.xxhash64("class").cast("decimal(20,0)")).alias("who"))
            .where("low < high").groupBy("n", "who").agg(F.min("key").alias("key"))  # keys with the same classes give the same pairs
            .select("key", F.expr(f"int((n - 1) div {PART}) + 1").alias("parts"))
        )
        if left_out is not None:
            mixed_keys = mixed_keys.join(left_out, "key", "left_semi")
        own = F.pmod(F.xxhash64("class"), "parts").cast("int")
        at_keys = written(grouped.join(mixed_keys, "key"), "mixed-keys")
        first_keys = at_keys.groupBy("class").agg(F.slice(F.sort_array(F.collect_list("key")), 1, FIRST_KEYS).alias("keys"))
        placed = (
            at_keys.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
            .select("key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "class", "group")
        )
        described_classes = bitmaps.withColumnRenamed("data", "bits").join(first_keys, "class")
        compared = placed.join(described_classes, "class").repartition("key", "one", "two").sortWithinPartitions("key", "one", "two", "own", "size")
        found = compared.select("key", "one", "two", "own", "class", "group", "size", "bits", "keys").mapInArrow(lambda batches, spanning=spanning: candidates(batches, percent, spanning), "a long, b long, key long")
        found = written(found.distinct(), "candidate-pairs")
        left_out = found.where("key IS NOT NULL").select("key")
        links = links.union(verified(found.where("key IS NULL").select("a", "b")))
        groups = components(links)

    named = described.join(groups, F.col("class") == F.col("node"), "left").select("id", "n_shingles", F.coalesce("component", "class").alias("group"))
    least = named.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("least"))
    return named.join(least, "group", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id"))


def compared_pairs(pairs: DataFrame, sets: DataFrame, percent: int, exact: bool) -> DataFrame:
    """The pairs of classes that are similar by their shingles, or may be by their bitmaps."""
    one, two = (sets.select(F.col("class").alias(x), F.col("size").alias(f"size_{x}"), F.col("data").alias(f"data_{x}")) for x in "ab")
    close = pairs.join(one.drop("data_a"), "a").join(two.drop("data_b"), "b")
    close = close.where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)").select("a", "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            sizes = zip(batch.column("size_a").to_pylist(), batch.column("size_b").to_pylist(), strict=True)
            for i, (one, two, (n, m)) in enumerate(zip(batch.column("data_a"), batch.column("data_b"), sizes, strict=True)):
                one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                if exact:
                    common = int((two[np.minimum(np.searchsorted(two, one), m - 1)] == one).sum())
                    keep[i] = (100 + percent) * common >= percent * (n + m)
                else:
                    width = min(len(one), len(two))
                    one, two = folded(one, width), folded(two, width)
                    keep[i] = enough(n, m, int(np.bitwise_count(one & ~two).sum()), int(np.bitwise_count(two & ~one).sum()), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return close.join(one, "a").join(two, "b").mapInArrow(check, "a long, b long")


class Joined:
    """Groups joined so far, as trees of parents."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def top(self, group: int) -> int:
        while (above := self.parent.get(group, group)) != group:
            self.parent[group] = group = self.parent.get(above, above)
        return group

    def join(self, one: int, two: int) -> bool:
        """Join two groups; false if they were joined already."""
        one, two = self.top(one), self.top(two)
        self.parent[one] = two
        return one != two


def candidates(batches: Iterator[pa.RecordBatch], percent: int, spanning: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of classes that may be similar, from rows that come block by block.

    If ``spanning``, a pair is left out if others of this task connect its groups
    already.  Its key is returned instead, in a row without a pair.

    Rows: key, both parts of the block, own part, class, group, size, bitmap, first keys.
    """
    rest: pa.Table | None = None
    joined = Joined() if spanning else None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        block = [rows[c].to_numpy() for c in ("key", "one", "two")]
        cuts = np.flatnonzero(np.logical_or.reduce([x[1:] != x[:-1] for x in block])) + 1
        if len(cuts):
            yield from block_pairs(rows.slice(0, cuts[-1]), cuts[:-1], percent, joined)
            rest = rows.slice(cuts[-1])
        else:
            rest = rows
    if rest is not None and len(rest):
        yield from block_pairs(rest, np.zeros(0, np.int64), percent, joined)


def block_pairs(rows: pa.Table, cuts: np.ndarray, percent: int, joined: Joined | None) -> Iterator[pa.RecordBatch]:
    """Candidate pairs within each block of rows; ``cuts`` are the places where a new block begins.

    Similar sets have bitmaps of equal width, or one of twice the other's, so
    each width is compared with itself and with the next one, folded.
    """
    found, left_out = [], set()
    block = np.searchsorted(cuts, np.arange(len(rows)), side="right")
    own, classes, groups, sizes = (rows[c].to_numpy() for c in ("own", "class", "group", "size"))
    data, key = rows["bits"].combine_chunks(), rows["key"].to_numpy()
    keys = padded(rows["keys"].combine_chunks())
    widths = pc.binary_length(data).to_numpy() // 8
    for width in np.unique(widths).tolist():
        at = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.empty((len(at), width), np.uint64)
        for w in (width, 2 * width):
            some = np.flatnonzero(widths[at] == w)
            if len(some):
                whole = np.frombuffer(b"".join(data.take(pa.array(at[some])).to_pylist()), np.uint64).reshape(-1, w)
                bits[some] = folded(whole, width)
        narrow = widths[at] == width
        for i, j in level_pairs(leaves(bits, sizes[at], groups[at]), block[at], own[at], percent):
            keep = narrow[i] | narrow[j]
            i, j = at[i[keep]], at[j[keep]]
            keep = ~found_before(key[i], keys, i, j)
            i, j = i[keep], j[keep]
            if joined:
                keep = np.array([joined.join(a, b) for a, b in zip(groups[i].tolist(), groups[j].tolist(), strict=True)], bool)
                left_out.update(key[i[~keep]].tolist())
                i, j = i[keep], j[keep]
            found.append(pair_rows(classes, i, j))
            if sum(map(len, found)) > 100_000:
                yield unique_pairs(found)
                found = []
    if found:
        yield unique_pairs(found)
    if left_out:
        nothing = pa.nulls(len(left_out), pa.int64())
        yield pa.RecordBatch.from_arrays([nothing, nothing, pa.array(sorted(left_out), pa.int64())], names=["a", "b", "key"])


def padded(lists: pa.ListArray) -> np.ndarray:
    """The lists as rows of equal length."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(lists), FIRST_KEYS), np.iinfo(np.int64).max)
    out[np.arange(FIRST_KEYS) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def found_before(key: np.ndarray, keys: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether rows i and j have a common key before ``key``; near copies share many, and one is enough to find them."""
    out = np.zeros(len(i), bool)
    for at in range(0, len(i), 4096):
        some = slice(at, at + 4096)
        one, two = keys[i[some]], keys[j[some]]
        out[some] = ((one[:, :, None] == two[:, None, :]).any(axis=2) & (one < key[some, None])).any(axis=1)
    return out


def level_pairs(level: Level, block: np.ndarray, own: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one block that may be similar: all pairs of small blocks at once, large ones by their trees."""
    starts = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1))
    ends = np.append(starts[1:], len(block))
    small = ends - starts <= FANOUT
    for n in np.unique((ends - starts)[small]).tolist():
        i, j = np.triu_indices(n, 1)
        begin = starts[small & (ends - starts == n)]
        left, right = (begin[:, None] + i).ravel(), (begin[:, None] + j).ravel()
        step = max(1_000_000 // level.bits.shape[1], 1)
        for at in range(0, len(left), step):
            some = slice(at, at + step)
            keep = level.possible(level, left[some], right[some], percent)
            i, j = left[some][keep], right[some][keep]
            keep = level.likely(level, i, j, percent)
            yield i[keep], j[keep]
    for start, end in zip(starts[~small].tolist(), ends[~small].tolist(), strict=True):
        middle = start + int(np.searchsorted(own[start:end], own[start], side="right"))
        one = tree(level.part(start, middle))
        two = one if middle == end else tree(level.part(middle, end))
        for i, j in similar_pairs(one, two, percent):
            yield i + start, j + (start if middle == end else middle)


def pair_rows(classes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    return np.sort(np.stack((classes[i], classes[j]), axis=1), axis=1)


def unique_pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), pa.nulls(len(pairs), pa.int64())], names=["a", "b", "key"])
