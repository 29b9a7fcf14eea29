"""Repeated and nearly repeated lines, by an exact set-similarity join.

A line is the set of its words.  Words are numbered so that rare ones come
first, and two lines with a Jaccard similarity of ``PERCENT`` / 100 must share
a word among the first few of each, so lines meet under those words only.
Before the sets themselves are compared, a pair must pass three bounds on its
overlap: by the sizes, by the positions of the shared word, and by the parity
of the words in 64 groups.

Lines that meet under a word are first compared with the earliest of them, the
leader.  A line similar to it is settled, since one earlier match is enough to
remove it; only the others are compared with all earlier ones.  A line with
thousands of variants thus costs as many comparisons, not their square.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.work import written

PERCENT = 80
#: Words are counted by so many leading bits of their hash; the rest tells them apart.
RANK_BITS, WORD_BITS = 13, 50
#: A word counts as frequent if its group of words has so many times the median count.
FREQUENT = 4
#: Up to this size a similar line has the same words, or one more or fewer.
SHORT = 7
MARK_BITS = 20
#: Matches a line with a word: anything but ASCII white space.
WORD = r"[^ \t\x0B\f\r\n]"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case."""
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\x0b\x0c\r\n", "abcdefghijklmnopqrstuvwxyz     ")
    return F.array_remove(F.split(plain, " "), "")


def number_table(values: list[int], kind: str) -> Column:
    """A constant array; Spark evaluates the split once, when it optimises the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def rarity(docs: DataFrame, text_col: str) -> tuple[list[int], int]:
    """The rank of each group of words, rarest first, and the first rank that is frequent."""
    group = F.shiftrightunsigned(F.xxhash64("word"), 64 - RANK_BITS).cast("int")
    rows = docs.select(F.explode(words_of(F.col(text_col))).alias("word")).groupBy(group.alias("group")).count().collect()  # 2**RANK_BITS at most
    counts = [0] * (1 << RANK_BITS)
    for row in rows:
        counts[row["group"]] = row["count"]
    order = sorted(range(len(counts)), key=lambda g: (counts[g], g))
    ranks = [0] * len(order)
    for rank, g in enumerate(order):
        ranks[g] = rank
    median = counts[order[len(order) // 2]]
    return ranks, next((rank for rank, g in enumerate(order) if counts[g] > FREQUENT * max(median, 1)), len(order))


def contents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line: id, ``line`` (from 0), ``content`` and its hash ``same``."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "content"))
    return lines.withColumn("same", F.xxhash64("content"))


def numbered(content: Column, ranks: Column) -> Column:
    """The distinct words of a line as numbers, rarest first."""
    shift = 64 - RANK_BITS

    def number(word: Column) -> Column:
        h = F.xxhash64(word)
        return F.shiftleft(F.element_at(ranks, F.shiftrightunsigned(h, shift).cast("int") + 1).cast("long"), WORD_BITS).bitwiseOR(h.bitwiseAND((1 << WORD_BITS) - 1))

    return F.sort_array(F.array_distinct(F.transform(words_of(content), number)))


def least_overlap(size: Column) -> Column:
    """The fewest common words that a set of this size has with any similar one."""
    return F.ceil(size * PERCENT / 100).cast("int")


def keys_of(words: Column, size: Column, frequent: int) -> tuple[Column, Column]:
    """The keys under which a longer line is listed, and the position of the word behind each.

    A frequent word is paired with each of the next words, one further than the
    prefix, since similar lines share a second word there.
    """
    prefix = size - least_overlap(size) + 1
    first = F.slice(words, F.lit(1), prefix)

    def often(word: Column) -> Column:
        return F.shiftright(word, WORD_BITS) >= frequent

    keys = F.flatten(F.transform(first, lambda word, place: F.when(
        often(word), F.transform(F.slice(words, place + 2, prefix - place), lambda other: F.xxhash64(word, other))
    ).otherwise(F.array(word))))
    places = F.flatten(F.transform(first, lambda word, place: F.array_repeat(place, F.when(often(word), F.size(F.slice(words, place + 2, prefix - place))).otherwise(1))))
    return keys, places


def parity(words: Column) -> Column:
    """Bit g tells whether the number of words in group g is odd."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda s, w: s.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))))


def may_be_similar(a: str, b: str) -> Column:
    """Whether two listed lines can reach the similarity, by size, position and parity."""
    sizes = F.col(f"{a}_size") + F.col(f"{b}_size")
    overlap = F.ceil(sizes * PERCENT / (100 + PERCENT)).cast("int")
    rest = F.least(F.col(f"{a}_size") - F.col(f"{a}_place"), F.col(f"{b}_size") - F.col(f"{b}_place"))
    odd = F.bit_count(F.col(f"{a}_parity").bitwiseXOR(F.col(f"{b}_parity")))
    smaller, larger = F.least(f"{a}_size", f"{b}_size"), F.greatest(f"{a}_size", f"{b}_size")
    return (smaller * 100 >= larger * PERCENT) & (rest >= overlap) & (odd <= sizes - 2 * overlap)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that an earlier one resembles: ``id``, ``line``, and ``first_id`` and ``first_line`` of an earlier one.

    Lines are ordered by id and position.  Lines with the same words form a class
    that stands where its first line does, and classes are compared.
    """
    source = docs.select(id_col, text_col).where(F.col(id_col).isNotNull())
    ranks, frequent = rarity(source, text_col)
    words, size = F.col("words"), F.size("words")
    ranked = number_table(ranks, "int")
    all_lines = contents(source, id_col, text_col).where(F.col("content").rlike(WORD)).withColumn("words", numbered(F.col("content"), ranked))
    keys, positions = keys_of(words, size, frequent)
    is_long, is_short = size > SHORT, size.between(SHORT // 2 + 2, SHORT + 1)
    lines = written(
        all_lines.select(
            "id", "line", "same", F.xxhash64("words").alias("class"), size.alias("size"),
            F.when(is_long, parity(words)).alias("parity"), F.when(is_long, keys).alias("keys"), F.when(is_long, positions).alias("places"),
            F.when(is_short, F.transform("words", lambda word: F.xxhash64(F.array_remove("words", word)))).alias("shorter"),
        ),
        "lines",
    )
    firsts = written(lines.groupBy("class").agg(F.min(F.struct("id", "line")).alias("at"), F.first("size").alias("size")), "line-classes")

    long_lines = lines.where(F.col("size") > SHORT).select("class", "size", "parity", "keys", "places").dropDuplicates(["class"]).join(firsts.drop("size"), "class")
    listed = long_lines.select("class", "at", "size", "parity", F.explode(F.arrays_zip("keys", "places")).alias("key")).select("key.keys", "class", "at", "size", "key.places", "parity")
    one, two, lead = (listed.toDF("key", *[f"{name}_{c}" for c in ("class", "at", "size", "place", "parity")]) for name in ("one", "two", "lead"))
    leaders = lead.groupBy("key").agg(F.min(F.struct("lead_at", *[c for c in lead.columns if c not in ("key", "lead_at")])).alias("lead"), F.count("*").alias("n"))
    led = one.join(leaders.where("n > 1").select("key", "lead.*"), "key").where("one_class != lead_class")
    pairs = written(led.where(may_be_similar("one", "lead")).select(F.col("lead_class").alias("a"), F.col("one_class").alias("b")).distinct(), "line-pairs")
    by_leader = verified(pairs, source, lines, ranked, id_col, text_col)

    # One earlier line is enough; only classes without one are compared with all that stand before them.
    unsettled = led.join(by_leader.select(F.col("b").alias("one_class")).distinct(), "one_class", "left_anti")
    more = unsettled.join(two, "key").where((F.col("two_at") < F.col("one_at")) & (F.col("two_class") != F.col("lead_class")) & may_be_similar("one", "two"))
    more = written(more.select(F.col("two_class").alias("a"), F.col("one_class").alias("b")).distinct(), "line-pairs")
    found = by_leader.union(verified(more, source, lines, ranked, id_col, text_col))

    shorter = lines.select(F.explode("shorter").alias("a"), F.col("class").alias("b")).distinct()
    one_off = shorter.join(firsts.where(F.col("size").between(SHORT // 2 + 1, SHORT)).select(F.col("class").alias("a")), "a")  # one word apart, so similar
    found = found.union(one_off.union(one_off.select("b", "a")))
    one, two = (firsts.select(F.col("class").alias(c), F.col("at").alias(f"at_{c}")) for c in "ab")
    earlier = found.join(one, "a").join(two, "b").where("at_a < at_b").groupBy(F.col("b").alias("class")).agg(F.min("at_a").alias("earlier"))

    placed = lines.select("id", "line", "class").join(firsts.select("class", "at").join(earlier, "class", "left"), "class")
    again = placed.withColumn("first", F.coalesce("earlier", "at")).where("earlier IS NOT NULL OR id != at.id OR line != at.line")
    return again.select("id", "line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line"))


def verified(pairs: DataFrame, source: DataFrame, lines: DataFrame, ranks: Column, id_col: str, text_col: str) -> DataFrame:
    """The pairs of classes that are similar, measured on their words.

    The texts are read again for lines whose hash is marked in a fixed number
    of bits; with more lines than bits it measures more of them than it needs.
    """
    at = F.pmod("same", F.lit(1 << MARK_BITS))
    one_each = lines.groupBy("class").agg(F.min("same").alias("same"))
    involved = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(one_each, "class")
    bits = involved.groupBy((at / 64).cast("int").alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))).alias("bits"))
    marks = [0] * (1 << (MARK_BITS - 6))
    for row in bits.collect():  # 2**(MARK_BITS - 6) rows at most
        marks[row["at"]] = row["bits"]
    mark = F.element_at(number_table(marks, "bigint"), (at / 64).cast("int") + 1)
    marked = contents(source, id_col, text_col).where(F.call_function("shiftright", mark, (at % 64).cast("int")).bitwiseAND(1) == 1)
    sets = marked.dropDuplicates(["same"]).select(numbered(F.col("content"), ranks).alias("words"))
    sets = written(sets.select(F.xxhash64("words").alias("class"), "words").dropDuplicates(["class"]), "line-sets")
    full = pairs.join(sets.select(F.col("class").alias("a"), F.col("words").alias("one")), "a").join(sets.select(F.col("class").alias("b"), F.col("words").alias("two")), "b")
    common = F.size(F.array_intersect("one", "two"))
    return written(full.where(common * 100 >= (F.size("one") + F.size("two") - common) * PERCENT).select("a", "b"), "similar-lines")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_removed") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and ``count_col``, the number of lines removed.

    A line is removed if its set of words has a Jaccard similarity of 0.8 at
    least with that of an earlier line, by id and position, whatever the order of
    the words and the case of A-Z.  The earlier line counts even if it is removed
    itself.
    Lines without a word stay, and so does a text with nothing to remove, null
    included.  Rows without an id stay as they are; rows that repeat an id lose
    the same lines.  Other columns are unchanged; one already named
    ``count_col`` is replaced.
    """
    removed = repeated_lines(docs, id_col, text_col).groupBy("id").agg(F.collect_set("line").alias("removed"))  # one document's lines at most
    joined = docs.drop(count_col).withColumnRenamed(text_col, "__text").join(removed.withColumnRenamed("id", id_col), id_col, "left")
    kept = F.filter(F.split("__text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("__text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != count_col]
    return joined.select(*columns, F.coalesce(F.size("removed"), F.lit(0)).alias(count_col))
