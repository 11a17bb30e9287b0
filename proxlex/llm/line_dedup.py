"""Deduplication of lines within a few edits of each other, as a segment-partition join.

Of a line cut into one segment more than the edits allowed, at least one
segment stands unchanged in any line that close, near its own place.  Every
line is indexed by its segments, and looked up by its substrings of matching
length at the places where a segment can stand.  Only hashes travel in that
join.  Candidates whose character counts differ too much are ruled out in it;
the others are verified with a banded edit distance whose column is kept in the bits of two numbers.

Many near copies of one line share segments, and their pairs would grow with
the square of their number.  Lines with a segment that more than ``CROWD``
lines have are linked without pairs, by equal changed copies.

Short lines are often alike by chance, so they are allowed half the edits, and
the shortest none.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxlex.llm.crowds import links_in_crowds
from proxlex.operators.components import connected_components
from proxlex.operators.partitioning import broadcast_if_small, materialize

MAX_EDITS = 2
MIN_CHARS = 30
SHORT_CHARS = 12
BROADCAST_LINES = 500_000
# Up to so many lines with a segment in common, comparing all pairs costs less.
CROWD = 1000
# Characters counted to rule out candidates, roughly by frequency.
COUNTED = "etaoinsrhldcumfpgwyb"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _filled(line: Column) -> Column:
    return line.rlike(r"[^\x09-\x0D\x20]")


def lines_of(docs: DataFrame, text: str) -> DataFrame:
    """``line`` and its hash ``id``, for every line that is not blank."""
    lines = docs.select(F.explode(_lines(F.col(text))).alias("line"))
    return lines.where(_filled(F.col("line"))).withColumn("id", F.xxhash64("line"))


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """Keys of all segments that lines as long or up to ``edits`` shorter can share with this one.

    The first ``edits + 1`` keys are those of the line's own segments.  In
    another line, segment ``i`` has moved by at most ``i`` places if the edits
    before it are fewest, and by the difference in length give or take
    ``edits - i`` if those after it are.
    """
    places = [(shorter, i, move) for shorter in range(edits + 1) for i in range(edits + 1)
              for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)]
    places.sort(key=lambda place: (place[0], place[2] != 0))

    def key(shorter: int, i: int, move: int) -> Column:
        other = length - shorter
        start, end = (F.floor(other * n / (edits + 1)).cast("int") for n in (i, i + 1))
        return F.xxhash64(other, F.lit(i), F.substring(line, start + move + 1, end - start))

    return F.array(*[key(*place) for place in places])


def character_parity(line: Column) -> Column:
    """Bits that say whether characters of each class occur an odd number of times; an edit flips two at most.

    Each of the counted letters is a class.  Characters beyond ASCII share 26
    more, and all others have none.
    """
    bits = F.lit(0).cast("long")
    for i, c in enumerate(COUNTED):
        found = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit("")))
        bits = bits + found.bitwiseAND(F.lit(1)).cast("long") * (1 << i)
    others = F.aggregate(
        F.split(F.regexp_replace(line, r"[\x00-\x7F]+", ""), ""), F.lit(0).cast("long"),
        lambda found, c: found.bitwiseXOR(F.when(c == "", F.lit(0).cast("long")).otherwise(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 26 + len(COUNTED)))))
    return bits + F.when(F.octet_length(line) > F.length(line), others).otherwise(F.lit(0).cast("long"))


def shared_start(x: Column, y: Column) -> Column:
    """Number of characters that two different strings have in common at their start."""
    return F.aggregate(
        F.array(*[F.lit(1 << bit) for bit in reversed(range(30))]), F.lit(0),
        lambda n, more: F.when(F.substring(x, F.lit(1), n + more) == F.substring(y, F.lit(1), n + more),
                               n + more).otherwise(n))


def differing_parts(pairs: DataFrame, edits: int) -> DataFrame:
    """``pairs`` with the characters ``x``, ``y`` of both lines where these differ.

    What both lines share at either end needs no edit and is left out, but
    for ``edits + 1`` characters that keep the rest longer than ``edits``.
    """
    for _ in range(2):  # cut the start, turn round, cut the end, turn back
        pairs = pairs.withColumn("cut", F.greatest(shared_start(F.col("x"), F.col("y")) - edits, F.lit(1)))
        pairs = pairs.select("a", "b", "allowed", *[
            F.reverse(F.substring(F.col(c), F.col("cut"), F.length(c))).alias(c) for c in "xy"])
    return pairs.select("a", "b", "allowed", *[characters(F.col(c)).alias(c) for c in "xy"])


def characters(line: Column) -> Column:
    """The characters of a line, one by one."""
    return F.filter(F.split(line, ""), lambda c: c != "")


def within_edits(x: Column, y: Column, edits: int, allowed: Column | None = None) -> Column:
    """Whether two lines, longer than ``edits`` and given by their characters, are within ``edits`` insertions, deletions, replacements.

    The band of cells near the diagonal moves down with every character of
    ``y``.  Bits of ``up`` and ``down`` say where the distance grows or falls
    from one row of the band to the next; ``cost`` follows the lowest row of
    the band to the end of ``x``, and then runs along it.  It never falls on
    the way down and by at most the width of the band after that, so nothing
    more is computed once it is too high.  ``allowed`` may set a lower limit for
    some of the lines.
    """
    width = 2 * edits + 1
    full, low = (1 << width) - 1, 1 << (width - 1)
    long = lambda n: F.lit(n).cast("long")
    shifted = lambda c: F.call_function("shiftright", c, F.lit(1))
    inverse = lambda c: F.bitwise_not(c).bitwiseAND(long(full))

    def step(s: Column, j: Column) -> Column:
        match = long(0)
        for bit in range(width):
            at = j - edits + bit
            match = match + F.when((at >= 0) & (F.get(x, F.greatest(at, F.lit(0))) == F.get(y, j)),
                                   long(1 << bit)).otherwise(long(0))
        return F.struct(s["up"].alias("up"), s["down"].alias("down"),
                        s["cost"].alias("cost"), match.alias("match"), j.alias("j"))

    def move(s: Column) -> Column:
        same = (((s["match"].bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"]))
                .bitwiseOR(s["match"]).bitwiseOR(s["down"]).bitwiseAND(long(full)))
        return F.struct(s["up"].alias("up"), s["down"].alias("down"),
                        s["cost"].alias("cost"), same.alias("same"), s["j"].alias("j"))

    def finish(s: Column) -> Column:
        right_up = s["down"].bitwiseOR(inverse(s["same"].bitwiseOR(s["up"])))
        right_down = s["same"].bitwiseAND(s["up"])
        past = s["j"] - (F.size(x) - edits)
        row = F.when(past < 0, long(low)).otherwise(
            F.call_function("shiftright", long(low), F.greatest(past + 1, F.lit(0))))
        on = lambda bits: F.when(bits.bitwiseAND(row) != 0, 1).otherwise(0)
        cost = s["cost"] + F.when(past < 0, 1 - on(s["same"])).otherwise(on(right_up) - on(right_down))
        next_same = shifted(s["same"])
        return F.struct(
            right_down.bitwiseOR(inverse(next_same.bitwiseOR(right_up))).alias("up"),
            next_same.bitwiseAND(right_up).alias("down"), cost.alias("cost"))

    through = lambda f, value: F.get(F.transform(F.array(value), f), F.lit(0))
    start = F.struct(long(full - ((1 << edits) - 1)).alias("up"),
                     long(0).alias("down"), F.lit(edits).alias("cost"))
    end = F.aggregate(F.sequence(F.lit(0), F.size(y) - 1), start,
                      lambda s, j: F.when(s["cost"] > 3 * edits, s).otherwise(
                          through(finish, through(move, step(s, j)))))
    return end["cost"] <= (F.lit(edits) if allowed is None else allowed)


def similar_lines(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS,
                  short_chars: int = SHORT_CHARS) -> DataFrame:
    """Links ``a``, ``b`` between ids of different lines close to each other.

    Lines in crowds get only as many links as join the same lines.
    Lines of ``min_chars`` or more are ``max_edits`` apart at most; if the
    shorter one has fewer, but ``short_chars`` or more, half as many.
    """
    few = max_edits // 2
    min_chars = max(min_chars, max_edits * 2 + 2)
    short_chars = min(max(short_chars, few * 2 + 2), min_chars) if few else min_chars
    line, length = F.col("line"), F.length("line")
    none = F.array().cast("array<bigint>")
    # a line little longer than min_chars can also be close to a short one
    keyed = lines.where(length >= short_chars).select(
        "id", character_parity(line).alias("parity"),
        F.when(length >= min_chars, segment_keys(line, length, max_edits)).otherwise(none).alias("many"),
        (F.when(length < min_chars + few, segment_keys(line, length, few)).otherwise(none)
         if few else none).alias("few"))
    keyed = materialize(keyed.dropDuplicates(["id"]), "lines")
    own = F.concat(F.slice("many", 1, max_edits + 1), F.slice("few", 1, few + 1))
    index = keyed.select(F.explode(own).alias("key"), F.col("id").alias("a"), F.col("parity").alias("pa"))
    probe = keyed.select(F.explode(F.concat("many", "few")).alias("key"), F.col("id").alias("b"),
                         F.col("parity").alias("pb"))
    crowds = materialize(index.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "lines")
    crowded = materialize(probe.join(crowds, "key").select(F.col("b").alias("id")).distinct(), "lines")
    limits = (F.when(length < min_chars, F.array(F.lit(few)))
              .when(length < min_chars + few, F.array(F.lit(few), F.lit(max_edits)))
              .otherwise(F.array(F.lit(max_edits))))
    in_crowds = None if crowded.isEmpty() else links_in_crowds(
        lines.join(crowded, "id").groupBy("id").agg(F.min("line").alias("line")).withColumn("limits", limits),
        max_edits)

    index = index.join(crowds, "key", "left_anti")
    apart = F.bit_count(F.col("pa").bitwiseXOR(F.col("pb")))
    pairs = materialize(index.join(probe, "key").where((F.col("a") != F.col("b")) & (apart <= 2 * max_edits)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "lines")

    wanted = broadcast_if_small(materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "lines"), BROADCAST_LINES)
    texts = materialize(lines.join(wanted, "id").groupBy("id").agg(F.min("line").alias("line")), "lines")
    shorter = F.least(F.length("x"), F.length("y"))
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b")
            .withColumn("allowed", F.when(shorter < min_chars, few).otherwise(max_edits)))
    # stored by character, so that a comparison does not split its lines at every step
    parts = materialize(differing_parts(both, max_edits), "lines")
    links = parts.where(within_edits(F.col("x"), F.col("y"), max_edits, F.col("allowed"))).select("a", "b")
    return links if in_crowds is None else links.union(in_crowds)


def _repeated(numbered: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS,
              short_chars: int = SHORT_CHARS) -> DataFrame:
    """``row``, ``key`` and the repeated lines of rows of ``row``, ``key``, ``text``."""
    rows = materialize(numbered.select("row", "key", F.transform(
        _lines(F.col("text")), lambda line: F.when(_filled(line), F.xxhash64(line))).alias("ids")), "lines")
    classes = connected_components(similar_lines(lines_of(numbered, "text"), max_edits, min_chars, short_chars))
    lines = rows.select("row", "key", F.posexplode("ids").alias("line_no", "id")).where("id IS NOT NULL")
    places = materialize(lines.join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "row", F.struct(F.col("key").isNull().alias("none"), "key", "row", "line_no").alias("place"),
        F.coalesce("label", "id").alias("class")), "lines")
    first = places.groupBy("class").agg(F.min("place").alias("first"))
    again = ~F.col("place").eqNullSafe(F.col("first"))
    counts = places.join(first, "class").groupBy("row").agg(
        F.count("*").alias("n_lines"), F.count_if(again).alias("n_repeated"),
        F.array_sort(F.collect_list(F.when(again, F.col("place.line_no")))).alias("repeated"))
    return rows.select("row", "key").join(counts, "row", "left").select(
        "row", "key", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """Per row of ``docs``: its lines, how many repeat an earlier one, and their numbers.

    Lines are in one class if they are equal or linked by lines at most
    ``max_edits`` apart; those shorter than ``min_chars`` at most half as many,
    and those shorter than ``short_chars`` only if equal.  The
    first line of a class (by document key, then row, then number) stays; rows
    without a key come last.  Rows are numbered, so those without a key or with
    the same one are told apart.  Blank lines
    and NULL or empty texts count no lines.  Lines are told apart by a 64-bit
    hash.
    """
    found = _repeated(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                                  F.col(text).alias("text")), **limits)
    return found.select(F.col("key").alias(key), "n_lines", "n_repeated", "repeated")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """The documents without their repeated lines; all other columns stay as they were."""
    own = materialize(docs.select(F.monotonically_increasing_id().alias("_id"),
                                  F.struct(*docs.columns).alias("_row")), "lines")
    found = _repeated(own.select(F.col("_id").alias("row"), F.col(f"_row.{key}").alias("key"),
                                 F.col(f"_row.{text}").alias("text")), **limits)
    found = found.where("n_repeated > 0").select(F.col("row").alias("_id"), F.col("repeated").alias("_repeated"))
    kept = F.array_join(F.filter(_lines(F.col(f"_row.{text}")), lambda line, i: ~F.coalesce(
        F.array_contains("_repeated", i), F.lit(False))), "\n")
    return own.join(found, "_id", "left").select(
        *[kept.alias(c) if c == text else F.col(f"_row.{c}") for c in docs.columns])


def repeated_lines_of_tables(spark, tables: str) -> DataFrame:
    """Repeated lines of every document of ``tables``."""
    return repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
