"""Links among lines a few edits apart where so many are alike that comparing all pairs would not end.

Lines are read like paths in a tree of their characters.  Where paths part,
one branch is the usual one, and only lines that leave it are changed: the
character is dropped, becomes a gap, or gives way to the usual one, which may
also be put before it.  Two lines within n edits thereby become equal in n
such steps, whichever of them is changed.  A line leaves the usual branch about
as often as the logarithm of the number of lines, so the changed copies of all
lines grow little faster than the lines, and no pair is ever compared.

Edits are counted with each copy, and copies that are equal link their lines
if the edits of both and the gaps are few enough.  The copy with the fewest
edits can be linked with every other one that has any link, so it gets all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxlex.operators.partitioning import materialize

GAP = "\n"  # stands in no line


def _steps(copies: DataFrame) -> DataFrame:
    """Every beginning of a copy, from ``start`` characters on, by its hash, and the code of the character after it.

    Codes are one higher than in Unicode, as 0 is the end of the line.
    """
    after = lambda n: F.when(n < F.length("text"), F.ascii(F.substring("text", n + 1, F.lit(1))) + 1).otherwise(0)
    step = lambda n: F.struct(n.alias("place"), F.xxhash64(n, F.substring("text", F.lit(1), n)).alias("begin"),
                              after(n).cast("long").alias("after"))
    return copies.select("copy", F.inline(F.transform(F.sequence("start", F.length("text")), step)))


def _character(code: Column) -> Column:
    """The character of a code as in ``_steps``, or an empty string."""
    return F.when(code > 0, F.decode(F.unhex(F.lpad(F.hex(code - 1), 8, "0")), "UTF-32")).otherwise("")


def _changed(parted: DataFrame) -> DataFrame:
    """Copies changed at ``place``, where ``usual`` is the code of the usual character."""
    parted = parted.withColumn("usual", _character(F.col("usual")))
    place, usual = F.col("place"), F.col("usual")
    before, own = F.substring("text", F.lit(1), place), F.substring("text", place + 1, F.lit(1))
    rest = F.substring("text", place + 2, F.length("text"))
    copy = lambda wanted, more, start, *parts: F.when(wanted, F.struct(
        F.concat(*parts).alias("text"), (F.col("edits") + more).alias("edits"), start.alias("start")))
    copies = F.array(copy(own != "", 1, place, before, rest),
                     copy(own != "", 0, place + 1, before, F.lit(GAP), rest),
                     copy(usual != "", 1, place + 1, before, usual, own, rest),
                     copy((own != "") & (usual != ""), 1, place + 1, before, usual, rest))
    return parted.select("id", "limits", F.inline(F.array_compact(copies)))


def _gaps() -> Column:
    return F.length("text") - F.length(F.replace(F.col("text"), F.lit(GAP), F.lit("")))


def links_in_crowds(lines: DataFrame, max_edits: int) -> DataFrame:
    """Links ``a``, ``b`` that join the same lines as all links between lines close to each other.

    ``lines`` has one row ``id``, ``line``, ``limits`` for each different
    line.  Two lines are close if they are at most n edits apart for an n, up
    to ``max_edits``, that is among the limits of both.
    """
    code = (1 << 21) - 1  # above a character's code, bits of the copy's hash choose the usual branch
    ranked = F.shiftleft("copy", 21).bitwiseOR(F.col("after"))
    copies = lines.select("id", "limits", F.col("line").alias("text"), F.lit(0).alias("edits"), F.lit(0).alias("start"))
    for _ in range(max_edits):
        copies = materialize(copies.withColumn("copy", F.xxhash64("id", "text", "edits", "start"))
                             .dropDuplicates(["copy"]), "crowds")
        unfinished = copies.where(F.col("edits") + _gaps() < F.array_max("limits"))
        steps = _steps(unfinished)
        parting = materialize(
            steps.groupBy("begin").agg(F.min(ranked).bitwiseAND(F.lit(code)).alias("usual"),
                                       F.min("after").alias("least"), F.max("after").alias("most"))
            .where("least < most").select("begin", "usual"), "crowds")
        parted = steps.join(parting, "begin").where("after <> usual").select("copy", "place", "usual")
        copies = copies.drop("copy").union(_changed(unfinished.join(parted, "copy")))
    spent = F.col("edits") + F.col("gaps")
    ready = materialize(
        copies.select("id", F.explode("limits").alias("limit"), F.xxhash64("text").alias("text"), "edits",
                      _gaps().alias("gaps")).where(spent <= F.col("limit")), "crowds")
    hubs = ready.groupBy("limit", "text").agg(
        F.min(F.struct("edits", "id")).alias("hub"), F.min("id").alias("least"), F.max("id").alias("most")).where(
        "least < most").select("limit", "text", "hub")
    return materialize(ready.join(hubs, ["limit", "text"]).where(
        (F.col("id") != F.col("hub.id")) & (spent + F.col("hub.edits") <= F.col("limit"))).select(
        F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct(), "crowds")
