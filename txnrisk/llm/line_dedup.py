"""Removing lines that repeat an earlier line, exactly or but for one edit.

Two strings are at most one edit apart exactly if deleting at most one
character from each can make them equal. So every line emits the hashes of
its variants with one character deleted, and of itself, and lines meet where
a variant is the same. Only the earliest line of a meeting matters, so the
work follows the number of variants, not of pairs.

Two steps keep that number small without losing a match. Equal lines are
first reduced to one. And as one edit leaves either the first or the second
half of a line as it was, only lines that share a half with another line
emit variants at all.

The steps are DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import WORD, discard, staged, with_any_columns

#: Characters of a line that vary in one hashed piece. A variant's hash is made
#: of those of the text before, in and after the piece, so that a very long
#: line isn't hashed whole once for each of its characters.
PIECE = 256

#: Parts of all hashes by which lines are sifted before they are shuffled.
PARTS = 1 << 20

_HERE = ["doc_id", "version", "line_no"]


def _lines(documents: DataFrame) -> DataFrame:
    """The lines that aren't blank, trimmed, with their place. ``version`` tells
    apart rows that have a doc_id in common but not the text."""
    lines = documents.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.posexplode(F.split("text", "\n", -1)).alias("line_no", "_raw"),
    )
    return (
        lines.withColumn("line", F.btrim("_raw", F.lit(" \t\n\x0b\f\r")))
        .drop("_raw")
        .withColumn("n", F.length("line"))
        .where(F.col("n") > 0)
    )


def _half_keys(line: Column, n: Column) -> Column:
    """Hashes that two lines one edit apart have in common: the first or the
    second half, as the shorter of the two lines is halved."""

    def halves(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [
            F.xxhash64(length, F.lit("first"), F.substr(line, F.lit(1), half)),
            F.xxhash64(length, F.lit("second"), F.substr(line, n - (length - half) + 1)),
        ]

    return F.array(*halves(n), *halves(n - 1))


def _variants(texts: DataFrame) -> DataFrame:
    """The hashes of each line (``whole``) and of the line without one
    character, with the place of that character (``spot``)."""
    at, size, spot = F.col("piece") * PIECE, F.lit(PIECE), F.col("spot")
    pieces = (
        texts.withColumn("piece", F.explode(F.expr(f"sequence(0, n div {PIECE})")))
        .withColumn("before", F.xxhash64("piece", F.substr("line", F.lit(1), at)))
        .withColumn("same", F.xxhash64(F.xxhash64("before", F.substr("line", at + size + 1)), F.substr("line", at + 1, size)))
        .withColumn("after", F.xxhash64("before", F.substr("line", at + size + 2)))
        .withColumn("longer", F.substr("line", at + 1, size + 1))
        .withColumn("spot", F.explode(F.sequence(F.lit(0), F.least(size, F.col("n") - at))))
    )
    shorter = F.concat(F.substr("longer", F.lit(1), spot - 1), F.substr("longer", spot + 1))
    return pieces.select(
        "first",
        (spot == 0).alias("whole"),
        (at + spot).alias("spot"),
        F.when(spot == 0, F.col("same")).otherwise(F.xxhash64("after", shorter)).alias("variant"),
    )


def _near(texts: DataFrame) -> DataFrame:
    """For each distinct line the earliest other one that is one edit away.

    Lines that lack different characters at the same spot differ by a
    replacement; a line that is another's variant differs by a deletion. In
    both cases the earliest partner is a minimum over the variant's rows.
    """
    same_variant = Window.partitionBy("variant")
    same_spot = Window.partitionBy("variant", "spot")
    partner = F.when(F.col("whole"), F.min("first").over(same_variant)).otherwise(
        F.least(
            F.min(F.when(~F.col("whole"), F.col("first"))).over(same_spot),
            F.min(F.when(F.col("whole"), F.col("first"))).over(same_variant),
        )
    )
    pairs = _variants(texts).withColumn("near", partner).where("near < first").select("first", "near").distinct()
    return (
        pairs.join(texts.select("first", "line"), "first")
        .join(texts.select(F.col("first").alias("near"), F.col("line").alias("_near_line")), "near")
        .where(F.levenshtein("line", "_near_line", 1) == 1)
        .groupBy("first")
        .agg(F.min("near").alias("near"))
    )


def repeated_lines(documents: DataFrame, least_chars: int = 20) -> DataFrame:
    """The lines of ``documents`` (doc_id, text) that repeat an earlier one.

    One row per such line: doc_id, version, line_no (from 0), edits (0 or 1),
    earlier_doc_id and earlier_line_no. Earlier means a smaller doc_id, then
    a smaller line number; a null doc_id comes first. White space around a
    line doesn't count. An equal earlier line is named before one that is an
    edit away, and of several the earliest.

    Lines of fewer than ``least_chars`` characters repeat only equal lines, as
    one edit makes another word of a "Yes.". Blank lines are never repeats.
    Null and empty texts have no lines to compare. Rows equal in
    doc_id and text are one document. An empty table gives an empty result.
    """
    lines = _lines(documents)
    long_enough = F.col("n") >= least_chars
    hashed = staged(
        lines.select(*_HERE, F.xxhash64("line").alias("hash"), F.when(long_enough, _half_keys(F.col("line"), F.col("n"))).alias("keys")),
        "lines",
    )
    here = F.struct(*_HERE)
    distinct = staged(hashed.groupBy("hash").agg(F.min(here).alias("first"), F.max(here).alias("last")), "distinct")

    keyed = hashed.select("hash", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("hash").alias("_a"), F.max("hash").alias("_b")).where("_a <> _b")
    alike = keyed.join(shared, "key").select("hash").distinct()
    wanted = staged(distinct.join(alike, "hash").select("first.*", "hash"), "wanted")
    # Few lines are wanted. A table of at most PARTS numbers lets them through
    # before the texts of lines are shuffled.
    part = F.pmod("hash", F.lit(PARTS)).alias("part")
    parts = F.broadcast(wanted.select(part).distinct())
    sifted = lines.withColumn("hash", F.xxhash64("line")).withColumn("part", part).join(parts, "part", "left_semi")
    texts = staged(
        sifted.join(wanted.drop("hash"), _HERE).select(here.alias("first"), "line", "n").distinct(), "texts"
    )
    discard(wanted)

    found = distinct.join(_near(texts), "first", "left").where("first < last OR near IS NOT NULL")
    copy = here != F.col("first")
    earlier = F.when(copy, F.col("first")).otherwise(F.col("near"))
    return (
        hashed.select(*_HERE, "hash")
        .join(found, "hash")
        .withColumn("_earlier", earlier)
        .where("_earlier IS NOT NULL")
        .select(
            *_HERE,
            F.when(copy, 0).otherwise(1).alias("edits"),
            F.col("_earlier.doc_id").alias("earlier_doc_id"),
            F.col("_earlier.line_no").alias("earlier_line_no"),
        )
    )


def drop_repeated_lines(documents: DataFrame, least_chars: int = 20) -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` finds.

    The other lines stay as they were. A document none of whose words is left
    goes; one that never had any stays. ``n_chars``, if there is such a
    column, says the new length of a changed text. Extra columns are kept,
    whatever their names.
    """
    return with_any_columns(documents, ("doc_id", "text", "n_chars"), lambda own: _without_lines(own, least_chars))


def _without_lines(documents: DataFrame, least_chars: int) -> DataFrame:
    removed = (
        repeated_lines(documents, least_chars)
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"))
        .agg(F.sort_array(F.collect_set("line_no")).alias("_removed"))
    )
    marked = documents.join(removed, F.expr("doc_id <=> _doc_id AND xxhash64(text) = _version"), "left")
    # What lies between one removed line and the next.
    ends = F.concat(F.array(F.lit(-1)), F.col("_removed"), F.array(F.size("_lines")))
    between = F.transform(
        F.arrays_zip(F.slice("_ends", F.lit(1), F.size("_ends") - 1).alias("a"), F.slice("_ends", F.lit(2), F.size("_ends") - 1).alias("b")),
        lambda gap: F.slice("_lines", gap["a"] + 2, gap["b"] - gap["a"] - 1),
    )
    changed = F.col("_removed").isNotNull()
    rest = (
        marked.withColumn("_lines", F.when(changed, F.split("text", "\n", -1)))
        .withColumn("_ends", ends)
        .withColumn("_rest", F.array_join(F.flatten(between), "\n"))
        .where(~changed | F.col("_rest").rlike(WORD))
    )
    values = {"text": F.when(changed, F.col("_rest")).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        values["n_chars"] = F.when(changed, F.length("_rest").cast(kind)).otherwise(F.col("n_chars"))
    return rest.withColumns(values).select(*documents.columns)
