"""Mixing sources to target weights.

A low-discrepancy schedule says which source each training slot draws from:
the multiples of the golden ratio, taken modulo 1, fall into the sources'
cumulative weights. They fill every interval almost evenly at any length, so
the mix is right not only overall but in every stretch of the schedule. The
n-th slot of a source takes the n-th block of that source's shuffled
documents; all blocks of a source hold the same number of words. When a
source runs out, its documents start again, up to ``passes`` times.

Everything is DataFrame work. A source of any size is cut into hash buckets
and blocks, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import shuffled_bucket, staged, with_any_columns, with_totals_before, word_count

GOLDEN = 0.6180339887498949
#: Parts of the unit interval through which slots find their source.
CELLS = 4096
#: Slots that are ranked in one task.
SLOT_RUN = 16_384


def source_targets(sized: DataFrame, weights: tuple[int, ...], passes: int) -> DataFrame:
    """One row per source: its number in code-point order (null last), its
    size, and how many words the mix should take from it.

    The sources share the size of all documents by weight, but no source
    gives more than ``passes`` times its own size; what is too much goes to
    the others by weight. With the sources ordered by size per weight, the
    full ones come first, and one running total gives the common level.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("_cap_per_weight", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name).cast("long") - 1)
        .withColumn("_weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * passes)
        .withColumn("_cap_per_weight", F.col("_cap") / F.col("_weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    return (
        sources.withColumn("_level", left / weight_left)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("_weight")))
        .withColumn("take", F.round("target").cast("long"))
        .select("source", "source_no", "source_size", "target", "take")
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slots`` rows (slot, source_no, turn): the source that each slot
    draws from and how many of that source's slots come before it.

    A source too small for the schedule to meet gets one slot at the end.
    """
    spark = targets.sparkSession
    upto = Window.orderBy("source_no")
    ranges = (
        targets.where("take > 0")
        .withColumn("_all", F.sum("take").over(Window.partitionBy()))
        .withColumn("high", F.sum("take").over(upto) / F.col("_all"))
        .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
        .select("source_no", "low", "high")
    )
    cells = ranges.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))
    )
    step = (F.col("id") + 1) * F.lit(GOLDEN)
    points = spark.range(slots).select(F.col("id").alias("slot"), (step - F.floor(step)).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where("point >= low AND point < high")
        .select("slot", "source_no")
    )
    missed = ranges.join(drawn.select("source_no").distinct(), "source_no", "left_anti").select(
        (F.col("source_no") + slots).alias("slot"), "source_no"
    )
    runs = drawn.unionByName(missed).withColumn("_run", F.expr(f"slot div {SLOT_RUN}"))
    return with_totals_before(runs, "source_no", "_run", ["slot"]).select(
        "slot", "source_no", F.col("rows_before").alias("turn")
    )


def mix_documents(
    documents: DataFrame,
    size: Column | None = None,
    weights: tuple[int, ...] = (5, 2, 1),
    passes: int = 3,
    block_words: int = 1024,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``documents`` (doc_id, source, text) by weight.

    Sources in code-point order, null last, get ``weights`` in turn. Returns

    * the documents' places: doc_id, source, source_size, target, size and
      ``place``, the words of the source before the document (null for one
      without words), which tells repeated rows apart;
    * the mix: slot, source_no, place, doc_id, pass, first_word and n_words,
      the words that a slot takes from a document. A document at the end of
      a block goes on in the source's next one.

    ``size`` defaults to the number of words. A null text has size 0 and is
    never taken. The words taken from a source are its target, rounded. An
    empty table gives two empty ones. Columns other than the three named
    are not read.
    """
    size = word_count(F.col("text")) if size is None else size
    sized = staged(documents.select("doc_id", "source", size.cast("long").alias("size")), "sizes")
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = staged(source_targets(sized, weights, passes), "targets")

    shuffled = (
        sized.join(targets.withColumnRenamed("source", "_source"), F.expr("source <=> _source"))
        .drop("_source")
        .withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("_bucket", shuffled_bucket(F.col("_hash"), rows))
    )
    ordered = with_totals_before(shuffled, "source_no", "_bucket", ["_hash", "doc_id", "size"], "size")
    places = staged(
        ordered.withColumn("place", F.when(F.col("size") > 0, F.col("weight_before"))).select(
            "doc_id", "source", "source_no", "source_size", "target", "take", "size", "place"
        ),
        "places",
    )

    slots = schedule(targets, -(-words // block_words))
    blocks = (
        slots.groupBy("source_no")
        .agg(F.count("*").alias("_slots"))
        .join(targets, "source_no")
        .select("source_no", F.expr("(take + _slots - 1) div _slots").alias("block"))
    )
    begin = F.col("pass") * F.col("source_size") + F.col("place")
    pieces = (
        places.where("size > 0 AND take > 0")
        .join(blocks, "source_no")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .withColumn("_from", begin)
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("take")))
        .where("_from < _to")
        .withColumn("turn", F.explode(F.expr("sequence(_from div block, (_to - 1) div block)")))
        .withColumn("_first", F.greatest("_from", F.expr("turn * block")))
        .withColumn("n_words", F.least("_to", F.expr("(turn + 1) * block")) - F.col("_first"))
        .withColumn("first_word", F.col("_first") - F.col("_from"))
    )
    mix = pieces.join(slots, ["source_no", "turn"]).select(
        "slot", "source_no", "place", "doc_id", "pass", "first_word", "n_words"
    )
    return places, mix


def words_taken(places: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents' places with ``taken``, the words the mix takes from
    each, repeats counted, and the slots of the schedule that take them:
    ``first_slot`` and ``n_slots``."""
    slots = [F.min("slot").alias("first_slot"), F.count_distinct("slot").alias("n_slots")]
    taken = mix.groupBy("source_no", "place").agg(F.sum("n_words").alias("taken"), *slots)
    return places.join(taken, ["source_no", "place"], "left").fillna(0, ["taken", "n_slots"])


def mixed_texts(documents: DataFrame, **settings: object) -> DataFrame:
    """The documents as the mix holds them: one row for each pass in which a
    document is taken, with its own columns. Where a source's target ends
    inside a document, its text ends there too, and ``n_chars``, if there is
    such a column, says the new length. Documents that are not taken, such as
    those without words, go. ``settings`` are those of ``mix_documents``. Extra
    columns are kept, whatever their names."""
    used = ("doc_id", "source", "text", "n_chars")
    return with_any_columns(documents, used, lambda own: _taken_texts(own, settings))


def _taken_texts(documents: DataFrame, settings: dict[str, object]) -> DataFrame:
    places, mix = mix_documents(documents, **settings)
    row = Window.partitionBy("doc_id", "_size")
    taken = (
        mix.groupBy("source_no", "place", "pass")
        .agg(F.sum("n_words").alias("_words"))
        .join(
            places.where("place IS NOT NULL")
            .withColumnRenamed("size", "_size")
            .withColumn("_row", F.row_number().over(row.orderBy("place")))
            .select("source_no", "place", F.col("doc_id").alias("_doc_id"), F.col("_size").alias("_taken_size"), F.col("_row").alias("_taken_row")),
            ["source_no", "place"],
        )
        .select("_doc_id", "_taken_size", "_taken_row", "_words")
    )
    numbered = documents.withColumn("_size", word_count(F.col("text"))).withColumn("_row", F.row_number().over(row.orderBy("source", "text")))
    found = numbered.join(taken, F.expr("doc_id <=> _doc_id AND _size = _taken_size AND _row = _taken_row"))
    # Each piece is a word with the white space before it.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    begun = F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), "")
    changed = {"text": F.when(F.col("_words") < F.col("_size"), begun).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("_words") < F.col("_size"), F.length(begun).cast(kind)).otherwise(F.col("n_chars"))
    return found.withColumns(changed).select(*documents.columns)
