"""Quality rules for documents, kept as a table of thresholds.

``RULES`` names a measure of the text and the range in which a document
passes. The table is compiled into one Spark projection: the measures are
Spark expressions over the text, so no user function runs and a rule is
changed by editing a row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import WORD

#: Frequent function words of English, Spanish, French and German.
STOP_WORDS = """
    a about all an and are as at be been but by can for from had has have he her his i if in is it its more no not
    of on one or she so that the their there they this to was we were what when which who will with would you
    al como con de del el en es ha la las lo los más me mi muy o para pero por que se si sin su un una y
    au aux avec ce cette dans des du elle est et il je le les leur mais nous ou par pas plus pour qui sa ses son sur une vous
    aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht noch
    sich sie sind über um und von vor war wie wir zu zum zur
""".split()

SYMBOLS = r"[#*$%&|<>]"


class Rule(NamedTuple):
    """A document passes if ``low <= part / whole <= high``; a rule whose
    whole is 0 is passed."""

    name: str
    part: str
    whole: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """The table as one boolean expression over the measures."""
    passed = F.lit(True)
    for rule in rules:
        part, whole = F.col(rule.part), F.col(rule.whole)
        if rule.low is not None:
            passed &= part >= whole * F.lit(float(rule.low))
        if rule.high is not None:
            passed &= part <= whole * F.lit(float(rule.high))
    return passed


def _repeated_words(grams: Column) -> Column:
    """Of an array of (hash, position), sorted: how many words lie in a
    three-word window whose hash occurs twice or more."""

    def repeated(gram: Column, i: Column) -> Column:
        before, after = F.get(grams, i - 1)["hash"], F.get(grams, i + 1)["hash"]
        return F.coalesce(gram["hash"] == before, F.lit(False)) | F.coalesce(gram["hash"] == after, F.lit(False))

    starts = F.sort_array(F.transform(F.filter(grams, repeated), lambda gram: gram["at"]))
    # A window adds as many words as it starts after the one before it, three at most.
    added = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct(
            (acc["words"] + F.least(F.lit(3), at - acc["last"])).alias("words"), at.alias("last")
        ),
        lambda acc: acc["words"],
    )
    return added


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules can name: n_words, word_chars (code points
    in words), n_symbols, n_stop_words, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one) and n_repeat_words (words in
    three-word windows that occur twice or more, the first included).

    Null counts as no text. The table's own columns of these names, if any,
    are replaced. Whole texts are measured; the cost of a text grows with its
    length times the logarithm of its length.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    words = F.col("_words")
    shifted = [F.slice(words, F.lit(i), F.greatest(F.size(words) - 2, F.lit(0))) for i in (1, 2, 3)]
    split = documents.withColumns({"_words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), "_lines": lines})
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda word: word.isin(_stop_forms()))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_grams": F.sort_array(
                F.transform(
                    F.arrays_zip(*[c.alias(f"w{i}") for i, c in enumerate(shifted)]),
                    lambda w, i: F.struct(F.xxhash64(w["w0"], w["w1"], w["w2"]).alias("hash"), i.alias("at")),
                )
            ),
        }
    )
    return counted.withColumn("n_repeat_words", _repeated_words(F.col("_grams")).cast("long")).drop(
        "_words", "_lines", "_grams"
    )


def _stop_forms() -> list[str]:
    return sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})


def judge(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 50, most_repeated: float = 0.5
) -> DataFrame:
    """Add the measures, ``base_failed`` (fewer than ``least_words`` words, or
    more than ``most_repeated`` of them in repeated windows) and ``kept``:
    whether the document passes that and every rule."""
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(most_repeated))
    return measure(documents).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compile_rules(rules))
