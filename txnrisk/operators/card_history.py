"""What was known about a card at the moment of each of its transactions.

A card's history is a series of events: a transaction happens, an address is
seen for the first time, a transaction becomes more than a day old. Every
feature is a running total of events, so the work grows with the number of
events and not with how many fall into one day. Events of one second are
added up first, and a card's time line is cut into days whose totals are
carried forward. A task therefore never holds more than the seconds of one
day, however busy the card is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.tables import KEY

DAY = 86_400
#: Amounts are added up exactly, to six decimals, so that no order of rows matters.
_AMOUNT = "decimal(38,6)"
_COLUMNS = [KEY, "card1", "TransactionDT", "TransactionAMT", "addr1"]


def one_per_transaction(labelled: DataFrame, arrived: DataFrame) -> DataFrame:
    """The transactions of both tables, each TransactionID once, as the
    labelled table has it if it is in both."""
    both = labelled.select(F.lit(0).alias("_from"), *_COLUMNS).unionByName(arrived.select(F.lit(1).alias("_from"), *_COLUMNS))
    first = both.groupBy(KEY).agg(F.min(F.struct("_from", *_COLUMNS[1:])).alias("_row"))
    return first.select(KEY, *[f"_row.{c}" for c in _COLUMNS[1:]])


def _events(transactions: DataFrame) -> DataFrame:
    """card1, second, and what changes after it: past transactions and
    addresses, those of the last day, and when the last one was."""
    time, none = F.col("TransactionDT"), F.lit(0).cast("long")
    amount = F.coalesce(F.col("TransactionAMT").cast("decimal(24,6)"), F.lit(0)).cast("decimal(24,6)")

    def events(rows: DataFrame, second: object, **changes: object) -> DataFrame:
        kinds = {"past": none, "addresses": none, "day": none, "amount": F.lit(0).cast("decimal(24,6)"), "last": F.lit(None).cast("long")}
        return rows.select("card1", second.alias("second"), *[v.alias(k) for k, v in (kinds | changes).items()])

    one = F.lit(1).cast("long")
    known = transactions.where(F.col("addr1").isNotNull() & ~F.isnan(F.col("addr1").cast("double")))
    first_seen = known.groupBy("card1", "addr1").agg(F.min(time).alias("TransactionDT"))
    every = (
        events(transactions, time, past=one, day=one, amount=amount, last=time)
        .unionAll(events(transactions, time + DAY, day=-one, amount=-amount))
        .unionAll(events(first_seen, time, addresses=one))
    )
    totals = [F.sum(c).alias(c) for c in ("past", "addresses", "day")]
    return every.groupBy("card1", "second").agg(*totals, F.sum("amount").cast(_AMOUNT).alias("amount"), F.max("last").alias("last"))


def card_history(transactions: DataFrame) -> DataFrame:
    """The history of each row of ``transactions`` (TransactionID, card1,
    TransactionDT, TransactionAMT, addr1).

    Returns TransactionID, card1, n_past, n_addresses, days_since_last,
    n_last_day and amount_last_day. The past of a transaction is what its card
    did in earlier seconds, in whatever order rows were delivered; later
    ones never change it. Missing addresses aren't counted, and missing
    amounts count as 0. A row without a card or a time has no past.
    """
    events = _events(transactions).withColumn("_date", F.expr(f"second div {DAY}"))
    sums = ["past", "addresses", "day", "amount"]
    everything = {**{c: F.sum(c) for c in sums}, "last": F.max("last")}
    inside = Window.partitionBy("card1", "_date").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("card1").orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("card1", "_date").agg(*[v.alias(k) for k, v in everything.items()])
    carried = days.select("card1", "_date", *[v.over(earlier).alias(f"_{k}") for k, v in everything.items()])
    running = events.select("card1", "_date", "second", *[v.over(inside).alias(k) for k, v in everything.items()])
    none = F.lit(0)
    known = running.join(carried, ["card1", "_date"]).select(
        "card1",
        F.col("second").alias("TransactionDT"),
        *[(F.coalesce(c, none) + F.coalesce(f"_{c}", none)).alias(c) for c in sums],
        F.greatest("last", "_last").alias("last"),
    )
    found = transactions.select(KEY, "card1", "TransactionDT").join(known, ["card1", "TransactionDT"], "left")
    return found.select(
        KEY,
        "card1",
        F.coalesce("past", none).cast("long").alias("n_past"),
        F.coalesce("addresses", none).cast("long").alias("n_addresses"),
        ((F.col("TransactionDT") - F.col("last")) / DAY).alias("days_since_last"),
        F.coalesce("day", none).cast("long").alias("n_last_day"),
        F.coalesce("amount", none).cast("double").alias("amount_last_day"),
    )
