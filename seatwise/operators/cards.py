"""Who owns which card, and which card a customer pays with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.functions.policy import DEFAULT_AS_OF
from seatwise.sources.tables import Tables


def customer_cards(t: Tables) -> DataFrame:
    """Every card each known customer has owned, expired ones included."""
    return (t.credit_cards.where(F.col("cust_id").isNotNull())
            .join(t.customers.select("cust_id"), "cust_id", "left_semi")
            .select("cust_id", F.col("number").alias("card_number")))


def _newest(cards: DataFrame) -> DataFrame:
    # Latest from_date wins, then the greater number; an aggregate rather than
    # a window, so a customer with many cards is reduced map-side.
    return (cards.groupBy("cust_id")
            .agg(F.max_by("number", F.struct("from_date", "number")).alias("card_number")))


def current_card(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer's newest card that has not expired on ``as_of``."""
    cards = t.credit_cards.where(F.col("cust_id").isNotNull()
                                 & (F.col("expiry_date") >= F.lit(as_date(as_of))))
    return _newest(cards)


def newest_card(t: Tables) -> DataFrame:
    """Each customer's newest card, expired or not, with its expiry date."""
    cards = t.credit_cards.where(F.col("cust_id").isNotNull())
    return (cards.groupBy("cust_id")
            .agg(F.max_by(F.struct(F.col("number").alias("card_number"), "expiry_date"),
                          F.struct("from_date", "number")).alias("c"))
            .select("cust_id", "c.card_number", "c.expiry_date"))
