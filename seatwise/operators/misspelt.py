"""Customers entered more than once with typing errors, which comparing for equality misses.

Two edits spread over name, email and address leave at least one of the three
as it was. So people are only compared if they agree on one of them and on
one more, or on a part of one more that a single edit leaves alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.groups import linked_groups
from seatwise.operators.customers import PERSON, spelled_alike
from seatwise.session import cut_lineage

MAX_EDITS = 2
# People whose texts and agreements one task holds at a time.
PEOPLE_A_TASK = 50_000


def _parts(text: str, width: int) -> Column:
    """Parts of a text, of which one edit leaves at least one as it was: its first and last letters.

    They overlap in short texts, which therefore share a part of their own.
    """
    size = F.length(text)
    ends = F.array(F.concat(F.lit("<"), F.substring(text, 1, width)), F.concat(F.lit(">"), F.substring(text, -width, width)))
    none = F.array().cast("array<string>")
    return F.concat(F.when(size >= 2 * width, ends).otherwise(none), F.when(size <= 2 * width, F.array(F.lit("short"))).otherwise(none))


def _block(kind: int, same: str, text: str, width: int) -> Column:
    return F.transform(_parts(text, width), lambda part: F.xxhash64(F.lit(kind), F.col(same), part))


def _blocks() -> Column:
    """Hashes of all that a person must agree on with another, one of them at least."""
    whole = F.array(F.xxhash64(F.lit(1), "address", "name"), F.xxhash64(F.lit(2), "address", "email"), F.xxhash64(F.lit(3), "name", "email"))
    return F.array_distinct(F.concat(whole, _block(4, "address", "name", 3), _block(5, "email", "address", 8), _block(6, "name", "address", 8)))


def likely_same_customers(customers: DataFrame) -> DataFrame:
    """Customers in groups of two or more: ``cust_id``, ``group_id`` (the smallest id in it), ``group_size``.

    Two are linked if at most ``MAX_EDITS`` letters have to be put in, left
    out or replaced to make their names, emails and addresses the same, apart
    from case and blanks around them. A null counts as an empty text. Rows
    that are spelled alike are compared as one.
    """
    rows = cut_lineage(customers.select("cust_id", *[F.coalesce(spelled_alike(c), F.lit("")).alias(c) for c in PERSON]), "people")
    people = cut_lineage(rows.groupBy(*PERSON).agg(F.min("cust_id").alias("person")), "people")
    # as many parts as there are people for, so that no task holds more of them when the table grows
    parts = max(people.count() // PEOPLE_A_TASK, int(people.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = people.select("person", F.explode(_blocks()).alias("block")).repartition(parts, "block")
    pairs = (placed.withColumnRenamed("person", "a").join(placed.withColumnRenamed("person", "b"), "block")
             .where("a < b").select("a", "b").repartition(parts, "a").distinct())
    for side in "ab":
        texts = people.select(F.col("person").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in PERSON])
        pairs = pairs.repartition(parts, side).join(texts.repartition(parts, side), side)
    edits = [F.levenshtein(f"{c}_a", f"{c}_b", MAX_EDITS) for c in PERSON]
    links = pairs.where((F.least(*edits) >= 0) & (edits[0] + edits[1] + edits[2] <= MAX_EDITS)).select("a", "b")
    grouped = people.join(linked_groups(links).withColumnRenamed("node", "person"), "person", "left")
    grouped = grouped.select(*PERSON, F.coalesce("group_id", "person").alias("group_id"))
    found = rows.repartition(parts, *PERSON).join(grouped.repartition(parts, *PERSON), PERSON)
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return found.join(sizes, "group_id").select("cust_id", "group_id", "group_size")
