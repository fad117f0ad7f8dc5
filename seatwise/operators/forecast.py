"""How many students open offerings will have when registration closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.functions.policy import DEFAULT_AS_OF
from seatwise.operators.ledger import OFFERING_KEY, booking_ledger
from seatwise.session import cut_lineage
from seatwise.sources.tables import Tables

# The time from launch to deadline is cut into this many steps.
STEPS = 100


def _steps_left(day: Column) -> Column:
    """How many steps of the registration period are left on ``day``; all before the launch."""
    left = F.datediff("registration_deadline", day) * STEPS
    period = F.greatest(F.datediff("registration_deadline", "launch_date"), F.lit(1))
    return F.least(F.floor(left / period), F.lit(STEPS)).cast("int")


def forecast_enrolment(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected enrolment at the deadline of every offering still open.

    Closed offerings show which part of their seats fills, and when between
    launch and deadline. An open offering keeps the students it has and gains
    what the closed ones gained from the same point on, per seat, scaled by
    how it has sold so far against them. Nothing dated after ``as_of`` counts.
    With no closed offering to learn from, the forecast is the present number.
    """
    today = F.lit(as_date(as_of))
    offerings = (t.offerings.groupBy(*OFFERING_KEY)
                 .agg(F.min(F.struct("registration_deadline", "seating_capacity")).alias("o"))
                 .select(*OFFERING_KEY, "o.*"))
    closed = F.col("registration_deadline") < today
    # one row per offering and step, read three times below
    booked = cut_lineage(
        booking_ledger(t).where(F.col("date") <= today).join(offerings, OFFERING_KEY)
        .where(~closed | (F.col("date") <= F.col("registration_deadline")))
        .groupBy(*OFFERING_KEY, closed.alias("closed"), _steps_left(F.col("date")).alias("step"))
        .agg(F.sum("delta").alias("students")), "enrolment_steps")

    seats = offerings.where(closed).agg(F.sum("seating_capacity").alias("seats"))
    by_step = booked.where("closed").groupBy("step").agg(F.sum("students").alias("students"))
    later = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    # a window over the fixed number of steps: students gained after each, per seat
    curve = (t.spark.range(STEPS + 1).select(F.col("id").cast("int").alias("step"))
             .join(by_step, "step", "left").na.fill(0)
             .withColumn("gain", F.coalesce(F.sum("students").over(later), F.lit(0)))
             .crossJoin(F.broadcast(seats))
             .select("step", F.try_divide("gain", "seats").alias("gain")))
    fill = (by_step.agg(F.sum("students").alias("students")).crossJoin(F.broadcast(seats))
            .select(F.try_divide("students", "seats").alias("fill")))

    now = booked.where("not closed").groupBy(*OFFERING_KEY).agg(F.sum("students").alias("enrolled_now"))
    usual = F.col("fill") * F.col("seating_capacity")
    rest = F.col("gain") * F.col("seating_capacity")
    pace = F.try_divide(F.col("enrolled_now") + usual, usual - rest + usual)
    expected = F.col("enrolled_now") + F.coalesce(rest * F.greatest(pace, F.lit(0)), F.lit(0))
    return (offerings.where(~closed).withColumn("step", _steps_left(today))
            .join(now, OFFERING_KEY, "left").na.fill(0, ["enrolled_now"])
            .join(curve, "step").crossJoin(F.broadcast(fill))
            .select(*OFFERING_KEY, "enrolled_now", F.greatest(expected, F.lit(0)).cast("double").alias("forecast")))
