"""seatwise: Spark jobs for running a training-course business.

From tables of staff, rooms, course offerings and their sessions, customers,
cards, prepaid packages, bookings and cancellations, seatwise computes seat,
room and instructor availability, payroll, refunds, recommendations and
management reports; audits the data against the business rules; and applies
bulk change requests. Everything is expressed as DataFrame / Spark SQL plans so
that Catalyst and the cluster do the heavy lifting.
"""

from seatwise.sources.tables import Tables

__all__ = ["Tables"]
