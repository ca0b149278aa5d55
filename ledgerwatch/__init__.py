"""ledgerwatch: a daily card-bank warehouse load and fraud report on Spark.

Deliveries (transaction, terminal and passport-blacklist files) and full
pulls of the bank's card, account and client tables are loaded into an
insert-only fact store and four type-2 histories; four fraud rules then
produce a report that accumulates by report date.  Every operator takes
and returns DataFrames and leaves the physical plan to Catalyst and AQE.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
