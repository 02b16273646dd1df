"""ledgerlens: audit and repair of trade-in over-allowance accounts on invoice lines, on Spark.

An equipment dealer sells a unit and takes another in trade. The trade-in line carries an
over-allowance ledger account that must follow from the unit sold in the same invoice segment.
This package finds the miscoded lines, repairs the ones on open invoices, routes every finding
to the responsible auditor and renders prioritised HTML digests into an outbox table. Every step
is a DataFrame transformation, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
