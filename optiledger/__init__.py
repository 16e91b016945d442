"""optiledger: the back-office data work of an optical retail chain, as Spark jobs.

Subpackages: ``sources`` (typed reads, snapshots, shared storage),
``functions`` (column expressions, report dates), ``operators`` (ordered
admission, ids, distributed positions), ``plans`` (reports, ledger,
catalog, people, writes, deletes, audits and their jobs) and ``streaming``
(continuous admission and daily totals).
"""
