"""erpflow: Spark jobs for ERP data integration and reconciliation.

The package keeps keyed mirrors of a legacy ERP in step with a cloud ERP,
turns SOAP/REST replies into rows, migrates master data under rules, and
produces inventory valuation, stock-card and ledger reconciliation reports.
Every job is a DataFrame -> DataFrame function, so Catalyst plans the work
and the same code runs on a laptop or a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
