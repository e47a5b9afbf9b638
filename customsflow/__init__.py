"""customsflow: Spark-native reporting for customs brokerage data.

The package turns a broker's shipment view and its side tables (entry goods,
goods catalog and rules, third-party costs, broker invoices and their tax
stamps, port-portal costs, receivables, decoded declaration documents, weekly
tracking workbooks and a run ledger) into lead-time, layout, ledger,
receivables and KPI tables.  Every job is a lazy DataFrame plan; business
rules are data, compiled into column expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
