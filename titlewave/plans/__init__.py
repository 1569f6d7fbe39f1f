"""Jobs over a folder of tables: each composes sources and operators and writes its outputs.

Every job takes the Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that produce
tables (a next catalog, a next state, an outbox, a ledger) write them to a
new run folder under the session's work root, or to ``out`` when given.
"""
