"""Named jobs. Each takes a session and the folder holding the input tables
(``event_messages.parquet``, ``txn_context.parquet``, ...) and returns a DataFrame."""
