"""Inputs and outputs: table schemas, the transaction topic, text lines, JDBC, and versioned keyed tables."""
