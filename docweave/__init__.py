"""docweave: turn a corpus of technical documents into searchable, analysable Spark tables.

Every job is a plain DataFrame function. Sources read the stored stage tables with declared
schemas, operators transform them, plans chain operators into jobs that also write their
outputs, and streaming keeps stored tables current as new rows arrive.
"""

__version__ = "0.1.0"
