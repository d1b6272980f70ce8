"""revlens: business-review analytics on Spark.

Loaders turn raw business, review, user, check-in and tip records into typed
DataFrames; operators are lazy DataFrame-to-DataFrame reports; plans wire
loaders and operators into runnable jobs over a dataset root; streaming holds
the incremental versions of the reports.
"""

__version__ = "0.1.0"
