"""Runnable jobs: each takes a session and a dataset root and returns a DataFrame.

A dataset root holds one raw table per name (business, review, reviewer,
checkin, tip, lexicon, stopword) as <root>/<name>.parquet, or .json with
fmt='json'.
"""
