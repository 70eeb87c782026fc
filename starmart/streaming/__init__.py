"""Incremental versions of the loads and reports (Structured Streaming).

Every job reads its raw tables as streams of appended files, keeps its
progress in a checkpoint under the warehouse root, and survives restarts
without losing or repeating rows.
"""
