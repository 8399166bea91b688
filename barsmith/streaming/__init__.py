"""Structured Streaming forms of the incremental load, staging and the daily fact.

Each stream writes through ``foreachBatch`` into tables whose writes can be repeated:
a restarted query, which runs its last micro-batch again, neither loses nor doubles
output.
"""
