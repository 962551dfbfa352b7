"""Streaming jobs that incrementally update stored tables as files arrive.

Late data must never be dropped, so a watermark could never evict entries from Spark's state store. Running totals
are therefore kept in the stored table itself, and each micro-batch is merged into the affected rows.
"""
