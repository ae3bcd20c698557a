"""Structured Streaming jobs that keep tables up to date as rows and files arrive.

Results match the batch jobs over the rows read so far, regardless of arrival order. A duplicate
order can arrive at any time, so there is no watermark and no data is dropped as late.
"""
