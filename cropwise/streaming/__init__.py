"""Structured Streaming jobs: CSV ingestion, running totals, running top ten, report requests.

Each job writes its micro-batches with ``foreachBatch`` into epoch folders
named by batch id. A folder is written once, through a staging folder and a
rename. A batch replayed after a restart finds its folder complete and
skips it, so every row counts once, while the stream checkpoint keeps the
source progress.
"""
