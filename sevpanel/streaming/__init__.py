"""Structured Streaming jobs that keep panel tables current.

Each job reads a folder of Parquet files as a stream with a declared schema,
handles every micro-batch in ``foreachBatch`` and saves its progress in a
checkpoint folder, so a stopped job resumes where it left off. The handlers
are idempotent: a micro-batch that is replayed after a failure finds its rows
already stored and changes nothing.

Tables are partitioned by year, and each micro-batch rewrites only the years
it touches (dynamic partition overwrite), so the cost of a batch follows the
batch, not the size of the table.
"""
