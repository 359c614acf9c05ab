"""Incremental jobs on Structured Streaming file sources.

Each job reads newly landed files with a file stream source, processes every
micro-batch in ``foreachBatch`` and keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off.  Sinks are written so that a
micro-batch replayed after a failure changes nothing: outputs are keyed by
batch id and overwritten, or appended only after an anti join against what is
already there.  ``run_available`` processes everything that has arrived and
returns, which is how scheduled (daily) runs drive them.
"""
