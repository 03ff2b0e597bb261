"""Structured Streaming versions of the crawl jobs.

Captures arrive as files; each job reads its table as a file stream with the declared
schema, keeps progress (and, where it aggregates, state) in a checkpoint folder and
merges every micro-batch into a snapshot table keyed by the job's key.  A micro-batch
is committed as snapshot version ``batch_id + 1``; a replayed batch finds its version
already written and changes nothing, so a restart never emits a row twice.
"""
