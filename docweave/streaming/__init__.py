"""Structured Streaming jobs that keep stored tables current as rows arrive.

Sources are file streams over a landing folder read with declared schemas. Sinks use
`foreachBatch` with idempotent writes: appends go to a folder named by the batch id (a replayed
batch overwrites its own folder), and upserts merge into the next snapshot of a stage table
(merging the same rows twice yields the same table). Offsets live in a checkpoint under the
shared folder, so a stopped job resumes with only the files it has not yet seen.
"""
