"""Structured Streaming jobs: continuous loads, enrichment and trade aggregates.

Every job reads a landing folder with the file source (declared schema,
``maxFilesPerTrigger`` bounding a micro-batch), keeps its progress and state
in a checkpoint folder, and writes either through the exactly-once file sink
or, for keyed merges, through ``foreachBatch`` into a table versioned by batch
id, so a replayed batch rewrites the same version instead of applying twice.
"""
