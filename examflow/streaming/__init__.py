"""Structured Streaming jobs: incremental refresh, change application, audit,
late-arrival handling and streaming type-2 dimensions.

Every stream is ``readStream`` -> ``foreachBatch``. The callback computes the
next state of the target from its previous state and the micro-batch and
writes it as the version named by the micro-batch id, so a retried
micro-batch rewrites the same version from the same input (at-least-once
delivery, exactly-once effect); the checkpoint holds the source offsets.
"""
