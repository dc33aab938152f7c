"""Structured Streaming jobs over the pass topic.

Every job reads the topic (Kafka, or topic records landed as Parquet files),
decodes it with the same code as the batch jobs, and writes each
micro-batch through ``foreachBatch`` into keyed tables that are idempotent
per batch id (see ``roadwatch.operators.store``).  With a checkpoint
location per query, a restart resumes from the last committed batch and a
replayed batch changes nothing.
"""
