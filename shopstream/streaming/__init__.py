"""Structured Streaming jobs. Each reuses the batch operators inside
``foreachBatch`` or a stateful operator, writes per micro-batch folders or
table versions named by batch id (a replayed batch rewrites the same output),
and keeps its progress and state in a checkpoint folder, so a restarted query
resumes where the last committed batch ended."""
