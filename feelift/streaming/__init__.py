"""Live tables maintained with Structured Streaming.

By default no job uses a watermark, so late data is never dropped. Last prices and device activity are streaming
aggregations held in Spark's state store, and orders are matched to quotes with a stream-stream join.
The other jobs persist their state in tables: each micro-batch only appends to them, and shuffles
only the stored rows that share a key with the batch.

Each job returns its running query. By default the query processes all available data and then stops; with
``every="1 minute"`` it keeps running at that interval. Restarted on the same store, it resumes from its checkpoint.
"""
