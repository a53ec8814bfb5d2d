"""Publish a stream of messages to a topic."""

from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybrook.sources.topics import Topic
from tallybrook.streaming.runner import start_stream


def start_publisher(
    messages_df: DataFrame, topic: Topic, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume publishing the stream ``messages_df``, with the checkpoint in ``folder``.

    Each delivery ID combines the batch ID with the query ID, which is stable for the lifetime of
    the checkpoint. This lets the topic distinguish a replayed batch from a new one, and from
    another publisher's batches.
    """
    topic.create()
    query_id: Future[str] = Future()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        topic.publish(batch_df, delivery=f"{query_id.result()}-{batch_id}")

    query = start_stream(
        messages_df.writeStream.foreachBatch(publish_batch), folder, every
    )
    query_id.set_result(query.id)
    return query
