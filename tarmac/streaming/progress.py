"""Progress of a whole streaming run."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

POLL_SECONDS = 0.2


def all_progress(query: StreamingQuery) -> list:
    """Wait for the query to end and return the progress of every micro-batch.

    Spark keeps the latest entries only, so they are gathered while the query runs.
    """
    seen = {}
    while True:
        ended = query.awaitTermination(POLL_SECONDS)
        seen.update((p.batchId, p) for p in query.recentProgress)
        if ended:
            return [seen[k] for k in sorted(seen)]
