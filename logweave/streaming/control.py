"""Starting, supervising and restarting streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


def run_with_restart(
    start: Callable[[], StreamingQuery],
    max_restarts: int = 3,
    backoff_seconds: float = 1.0,
    max_backoff_seconds: float = 60.0,
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Run a streaming query, restarting it from its checkpoint after failures.

    ``start`` must build and start the query with the same checkpoint folder
    each time, so a restart resumes where the failed run stopped. A clean stop
    (the query ends without error) is not restarted. Waits double after each
    failure, up to ``max_backoff_seconds``; after ``max_restarts`` restarts the
    last error is raised. Returns the number of restarts made.
    """
    restarts = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return restarts
        except StreamingQueryException as error:
            if restarts >= max_restarts:
                raise
            wait = min(backoff_seconds * (2 ** restarts), max_backoff_seconds)
            log.warning("streaming query failed (%s); restart %d in %.1fs", error, restarts + 1, wait)
            restarts += 1
            sleep(wait)
