"""tessera: DataFrame-in, DataFrame-out data jobs on Spark SQL and Structured Streaming.

Subpackages:

* ``sources``   - reading and writing tables, files, keyed entity stores and message logs.
* ``functions`` - column-level helpers (tokenizers, Java-style regex and split, JSON, retyping).
* ``operators`` - reusable keyed aggregations, joins, event-time windows, sampling, top-k.
* ``plans``     - ready-made batch jobs (word count, TF-IDF, game scores, traffic, weather ...).
* ``streaming`` - Structured Streaming jobs: panes, per-key state, timers, idempotent sinks.
"""

from tessera.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
