"""streamloom: event-stream analytics on Spark SQL and Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame (or, for sinks
and streaming jobs, a function that runs a Spark job and returns what it
wrote).  Operators live in :mod:`streamloom.operators`, scalar column helpers in
:mod:`streamloom.functions`, reusable distributed plans (prefix scans, bucketed
range joins, sessionisation) in :mod:`streamloom.plans`, readers in
:mod:`streamloom.sources`, writers in :mod:`streamloom.sinks`, streaming jobs in
:mod:`streamloom.streaming`, and table-bound jobs in :mod:`streamloom.jobs`.
"""

__version__ = "0.1.0"
