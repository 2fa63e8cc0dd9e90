"""tarmac: airline on-time analytics on Apache Spark.

The package answers four families of questions over scheduled-flight records:
which airports are busiest, what the mean delay is per carrier, weekday,
airport or route, which flight was least delayed per route and half-day, and
which two-leg trip X -> Y -> Z is least delayed when the second leg flies two
days after the first.

Layout:

* ``sources``   - readers: zipped CSV archives, typed flight tables, topic
  messages (batch and stream).
* ``functions`` - column expressions shared by every job (rounding, field
  presence, strict parsing of text fields).
* ``operators`` - DataFrame -> DataFrame analyses; each accepts a batch
  DataFrame and, where the aggregation allows, a streaming one.
* ``sinks``     - keyed Parquet tables, text reports, line extracts and
  versioned, atomically published outputs.
* ``streaming`` - Structured Streaming jobs with checkpointed state and
  keyed upserts.
* ``plans``     - runnable jobs that wire sources, operators and sinks over
  a folder of input tables; the command line (``python -m tarmac``) calls
  them.
"""

__version__ = "0.1.0"
