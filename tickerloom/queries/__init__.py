"""Named queries that run each job and report on a data directory with default settings.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write
its files and tables to scratch space; to persist them, call the job in
:mod:`tickerloom.plans` or :mod:`tickerloom.streaming` with your own output paths.
"""

# Queries that run an update first build their initial state from data received before this cutoff.
EARLIER_RUN = "2024-07-01 00:00:00"
