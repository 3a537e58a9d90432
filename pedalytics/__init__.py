"""Bikeshare activity analytics on Spark.

Landed GBFS feed documents become availability snapshots; changes between a
system's consecutive polls become trip and return estimates; those roll up
into hourly and daily tables in each system's own time zone, on which the
activity, ranking, health and usage queries run.  Every operator is a
DataFrame-to-DataFrame function that handles many systems in one job.
"""

__version__ = "0.1.0"
