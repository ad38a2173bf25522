"""tripkit: taxi-trip analytics on Spark.

Load monthly trip files whose schemas drift, unify the yellow and green fleets, attach
zone names and time features, publish zone, weekday and route summaries, and maintain
the resulting tables as ordinary Spark jobs: deletes, updates, historical states,
net change capture, change logs and duplicate-guarded inserts.

Everything is expressed with the public DataFrame, SQL and Structured Streaming APIs
so that Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
