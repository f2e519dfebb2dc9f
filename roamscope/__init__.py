"""roamscope: Wi-Fi connection quality analytics on Apache Spark.

The package turns landed per-account telemetry responses, legacy snapshot
exports and captured web pages into fleet-wide scorecards and per-account
reports.  Every operator is a ``DataFrame -> DataFrame`` transformation;
input and output stay at the edges (``roamscope.sources``,
``roamscope.sinks``) and ``roamscope.plans`` wires whole jobs together.
"""

__version__ = "0.1.0"
