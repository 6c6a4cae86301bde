"""Ingest and inspect IoT telemetry with Spark.

Bluetooth gateways and industrial controllers publish JSON messages to a broker.
This package turns those broker records into stored rows, quarantines what it
cannot use, and answers the monitoring and device questions a data team asks of
the stream, in batch and as Structured Streaming jobs over the same transforms.
"""

__version__ = "0.1.0"
