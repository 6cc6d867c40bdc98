"""sensorlake: IoT telemetry and anomaly detection as Spark DataFrame jobs.

Raw device messages (readings and heartbeats) are decoded, joined to a registry of
owners, devices and sensors, stored as a time series, scored for device health and
checked against per-device anomaly models.  Every operator is a plain
``DataFrame -> DataFrame`` function, so it composes with ``DataFrame.transform`` and,
where it is stateless, runs unchanged on a streaming DataFrame.

Sub-packages:

* ``sources``   - fixed-schema readers and writers (landed messages, registry, series, models)
* ``functions`` - column expressions shared by the operators (JSON lookup, text, time)
* ``operators`` - the batch operators (decode, health, enrich, registry, views, anomaly)
* ``plans``     - end-to-end jobs that read the tables of one folder and return a DataFrame
* ``streaming`` - Structured Streaming forms of the ingest, live and stateful view jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
