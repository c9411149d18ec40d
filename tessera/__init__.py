"""tessera: batch and streaming analytics jobs written as Spark DataFrame plans.

The package is organised by layer:

* ``tessera.sources``    readers and writers for files, tables and message topics
* ``tessera.functions``  column expressions (lenient casts, text, dates, JSON)
* ``tessera.operators``  reusable DataFrame -> DataFrame building blocks
* ``tessera.plans``      the end-to-end jobs of each workload (flights, text, apps,
                         telemetry, taxi trips, small tables)
* ``tessera.streaming``  Structured Streaming jobs, sinks and runners
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
