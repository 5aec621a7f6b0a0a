"""sensorlake: Spark jobs for IoT sensor telemetry.

Parse device messages, keep sliding-window reading statistics, device
health and threshold alerts up to date from a stream, and run the batch
reports, registry joins and device analyses over the landed tables.
"""
