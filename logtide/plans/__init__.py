"""End-to-end jobs. Batch jobs take ``(spark, folder)`` and read the stored tables under
``folder``; streaming jobs (``plans.streams``) read arriving files and write durable sinks."""
