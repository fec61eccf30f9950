"""Batch jobs.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output
also take ``output_dir``, and jobs that depend on the study parameters take ``settings``.
"""
