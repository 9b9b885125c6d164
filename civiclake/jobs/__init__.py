"""Batch jobs that read a layer from storage, build the next one and publish it.

Functions that take only ``(spark, data_dir)`` run a job on a directory of input tables, write
its outputs to a scratch directory and return its result.
"""
