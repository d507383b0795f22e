"""Jobs: each reads a folder of input tables, runs the operators and writes its stage tables.

Every job is a function of ``(spark, data_dir)`` returning the DataFrame of
its result. Jobs that write tables do so under a new run folder inside the
session's checkpoint folder and return the written copy.
"""
