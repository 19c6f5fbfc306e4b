"""Runnable jobs: each takes a session and the folder of input tables.

Jobs that publish results write them below the session's output folder
(``pickpath.output.dir``, else a folder below ``spark.checkpoint.dir``) and
return the published rows.
"""
