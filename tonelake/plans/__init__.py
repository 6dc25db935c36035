"""End-to-end jobs by domain. Each takes a session and a data directory and returns a DataFrame.

Thresholds mentioned in a job's docstring are the defaults of its additional parameters, if it has
any.

A job that maintains tables also takes `lake_root` and resumes from the state stored there. Without
it, the job writes to a new lake in the session's shared scratch directory, as simulations always
do.
"""
