"""Job entry points that read inputs, run the plans, write outputs and log the results.

Every job is safe to interrupt and rerun. Outputs are written atomically, and no job deletes files.
"""
