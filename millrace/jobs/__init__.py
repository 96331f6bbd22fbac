"""Ready-to-run jobs that read from a landing area.

Each job is a function `(spark, data_dir) -> DataFrame`. Jobs that write output also take `out_dir`, the workspace
root; rerunning a job with the same `out_dir` resumes it. Other arguments default to the settings of an example
plant, which are defined alongside the job.
"""
