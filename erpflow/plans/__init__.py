"""End-to-end jobs over the raw feeds, one function per job taking ``(spark, root)``.

``root`` is the folder holding the feeds as ``<name>.parquet``.  Each job
returns a lazy DataFrame; jobs with side effects (mirrors, outboxes, files)
also offer a ``run_*`` function that writes them.  Where a job's result can be
stated in SQL, the module keeps that SQL as a constant next to the job, used
by the tests as an independent statement of the result.
"""
