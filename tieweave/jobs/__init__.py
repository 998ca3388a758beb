"""Ready-made jobs. Each takes a session and a dataset folder, and returns its result as a DataFrame.

Jobs that write tables put them below ``output``. Without it they use scratch space, which lasts as long as the
application. Every job is also a command: ``python -m tieweave JOB --help``.
"""
