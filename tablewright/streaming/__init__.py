"""Streaming jobs that incrementally update an output table as input files arrive.

Each takes a session, a data directory, an ``output_dir`` and a :class:`~.runner.Pace`. By
default it processes all available input and returns the table. The checkpoint is stored next to
the output, so rerunning with the same ``output_dir`` resumes where the previous run stopped.
"""
