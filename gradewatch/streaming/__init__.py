"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, then returns its stored result.
The checkpoint is stored under ``output_dir``, so rerunning with the same directory resumes the job.
"""
