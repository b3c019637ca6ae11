"""Structured Streaming jobs that update tables as files arrive in an input directory.

Each job stores its checkpoint and results under one directory and resumes from there on restart.
None uses a watermark, because flight records can arrive months late and must still be included.
"""
