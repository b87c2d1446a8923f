"""Readers and writers. Paths are passed to Hadoop unchanged, so any file system that Spark supports works."""
