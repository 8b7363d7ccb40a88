"""End-to-end jobs: the scheduled pipeline run, full refresh and one function per named job."""
