"""Job entry points. Each reads and writes the given directories and returns its main result.

Streaming jobs take a :class:`~wardlight.streaming.runner.StreamRun`; batch jobs take a
SparkSession and paths. All jobs are idempotent: rerunning after a failure neither loses nor
duplicates rows. Every public function here is also a subcommand of ``python -m wardlight``.
"""
