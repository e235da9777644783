"""flightstats: flight punctuality analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  scalar column expressions (built-in Spark functions only)
* ``operators``  lazy ``DataFrame -> DataFrame`` steps and reports
* ``sources``    readers and writers: delivery CSVs, landing lines, the stored table
* ``plans``      queries over a folder of tables and command-line jobs
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
