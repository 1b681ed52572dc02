"""callgate: contract-driven intake of submitted files on Spark.

A data call asks many submitters for files that should follow a table
contract. callgate finds each manifest entry's files, lands them as raw text
records, checks their headers against the contract, publishes conforming
files as typed views, quarantines the rest with the reason, and records
every attempt in audit tables. All of it runs as DataFrame jobs over every
file at once.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Spark tasks (file parsing, JSON checks) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
