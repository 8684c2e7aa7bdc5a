"""Forecourt: a Spark warehouse for periodic snapshots of service-station fuel prices.

Landed JSON documents are stored in full in RAW, parsed into typed SILVER tables and merged into a
GOLD star schema, which feeds the reports, audits and price models.
"""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle the helpers that run in Python workers by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
