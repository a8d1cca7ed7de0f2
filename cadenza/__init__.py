"""cadenza: Spark jobs for music charts, song catalogues and audio collections.

The package is a library of plain functions. Column helpers live in
``cadenza.functions``, DataFrame-to-DataFrame operators in ``cadenza.operators``,
readers and writers in ``cadenza.sources``, whole jobs that read a folder of
tables in ``cadenza.plans`` and incremental jobs in ``cadenza.streaming``.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Python UDFs carry this package's code with them, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
