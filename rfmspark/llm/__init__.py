"""Operators for preparing language-model training text at corpus scale.

Python functions of this subpackage travel with the job by value, so
executors need only numpy, pyarrow and the small libraries an operator names,
not an installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
