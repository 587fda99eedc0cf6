"""Preparing text for language-model training: finding and removing secrets,
personal data, copies and benchmark leaks, scoring language and toxicity,
formatting conversations, archiving web pages, and mixing sources."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
