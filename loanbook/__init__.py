"""Credit analytics for consumer loan books on Apache Spark."""

import sys

from pyspark import cloudpickle

from loanbook.policy import STANDARD_POLICY, STANDARD_SCENARIOS, Policy, Scenario

__all__ = ["STANDARD_POLICY", "STANDARD_SCENARIOS", "Policy", "Scenario"]

# Pickle the helpers used inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
