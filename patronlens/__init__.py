"""Customer-engagement analytics on Apache Spark.

Events are aggregated into counters, from which features and segments are derived. A contextual bandit selects an
action for each customer, and the outcomes are used to train the bandit and build campaign reports.
"""

__version__ = "0.1.0"
