"""Train Spark ML classifiers, persist them as plain tables and load them for scoring."""
