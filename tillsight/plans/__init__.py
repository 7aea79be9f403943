"""Pipeline jobs. Each takes a SparkSession and a source folder, composes operators and returns a DataFrame.

Jobs decorated with ``@stage`` also write their results and accept an output folder as the third argument.
"""
