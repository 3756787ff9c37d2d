"""Models fitted to the cleaned generation history and wind data.

Spark aggregates the rows into bounded-size summaries, and only those summaries are passed to the solvers.
"""
