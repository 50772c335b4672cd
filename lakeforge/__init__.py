"""lakeforge: data-engineering jobs on Apache Spark.

Raw files and change feeds become processed, current and reporting tables through
DataFrame/SQL operators and Structured Streaming; see ``lakeforge.plans`` for the jobs and
``python -m lakeforge`` to run one.
"""

__version__ = "0.1.0"
