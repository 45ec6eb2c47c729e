"""crease: cricket analytics on Apache Spark.

Loads ball-by-ball and match records, cleans them into silver tables,
derives batting, bowling, head-to-head and season-final statistics, and
answers questions over them through parameterised queries or a batch
text-to-SQL flow driven by a caller-supplied model.
"""

__version__ = "0.1.0"
