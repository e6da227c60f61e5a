"""farepath: taxi GPS track analytics on Apache Spark.

Raw position segments are cleaned, ordered per taxi, folded into passenger
trips by occupancy changes, and priced; every step is a DataFrame
transformation built from Spark's own expressions, windows and shuffles.
"""

from farepath.schemas import Defaults, DEFAULTS

__all__ = ["Defaults", "DEFAULTS"]
