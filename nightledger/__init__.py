"""nightledger: room-night occupancy analytics on Spark.

Raw exports of properties, rooms and stays land as all-string tables. The
library types them tolerantly, folds leases, soft deletions and overlapping
stays into available and occupied room-nights, publishes a month-partitioned
occupancy table, and checks the result with reusable data-quality operators.
Every step is a DataFrame transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
