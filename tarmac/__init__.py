"""tarmac: an airline customer-experience warehouse built on Spark.

Raw airline feeds (flights, passenger bookings, airport ground operations and
delay reasons) are landed as text, typed, and loaded into a star schema whose
fact assigns booked passengers to scheduled departures by cabin capacity.
Reports, streaming ingest and small models run on the same layers.

Subpackages:

* ``sources``   - reading feed tables and CSV text, writing tables and exports
* ``functions`` - column expressions: parsing, cleaning, encoding, calendars
* ``operators`` - reusable DataFrame operators: first-per-key, insert-if-absent,
  skew-safe row numbering, size-checked broadcast, graph traversal
* ``plans``     - the warehouse jobs and reports, one function per job
* ``streaming`` - Structured Streaming versions of the landing and status jobs
"""

__all__ = ["config", "schemas"]
