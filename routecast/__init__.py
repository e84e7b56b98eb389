"""Route weather analytics on Spark.

Estimates when each waypoint of a travel route is reached, matches it to the
nearest weather station with archived data for each look-back year and to the
reading closest in time, trains temperature classifiers on the matched
history, and renders the results as tables or nested JSON responses.

Sub-packages:

* ``sources``   -- readers that turn raw tables (request bodies, catalogue
  lines, archive lines and listings, JSON and LibSVM text) into typed frames.
* ``functions`` -- column expressions shared by every job (record layout,
  calendar features, temperature classes, text-to-number rules).
* ``operators`` -- table-level operators: waypoints and ETAs, the nearest
  station and nearest reading joins, histories, the perceptron.
* ``plans``     -- end-to-end batch jobs and audits built from the above.
* ``streaming`` -- the same jobs run incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
