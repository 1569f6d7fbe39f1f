"""titlewave: change tracking and notification for keyed catalogs, as Spark jobs.

The package keeps a catalog of titles (films and shows) keyed by ``show_id``,
compares each published snapshot of that catalog with stored state to find
inserted, updated and deleted titles, and turns those changes into a table of
notifications for every subscriber. All work is expressed with the DataFrame
API so Spark can partition, push down and shuffle it.

Layout:

* ``functions`` - column expressions (typing, id numbers, message text).
* ``sources``   - readers and writers for the catalog, the feed, the stored
  state and the subscriber list.
* ``operators`` - DataFrame-to-DataFrame operators (diff, mutations,
  notification steps, feed analytics).
* ``plans``     - jobs that compose sources and operators over a folder of
  tables and write their outputs.
* ``streaming`` - Structured Streaming jobs that run the diff and the
  notification cycle per snapshot.
"""

__version__ = "0.1.0"
