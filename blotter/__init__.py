"""blotter: incident-report analytics on Spark DataFrames.

Jobs load overlapping raw extracts of dated, geolocated incident reports
into one de-duplicated base table and answer questions about it: busy
months, parts of the day, victims in rich and poor ZIP areas, distances to
police stations, data quality, and streaming variants of the same loads.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function; the caller owns the session and the paths.
"""

__version__ = "0.1.0"
