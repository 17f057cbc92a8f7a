"""Business defaults for the provider directory."""

from datetime import datetime

# Taxonomy code for general neurology, the directory's target specialty.
NEUROLOGY_CODE = "2084N0400X"

HOME_STATE = "MA"
SERVED_STATES = ("MA", "RI")

# Default search radius and page size. The default page size is also the maximum allowed.
SEARCH_RADIUS_MILES = 50.0
MAX_PAGE_SIZE = 1000

# Loads use an explicit timestamp instead of the system clock so that reruns are deterministic.
LOAD_TIME = datetime(2025, 7, 1)

# Character encoding for address hashes. SQL Server hashes NVARCHAR values as UTF-16LE.
HASH_ENCODING = "UTF-8"
DATABASE_HASH_ENCODING = "UTF-16LE"

# Retire a directory row after this many consecutive deliveries contain its provider but not its address.
MISSED_LOADS_TO_RETIRE = 2
