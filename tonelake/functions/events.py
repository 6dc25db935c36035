"""Event-level constants and column expressions shared across jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonelake.functions.times import is_valid_time

# Key columns for an event (within and across feeds) and for a song.
EVENT_KEY = ["sessionid", "iteminsession", "ts"]
SONG_KEY = ["artist", "song"]

LEVELS = ["free", "paid"]
MAX_SONG_SECONDS = 86_400
EARTH_RADIUS_KM = 6371.0

SONG_PAGE = "NextSong"
ADVERT_PAGE = "Roll Advert"
OFFER_PAGE = "Upgrade"
UPGRADE_PAGE = "Submit Upgrade"
DOWNGRADE_PAGE = "Submit Downgrade"
CANCEL_PAGE = "Submit Cancel"

# Pages that record a listener's reaction to the current song.
REACTION_PAGES = {
    "likes": "Thumbs Up",
    "dislikes": "Thumbs Down",
    "saves": "Add to Playlist",
}


def has(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (F.isnotnull(column) for column in columns))


def has_valid_ts_and_fields(*columns: str) -> Column:
    """Check that `ts` is valid and all the given columns are non-null."""
    return is_valid_time() & has(*columns)


def plausible_duration() -> Column:
    """Return the song duration in seconds, or null if it is zero, negative or longer than a day."""
    duration = F.col("duration")
    return F.when((duration > 0) & (duration <= MAX_SONG_SECONDS), duration)


def total_listen_seconds() -> Column:
    """Sum the plausible durations in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(plausible_duration()), F.lit(0.0))


def is_server_error() -> Column:
    """Check whether a request failed with an HTTP 5xx status."""
    return F.col("status").between(500, 599)


def has_valid_coordinates() -> Column:
    """Check that `lat` and `lon` are in range; false if either is null or NaN."""
    return (
        has("lat", "lon")
        & F.col("lat").between(-90, 90)
        & F.col("lon").between(-180, 180)
    )


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in km between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
