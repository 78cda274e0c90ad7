"""Time-of-day classification and time zone validation."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours in each day part; all other hours are classified as normal.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
# Typical rush-hour traffic, in cars per minute.
RUSH_TRAFFIC_THRESHOLD = 80


def day_part(hour: Column) -> Column:
    """Classify an hour of the day as rush, night or normal."""
    return (
        F.when(hour.isin(*RUSH_HOURS), "rush")
        .when(hour.isin(*NIGHT_HOURS), "night")
        .otherwise("normal")
    )


def zone_or_utc(zone_name: Column) -> Column:
    """Return `zone_name` if it exactly matches an IANA time zone supported by the JVM, otherwise UTC.

    This is stricter than Spark, which also accepts offsets and abbreviations such as "+02:00" and "PST".
    """
    is_iana_zone = F.array_contains(F.split(F.lit(_zone_names()), " "), zone_name)
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), zone_name
    ).isNotNull()
    return F.when(is_iana_zone & is_supported, zone_name).otherwise("UTC")


@cache
def _zone_names() -> str:
    return " ".join(sorted(available_timezones()))
