"""Keyword lists, patterns and intervals used to identify job postings."""

from dataclasses import dataclass
from string import ascii_lowercase


@dataclass(frozen=True)
class Vocabulary:
    """Job title and city patterns used to extract listings from text.

    ``jobs`` and ``cities`` are Java regular expressions. They match anywhere, including inside
    longer words, and ignore ASCII case. ``default_location`` applies to posts with no location.
    """

    jobs: tuple[str, ...]
    cities: tuple[str, ...]
    default_location: str

    def __post_init__(self) -> None:
        if not (self.jobs and self.cities and all(self.jobs) and all(self.cities)):
            raise ValueError("a vocabulary needs non-empty job and city patterns")


# Job titles and cities for the scheduled extraction. Stored listings depend on these exact
# spellings, including 'berkley' and the slash after 'president'.
FULL_VOCABULARY = Vocabulary(
    jobs=(
        r"sales",
        r"developer",
        r"full\s?stack\s?engineer",
        r"associate",
        r"teacher",
        r"chef",
        r"dev\s?ops",
        r"marketing",
        r"recruiter",
        r"media",
        r"product\s?manager",
        r"director",
        r"software\s?engineer",
        r"vice\s?president/",
    ),
    cities=(
        r"san\s?francisco",
        r"san\s?jose",
        r"oakland",
        r"berkley",
        r"palo\s+alto",
        r"mountain\s?view",
        r"cupertino",
        r"fremont",
        r"sunnyvale",
        r"sacramento",
    ),
    default_location="San Francisco",
)

# Job titles and city for the basic extraction.
BASIC_VOCABULARY = Vocabulary(
    jobs=(r"sales", r"developer"),
    cities=(r"san\s?jos[eéÉ]",),
    default_location="San Jose",
)

# Hashtags that mark a post as hiring-related.
HIRING_TAGS = ("hiring", "resume", "jobsearch", "careers", "nowhiring")

# The city tracked by the poller, and all cities that ingestion can search for.
POLL_CITY = "San Francisco"
SEARCH_CITIES = (
    "San Francisco",
    "San Jose",
    "Oakland",
    "Berkley",
    "Palo Alto",
    "Mountain View",
    "Cupertino",
    "Fremont",
    "Sunnyvale",
    "Sacramento",
)

# The same cities, as spelled in geotags.
GEOTAG_CITIES = (
    "San Francisco",
    "San Jose",
    "Oakland",
    "Berkeley",
    "Palo Alto",
    "Mountain View",
    "Cupertino",
    "Fremont",
    "Sunnyvale",
    "Sacramento",
)

# Excluded from all word statistics: function words, markup artifacts and single letters.
STOP_WORDS = (
    *"""amp an and are as at be been but by co do for has have he her his https if in is it me my
    no not of on or rt she so than that the they this to us via was we what when who with you
    your""".split(),
    *ascii_lowercase,
)

# Search form defaults, which disable the corresponding filter.
ANY_JOB = "Anything"
ANY_LOCATION = "Bay Area"

# Post polling interval, listing extraction period and enrichment lookback.
POLL_INTERVAL = "17 minutes"
PERIOD_HOURS = 20
ENRICH_LOOKBACK_HOURS = 4
