"""Rules for classifying URLs and extracting their identifiers.

Each rule set maps a URL to ``struct(kind, identifier)``, or to null if no rule matches. The three
ingest jobs each keep their own rules, quirks included, because saved responses are keyed by the
exact identifiers those rules produced. Use ``canonical_source`` for new URL lists.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipledger.functions.values import ID_PATTERN, empty_to_null

VIDEO = "video"
PLAYLIST = "playlist"
CHANNEL = "channel"
HANDLE = "handle"


@dataclass(frozen=True)
class Site:
    """A video site's main and short-link host names."""

    host: str
    short_host: str


DEFAULT_SITE = Site(host="reel.example", short_host="rl.example")


def _source_struct(kind: str, identifier: Column) -> Column:
    return F.when(
        identifier.isNotNull(),
        F.struct(F.lit(kind).alias("kind"), identifier.alias("identifier")),
    )


def _extract_or_null(url: Column, pattern: str) -> Column:
    return empty_to_null(F.regexp_extract(url, pattern, 1))


def source_by_marker(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Parse a URL for the general ingest. The identifier follows a marker and may be empty or include a suffix."""
    # Each rule is (marker, source kind, identifier prefix, identifier terminator).
    rules = [
        ("playlist?list=", PLAYLIST, "list=", None),
        ("watch?v=", VIDEO, "watch?v=", "&"),
        (f"{site.short_host}/", VIDEO, f"{site.short_host}/", "?"),
        ("shorts/", VIDEO, "shorts/", "?"),
        ("/channel/", CHANNEL, "/channel/", None),
        ("@", HANDLE, "@", None),
    ]
    matches = []
    for marker, kind, prefix, terminator in rules:
        remainder = F.split_part(url, F.lit(prefix), F.lit(2))
        identifier = (
            F.substring_index(remainder, terminator, 1) if terminator else remainder
        )
        matches.append(F.when(url.contains(marker), _source_struct(kind, identifier)))
    return F.coalesce(*matches)


def source_by_pattern(url: Column) -> Column:
    """Parse a URL for the collection ingest. A marker matches only if an identifier follows it."""
    # Identifier pattern for each source kind, in order of precedence.
    patterns = {
        PLAYLIST: r"playlist\?list=([^&]+)",
        VIDEO: rf"(?:watch\?v=|/v/)({ID_PATTERN})",
        CHANNEL: r"/channel/([^/]+)",
        HANDLE: r"@([^/]+)",
    }
    return F.coalesce(
        *[
            _source_struct(kind, _extract_or_null(url, pattern))
            for kind, pattern in patterns.items()
        ]
    )


def source_by_host(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Parse a URL for the distinct ingest. Host and path determine the kind; handles are treated as channel ids."""

    def is_page(page: str) -> Column:
        return url.contains(f"{site.host}/{page}")

    def extract_after_last(marker: str) -> Column:
        return F.when(url.contains(marker), F.substring_index(url, marker, -1))

    channel_id = F.coalesce(extract_after_last("/channel/"), extract_after_last("/@"))
    return (
        F.when(
            url.contains(site.short_host),
            _source_struct(VIDEO, F.substring_index(url, "/", -1)),
        )
        .when(
            is_page("watch"),
            _source_struct(VIDEO, _extract_or_null(url, f"[?&]v=({ID_PATTERN})")),
        )
        .when(
            is_page("playlist"),
            _source_struct(PLAYLIST, _extract_or_null(url, f"list=({ID_PATTERN})")),
        )
        .when(
            is_page("channel") | url.contains("@"), _source_struct(CHANNEL, channel_id)
        )
    )


def canonical_source(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Parse any supported URL format and strip suffixes, so that all variants of a source give the same result."""
    trimmed = F.trim(url)
    # Each rule is (source kind, required substring, identifier prefix patterns).
    rules = [
        (PLAYLIST, "playlist?", [r"\?list=", "&list="]),
        (VIDEO, "watch?", [r"\?v=", "&v="]),
        (VIDEO, "/", ["/v/", re.escape(f"{site.short_host}/"), "shorts/"]),
        (CHANNEL, "/", ["/channel/"]),
        (HANDLE, "@", ["/@", r"\A@"]),
    ]
    matches = [
        F.when(
            trimmed.contains(marker),
            _source_struct(kind, _extract_or_null(trimmed, f"{prefix}([^/?&#]*)")),
        )
        for kind, marker, prefixes in rules
        for prefix in prefixes
    ]
    return F.coalesce(*matches)


def extract_linked_channels(text: Column | str) -> Column:
    """Extract the distinct channel ids linked in the text."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"/channel(?=/({ID_PATTERN}))"), 1)
    )
