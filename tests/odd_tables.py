"""Generators for small random tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed JSON and CSV text. IDs come from small
pools and timestamps from a coarse grid, so duplicates and ties are frequent. Keys are skewed: one
video, one channel and one playlist each account for about a third of the rows in their tables.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from clipledger.schemas import VIDEO_HEADERS
from tests.rows import CATEGORY_ROWS, SITE, to_csv_text, make_response

VIDEO_IDS = [f"v{number}" for number in range(120)]
STORED_IDS = VIDEO_IDS[:80]
UNSTORED_IDS = VIDEO_IDS[80:]
CHANNEL_IDS = [f"UC{number}" for number in range(24)]
PLAYLIST_IDS = [f"PL{number}" for number in range(14)]
HANDLES = ["ann", "Ann", "bo.b", "ann/videos", "nobody"]

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "Same  title",
    " same\tTITLE\r\n",
    'say "hi", \\ ok',
    "తెలుగు",
    "e\u0301",
    "é",
    "😀",
    "\uffee",
]
TAGS = [
    None,
    "",
    " a",
    "a",
    "A",
    "b, c",
    "b",
    "É",
    "é",
    "😀",
    "\uffee",
    "it's",
    *"defghijk",
]
LANGUAGES = [
    None,
    "",
    "Unknown",
    "UNKNOWN",
    "te",
    "te",
    "te ",
    "TE",
    "en",
    "en-IN",
    "-x",
]
COUNTS = [
    None,
    "0",
    "7",
    "7",
    "120",
    "-3",
    "5000000000",
    "9223372036854775808",
    "1.2K",
    "",
    " 4",
    "4\n",
]
DURATIONS = [
    None,
    "",
    "PT",
    "PT1H2M3S",
    "PT1M1.5S",
    "P1W",
    "P1Y2M3DT4S",
    "PT0.1H",
    "pt5m",
    " PT5S",
    "PT5Sx",
    "PT5S\n",
]
TIMESTAMPS = [
    None,
    "2024-03-10T05:30:00Z",
    "2024-11-03T04:00:00.25+05:30",
    "2024-02-30T00:00:00Z",
    "2024-05-06",
    "soon",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    '{"items":[{"id":"v90"},{"id"',
    '{"items":[]} x',
    "{'items':[]}",
]
ITEMLESS_BODIES = [
    "{}",
    '{"items":null}',
    '{"items":[]}',
    '{"items":{"id":"v90"},"nextPageToken":"t"}',
]


class _RandomGenerator(random.Random):
    def skewed(self, options: list):
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def sometimes(self, edge_cases: list, default, probability: float = 0.12):
        return self.choice(edge_cases) if self.random() < probability else default

    def terms(self, pool: list, max_terms: int) -> list | None:
        return self.sometimes([None], self.choices(pool, k=self.randint(0, max_terms)))


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = _RandomGenerator(seed)
    return {
        "videos": [
            _random_video(rng, row_seq) for row_seq in rng.sample(range(300), 240)
        ],
        "channels": [
            _random_channel(rng, channel_id)
            for channel_id in ["", "UC-gone", *rng.sample(CHANNEL_IDS, 10)]
        ],
        "source_urls": [
            {"line_id": line_id, "url": _random_url(rng)}
            for line_id in rng.sample(range(-5, 500), 120)
        ],
        "responses": _random_responses(rng),
        "catalog_files": _random_files(rng),
        "categories": [*CATEGORY_ROWS, {"category_id": "11", "category": "Songs"}],
    }


def _random_video(rng: _RandomGenerator, row_seq: int) -> dict:
    channel_id = rng.sometimes([None, "", "uc1", "UC1 "], rng.skewed(CHANNEL_IDS))
    published_at = datetime(2023, 12, 30, 23, tzinfo=UTC) + timedelta(
        days=rng.choice([0, 0, 0, 70, 335, 366]),
        hours=rng.randrange(0, 150, 13),
        microseconds=rng.choice([0, 999_999]),
    )
    link = f"see {SITE}/channel/{rng.choice([*CHANNEL_IDS, 'UC-far', ''])}/about"
    return {
        "video_id": rng.sometimes(
            [None, "", "V1", "#NAME?", "v2 ", "v3\n"], rng.skewed(STORED_IDS)
        ),
        "title": rng.choice(TEXTS),
        "channel_id": channel_id,
        "author": rng.choice(TEXTS),
        "description": rng.sometimes([link], rng.choice(TEXTS), 0.2),
        "category": rng.choice(
            [None, "", "Unknown", "10", "Songs", "Songs", "songs", "Lessons, live"]
        ),
        "topics": rng.terms([None, "", "t/Music", "t/music", "t/A,_b", "t/C"], 3),
        "length_seconds": rng.choice([None, -1, 0, 59, 60, 60, 3618, 4050, 100_000]),
        "published_at": rng.sometimes(
            [None, datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)],
            published_at,
        ),
        "audio_language": rng.choice(
            LANGUAGES if channel_id in CHANNEL_IDS[:4] else LANGUAGES[:4]
        ),
        "views": rng.choice([None, -1, 0, 1, 7, 7, 5_000_000_000]),
        "tags": rng.terms(TAGS, 12),
        "batch_id": rng.choice(["b1", "b10", "b2", "B3", "é", "😀", "\uffee", ""]),
        "row_seq": row_seq,
    }


def _random_channel(rng: _RandomGenerator, channel_id: str) -> dict:
    return {
        "channel_id": channel_id,
        "channel_name": rng.choice(TEXTS),
        "subscribers": rng.choice([None, 0, 12]),
        "total_hours": rng.choice([None, 0.0, 1 / 3]),
        "reported_videos": rng.choice([None, 3]),
        "total_views": rng.choice([None, 0, 99]),
        "tags": rng.terms(TAGS, 4),
        "topics": rng.terms(["t/Music", " t/C"], 2),
        "created_date": rng.choice([None, date(2020, 2, 29)]),
    }


def _random_url(rng: _RandomGenerator) -> str:
    video_id = rng.choice(VIDEO_IDS[70:])
    playlist_id = rng.skewed(PLAYLIST_IDS)
    valid_urls = [
        f"{SITE}/watch?v={video_id}",
        f"{SITE}/watch?t=5&v={video_id}",
        f"{SITE}/shorts/{video_id}",
        f"{SITE}/v/{video_id}",
        f"https://rl.example/{video_id}",
        f"{SITE}/playlist?list={playlist_id}",
        f"{SITE}/playlist?list={playlist_id}",
        f"{SITE}/playlist?si=1&list={playlist_id}",
        f"{SITE}/channel/{rng.choice(CHANNEL_IDS[4:10])}",
        f"{SITE}/@{rng.choice(HANDLES)}",
    ]
    edge_case_urls = [
        "",
        "  ",
        "@ann",
        "a@b@c",
        "# note",
        f"{SITE}/watch?v=",
        f"{SITE}/playlist?list=&list=PL1",
        "rl.example",
        f" {SITE}/channel/",
    ]
    suffixes = ["/videos", "&si=x", "?si=x", "#t=1", " "]
    return rng.sometimes(edge_case_urls, rng.choice(valid_urls)) + rng.sometimes(
        suffixes, "", 0.25
    )


def _random_responses(rng: _RandomGenerator) -> list[dict]:
    requests = []
    for _ in range(50):
        requested_ids = [
            rng.sometimes(["", "v0", "v1"], rng.skewed(UNSTORED_IDS))
            for _ in range(rng.randint(1, 6))
        ]
        requests.append(("videos", ",".join(requested_ids), 0))
    for endpoint, keys in (
        ("playlist_items", PLAYLIST_IDS),
        ("search_videos", CHANNEL_IDS[:10]),
    ):
        for key in keys:
            num_pages = 12 if key == keys[0] else rng.randint(1, 3)
            requests += [
                (endpoint, key, page_no)
                for page_no in range(num_pages)
                if rng.random() < 0.9
            ]
    requests += [
        ("channel_stats", key, rng.sometimes([1], 0))
        for key in [*CHANNEL_IDS, *["UC0"] * 8, ""]
    ]
    requests += [
        ("channel_uploads", key, rng.sometimes([1], 0)) for key in CHANNEL_IDS[:12]
    ]
    requests += [("search_channel", key, 0) for key in HANDLES[:-1]]

    rows = [
        _random_attempt(rng, *request)
        for request in requests
        for _ in range(rng.randint(1, 3))
    ]
    rows += rng.sample(rows, 25)
    rng.shuffle(rows)
    return rows


def _random_attempt(
    rng: _RandomGenerator, endpoint: str, key: str, page_no: int
) -> dict:
    minute = rng.randrange(-120, 360, 30) + rng.sometimes([1 / 60_000_000, 1440], 0)
    if rng.random() < 0.25:
        error_body = {
            "error": {
                "errors": [
                    {
                        "reason": rng.choice(
                            ["quotaExceeded", "quotaExceeded", "forbidden"]
                        )
                    }
                ]
            }
        }
        body = rng.sometimes(
            [None, "quotaExceeded", '{"error":{"errors":[]}}', '{"error":"x"}'],
            error_body,
        )
        return make_response(
            endpoint, key, body, minute, page_no, rng.choice([403, 403, 500, None])
        )
    page = {
        "items": _random_items(rng, endpoint, key),
        "nextPageToken": rng.choice([None, "", f"after{page_no}", "t"]),
    }
    text = json.dumps(
        page, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return make_response(
        endpoint,
        key,
        rng.sometimes(MALFORMED_BODIES + ITEMLESS_BODIES, text),
        minute,
        page_no,
    )


def _random_items(rng: _RandomGenerator, endpoint: str, key: str) -> list:
    video_ids = [
        rng.sometimes([None, ""], rng.skewed(VIDEO_IDS[74:90]))
        for _ in range(rng.randint(0, 6))
    ]
    if endpoint == "videos":
        items = [
            _random_lookup_item(rng, video_id)
            for video_id in key.split(",")
            if rng.random() < 0.85
        ]
    elif endpoint == "playlist_items":
        items = [
            rng.choice(
                [
                    {"contentDetails": {"videoId": video_id}},
                    {"snippet": {"resourceId": {"videoId": video_id}}},
                ]
            )
            for video_id in video_ids
        ]
    elif endpoint == "search_videos":
        items = [
            {
                "id": rng.sometimes(
                    ["plain", {"playlistId": "PL1"}], {"videoId": video_id}
                )
            }
            for video_id in video_ids
        ]
    elif endpoint == "search_channel":
        items = [
            {"snippet": {"channelId": rng.choice(CHANNEL_IDS[:10])}} for _ in range(2)
        ]
    elif endpoint == "channel_uploads":
        items = [
            {
                "contentDetails": {
                    "relatedPlaylists": {"uploads": rng.skewed(PLAYLIST_IDS)}
                }
            }
        ]
    else:
        counts = {
            name: rng.sometimes(COUNTS, str(rng.randrange(9)), 0.3)
            for name in ("subscriberCount", "videoCount")
        }
        snippet = {"title": rng.choice(TEXTS), "publishedAt": rng.choice(TIMESTAMPS)}
        items = [{"snippet": snippet, "statistics": rng.sometimes([None, {}], counts)}]
    return [rng.sometimes([None, {}, 5], item, 0.05) for item in items]


def _random_lookup_item(rng: _RandomGenerator, video_id: str) -> dict:
    snippet = {
        "title": rng.sometimes(TEXTS, "steady", 0.3),
        "channelId": rng.sometimes([None, ""], rng.skewed(CHANNEL_IDS)),
        "channelTitle": rng.choice(TEXTS),
        "description": rng.choice(TEXTS),
        "categoryId": rng.sometimes([None, "", "27", "99"], "10", 0.2),
        "publishedAt": rng.choice(TIMESTAMPS),
        "defaultAudioLanguage": rng.sometimes(LANGUAGES, None, 0.2),
        "tags": rng.terms(TAGS, 4),
    }
    return {
        "id": rng.sometimes([None], video_id, 0.05),
        "snippet": rng.sometimes([None, {}], snippet),
        "contentDetails": {"duration": rng.choice(DURATIONS)},
        "statistics": rng.sometimes([None], {"viewCount": rng.choice(COUNTS)}),
        "topicDetails": rng.sometimes(
            [None], {"topicCategories": rng.terms(["t/Music", "t/C"], 2)}
        ),
    }


def _random_files(rng: _RandomGenerator) -> list[dict]:
    paths = [
        f"metadata/{rng.choice(['metadata', 'deduplicated', 'a b+c%20é[1]'])}_{number}.csv"
        for number in range(24)
    ]
    paths += [
        "metadata/x.CSV",
        "metadata/x.csv.bak",
        "metadata/old/x.csv",
        "other/metadata/x.csv",
    ]
    files = {
        path: _random_file_content(
            rng, [None, "a", "a, b", "a, , a", " a,b", "t/C, 😀"]
        )
        for path in paths
    }
    raw_lists = [
        None,
        "[]",
        "['a']",
        "['a, b', \"it's\", '']",
        r"['x\'y', 'p\\', 'q\n']",
        "['a'",
        "['a','b']",
        "a",
    ]
    files |= {
        f"raw/{name}": _random_file_content(rng, raw_lists)
        for name in ["a/metadata.csv", "b/c/metadata.csv", "d.csv", "e.txt"]
    }
    files |= {
        "metadata/nothing.csv": "",
        "metadata/blank.csv": "\ufeff\r\n\n",
        "metadata/twice.csv": 'Video ID, Title ,Title,"Audio Language"\nv1,first,second,te\n""\n v2,5" disk,"a"b',
    }
    return [{"path": path, "content": content} for path, content in files.items()]


def _random_file_content(rng: _RandomGenerator, list_values: list) -> str:
    numeric_values = [
        None,
        "12",
        "12.0",
        "-1",
        "12.00",
        "1,204",
        "1.2E+07",
        " 5",
        "9223372036854775808",
    ]
    records = [
        {
            "video_id": rng.sometimes([None], rng.skewed(VIDEO_IDS[70:100])),
            "title": rng.choice(TEXTS),
            "channel_id": rng.sometimes([None], rng.skewed(CHANNEL_IDS)),
            "description": rng.choice([*TEXTS, 'two\n\n"lines",\r\n', '"']),
            "category": rng.choice([None, "10", "99", "Songs"]),
            "topics": rng.choice(list_values),
            "length_seconds": rng.choice(numeric_values),
            "published": rng.choice(TIMESTAMPS),
            "audio_language": rng.choice(LANGUAGES),
            "views": rng.choice(numeric_values),
            "tags": rng.choice(list_values),
        }
        for _ in range(rng.randint(0, 9))
    ]
    columns = rng.sometimes(
        [rng.sample([*VIDEO_HEADERS, "Notes"], 10)], list(VIDEO_HEADERS), 0.4
    )
    text = to_csv_text(*records, columns=columns, line_end=rng.choice(["\n", "\r\n"]))
    suffix = rng.sometimes(["\r\n\n", "v99,short", '"cut, off\n', "," * 13], "", 0.4)
    return rng.sometimes(["\ufeff", "\n"], "") + text + suffix
