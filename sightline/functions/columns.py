"""Column rules shared by the jobs, all built from Spark built-in expressions.

Nothing here runs Python per row: each helper returns a ``Column`` that stays
inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of every created_at the jobs write: UTC, whole seconds.
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

MILLIS_PER_DAY = 86_400_000

# Category labels that do not make a video relevant for the daily digest.
NON_RELEVANT_TOPICS = (
    "Music",
    "Entertainment",
    "Music_of_Latin_America",
    "Film",
    "Humour",
    "Rock_music",
    "Pop_music",
    "Video_game_culture",
    "Hip_hop_music",
    "Hobby",
    "Role-playing_video_game",
    "Action_game",
    "Electronic_music",
    "Action-adventure_game",
    "Independent_music",
    "Sport",
    "Tourism",
    "Pet",
    "Music_of_Asia",
    "Vehicle",
    "Cricket",
    "Performing_arts",
    "Soul_music",
    "Strategy_video_game",
    "Food",
    "Reggae",
    "Simulation_video_game",
    "Association_football",
    "Rhythm_and_blues",
    "Physical_fitness",
    "Jazz",
    "Country_music",
    "Casual_game",
    "Christian_music",
    "Puzzle_video_game",
    "Fashion",
    "Classical_music",
    "Professional_wrestling",
    "Boxing",
    "Music_video_game",
    "Racing_video_game",
    "Volleyball",
    "Motorsport",
    "Mixed_martial_arts",
    "Sports_game",
    "Golf",
    "Baseball",
    "Physical_attractiveness",
    "Tennis",
    "Basketball",
)

# Prefix that turns a bare category label into its category URL.
TOPIC_URL_PREFIX = "https://topics.example.org/wiki/"

# Lower-case relevance languages the digest publishes, with their published codes.
LANGUAGE_CODES = {
    "en": "EN",
    "fr": "FR",
    "es": "ES",
    "de": "DE",
    "el": "EL",
    "it": "IT",
    "pl": "PL",
    "ro": "RO",
}

# Watch-page and thumbnail URL templates of the video platform.
WATCH_URL_PREFIX = "https://watch.example.net/v/"
IMAGE_URL_PREFIX = "https://img.example.net/vi/"

# Integer count text: optional minus and digits.  (``$`` would also match before a final newline.)
INTEGER_TEXT = r"^-?[0-9]+\z"
# Decimal or exponent count text, e.g. 12.7, 1e3, -3.9.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# ---------------------------------------------------------------- time ----

def utc_text(ts: Column | str) -> Column:
    """Timestamp -> ``yyyy-MM-ddTHH:mm:ssZ`` (the session zone is pinned to UTC)."""
    return F.date_format(_col(ts), UTC_TEXT_FORMAT)


def parse_utc_text(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text -> timestamp; anything else -> null."""
    return F.try_to_timestamp(_col(text), F.lit(UTC_TEXT_FORMAT))


def utc_text_day(text: Column | str) -> Column:
    """UTC date of a ``yyyy-MM-ddTHH:mm:ssZ`` text; null when it does not parse."""
    return F.to_date(parse_utc_text(text))


def epoch_ms_day(ms: Column | str) -> Column:
    """UTC date of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


# -------------------------------------------------------------- counts ----

def coerce_count(text: Column | str) -> Column:
    """Count text -> bigint the way the digest reads stored counts.

    Trimmed integer text is taken as is; decimal or exponent text is truncated
    toward zero ('12.7' -> 12, '1e3' -> 1000, '-3.9' -> -3); null, empty or any
    other text is 0.
    """
    t = F.trim(_col(text))
    as_int = F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
    as_num = F.when(t.rlike(NUMERIC_TEXT), t.try_cast("decimal(38,19)").try_cast("bigint"))
    return F.coalesce(as_int, as_num, F.lit(0).cast("bigint"))


def integer_text_value(text: Column | str) -> Column:
    """Value of untrimmed integer text (optional minus, digits); else null."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def count_text_class(text: Column | str) -> Column:
    """Outcome class of a stored count text: null, empty, integer, numeric or junk."""
    c = _col(text)
    t = F.trim(c)
    return (F.when(c.isNull(), "null")
            .when(t == "", "empty")
            .when(t.rlike(INTEGER_TEXT), "integer")
            .when(t.rlike(NUMERIC_TEXT), "numeric")
            .otherwise("junk"))


def engagement_score(views: Column, likes: Column, comments: Column,
                     view_weight: int = 1, like_weight: int = 1,
                     comment_weight: int = 1) -> Column:
    """Weighted engagement: views, likes and comments; favorites are not scored."""
    return (views * F.lit(view_weight) + likes * F.lit(like_weight)
            + comments * F.lit(comment_weight))


# -------------------------------------------------------------- topics ----

def qualify_topics(labels: Iterable[str], prefix: str = TOPIC_URL_PREFIX) -> list[str]:
    """Denylist entries -> category URLs; entries already starting https:// stay."""
    return [x if x.startswith("https://") else prefix + x for x in labels]


def default_denylist() -> list[str]:
    return qualify_topics(NON_RELEVANT_TOPICS)


def has_relevant_category(categories: Column | str, denylist: Iterable[str]) -> Column:
    """True when at least one category URL is outside the denylist.

    Exact, case-sensitive match on the whole URL.  Empty and null lists are
    false.  This is deliberately not ``arrays_overlap``: a video tagged with a
    denied and an allowed category stays relevant.
    """
    deny = F.array(*[F.lit(x) for x in denylist]) if denylist else F.array().cast("array<string>")
    return F.coalesce(F.exists(_col(categories), lambda c: ~F.array_contains(deny, c)), F.lit(False))


def topic_label(url: Column | str) -> Column:
    """Category URL -> text after its last '/' once trailing slashes are removed."""
    stripped = F.regexp_replace(_col(url), "/+$", "")
    return F.substring_index(stripped, "/", -1)


def topic_slug(topic: Column | str) -> Column:
    """Spaces in a topic become underscores; null stays null."""
    return F.translate(_col(topic), " ", "_")


def language_code(lang: Column | str, codes: Mapping[str, str] = LANGUAGE_CODES) -> Column:
    """Lower-case the language, then map the published ones; anything else is null."""
    pairs = []
    for k, v in codes.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.lower(_col(lang)))


# ----------------------------------------------------------- durations ----

_NUM = r"([0-9]+(?:\.[0-9]+)?)"
# ISO-8601 duration of weeks, days, hours, minutes and seconds, at least one part.
DURATION_PATTERN = (
    r"^P(?=[0-9]|T[0-9])(?:" + _NUM + r"W)?(?:" + _NUM + r"D)?"
    r"(?:T(?=[0-9])(?:" + _NUM + r"H)?(?:" + _NUM + r"M)?(?:" + _NUM + r"S)?)?\z"
)
_DURATION_WEIGHTS = (604_800, 86_400, 3_600, 60, 1)


def is_valid_duration(text: Column | str) -> Column:
    c = _col(text)
    return F.coalesce(c.rlike(DURATION_PATTERN), F.lit(False))


def duration_seconds(text: Column | str) -> Column:
    """ISO-8601 duration text -> seconds (double); null when not a valid duration."""
    c = _col(text)
    total = None
    for idx, weight in enumerate(_DURATION_WEIGHTS, start=1):
        part = F.coalesce(
            F.regexp_extract(c, DURATION_PATTERN, idx).try_cast("double"), F.lit(0.0))
        term = part * F.lit(float(weight))
        total = term if total is None else total + term
    return F.when(is_valid_duration(c), total)


# --------------------------------------------------------------- names ----

_CAMEL = re.compile(r"(?<!^)([A-Z])")


def snake_name(name: str) -> str:
    """camelCase -> snake_case: underscore before each non-initial capital, then lower."""
    return _CAMEL.sub(r"_\1", name).lower()


def snake_key(key: Column) -> Column:
    """The same rename rule as ``snake_name``, applied to map keys."""
    return F.lower(F.regexp_replace(key, r"(?<!^)([A-Z])", "_$1"))


def snake_keys(fields: Column | str) -> Column:
    """Map with its keys renamed by ``snake_key``; a key stays as it is when the new name is taken.

    Of a key that the map holds twice, the first entry is kept.
    """
    keys = F.map_keys(_col(fields))
    renamed = F.transform(keys, snake_key)

    def entry(e: Column, i: Column) -> Column:
        key, new = e["key"], snake_key(e["key"])
        taken = F.array_contains(keys, new) | (F.array_position(renamed, new) <= i)
        return F.struct(F.when(taken, key).otherwise(new).alias("key"), e["value"].alias("value"))

    once = F.filter(F.transform(F.map_entries(_col(fields)), entry),
                    lambda e, i: F.array_position(keys, F.get(keys, i)) == i + 1)
    return F.map_from_entries(once)


# ----------------------------------------------------------- ids, keys ----

def mint_id(namespace: str, *cols: Column | str) -> Column:
    """Deterministic surrogate id in UUID text form.

    The id is a SHA-256 of the namespace and the given columns, so a retried
    task or a rerun mints the same id for the same input row.
    """
    parts = [F.lit(namespace)] + [F.coalesce(_col(c).cast("string"), F.lit("␀")) for c in cols]
    h = F.sha2(F.concat_ws("\u001f", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def composite_key(*cols: Column | str, sep: str = "|") -> Column:
    """Bar-joined message key; null when any part is null."""
    items: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            items.append(F.lit(sep))
        items.append(_col(c).cast("string"))
    return F.concat(*items)


def pick_thumbnail(thumbnails: Column | str, quality: str = "high") -> Column:
    """URL of one thumbnail size, or null; no other size is tried."""
    return _col(thumbnails).getField(quality).getField("url")


def watch_url(video_id: Column | str, prefix: str = WATCH_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), _col(video_id))


def image_url(video_id: Column | str, image_type: Column | str,
              prefix: str = IMAGE_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), _col(video_id), F.lit("/"), _col(image_type), F.lit(".jpg"))


# ---------------------------------------------------- content addresses ----

def content_hash(content: Column | str) -> Column:
    """Lower-case hex SHA-256 of the bytes."""
    return F.sha2(_col(content), 256)


def content_path(base: str, h: Column | str) -> Column:
    """``base/h[0:4]/h[4:8]/h[8:12]/h``: hash-prefixed store layout."""
    hc = _col(h)
    return F.concat_ws("/", F.lit(base), F.substring(hc, 1, 4), F.substring(hc, 5, 4),
                       F.substring(hc, 9, 4), hc)


def content_digest(h: Column | str) -> Column:
    return F.concat(F.lit("sha256:"), _col(h))


def content_checksum(h: Column | str) -> Column:
    """Standard base64 of the raw 32-byte digest."""
    return F.base64(F.unhex(_col(h)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
