"""Tag generators and the per-user tag sum.

Every log row adds weight 1 to each of its tags; a user's profile sums them.
Tags are produced in long form, one ``(key, tag)`` row per tag, so that
lookups become joins and the final sum is a plain combinable aggregation on
``(key, tag)``: a user with a huge share of rows is pre-summed in every task
before the shuffle, and no list of tags is ever gathered per user.

A ``Tagger`` states what it adds to a row: tags computed from the row, a lookup
they need, a word list they are checked against.  ``row_tags`` joins any number
of taggers, the caller's own among them, into one pass over the log.
``default_taggers`` builds the profile set: ad slot, app, channel, keywords,
region and business areas.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, nonblank, split_keep_empties, utf16_length
from adlens.operators.geo import with_point_cell
from adlens.operators.joins import lookup_join


@dataclass(frozen=True)
class Lookup:
    """A table whose first column is a key, unique in it, and ``key``, which
    adds that key to the rows as a column of the given name."""

    table: DataFrame
    key: Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class WordList:
    """Words that decide which of a tagger's candidates count: those on the list
    (``listed``) or those not on it.  Candidates for which ``fits`` is false
    never count, and ``prefix`` goes before those that do."""

    words: DataFrame
    listed: bool = True
    prefix: str = ""
    fits: Callable[[Column], Column] = lambda word: F.lit(True)


@dataclass(frozen=True)
class Tagger:
    """One row's tags as an array, repeats counting; null means none.  ``tags``
    is given the row's entry in ``lookup`` as a struct, null if there is none."""

    tags: Callable[[Column], Column]
    lookup: Lookup | None = None
    word_list: WordList | None = None


@dataclass(frozen=True)
class TagRules:
    """Options of the profile taggers.

    slot_pad: the character between ``LC`` and a one-digit ad-slot type; the
      profile jobs write the letter ``O``, a zero gives ``LC09``.
    app_fallback_only: add the dictionary APP tag only when the logged app
      name is blank, so that a row has at most one APP tag.
    app_missing: the APP suffix of an app id the dictionary lacks.
    keywords: ``listed`` keeps keywords on the stop list, ``unlisted`` the others.
    """

    slot_pad: str = "O"
    app_fallback_only: bool = False
    app_missing: str = "NoKnow"
    keywords: str = "listed"


AS_WRITTEN = TagRules()
INTENDED = TagRules(slot_pad="0", app_fallback_only=True, keywords="unlisted")


def present(cond: Column, value: Column) -> Column:
    """A one-element array of ``value`` when ``cond`` holds, else an empty array."""
    return F.when(cond, F.array(value)).otherwise(F.array().cast("array<string>"))


def local_tags(rules: TagRules = AS_WRITTEN) -> Column:
    """Tags computed from the row alone: ad slot, slot name, logged app name,
    channel, province and city.  Built with ``concat`` of small arrays, which
    stays inside generated code (``array_compact`` would not)."""
    slot_type = F.col("adspacetype").cast("string")
    slot = F.concat(
        F.lit("LC"),
        F.when(F.col("adspacetype") > 9, slot_type).otherwise(F.concat(F.lit(rules.slot_pad), slot_type)),
    )

    def prefixed(prefix: str, c: str) -> Column:
        return present(nonblank(F.col(c)), F.concat(F.lit(prefix), F.col(c)))

    return F.concat(
        F.array(slot),
        prefixed("LN", "adspacetypename"),
        prefixed("APP", "appname"),
        F.array(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))),
        prefixed("ZP", "provincename"),
        prefixed("ZC", "cityname"),
    )


def local_tagger(rules: TagRules = AS_WRITTEN) -> Tagger:
    return Tagger(lambda _: local_tags(rules))


def app_name_tagger(apps: DataFrame, rules: TagRules = AS_WRITTEN) -> Tagger:
    """``APP`` + the looked-up name of a non-blank app id, or ``APP`` +
    ``rules.app_missing`` when the lookup lacks the id.  ``apps`` is
    ``(appid, appname)``, unique on ``appid``."""

    def tags(found: Column) -> Column:
        wanted = nonblank(F.col("appid"))
        if rules.app_fallback_only:
            wanted = wanted & is_blank(F.col("appname"))
        return present(wanted, F.concat(F.lit("APP"), F.coalesce(found["appname"], F.lit(rules.app_missing))))

    return Tagger(tags, Lookup(apps.select("appid", "appname"), lambda rows, name: rows.withColumn(name, F.col("appid"))))


def keyword_tagger(words: DataFrame, rules: TagRules = AS_WRITTEN) -> Tagger:
    """``K`` + each '|'-separated keyword of 3 to 8 UTF-16 units that is on
    the stop list (``listed``) or not on it (``unlisted``).  Repeats count."""
    if rules.keywords not in ("listed", "unlisted"):
        raise ValueError("keywords must be 'listed' or 'unlisted'")
    stop = WordList(words, rules.keywords == "listed", "K", lambda word: utf16_length(word).between(3, 8))
    return Tagger(lambda _: split_keep_empties(F.col("keywords"), "|"), word_list=stop)


def business_area_tagger(cache_areas: DataFrame) -> Tagger:
    """One unprefixed tag per business area of the cached cell of an
    in-bounds point.  ``cache_areas`` is ``(geohash, areas array<string>)``."""
    return Tagger(lambda found: found["areas"], Lookup(cache_areas.select("geohash", "areas"), with_point_cell))


def default_taggers(apps: DataFrame, words: DataFrame, cache_areas: DataFrame, rules: TagRules = AS_WRITTEN) -> list[Tagger]:
    """The profile taggers: ad slot, apps, channel, keywords, region, business areas."""
    return [
        local_tagger(rules),
        app_name_tagger(apps, rules),
        keyword_tagger(words, rules),
        business_area_tagger(cache_areas),
    ]


def row_tags(rows: DataFrame, taggers: Sequence[Tagger], keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Every tagger's tags of every row, one ``(keys..., tag)`` row per tag.

    The rows are read once, whatever the number of taggers and the size of
    their lookups: all tags and candidates come out of one explode, and
    candidates are then checked against their word lists.  Only the way a lookup
    is joined depends on its size, so a stream can restart after one has grown."""
    arrays = []
    for i, tagger in enumerate(taggers):
        found = F.lit(None)
        if tagger.lookup is not None:
            key, *values = tagger.lookup.table.columns
            side = tagger.lookup.table.select(F.col(key).alias(f"_key{i}"), F.struct(*values).alias(f"_found{i}"))
            rows = lookup_join(tagger.lookup.key(rows, f"_key{i}"), side, f"_key{i}", "left")
            found = F.col(f"_found{i}")
        arrays.append(F.coalesce(tagger.tags(found), F.array().cast("array<string>")))

    # Tags first, then the candidates of each word list: which is which is known by the position.
    lists = [tagger.word_list for tagger in taggers if tagger.word_list is not None]
    plain = [a for a, tagger in zip(arrays, taggers, strict=True) if tagger.word_list is None]
    candidates = [a for a, tagger in zip(arrays, taggers, strict=True) if tagger.word_list is not None]
    staged = rows.select(*keys, F.concat(F.array().cast("array<string>"), *plain).alias("_part0"), *[a.alias(f"_part{i}") for i, a in enumerate(candidates, 1)])
    parts = [F.col(f"_part{i}") for i in range(len(lists) + 1)]
    if not lists:
        return staged.select(*keys, F.explode(parts[0]).alias("tag"))
    ends = [F.size(parts[0])]
    for part in parts[1:-1]:
        ends.append(ends[-1] + F.size(part))
    items = staged.select(*keys, *[end.alias(f"_end{i}") for i, end in enumerate(ends)], F.posexplode(F.concat(*parts)).alias("_pos", "_item"))

    tag, fits = F.col("_item"), F.lit(True)
    for i, word_list in enumerate(lists):  # a later list's items lie past its end too, so the last one that applies decides
        past = F.col("_pos") >= F.col(f"_end{i}")
        tag = F.when(past, F.concat(F.lit(word_list.prefix), F.col("_item"))).otherwise(tag)
        fits = F.when(past, word_list.fits(F.col("_item"))).otherwise(fits)
    probes = []
    for i in range(len(lists)):
        inside = F.col("_pos") >= F.col(f"_end{i}")
        if i + 1 < len(lists):
            inside = inside & (F.col("_pos") < F.col(f"_end{i + 1}"))
        probes.append(F.when(inside, F.col("_item")).alias(f"_probe{i}"))
    tagged = items.filter(fits).select(*keys, tag.alias("tag"), *probes)
    for i, word_list in enumerate(lists):
        listed = word_list.words.select(F.col("word").alias(f"_probe{i}")).distinct().withColumn(f"_listed{i}", F.lit(True))
        on_list = F.col(f"_listed{i}").isNotNull()
        tagged = lookup_join(tagged, listed, f"_probe{i}", "left")
        tagged = tagged.filter(F.col(f"_probe{i}").isNull() | (on_list if word_list.listed else ~on_list))
    return tagged.select(*keys, "tag")


def sum_tags(tags: DataFrame, keys: Sequence[str] = ("user_id",), tag: str = "tag") -> DataFrame:
    """Weight per ``(keys..., tag)``: the number of tag rows, repeats included."""
    return tags.groupBy(*keys, tag).agg(F.count(F.lit(1)).alias("weight"))


# ---------------------------------------------------------------- device taggers

# Operating-system tags by client code, as the device tagger writes them
# ('WinPhone' is followed by two spaces).
OS_TAGS = {1: "Android D00010001", 2: "IOS D00010002", 3: "WinPhone  D00010003"}
OS_TAG_OTHER = "其他 D00010004"

# Network tags as written: every network type gets the same code, with a
# trailing space.
NETWORK_TAG_AS_WRITTEN = "D00020001 "

# Network tags with distinct codes per network type name (case-sensitive).
NETWORK_TAGS = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_TAG_OTHER = "D00020005"

# Carrier tags by carrier name: China Mobile, Unicom, Telecom.
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_TAG_OTHER_AS_WRITTEN = "D000300014"
CARRIER_TAG_OTHER = "D00030004"


def _code_table(c: Column, table: dict, other: str) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(F.lit(other))


def device_tags(corrected: bool = False) -> Column:
    """The three device tags of a row: operating system, network and carrier."""
    os_tag = _code_table(F.col("client"), OS_TAGS, OS_TAG_OTHER)
    if corrected:
        net = _code_table(F.col("networkmannername"), NETWORK_TAGS, NETWORK_TAG_OTHER)
        carrier = _code_table(F.col("ispname"), CARRIER_TAGS, CARRIER_TAG_OTHER)
    else:
        net = F.lit(NETWORK_TAG_AS_WRITTEN)
        carrier = _code_table(F.col("ispname"), CARRIER_TAGS, CARRIER_TAG_OTHER_AS_WRITTEN)
    return F.array(os_tag, net, carrier)


def device_tagger(corrected: bool = False) -> Tagger:
    return Tagger(lambda _: device_tags(corrected))


def hour_tagger() -> Tagger:
    """``HR`` + the two digits of the hour at which the row is dated, if there are two."""
    hour = F.substring("requestdate", 12, 2)
    return Tagger(lambda _: present(F.coalesce(hour.rlike(r"^[0-9]{2}\z"), F.lit(False)), F.concat(F.lit("HR"), hour)))
