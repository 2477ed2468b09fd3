"""Benchmark decontamination by template canonicalisation.

A benchmark question may reach the corpus re-parameterised: other numbers,
names or units in the same sentences.  So texts are compared as templates.
Words are lower-cased and stripped of punctuation; numbers, names and units
become typed placeholders.  Windows of template words are hash-joined with the
benchmark's windows.  Names are known by their capitals, which a copy may
change, so a window has two forms: every capitalised word is a name, or none is.

Matches that lie where one occurrence of a question would put them are judged
together.  There each name, number or unit of the question stands for one
value in the document, the one most windows hold; windows with another value do
not count.  A document is contaminated by an item when one occurrence covers
enough of the item's windows, or when unchanged windows do so wherever they are.

Documents are never shuffled for a benchmark of up to ``BROADCAST_HASHES``
windows: words, windows and the search for their hashes run in one stage, and
only matches leave it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.joins import fits_broadcast, lookup_join
from adlens.workspace import cut_lineage

WINDOW_WORDS = 5
LEAST_COVERED = 0.8

# Benchmarks with up to this many window hashes send them to every task, eight bytes each.
BROADCAST_HASHES = 2_000_000
# Up to this many windows are sent with their words, too.
BROADCAST_WINDOWS = 200_000

# Words that count as units after a number.
UNITS = (
    "mm", "cm", "m", "km", "in", "ft", "miles", "mg", "g", "kg", "lb", "ml", "l", "litres", "liters", "seconds", "minutes", "hours",
    "days", "weeks", "months", "years", "cents", "dollars", "euros", "pounds", "percent", "degrees",
)

# Marks put before names and units.  Both sort before digits, and digits
# before letters, so one comparison tells a slot from a word.
NAME, UNIT = "\x01", "\x02"


def slot_words(text: Column) -> Column:
    """The words of a text in order: lower-cased, with names (any capitalised
    word) and units marked; a decimal number is one word."""
    spaced = F.regexp_replace(text, r"[\s\p{Z}]{2,}|[\s\p{Z}&&[^ ]]", " ")
    measured = F.regexp_replace(spaced, r"([0-9] )(?=(?i:" + "|".join(UNITS) + r")(?![\p{L}\p{N}]))", "$1" + UNIT)
    marked = F.regexp_replace(measured, rf"(?<![\p{{L}}\p{{M}}{UNIT}])(\p{{Lu}})", NAME + "$1")
    return F.regexp_extract_all(F.lower(marked), F.lit(rf"[{NAME}{UNIT}]?[\p{{L}}\p{{M}}]+|[0-9]+(?:[.,][0-9]+)*"), F.lit(0))


def bare(word: Column, below: str) -> Column:
    """A word without its mark, if the word sorts before ``below``."""
    return F.when(word < below, F.substr(word, F.lit(2))).otherwise(word)


def placeholder(word: Column) -> Column:
    """A slot's type in place of its value; other words as they are."""
    return F.when(word >= "a", word).when(word >= "0", F.lit("0")).otherwise(F.substring(word, 1, 1))


def template_windows(texts: DataFrame, key: str, text_col: str, short: Sequence[int] = ()) -> DataFrame:
    """Every window of the texts, in both forms: ``key``, ``at`` (its
    first word's position), ``window`` (hash of the form) and ``words`` (of the
    whole text).  Runs of ``short`` words are further windows, without
    placeholders.  Texts shorter than a window have none."""
    words = texts.select(F.col(key), slot_words(F.col(text_col)).alias("words"))
    last = F.size("words") - min([WINDOW_WORDS, *short])
    # Templates are made once a word, not once a window.
    forms = {
        "named": placeholder,
        "plain": lambda w: placeholder(bare(w, UNIT)),
        **({"bare": lambda w: bare(w, "0")} if short else {}),
    }
    words = words.select(key, "words", *(F.transform("words", form).alias(name) for name, form in forms.items()))
    # The outer form keeps the optimiser from splitting every text twice, once just to test for words.
    placed = words.select("*", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at")).filter("at is not null")
    run = lambda form, n: [F.get(form, F.col("at") + i) for i in range(n)]
    hashed = lambda form, n: F.when(F.col("at") + n <= F.size("words"), F.xxhash64(*run(form, n)))
    windows = F.array(hashed("named", WINDOW_WORDS), hashed("plain", WINDOW_WORDS), *(hashed("bare", n) for n in short))
    return placed.select(key, "at", "words", F.explode_outer(F.array_distinct(windows)).alias("window")).filter("window is not null")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``item_at``, ``window``, ``asked`` (its words), ``n`` (windows of
    the item) and ``n_words``.  An item of fewer than five words is one window,
    which documents must hold word for word."""
    questions = benchmark.filter("item_id is not null").select("item_id", "text")
    window = F.slice("words", F.col("at") + 1, WINDOW_WORDS).alias("asked")
    long = template_windows(questions, "item_id", "text").select("item_id", F.col("at").alias("item_at"), "window", window)
    # Five capitalised words in a row are a heading or shouting; as names alone they would fit any other five.
    long = long.filter(F.col("window") != F.xxhash64(*[F.lit(NAME)] * WINDOW_WORDS))
    brief = questions.select("item_id", slot_words(F.col("text")).alias("asked")).filter((F.size("asked") > 0) & (F.size("asked") < WINDOW_WORDS))
    # Words beyond the end are null, which a hash passes over.
    whole = F.xxhash64(*(bare(F.get("asked", F.lit(i)), "0") for i in range(WINDOW_WORDS - 1)))
    items = cut_lineage(long.unionByName(brief.select("item_id", F.lit(0).alias("item_at"), whole.alias("window"), "asked")).distinct(), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("n"), (F.max(F.col("item_at") + F.size("asked"))).alias("n_words"))
    return items.join(sizes, "item_id")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, least_covered: float = LEAST_COVERED, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents that hold a question of ``benchmark`` (``item_id``, ``text``),
    as pairs: ``id_col``, ``item_id``, ``covered`` (share of the item's windows
    found) and ``exact`` (no slot value was changed).

    Items of fewer than five words must occur word for word.  Null and empty
    texts hold nothing.  Rows that repeat an id are taken together; rows
    without an id are left out.  Clean documents are not returned."""
    items = cut_lineage(benchmark_windows(benchmark), "benchmark-items")
    short = sorted(r["n"] for r in items.select(F.size("asked").alias("n")).filter(F.col("n") < WINDOW_WORDS).distinct().collect())
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    theirs = template_windows(texts, "id", "text", short)
    hashes = items.select("window").distinct()
    if fits_broadcast(hashes, BROADCAST_HASHES):
        theirs = theirs.join(F.broadcast(hashes), "window", "left_semi")
    hits = theirs.select("id", "at", "window", F.slice("words", F.col("at") + 1, WINDOW_WORDS).alias("held"))
    both = F.zip_with("asked", "held", lambda a, h: F.when(a < "a", F.struct(bare(a, "0").alias("asked"), bare(h, "0").alias("held"))))
    matches = lookup_join(hits, items, "window", "inner", BROADCAST_WINDOWS)
    matches = matches.select("id", "item_id", "n", "n_words", "item_at", (F.col("at") - F.col("item_at")).alias("start"), F.filter(both, lambda p: p.isNotNull()).alias("pairs"))

    # Where the item would start tells its occurrences apart.  They are as long as the item, and words put in between shift
    # a start; so starts fall into cells of the item's length, in two rows of cells that overlap by half.  Unchanged windows
    # also count together wherever they are.  Each cell holds a bounded number of different matches.
    cell = lambda shift: F.floor((F.col("start") + shift) / F.col("n_words"))
    same = F.forall("pairs", lambda p: p["asked"] == p["held"])
    places = F.array(
        F.struct(F.lit(0).alias("row"), cell(F.lit(0)).alias("cell")),
        F.struct(F.lit(1).alias("row"), cell(F.floor(F.col("n_words") / 2)).alias("cell")),
        F.when(same, F.struct(F.lit(2).alias("row"), F.lit(0).cast("long").alias("cell"))),
    )
    placed = matches.select("id", "item_id", "n", "item_at", "pairs", same.alias("same"), F.explode(places).alias("place"))
    place = ["id", "item_id", "n", "place"]
    slots = placed.filter("place is not null").distinct().select("*", F.explode_outer("pairs").alias("pair"))
    votes = F.count(F.lit(1)).over(Window.partitionBy(*place, "pair"))
    most = F.max(F.struct("votes", "pair.held")).over(Window.partitionBy(*place, "pair.asked"))
    agrees = F.coalesce(F.col("pair.held") == most["held"], F.lit(True))
    judged = slots.repartition(*place).withColumn("votes", votes).withColumn("agrees", agrees)
    windows = judged.groupBy(*place, "item_at", "pairs", "same").agg(F.min("agrees").alias("agrees"))
    seen = F.count_distinct(F.when(F.col("agrees"), F.col("item_at")))
    occurrences = windows.groupBy(*place).agg(seen.alias("seen"), F.min("same").alias("same"))
    found = occurrences.groupBy("id", "item_id").agg(F.max(F.col("seen") / F.col("n")).alias("covered"), F.min("same").alias("exact"))
    return found.filter(F.col("covered") >= least_covered).select(F.col("id").alias(id_col), "item_id", "covered", "exact")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, changed parameters included."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
