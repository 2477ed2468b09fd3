"""Secret scans over every version of every file, with a ledger of what has
been scanned.

Each text is addressed by the SHA-256 of its content (a blob).  The ledger
records, per blob and version of the rules, the secrets found in it.  A scan
looks only at pairs of blob and rule version the ledger lacks, each once
however many paths hold that content, and then joins all findings back to all
paths.  Scanning the same table again reads no text twice.

Everything runs as DataFrame expressions.  A regular expression's matches and
the pieces between them give each match's place, in code points, as a running
sum of lengths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.joins import fits_broadcast
from adlens.workspace import cut_lineage, new_run_folder


@dataclass(frozen=True)
class SecretRule:
    """A secret is ``letters`` repeated, after ``lead``; matches whose secret
    is shorter than ``least`` characters are dropped."""

    kind: str
    lead: str
    secret: str
    letters: str
    least: int
    runs_only: bool = False  # nothing but whole runs of letters can match, so short ones need no match of their own

    @property
    def pattern(self) -> str:
        """Group 2 is the secret."""
        return self.long_pattern if self.runs_only else f"({self.lead})({self.secret}{self.letters}+)"

    @property
    def long_pattern(self) -> str:
        """Like ``pattern``, for secrets of sufficient length."""
        return f"({self.lead})({self.secret}{self.letters}{{{self.least - len(self.secret)},}})"


SECRET_RULES = (
    SecretRule(
        "assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "", "[A-Za-z0-9+/_.=-]", 6
    ),
    SecretRule("access", "", "AKIA", "[A-Z0-9]", 20, runs_only=True),
    SecretRule("hex", "", "", "[0-9a-f]", 24, runs_only=True),
)

# Changes whenever the rules do, so that every blob is scanned again.
RULES_VERSION = "1"

# Up to this many unseen contents are looked up by a broadcast of their addresses,
# more of them by a broadcast of marks: bits at places given by a hash.
BROADCAST_UNSEEN = 100_000

# Bits per unseen content, and bits at most (32 MB).  Fewer bits let more copies of a text be scanned again, but miss none.
MARK_BITS = 16
MAX_MARK_BITS = 1 << 28

LEDGER_SCHEMA = "blob binary, rules string, spans array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def blob_of(text: Column) -> Column:
    """The content address of a text; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def find_spans(texts: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES) -> DataFrame:
    """``blob``, ``kind``, ``rank`` (the rule's position), ``start`` and
    ``end`` of every secret in ``texts`` (``blob``, ``text``): leftmost
    non-overlapping matches per rule, in code points, end exclusive.  A text
    that comes several times counts once."""
    found = []
    for rank, rule in enumerate(rules):
        hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        sizes = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(2)), F.char_length)
        parts = F.arrays_zip(
            F.transform(hits, F.char_length).alias("hit"), sizes.alias("secret"), F.transform(F.split("text", rule.pattern, -1), F.char_length).alias("gap")
        )
        found.append(
            F.struct(
                F.lit(rule.kind).alias("kind"),
                F.lit(rank).alias("rank"),
                F.lit(rule.least).alias("least"),
                F.when(F.col("text").rlike(rule.pattern), parts).alias("parts"),
            )
        )
    by_rule = texts.select("blob", F.explode(F.array(*found)).alias("r")).select("blob", "r.kind", "r.rank", "r.least", "r.parts")
    placed = by_rule.select("blob", "kind", "rank", "least", F.posexplode("parts").alias("at", "part"))
    placed = placed.dropDuplicates(["blob", "rank", "at"])
    so_far = Window.partitionBy("blob", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum((F.col("part.gap") + F.coalesce("part.hit", F.lit(0))).cast("long")).over(so_far)
    spans = placed.select("blob", "kind", "rank", "least", "part", end.alias("end")).filter(F.col("part.secret") >= F.col("least"))
    return spans.select("blob", "kind", "rank", (F.col("end") - F.col("part.hit")).alias("start"), "end")


def read_ledger(spark: SparkSession, path: str, rules_version: str = RULES_VERSION) -> DataFrame:
    """Blobs scanned with this version of the rules, one row each; none if there is no ledger yet."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    return ledger.filter(F.col("rules") == rules_version)


def _marked(texts: DataFrame, unseen: DataFrame) -> DataFrame:
    """The rows of ``texts`` that ``unseen`` (``blob``, ``id``) names, and a few
    others whose hash falls on the same bit.  Only bits are sent to the texts,
    which stay where they are read."""
    bits = min(MAX_MARK_BITS, max(1 << 15, MARK_BITS * unseen.count()))
    place = F.pmod(F.xxhash64("blob", "id"), F.lit(bits))
    marks = unseen.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket")
    return found.filter(F.getbit(byte, (bit % 8).cast("int")) == 1)


def scan_versions(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = SECRET_RULES,
    rules_version: str = RULES_VERSION,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return, for every row,
    ``id_col`` and ``spans``: the secrets in its text as an array of ``start``,
    ``rank``, ``end`` and ``kind``, by start and then by rule.  Texts without
    secrets, null texts among them, have an empty array.  Rows that repeat an
    id, or have none, are kept.  One scan at a time may write a ledger."""
    spark = versions.sparkSession
    texts = versions.select(F.col(id_col).alias("id"), blob_of(F.col(text_col)).alias("blob"), F.col(text_col).alias("text"))
    addressed = cut_lineage(texts.select("id", "blob"), "secrets-addressed")
    known = read_ledger(spark, ledger_path, rules_version).select("blob")
    # One row holds each unseen content: the one with the smallest id.
    unseen = addressed.groupBy("blob").agg(F.min("id").alias("id")).join(known, "blob", "left_anti")
    unseen = cut_lineage(unseen, "secrets-unseen")
    # The texts are picked out where they are read, whatever their number.
    if fits_broadcast(unseen, BROADCAST_UNSEEN):
        chosen = F.broadcast(unseen.select(F.col("blob").alias("b"), F.col("id").alias("i")))
        fresh = texts.join(chosen, (F.col("blob") == F.col("b")) & F.col("id").eqNullSafe(F.col("i")))
    else:
        fresh = _marked(texts, unseen)
    spans = find_spans(fresh.select("blob", "text"), rules)
    found = spans.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<start: bigint, rank: int, end: bigint, kind: string>>")
    entries = unseen.select("blob").join(found, "blob", "left")
    entries.select("blob", F.lit(rules_version).alias("rules"), F.coalesce("spans", none).alias("spans")).write.mode("append").parquet(ledger_path)

    findings = read_ledger(spark, ledger_path, rules_version).filter(F.size("spans") > 0).select("blob", "spans")
    return addressed.join(findings, "blob", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def redact(text: Column, rules: Sequence[SecretRule] = SECRET_RULES, mark: str = "[REDACTED]") -> Column:
    """``text`` with every secret long enough for its rule replaced by ``mark``."""
    for rule in rules:
        text = F.regexp_replace(text, rule.long_pattern, "$1" + mark)
    return text


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    scanned = scan_versions(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_folder(spark, "secret-ledger"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scanned.select(
        "doc_id", *(number(rule.kind) for rule in SECRET_RULES), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )
