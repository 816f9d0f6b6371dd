"""Secret scans over the whole history of a corpus, with a ledger of the contents scanned so far."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Published formats. Where a length belongs to the pattern itself, as no shorter match can hide a longer one.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
# Raise it with every change of a rule; contents are then scanned again.
RULES_VERSION = 1

LEDGER_SCHEMA = "blob string, rules_version int, spans array<struct<start:int,rule:int,end:int>>"


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Places of a rule's matches in code points: the lengths of what lies between them and of the matches, added up."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    lengths = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)), F.length).alias("gap"),
        F.transform(found, F.length).alias("size"),
        F.transform(judged, F.length).alias("judged"),
    )
    kind = "array<struct<start:int,rule:int,end:int>>"

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["size"]
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        spans = F.when(match["judged"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(kind).alias("spans"))

    none = F.array().cast(kind)
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    # Few texts hold a secret, so one search spares the rest the measuring.
    return F.when(text.rlike(rule.pattern), F.aggregate(lengths, begin, add, lambda state: state["spans"])).otherwise(none)


def content_address(text: str = "text") -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def scan_unseen(
    versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES, rules_version: int = RULES_VERSION
) -> DataFrame:
    """Ledger rows (blob, rules_version, spans) for the contents of ``versions`` that the ledger lacks.

    Each content is scanned once, however many paths and versions hold it, and
    only if the ledger has no row for it under these rules. Append the result
    to the ledger; running again after a failure adds nothing twice.
    """
    blobs = versions.select(content_address().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.dropDuplicates(["blob"])
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == rules_version).select("blob"), "blob", "left_anti")
    spans = F.concat(*[_spans(F.col("text"), number, rule) for number, rule in enumerate(rules)])
    return blobs.select("blob", F.lit(rules_version).alias("rules_version"), F.array_sort(spans).alias("spans"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules_version: int = RULES_VERSION) -> DataFrame:
    """Every row of ``versions`` without its text, with the ``spans`` found in its content (null: not scanned yet)."""
    known = ledger.where(F.col("rules_version") == rules_version).select("blob", "spans")
    paths = versions.withColumn("blob", content_address()).drop("text")
    return paths.join(known, "blob", "left")


def spans_text(spans: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ","
    )
