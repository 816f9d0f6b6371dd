"""Removal of passages that repeat anywhere in a corpus, by windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.common import lookup

LINE_END = r"(?<=\n)"
SENTENCE_END = r"(?<=\n)|(?<=[.!?] )"


def _window(solid: Column, k: Column, least_characters: int) -> Column:
    """The run of three lines that begins at the ``k``-th of ``solid``: first and last place in the text, and a hash."""
    three = [F.get(solid, k + step) for step in range(3)]
    size = three[0]["size"] + three[1]["size"] + three[2]["size"]
    whole = F.when(size >= least_characters, F.xxhash64(*[line["hash"] for line in three]))
    return F.struct(three[0]["place"].alias("first"), three[2]["place"].alias("last"), whole.alias("hash"))


def _repeatable_windows(docs: DataFrame, own_hash: Column, line_end: str, least_characters: int) -> DataFrame:
    """Every run of three lines that are not blank, as (doc_id, text_hash, first, last, hash)."""

    def measured(line: Column, place: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r\n"))
        return F.struct(place.alias("place"), F.length(bare).alias("size"), F.xxhash64(bare).alias("hash"))

    lined = docs.select("doc_id", own_hash.alias("text_hash"), F.transform(F.split("text", line_end, -1), measured).alias("lines"))
    solid = lined.withColumn("solid", F.filter("lines", lambda line: line["size"] > 0))
    runs = F.transform(F.sequence(F.lit(0), F.size("solid") - 3), lambda k: _window(F.col("solid"), k, least_characters))
    runs = F.when(F.size("solid") >= 3, runs)
    return solid.select("doc_id", "text_hash", F.inline(runs)).where("hash is not null")


def remove_repeated_passages(docs: DataFrame, sentences: bool = True, least_characters: int = 0) -> DataFrame:
    """Take out of ``text`` every line that lies in a window of three lines found earlier in the corpus.

    Earlier means a smaller ``doc_id``, then a smaller place in the text; null
    ids come first and count as one document, as do rows that share an id, so
    equal rows stay equal. Blank lines are passed over. Adds ``removed_lines``;
    a text that lies in repeated windows as a whole becomes empty, texts of
    fewer than three lines stay, null stays null. Other columns are kept.

    With ``sentences``, a line ends at a sentence's end too, so a passage inside
    a long paragraph is found as well. Windows of fewer than
    ``least_characters`` are never taken for copies.

    Hashes are compared by a partial aggregate first, so a passage in a third
    of all documents sends one row for each task.
    """
    line_end = SENTENCE_END if sentences else LINE_END
    own_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    windows = _repeatable_windows(docs, own_hash, line_end, least_characters)
    place = F.struct("doc_id", "first")
    repeated = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("origin"))
    repeated = lookup(repeated.where("copies > 1").drop("copies"), row_limit=1_000_000)
    later = windows.join(repeated, "hash").where(~place.eqNullSafe(F.col("origin")))
    covered = later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    places = F.array_distinct(F.flatten(F.transform("spans", lambda span: F.sequence(span["first"], span["last"]))))
    covered = lookup(
        covered.select(F.col("doc_id").alias("covered_id"), F.col("text_hash").alias("covered_hash"), places.alias("covered_lines")),
        row_limit=200_000,
    )
    same = docs["doc_id"].eqNullSafe(covered["covered_id"]) & (own_hash == covered["covered_hash"])

    def uncovered(lines: Column) -> Column:
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered_lines"))
        return F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "")

    # The lines are a variable here. Filters on the new text repeat its expression, which must not split the text for every line.
    text = F.get(F.transform(F.array(F.split("text", line_end, -1)), uncovered), F.lit(0))
    return (
        docs.join(covered, same, "left")
        .withColumn("text", F.when(F.col("covered_lines").isNull(), F.col("text")).otherwise(text))
        .withColumn("removed_lines", F.coalesce(F.size("covered_lines"), F.lit(0)))
        .select(*docs.columns, "removed_lines")
    )
