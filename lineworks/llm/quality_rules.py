"""Quality rules for texts: a table of thresholds, compiled into expressions that Spark evaluates itself."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

# Very common words of English, German, French and Spanish, of which running text is full.
STOP_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es lo los las no para por se su y
""".split()


class Rule(NamedTuple):
    """Least and greatest value of a ratio that a text may have; None is no bound."""

    name: str
    ratio: Column
    least: float | None = None
    most: float | None = None


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def base_rules() -> tuple[Rule, ...]:
    """Texts that are too short or repeat themselves are bad in any language."""
    return (
        Rule("words", F.col("n_words"), least=20),
        Rule("repeated words", _share("n_repeat_words", "n_words"), most=0.3),
    )


def ratio_rules() -> tuple[Rule, ...]:
    """Bounds that running text of the four languages keeps; tables, markup and word lists break them."""
    return (
        Rule("characters per word", _share("word_chars", "n_words"), least=2, most=20),
        Rule("symbols per word", _share("n_symbols", "n_words"), most=0.4),
        Rule("stop words", _share("n_stop_words", "n_words"), least=0.02),
        Rule("duplicate lines", _share("n_dup_lines", "n_lines"), most=0.5),
    )


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a row of measures breaks."""
    broken = [
        F.when((r.ratio < r.least if r.least is not None else F.lit(False)) | (r.ratio > r.most if r.most is not None else F.lit(False)), r.name)
        for r in rules
    ]
    return F.array_compact(F.array(*broken).cast("array<string>"))


def _repeated_words(windows: str, width: int) -> Column:
    """Places covered by windows that occur more than once; ``windows`` has (hash, place), sorted."""
    own = F.col(windows)
    repeated = F.filter(own, lambda w, i: (F.get(own, i - 1)["hash"] == w["hash"]) | (F.get(own, i + 1)["hash"] == w["hash"]))
    places = F.sort_array(F.transform(repeated, lambda w: w["place"]))
    # A window covers the places up to the next one, or all its own.
    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")), lambda s, p: F.struct(
        (s["n"] + F.least(p - s["last"], F.lit(width))).alias("n"), p.alias("last")
    ), lambda s: s["n"])


def measure(docs: DataFrame, width: int = 8) -> DataFrame:
    """What the rules look at, counted over whole texts: a row ``document`` and its measures.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_stop_words``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words``
    (in runs of ``width`` words, a power of two, that the text has twice or more). A null text has none.
    """
    steps = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_WHITE_SPACE))
    steps = steps.withColumns({"words": F.filter(F.split("text", WHITE_SPACE), lambda w: w != ""), "lines": lines})
    steps = steps.select(
        "document", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
    )
    # Hashes of runs of 1, 2, 4 ... words, each from two of half the length.
    reach = 1
    while reach < width:
        steps = steps.withColumn("runs", F.zip_with("runs", F.slice("runs", F.lit(reach + 1), F.size("runs")), lambda a, b: F.xxhash64(a, b)))
        reach *= 2
    steps = steps.withColumn("runs", F.slice("runs", F.lit(1), F.greatest(F.size("runs") - width + 1, F.lit(0))))
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    steps = steps.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    repeated = F.coalesce(_repeated_words("runs", width), F.lit(0)).cast("long")
    return steps.withColumn("n_repeat_words", repeated).drop("runs")


def judge(docs: DataFrame) -> DataFrame:
    """``measure`` with ``base_failed``, the names of all ``failed`` rules, and ``kept`` where there is none."""
    measured = measure(docs).withColumns({"_base": failed_rules(base_rules()), "_ratios": failed_rules(ratio_rules())})
    failed = F.concat("_base", "_ratios")
    return measured.withColumns({"base_failed": F.size("_base") > 0, "failed": failed, "kept": F.size(failed) == 0}).drop("_base", "_ratios")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` whose text breaks no rule; see ``judge``."""
    return judge(docs).where("kept").select("document.*")
