"""Line-first quality rules: clean each document line by line, then judge what is left.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# Characters that decorate or separate rather than punctuate prose, and shouted runs.
NOISE = r"[#*$%&|<>=~^_\\{}]|[!?]{2,}"
TERMINAL = r"""[.!?:;,…。！？؟।][\s"'”’»)\]]*$"""
SEPARATORS = "|»›•·>"
NAVIGATION = rf"(^|\s)[{SEPARATORS}](\s|$)"
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "privacy policy",
    "sign up for",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use of cookies",
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in the text.

    Windows are told apart by a 64-bit hash.  Sorting (hash, position) puts equal windows
    side by side; the positions found this way are then merged into covered stretches.
    """

    def covered(starts: Column) -> Column:
        step = lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")
        )
        zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, zero, step, lambda acc: acc["n"])

    def repeated_starts(pairs: Column) -> Column:
        twice = lambda pair, at: F.coalesce(
            pair["h"] == F.get(pairs, at - 1)["h"], F.lit(False)
        ) | F.coalesce(pair["h"] == F.get(pairs, at + 1)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, twice), lambda pair: pair["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(
            F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at")))
        )
        return F.when(_repeats(hashes), covered(_let(pairs, repeated_starts))).otherwise(0)

    def widened(hashes: Column, width: int) -> Column:
        """Hashes of runs twice as long as the ``width`` words that ``hashes`` stand for."""
        runs = F.slice(hashes, F.lit(1), F.size(hashes) - width)
        return F.transform(runs, lambda h, at: F.xxhash64(h, F.get(hashes, at + width)))

    single = F.transform(words, lambda word: F.xxhash64(word))
    fours = _let(_let(single, lambda h: widened(h, 1)), lambda h: widened(h, 2))
    # Without a repeated run of four words there is none of eight.
    eights = lambda h: F.when(_repeats(h), _let(widened(h, 4), count)).otherwise(0)
    return F.when(F.size(words) > WINDOW, _let(fours, eights)).otherwise(F.lit(0))


def _repeats(values: Column) -> Column:
    return F.size(F.array_distinct(values)) < F.size(values)


def _line_passes(line: Column) -> Column:
    """Whether a line reads as prose: blank lines pass, and so does anything no rule names.

    * punctuation: at most a tenth of the line is decoration, and a short line of under
      four words ends like a sentence or a clause;
    * navigation: fewer than three free-standing separators;
    * boilerplate: none of the stock phrases in a line of at most 300 characters.
    """

    def stock(low: Column) -> Column:
        found = F.lit(False)
        for phrase in BOILERPLATE:
            found = found | F.contains(low, F.lit(phrase))
        return found

    size = F.length(line)
    decoration = size - F.length(F.regexp_replace(line, NOISE, ""))
    separators = size - F.length(F.translate(line, SEPARATORS, ""))
    fails = (
        (decoration * 10 > size)
        | ((separators >= 3) & (F.regexp_count(line, F.lit(NAVIGATION)) >= 3))
        | (
            (size < 60)
            & (F.size(F.split(F.trim(line), SPACE)) < 4)
            & ~F.rlike(line, F.lit(TERMINAL))
        )
        | ((size <= 300) & _let(F.lower(line), stock))
    )
    return ~fails | ~F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))


def quality_verdict(text: Column, max_lost: float = 0.6) -> Column:
    """The counts, the cleaned text and the verdict on one text, as a struct."""
    has_word = lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))
    solid = lambda c: F.length(F.regexp_replace(c, SPACE, ""))

    def count(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")))
            .cast("long")
            .alias("n_symbols"),
            _let(F.filter(F.split(text, "\n"), has_word), lambda a: F.size(a) - F.size(F.array_distinct(a)))
            .cast("long")
            .alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.array_join(F.filter(F.split(text, "\n"), _line_passes), "\n").alias("clean_text"),
        )

    def judge(c: Column) -> Column:
        lost = F.when((c["clean_text"] == text) | (c["word_chars"] == 0), 0.0).otherwise(
            1 - solid(c["clean_text"]) / c["word_chars"]
        )
        failed = (c["n_words"] < 20) | (100 * c["n_repeat_words"] > 30 * c["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return _let(
            lost,
            lambda share: F.struct(
                *[c[name].alias(name) for name in names],
                failed.alias("base_failed"),
                (~failed & (share <= max_lost)).alias("kept"),
                share.alias("lost"),
                c["clean_text"].alias("clean_text"),
            ),
        )

    words = F.array_remove(F.split(text, SPACE), "")
    return _let(_let(words, count), judge)


def quality_rules(docs: DataFrame, max_lost: float = 0.6) -> DataFrame:
    """Clean and judge every document of ``docs`` (columns doc_id and text).

    Returns one row per input row: doc_id, the counts n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words of the whole text, base_failed (under 20 words, or over
    30% of them in repeated 8-word windows), kept (false where base_failed or where over
    ``max_lost`` of the text was removed), lost (share of the text's non-blank characters in
    removed lines) and clean_text (the lines that passed, in order).

    A null text counts as empty; an empty text has no words and is not kept.  Repeated
    rows and ids are judged row by row, and other columns of ``docs`` are ignored.
    """
    verdict = quality_verdict(F.coalesce("text", F.lit("")), max_lost)
    return docs.select("doc_id", F.explode(F.array(verdict)).alias("v")).select("doc_id", "v.*")


def keep_good_documents(docs: DataFrame, max_lost: float = 0.6) -> DataFrame:
    """The documents that the rules keep, with all columns and the cleaned text."""
    verdict = quality_verdict(F.coalesce("text", F.lit("")), max_lost)
    kept = F.filter(F.array(verdict), lambda v: v["kept"])
    return (
        docs.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(kept).alias("quality_verdict_"))
        .withColumn("text", F.col("quality_verdict_.clean_text"))
        .drop("quality_verdict_")
    )
