"""Line-first cleaning of documents, in built-in Spark expressions only.

Every line is judged on its own: it must read like prose (sentence
punctuation, few symbols) and must not be navigation or boilerplate.  Failing
lines are removed; a document that loses too much of its text that way is
rejected as a whole, and so is one that is too short or repeats itself.

Defined cases: a NULL or blank text has no words and is rejected; repeated
rows are judged alike, each by itself; other columns are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubshare.llm.texts import SPACE, free_name, let, read_documents

#: Fewer words than this make no document.
MIN_WORDS = 10
#: Percent of words that may lie in repeated windows.
MAX_REPEATED_PERCENT = 20
#: Words in a window for repetition.
WINDOW = 5
#: Share of a text's word characters that must survive the line rules.
MIN_KEPT_SHARE = 0.5
SYMBOLS = r"[#*$%&|<>]"

#: A line of prose holds at least one of these marks, or is a short heading.
SENTENCE_MARK = r"[.!?:;,…。！？؟।]"
#: Words of a heading at most.
HEADING_WORDS = 12
#: Symbols, separators of menus and breadcrumbs, and shouting (!!, ?!).
NOISE = r"[#*$%&|<>»›·•]|[!?]{2,}"
#: Noise marks per word from which a line is navigation or junk.
MAX_NOISE_PER_WORD = 0.1
#: Page furniture stands in lines of at most so many characters; a longer
#: paragraph may mention such a phrase.
FURNITURE_CHARS = 300
#: Phrases of page furniture, in lower case.
BOILERPLATE = ("all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|use of cookies"
               "|enable javascript|click here|sign up for|subscribe to our|log in to|share this"
               "|skip to (?:main )?content|back to top|lorem ipsum")


def line_is_prose(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return (line.rlike(rf"[^{SPACE}]")
            & (line.rlike(SENTENCE_MARK) | (words <= HEADING_WORDS))
            & (F.regexp_count(line, F.lit(NOISE)) <= words * MAX_NOISE_PER_WORD)
            & ((F.length(line) > FURNITURE_CHARS) | ~F.lower(line).rlike(BOILERPLATE)))


def without_spaces(text: Column) -> Column:
    for mark in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text


def covered_words(windows: Column) -> Column:
    """Words in windows whose hash stands at two or more places of ``windows``."""
    def twice(ordered):
        return F.filter(ordered, lambda w: w.isNotNull())

    def starts(pairs):
        return F.array_sort(twice(F.transform(pairs, lambda p, k: F.when(
            (p["h"] == F.get(pairs, k - 1)["h"]) | (p["h"] == F.get(pairs, k + 1)["h"]), p["i"]))))

    def total(places):
        return F.aggregate(
            F.transform(places, lambda p, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda a, n: a + n)

    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(let(pairs, starts), total)


def verdict(judged: Column) -> Column:
    """The counts of a text with ``base_failed`` and ``kept``."""
    failed = (judged["n_words"] < MIN_WORDS) | (
        100 * judged["n_repeat_words"] > MAX_REPEATED_PERCENT * judged["n_words"])
    return judged.withField("base_failed", failed).withField(
        "kept", ~failed & (judged["clean_chars"] >= MIN_KEPT_SHARE * judged["word_chars"]))


def judge_lines(documents: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``documents`` with one more column, whose name is returned too: a struct of

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``base_failed`` (too short or too repetitive), ``clean_text`` (the lines
    that passed) and ``kept``.
    """
    whole, lines, words, windows, clean, name = (
        free_name(documents, f"_{x}") for x in ("whole", "lines", "words", "windows", "clean", "judged"))
    c = F.col
    trimmed = F.btrim(c(whole), F.lit(" \t\n\x0b\x0c\r"))
    df = documents.withColumn(whole, F.coalesce(c(f"`{text}`"), F.lit("")))
    df = df.withColumns({
        lines: F.split(c(whole), "\n", -1),
        words: let(trimmed, lambda t: F.when(t != "", F.split(t, rf"[{SPACE}]+")).otherwise(
            F.array().cast("array<string>"))),
    })
    n = F.size(words)
    df = df.withColumns({
        windows: F.when(n >= WINDOW, let(c(words), lambda w: F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW),
            lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))))
        ).otherwise(F.array().cast("array<bigint>")),
        clean: F.array_join(F.filter(c(lines), line_is_prose), "\n"),
    })
    with_words = let(F.filter(c(lines), lambda x: x.rlike(rf"[^{SPACE}]")),
                     lambda x: F.size(x) - F.size(F.array_distinct(x)))
    judged = F.struct(
        n.cast("long").alias("n_words"),
        F.length(without_spaces(c(whole))).cast("long").alias("word_chars"),
        F.regexp_count(c(whole), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        with_words.cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered_words(c(windows)))
        .otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        c(clean).alias("clean_text"),
        F.length(without_spaces(c(clean))).alias("clean_chars"),
    )
    # A filter on what stack() gives stays above it, so a text is judged only once.
    df = df.select("*", F.stack(F.lit(1), let(judged, verdict)).alias(name))
    return df.drop(whole, lines, words, windows, clean), name


def clean_documents(documents: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents that pass, with failing lines taken out of their text and
    the length column, if there is one, brought up to date."""
    judged, name = judge_lines(documents, text)
    new = {text: F.col(name)["clean_text"]}
    if length in documents.columns:
        new[length] = F.length(F.col(name)["clean_text"]).cast(documents.schema[length].dataType)
    return judged.where(F.col(name)["kept"]).select(
        *(new.get(x, F.col(f"`{x}`")).alias(x) for x in documents.columns))


def line_quality(spark, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    judged, name = judge_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return judged.select("doc_id", *(F.col(name)[x].alias(x) for x in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
