"""Document quality rules: word and line statistics, and language divergence.

Besides simple statistics (words, symbols, repeated lines and passages), each
document is compared with its language in the corpus.  A language reference
is two histograms over all its documents: shares of character classes, and
shares of its most common words.  Running text of any topic stays close to
its language in both; tables, shouting, symbol noise and word lists do not.
The distance is the Jensen-Shannon distance, from 0 (equal) to 1 (disjoint).

Everything is built-in column functions, so no Python runs in tasks.
Intermediate values are bound through one-element arrays (``_let``), which
keeps the expression small and computes each value once per document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.columns import unused
from pagepulse.session import new_work_dir

SPACE = r"[ \x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]+"
#: Character classes counted by pattern.  The histogram also has the letters
#: a-z with white space, bytes beyond the first of a character, and the rest.
RUNNING = r"[a-z \x09-\x0D]+"
CHAR_CLASSES = ("[A-Z]+", "[0-9]+", r"[.,;:!?'\"()-]+")
#: Common words of a language are its most frequent ones up to this length.
COMMON_WORDS, COMMON_LENGTH = 16, 6
#: Documents and words that a language needs for a reference of its own.
REFERENCE_DOCUMENTS, REFERENCE_WORDS = 3, 200
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def _chars_matching(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _char_histogram(text: Column) -> Column:
    """Characters per class, as doubles.

    Most text is lower-case letters and space; these go first, so the other
    patterns only read what is left.
    """
    def classes(rest: Column) -> Column:
        known = [_chars_matching(rest, c) for c in CHAR_CLASSES]
        wide = F.octet_length(text) - F.length(text)
        other = F.length(F.regexp_replace(rest, "|".join(CHAR_CLASSES), ""))
        return F.array(*[n.cast("double") for n in (F.length(text) - F.length(rest), wide, *known, other)])

    return _let(F.regexp_replace(text, RUNNING, ""), classes)


def _repeat_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in ``words``."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        # Hashes of 1, 2, 4 and then 8 words, each pairing two of the last.
        def pairs(a: Column, apart: int) -> Column:
            return F.zip_with(a, F.slice(a, apart + 1, F.size(a)), lambda x, y: F.xxhash64(x, y))

        whole = _let(_let(pairs(h, 1), lambda a: pairs(a, 2)), lambda a: pairs(a, 4))
        return F.slice(whole, 1, F.size(h) - WINDOW + 1)

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        same = lambda a, b: F.coalesce(a["gram"] == b["gram"], F.lit(False))
        repeated = _let(
            ordered,
            lambda s: F.filter(s, lambda e, i: same(F.get(s, i - 1), e) | same(F.get(s, i + 1), e)),
        )
        starts = F.array_sort(F.transform(repeated, lambda e: e["at"]))
        state = lambda n, end: F.struct(n.cast("int").alias("n"), end.cast("int").alias("end"))
        return F.aggregate(
            starts,
            state(F.lit(0), F.lit(0)),
            lambda s, at: state(s["n"] + at + WINDOW - F.greatest(s["end"], at), at + WINDOW),
            lambda s: s["n"],
        )

    counted = _let(
        _let(hashes, windows),
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)),
    )
    return F.when(F.size(words) < WINDOW, 0).otherwise(counted)


def _js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms that each sum to 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def _shares(histogram: Column) -> Column:
    def divided(h: Column) -> Column:
        total = F.aggregate(h, F.lit(0.0), lambda a, x: a + x)
        return _let(total, lambda n: F.transform(h, lambda x: F.when(n > 0, x / n).otherwise(0.0)))

    return _let(histogram, divided)


def language_references(docs: DataFrame) -> DataFrame:
    """``reference_lang, refs``: what documents of each language are held against.

    Every language in ``docs`` (``text, lang``) with at least
    ``REFERENCE_DOCUMENTS`` documents and ``REFERENCE_WORDS`` words has a
    reference, made from all its documents: a noisy text under a label of its
    own must not vouch for itself.
    Common words come from a frequent-items sketch, so no vocabulary is
    shuffled.  Documents of other languages, or of none, find all references
    under null.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.where("lang is not null")
    sums = [F.coalesce(F.sum(F.get("classes", F.lit(i))), F.lit(0.0)) for i in range(len(CHAR_CLASSES) + 3)]
    chars = (
        known.select("lang", _char_histogram(text).alias("classes"))
        .groupBy("lang")
        .agg(F.array(*sums).alias("classes"), F.count_if(F.exists("classes", lambda n: n > 0)).alias("documents"))
        .where(F.col("documents") >= REFERENCE_DOCUMENTS)
    )
    words = (
        known.select("lang", F.explode(_words(text)).alias("word"))
        .groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.expr(
                f"approx_top_k(word, {4 * COMMON_WORDS}, 8192) FILTER (WHERE length(word) <= {COMMON_LENGTH})"
            ).alias("top"),
        )
        .where(F.col("n") >= REFERENCE_WORDS)
    )
    # Many scripts write vowels as marks.
    common = F.slice(F.filter("top", lambda t: t["item"].rlike(r"^[\p{L}\p{M}]+$")), 1, COMMON_WORDS)
    shares = F.transform("common", lambda t: t["count"] / F.col("n"))
    rest = F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda s, x: s + x))
    references = chars.join(words, "lang").withColumn("common", F.coalesce(common, F.array())).select(
        "lang",
        F.struct(
            "lang",
            _shares(F.col("classes")).alias("chars"),
            F.transform("common", lambda t: t["item"]).alias("common"),
            F.concat(shares, F.array(rest)).alias("words"),
        ).alias("ref"),
    )
    keys = F.explode(F.array(F.col("lang"), F.lit(None).cast("string")))
    return references.select(keys.alias("reference_lang"), "ref").groupBy("reference_lang").agg(F.collect_list("ref").alias("refs"))


def assess(
    text: Column,
    references: Column,
    max_char_distance: float = 0.25,
    max_word_distance: float = 0.6,
    min_words: int = 60,
) -> Column:
    """A struct of the statistics and the verdict of one text (null: empty).

    ``base_failed``: under 20 words, or over 30% of them in repeated 8-word
    windows.  ``kept``: not failed, and close enough to at least one language.
    Texts under ``min_words`` words are too short for histograms and skip the
    language rule, as do those whose ``references`` are null.
    """

    def word_histogram(words: Column, common: Column) -> Column:
        found = F.filter(F.transform(words, lambda w: F.array_position(common, w)), lambda at: at > 0)
        return _let(
            found,
            lambda f: F.concat(
                F.transform(common, lambda _, k: (F.size(f) - F.size(F.array_remove(f, k.cast("long") + 1))).cast("double")),
                F.array((F.size(words) - F.size(f)).cast("double")),
            ),
        )

    def nearest(chars: Column, words: Column) -> Column:
        def distance(r: Column) -> Column:
            pair = F.struct(
                _js_distance(chars, r["chars"]).alias("char"),
                _let(_shares(word_histogram(words, r["common"])), lambda h: _js_distance(h, r["words"])).alias("word"),
            )
            return _let(
                pair,
                lambda d: F.struct(
                    F.greatest(d["char"] / max_char_distance, d["word"] / max_word_distance).alias("excess"),
                    d["char"].alias("char_distance"),
                    d["word"].alias("word_distance"),
                    r["lang"].alias("nearest_lang"),
                ),
            )

        return F.array_min(F.transform(references, distance))

    none = F.lit(None).cast("struct<excess:double,char_distance:double,word_distance:double,nearest_lang:string>")

    def report(t: Column, w: Column) -> Column:
        def lines(ls: Column) -> Column:
            return F.size(ls) - F.size(F.array_distinct(ls))

        with_word = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
        distance = _let(_shares(_char_histogram(t)), lambda c: nearest(c, w))
        compared = F.when((F.size(w) >= min_words) & references.isNotNull(), distance).otherwise(none)
        counts = F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _chars_matching(t, SYMBOLS).cast("bigint").alias("n_symbols"),
            _let(with_word, lines).cast("bigint").alias("n_dup_lines"),
            _repeat_words(w).cast("bigint").alias("n_repeat_words"),
        )

        def verdict(n: Column, d: Column) -> Column:
            failed = (n["n_words"] < 20) | (100 * n["n_repeat_words"] > 30 * n["n_words"])
            return F.struct(
                *[n[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                failed.alias("base_failed"),
                (~failed & (d.isNull() | (d["excess"] <= 1))).alias("kept"),
                *[d[c].alias(c) for c in ("nearest_lang", "char_distance", "word_distance")],
            )

        return _let(counts, lambda n: _let(compared, lambda d: verdict(n, d)))

    return _let(F.coalesce(text, F.lit("")), lambda t: _let(_words(t), lambda w: report(t, w)))


def _assessed(docs: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` with their references, and the column that has these.

    There are no more references than the corpus has languages with much text,
    so they are small enough to send to every task.
    """
    own, every, lang = (unused(docs, name) for name in ("own_refs", "all_refs", "ref_lang"))
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "language-references")
    language_references(docs).write.parquet(folder)
    references = spark.read.parquet(folder)
    named = references.where("reference_lang IS NOT NULL").select(F.col("reference_lang").alias(lang), F.col("refs").alias(own))
    unnamed = references.where("reference_lang IS NULL").select(F.col("refs").alias(every))
    joined = docs.join(F.broadcast(named), docs["lang"] == named[lang], "left").join(F.broadcast(unnamed), how="left")
    return joined, F.coalesce(own, every)


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, statistics and verdict for every row of ``docs`` (``doc_id, text, lang``)."""
    docs, references = _assessed(docs.select("doc_id", "text", "lang"))
    return docs.select("doc_id", assess(F.col("text"), references).alias("report")).select("doc_id", "report.*")


def keep_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    assessed, references = _assessed(docs)
    return assessed.where(assess(F.col("text"), references)["kept"]).select(docs.columns)


def document_quality(spark, root: str) -> DataFrame:
    """Quality statistics and verdict of every document in the folder."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
