"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a Spark expression over the document's own text, so the whole filter is one scan
without a shuffle and without user functions.

The share of stop words only says something about texts in a language with a list. It is null, and no
threshold applies to it, where most of a text is in another script or its label names another language.

Null texts count as empty: they have no words and fail the length rule. Columns of the input that
carry the name of a measure are replaced in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.shared import bind, free_name, words_of

#: Common function words by language, as they stand in running text.
STOP_WORDS = {lang: words.split() for lang, words in {
    "en": "the of and to in is that it for was with as on at by an be this from or",
    "de": "der die und das den von zu mit ist im für auf ein eine nicht sich des dem als auch",
    "fr": "le la les de et un une du que est dans pour qui sur par au avec il pas",
    "es": "el los las y en del se por con para su lo como más al",
    "pt": "o os e que do da dos das em um uma não com por para mais como foi ao",
    "it": "il di che è e per un non sono con si della del dei nel anche più gli alla",
    "nl": "het een van en dat niet te zijn met voor er aan ook naar door bij wordt",
    "sv": "och att det som en är av för med till inte han ett var jag",
    "da": "og at det som en er af for med til ikke han et var jeg på",
    "no": "og at det som en er av for med til ikke han et var jeg på",
    "fi": "ja on ei että se oli hän mutta ovat kuin myös joka niin tai kun jos sen ole mukaan jotka",
    "et": "ja on ei et see oli ta aga kui ka mis või siis tema oma",
    "hu": "a az és hogy nem is egy volt meg de csak ez mint már vagy",
    "pl": "i w na z się nie że do jest to jak od po przez był dla oraz",
    "cs": "a v na se že je s z do to i jako pro byl ale jsou",
    "ro": "și în de la cu nu că este pe un o din mai care pentru sunt",
    "tr": "ve bir bu da de için ile çok ne daha gibi olarak olan ama kadar",
    "id": "yang dan di dari ini itu dengan untuk pada tidak adalah dalam ke oleh akan",
    "vi": "và của là có không được trong cho một những với người các đã này",
    "ru": "и в не на что с он как по но это из к у за от был для его то",
    "uk": "і в не на що з він як по але це до у за від був для його та й",
    "bg": "и в не на че с той като по но това от за се е да са си",
    "sr": "и у не на да је се са као за од су што али који",
    "el": "και το η ο να του της την τα που με για από στην δεν τον στο είναι οι των",
    "ar": "في من على إلى أن عن هذا هذه التي الذي مع لا ما كان كانت أو ثم لم بين هو",
    "fa": "و در به از که این را با است برای آن یک تا بر هم می",
    "he": "של את על לא הוא זה עם גם כי היא או אני היה אל כל",
}.items()}
_ALL_STOP_WORDS = sorted({w for words in STOP_WORDS.values() for w in words})
#: Characters other than letters and marks of scripts that no language above is written in.
_COVERED_CHARACTERS = r"[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}\p{IsArabic}\p{IsHebrew}[^\p{L}\p{M}]]+"

#: Measure, smallest and largest value allowed (null: no bound). A document is kept when every
#: measure lies within its bounds. Prose of any subject lies well inside them.
THRESHOLDS = [
    ("n_words", 50, None),
    ("repeat_word_ratio", None, 0.5),
    ("mean_word_length", 2.5, 12.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.04, None),
    ("dup_line_ratio", None, 0.5),
]


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in `words`.

    Windows are compared by 64-bit hashes of their words. Texts without a repeated window, the usual
    case, stop after one distinct count; the others sort their hashes once.
    """
    zero = F.lit(0).cast("long")

    def windows(ws: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        start = F.struct(F.lit(-3).alias("last"), zero.alias("n"))
        return F.aggregate(
            bind(ordered, positions), start,
            lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), zero).otherwise(covered(hashes))

    return bind(words, lambda ws: F.when(F.size(ws) < 4, zero).otherwise(bind(windows(ws), count)))


def _has_stop_words(text: Column, lang: Column) -> Column:
    """True for texts in a script and, where labelled, a language that the lists cover."""
    language = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0))
    foreign = F.length(F.regexp_replace(text, _COVERED_CHARACTERS, ""))
    return F.coalesce(language.isin("", "und", *STOP_WORDS), F.lit(True)) & (2 * foreign <= F.col("word_chars"))


def measure(docs: DataFrame, text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """Add the measures: counts of words, their characters, symbols (`#*$%&|<>`), repeated lines and
    words in repeated windows, and the ratios the thresholds refer to."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    per_text = bind(words_of(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        repeated_window_words(ws).alias("n_repeat_words"),
        F.size(F.filter(ws, lambda w: F.lower(w).isin(_ALL_STOP_WORDS))).alias("n_stop_words"),
    ))
    per_line = bind(lines, lambda ls: F.struct(
        F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")
    ))
    of_words, of_lines = free_name(docs, "words"), free_name(docs, "lines")
    counts = docs.withColumns({of_words: per_text, of_lines: per_line}).withColumns({
        "n_words": F.col(of_words)["n_words"],
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": F.col(of_lines)["n_dup_lines"],
        "n_repeat_words": F.col(of_words)["n_repeat_words"],
    })

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return counts.withColumns({
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "stop_word_ratio": F.when(_has_stop_words(text, F.col(lang_col) if lang_col else F.lit(None).cast("string")), ratio(f"{of_words}.n_stop_words", "n_words")),
        "dup_line_ratio": ratio("n_dup_lines", f"{of_lines}.n_lines"),
    }).drop(of_words, of_lines)


def within(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """True when every measure of the table lies within its bounds; null measures do not apply."""
    passed = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            passed = passed & F.coalesce(F.col(name) >= least, F.lit(True))
        if most is not None:
            passed = passed & F.coalesce(F.col(name) <= most, F.lit(True))
    return passed


def judge(docs: DataFrame, text_col: str = "text", thresholds: list[tuple[str, float | None, float | None]] | None = None,
          lang_col: str | None = None) -> DataFrame:
    """Add the measures and `kept`, the verdict of the threshold table. `lang_col` may hold language codes."""
    return measure(docs, text_col, lang_col).withColumn("kept", within(THRESHOLDS if thresholds is None else thresholds))
