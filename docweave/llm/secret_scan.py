"""Secret scan: credentials in texts, by known forms and by how random a string looks.

Known forms are assignments to a name such as `password`, access keys and long hexadecimal numbers. Other
secrets are random strings without a form of their own. Two character models judge every long string: one of random
strings, one of ordinary identifiers. Each gives a string the product of the probabilities of its characters, given the
one before. Where the random model is likelier by a wide margin, the string is reported.

The models are two tables of character pairs, counted over labelled samples. Scanning is one projection of
Spark expressions over the whole text, without a shuffle and without user functions.

Null texts count as empty and have no spans. Positions count code points from 0, the end is exclusive. Columns of the
input named `spans` are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.shared import bind, columns_of

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind of secret, pattern, and what a match must meet. Matches that fail are skipped whole.
FORMS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("assign", _ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, _ASSIGNMENT, 2)) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda m: F.length(m) >= 20),
    ("hex", "[0-9a-f]{24,}", lambda m: F.lit(True)),
]
RANDOM = "random"
#: Strings that the character models judge: long runs with a letter, so that no plain number counts.
_LONG_STRING = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_BASE = len(_ALPHABET) + 1
#: Log-likelihood ratio from which a string counts as random. At e^10 to 1, it stays so where few strings are secrets.
MARGIN = 10.0
#: Documents that labelled samples are made from, in expectation; all where there are fewer.
SAMPLE_DOCS = 5000
_BLOCK = 256


def running_sums(values: Column) -> Column:
    """For each element of an integer array, the sum of those before it.

    Works in blocks, as appending to one long array copies it every time.
    """
    def sums(xs: Column) -> Column:
        nothing = F.array(F.lit(0))
        return F.aggregate(xs, nothing, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0), lambda a, x: a + x)

    def joined(blocks: Column) -> Column:
        return bind(sums(F.transform(blocks, total)), lambda starts: F.flatten(F.transform(
            blocks, lambda xs, k: F.transform(F.slice(sums(xs), 1, F.size(xs)), lambda x: x + F.get(starts, k)))))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
    return bind(F.transform(firsts, lambda k: F.slice(values, k, _BLOCK)), joined)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right, as structs of `start`, `end` and `found`."""
    def placed(parts: Column) -> Column:
        found, between = parts["found"], parts["between"]
        lengths = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.length(gap) + F.length(m))
        return bind(running_sums(lengths), lambda before: F.transform(found, lambda m, k: F.struct(
            (F.get(before, k) + F.length(F.get(between, k))).alias("start"),
            (F.get(before, k) + F.length(F.get(between, k)) + F.length(m)).alias("end"), m.alias("found"))))

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    # Most texts have no match, which one search settles.
    return F.when(text.rlike(pattern), bind(both, placed)).otherwise(F.array().cast("array<struct<start int, end int, found string>>"))


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Strings known to be `random` or not, made from a bounded hash sample of the texts.

    Digests, printed in the usual alphabets, are random. Words of the texts, joined in the ways that code joins
    them, are ordinary identifiers, and so are the lines that texts draw.
    """
    n = docs.count()
    drawn = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 20)) < int(min(1.0, sample_docs / max(n, 1)) * (1 << 20))
    text = F.col(text_col)
    digest = F.sha2(text, 256)
    printed = F.array(digest, F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(F.sha2(digest, 256))), "+/", "-_"),
                      F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)), F.conv(F.substring(digest, 16, 15), 16, 36))
    words = F.slice(F.array_distinct(F.regexp_extract_all(text, F.lit("[A-Za-z]{2,}"), F.lit(0))), 1, 30)

    def names(ws: Column) -> Column:
        threes = F.transform(F.sequence(F.lit(1), F.greatest(F.size(ws) - 2, F.lit(1)), F.lit(3)), lambda k: F.slice(ws, k, 3))
        number = F.pmod(F.xxhash64(text), F.lit(100)).cast("string")
        return F.flatten(F.transform(threes, lambda t: F.array(
            F.array_join(t, ""), F.array_join(t, "_"), F.array_join(t, "-"), F.array_join(t, "/"), F.upper(F.array_join(t, "_")),
            F.array_join(F.transform(t, F.initcap), ""), F.concat(F.array_join(t, "_"), F.lit("_"), number), F.concat(F.array_join(t, ""), number))))

    lines = F.array(*(F.lit(c * 20) for c in "-=_+/"))
    made = F.array(F.struct(printed.alias("strings"), F.lit(True).alias("random")),
                   F.struct(F.concat(bind(words, names), lines).alias("strings"), F.lit(False).alias("random")))
    sample = docs.where(text.isNotNull() & drawn).select(F.explode(made).alias("m"))
    return sample.select(F.explode("m.strings").alias("string"), "m.random").where("length(string) > 1")


def _places(string: Column) -> Column:
    """Each character's place in the alphabet, 0 for all others."""
    return F.transform(F.split(string, ""), lambda c: F.instr(F.lit(_ALPHABET), c))


def _kind(place: int) -> str:
    c = "" if place == 0 else _ALPHABET[place - 1]
    return "upper" if c.isupper() else "lower" if c.islower() else "digit" if c.isdigit() else "other"


def pair_model(counts: dict[int, int]) -> list[float]:
    """Log-probability of every character after every other, from counts of pairs.

    Half of it comes from the pair itself, half from the kinds of its characters: letters follow letters in a name,
    also in languages whose names are not among the samples.
    """
    kinds = [_kind(k) for k in range(_BASE)]
    size = {k: kinds.count(k) for k in kinds}
    by_kind = {a: dict.fromkeys(size, 0.5) for a in size}
    follow = [0] * _BASE
    for pair, n in counts.items():
        by_kind[kinds[pair // _BASE]][kinds[pair % _BASE]] += n
        follow[pair // _BASE] += n
    like_kind = {(a, b): n / sum(after.values()) / size[b] for a, after in by_kind.items() for b, n in after.items()}
    return [math.log((counts.get(a * _BASE + b, 0) / max(follow[a], 1) + like_kind[kinds[a], kinds[b]]) / 2) for a in range(_BASE) for b in range(_BASE)]


def fit(samples: DataFrame, string_col: str = "string", random_col: str = "random") -> list[float]:
    """Log-likelihood ratios (random to ordinary) of every character after every other, by their places in the alphabet.

    What reaches the driver is one count for each pair of characters and label.
    """
    pair = bind(_places(F.col(string_col)), lambda p: F.transform(F.slice(p, 2, F.size(p)), lambda c, k: F.get(p, k) * _BASE + c))
    seen: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for label, at, n in samples.select(F.col(random_col).alias("random"), F.explode(pair).alias("pair")).groupBy("random", "pair").count().collect():
        seen[label][at] = n
    return [r - o for r, o in zip(pair_model(seen[True]), pair_model(seen[False]))]


def randomness(string: Column, ratios: list[float]) -> Column:
    """How much likelier the string is under the random model, as a logarithm."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(_places(string), start, lambda a, c: F.struct(
        c.alias("last"), (a["sum"] + F.when(a["last"] < 0, 0.0).otherwise(F.get(table, a["last"] * _BASE + c))).alias("sum")), lambda a: a["sum"])


def scan(docs: DataFrame, ratios: list[float], text_col: str = "text", margin: float = MARGIN) -> DataFrame:
    """Add `spans`: `kind`, `start` and `end` of every secret, by start and then by kind as listed in `FORMS`.

    Kind `random` stands for strings of no known form, and never overlaps one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def spans(found: Column, kind: str, order: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    known = F.concat(*(spans(F.filter(matches(text, pattern), lambda m: holds(m["found"])), kind, k) for k, (kind, pattern, holds) in enumerate(FORMS)))

    def with_random(forms: Column) -> Column:
        def unknown(m: Column) -> Column:
            return (m["found"].rlike("[A-Za-z]") & ~F.exists(forms, lambda f: (f["start"] < m["end"]) & (m["start"] < f["end"]))
                    & (randomness(m["found"], ratios) > margin))

        return F.array_sort(F.concat(forms, spans(F.filter(matches(text, _LONG_STRING), unknown), RANDOM, len(FORMS))))

    ordered = F.transform(bind(known, with_random), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.select(*columns_of(docs.drop("spans")), ordered.alias("spans"))
