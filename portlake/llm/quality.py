"""Judge text quality by how far a document's make-up lies from that of its language.

Two histograms describe a document: the classes of its characters, and its use of the most common short words.
The same histograms over all documents of a language are the references. The Jensen-Shannon
distance to the nearest reference is small for prose and large for symbol soup, shouted text, tables and word lists. Short
documents are not judged by their words, as few words say little.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
#: The classes of characters.
_HISTOGRAM = ("capitals", "white space", "symbols", "other")


def _length_without(pattern: str, text: str = "text") -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def repeated_words(words: str) -> Column:
    """How many words of an array lie in three-word windows that occur more than once in it.

    Windows are compared by 64-bit hashes. If two agree, each window becomes one number, its hash above and its place
    in the bits that the array's length needs; sorting brings equal windows together, so the cost stays near the
    number of words. The windows found this way are then compared by their words. `words` names a column.
    """
    # One-element arrays name a value, so that it is computed once for all its uses.
    named = lambda value, use: F.transform(F.array(value), use)[0]

    def numbered(hashes: Column, room: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long"))))

    def starts(windows: Column, room: Column) -> Column:
        twins = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), lambda i: F.get(windows, i).bitwiseXOR(F.get(windows, i - 1)).between(0, room - 1))
        both = F.array_union(F.transform(twins, lambda i: F.get(windows, i)), F.transform(twins, lambda i: F.get(windows, i - 1)))
        spelled = F.transform(both, lambda w: named_window(w.bitwiseAND(room - 1).cast("int")))
        return named(F.sort_array(spelled), confirmed)

    def named_window(at: Column) -> Column:
        return F.struct(F.concat_ws(" ", F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).alias("words"), at.cast("long").alias("at"))

    def confirmed(windows: Column) -> Column:
        same = lambda w, i: (w["words"] == F.get(windows, i - 1)["words"]) | (w["words"] == F.get(windows, i + 1)["words"])
        return F.sort_array(F.transform(F.filter(windows, lambda w, i: F.coalesce(same(w, i), F.lit(False))), lambda w: w["at"]))

    def covered(positions: Column) -> Column:
        new = F.transform(positions, lambda p, i: F.least(F.lit(3), p - F.coalesce(F.get(positions, i - 1), p - 3)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def counted(hashes: Column) -> Column:
        room = F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("long")
        found = named(room, lambda room: named(numbered(hashes, room), lambda windows: named(starts(windows, room), covered)))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(F.lit(0).cast("long"))

    starting = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return named(F.transform(starting, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), counted)


def measured(docs: DataFrame) -> DataFrame:
    """All rows and columns of `docs`, with words (an array) and the counts that the rules need. Null texts count as empty."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("words", F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
    docs = docs.withColumn("_lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    return docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "n_chars_all": F.length("text").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length("text") - _length_without(r"[#*$%&|<>]+"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_capitals": _length_without(r"[^\p{Lu}]+"),
    }).drop("_lines")


def _class_counts() -> list[Column]:
    return [F.col("n_capitals"), F.col("n_chars_all") - F.col("word_chars"), F.col("n_symbols"), F.col("word_chars") - F.col("n_capitals") - F.col("n_symbols")]


def language_references(docs: DataFrame, common_words: int = 8, longest: int = 3) -> dict[str, dict]:
    """For each language of `docs` (text, lang) the shares of character classes and of its most common words.

    Counts cover all labelled documents. Only words of up to `longest` characters are candidates: common words
    are short, and there are few of them however large the corpus. The driver gets one row for each language.
    """
    docs = docs.filter("lang is not null and text is not null").select("lang", "text")
    counts = measured(docs).groupBy("lang").agg(F.sum("n_words").alias("n"), *(F.sum(c).alias(f"c{i}") for i, c in enumerate(_class_counts())))
    short = F.filter(F.split("text", f"[{SPACE}]+"), lambda w: F.length(w).between(1, longest))
    used = docs.select("lang", F.explode(short).alias("word")).groupBy("lang", "word").count().filter(F.col("word").rlike(r"\p{L}"))
    ranked = used.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), F.desc("word")))).filter(F.col("rank") <= common_words)
    top = ranked.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("count", "word")), asc=False).alias("top"))
    references = {}
    for row in counts.join(top, "lang", "left").collect():
        letters = [row[f"c{i}"] for i in range(len(_HISTOGRAM))]
        references[row["lang"]] = {
            "classes": [c / max(sum(letters), 1) for c in letters],
            "words": {t["word"]: t["count"] / row["n"] for t in row["top"] or []},
        }
    return references


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """The Jensen-Shannon distance (0 to 1) of a histogram, an array of shares, to fixed shares."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    both = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def _nearest(distances: list[Column]) -> Column:
    return F.least(*distances) if len(distances) > 1 else distances[0] if distances else F.lit(0.0)


def judge_quality(docs: DataFrame, references: dict[str, dict], most_class_distance: float = 0.2, most_word_distance: float = 0.25, least_words: int = 50, least_words_compared: int = 100) -> DataFrame:
    """All rows and columns of `docs`, with their counts, distances and verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, class_distance, word_distance (null under `least_words_compared` words),
    base_failed (under `least_words` words, or more than half of them in repeated three-word windows) and kept. A text is judged
    by the nearest of all references, whatever its own label says. Null texts are empty and fail. Without
    references only the base rules count. Columns of these names are replaced.
    """
    original = docs.select(F.struct("*").alias("_row"), "text")
    counted = measured(original).withColumn("n_repeat_words", repeated_words("words"))
    total = F.greatest(F.col("n_chars_all"), F.lit(1))
    counted = counted.withColumn("_classes", F.array(*((c / total).cast("double") for c in _class_counts())))
    vocabulary = sorted({word for r in references.values() for word in r["words"]})
    counted = counted.withColumn("_common", F.filter("words", lambda w: w.isin(vocabulary)))
    count = F.greatest(F.size("words"), F.lit(1))
    counted = counted.withColumn("_uses", F.array(*(((F.size("_common") - F.size(F.array_remove("_common", F.lit(word)))) / count).cast("double") for word in vocabulary)))
    # The last bin of a language's words is all other words.
    by_word = []
    for i, words in enumerate(r["words"] for r in references.values() if r["words"]):
        own = F.array(*(F.col("_uses")[vocabulary.index(word)] for word in words))
        counted = counted.withColumn(f"_own{i}", own)
        rest = 1 - F.aggregate(f"_own{i}", F.lit(0.0), lambda total, x: total + x)
        by_word.append(jensen_shannon(F.concat(f"_own{i}", F.array(F.greatest(rest, F.lit(0.0)))), [*words.values(), max(0.0, 1 - math.fsum(words.values()))]))
    judged = counted.withColumns({
        "class_distance": _nearest([jensen_shannon(F.col("_classes"), r["classes"]) for r in references.values()]),
        "word_distance": F.when(F.col("n_words") >= least_words_compared, _nearest(by_word)),
        "base_failed": (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })
    near = (F.col("class_distance") <= most_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= most_word_distance)
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed"]
    return judged.select(*(F.col(f"_row.`{c}`") for c in docs.columns if c not in {*added, "kept"}), *added, (~F.col("base_failed") & near).alias("kept"))
