"""Fingerprint texts by what follows their common words.

Wherever a common word occurs, the next few words that are not common form a chain. So do
those after the start of a text and after words that their hash selects, for the sake of
texts in other languages. The set of a text's chains is its fingerprint: headlines, link lists and other text around
the prose have few common words and hardly change it. Fingerprints are compared by the
Jaccard index of their sets. Sets whose sizes lie too far apart are never intersected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import stored

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for on was with as be by this are or at from an not "
    "der die und das von zu den mit ist des im dem ein eine für auf nicht sich auch als "
    "de la le et les en un une du est que dans qui par pour au il sur ce pas "
    "el los y las por con para una no su se lo del como más pero"
).split()
#: Words in a chain.
CHAIN = 3

#: One word in so many is an anchor by its hash, whatever the language.
HASHED_ANCHORS = 4

_MARK = "\x01"


def spots(text: Column) -> Column:
    """Sorted distinct chain hashes of a text.

    Chains follow the start of the text, every common word, and words that their hash
    selects: the same words in every text, so that texts of other languages have chains too.
    A text without letters and digits has a single hash of itself.
    """
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    marked = F.transform(
        F.split(words, " "),
        lambda word: F.when(word.isin(COMMON_WORDS), F.lit(_MARK))
        .when(F.crc32(F.encode(word, "utf-8")) % HASHED_ANCHORS == 0, F.concat(word, F.lit(_MARK)))
        .otherwise(word),
    )
    line = F.concat(F.lit(_MARK + " "), F.array_join(marked, " "))
    word = rf"[^ {_MARK}]+{_MARK}?"
    between = rf"(?: {_MARK})* "
    chains = F.regexp_extract_all(line, F.lit(rf"{_MARK}(?={between}({word}(?:{between}{word}){{0,{CHAIN - 1}}}))"), F.lit(1))
    hashes = F.transform(chains, lambda x: F.crc32(F.encode(F.regexp_replace(x, f" {_MARK}|{_MARK}", ""), "utf-8")))
    # In a lambda, the hashes are named once and so worked out once.
    found = F.transform(F.array(hashes), lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(F.crc32(F.encode(text, "utf-8")))))
    return F.array_sort(F.array_distinct(F.element_at(found, 1)))


def fingerprint(spots: Column) -> Column:
    """A fingerprint as text: its hashes in order, eight hexadecimal digits each."""
    return F.array_join(F.transform(spots, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def length_class(spots: Column, at_least: float) -> Column:
    """Partition by set size: sets two classes apart cannot reach the likeness ``at_least``."""
    # The small addend keeps sizes that lie on a class's edge in that class after rounding.
    return F.floor(F.log(F.size(spots).cast("double")) / F.log(F.lit(1 / at_least)) + 1e-9)


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard index of two sets of spots; 0 where their sizes alone keep it below ``at_least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    index = shared / (F.size(a) + F.size(b) - shared)
    return F.when((large == 0) | (small < large * at_least), 0.0).otherwise(index)


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, spots, fingerprint``; a null text counts as empty.

    Equal texts have equal fingerprints. An empty table gives an empty result; other
    columns are not read.
    """
    found = documents.select("doc_id", spots(F.coalesce(F.col("text"), F.lit(""))).alias("spots"))
    return found.select("*", fingerprint(F.col("spots")).alias("fingerprint"))


def similar_fingerprints(fingerprints: DataFrame, at_least: float = 0.5) -> DataFrame:
    """All pairs of different fingerprints that are alike: ``fingerprint, other, likeness``.

    Reads ``spots, fingerprint`` of ``document_fingerprints``. Each pair with a likeness of
    ``at_least`` (above 0 and below 1) is there once, with the lesser fingerprint first.
    Documents with equal fingerprints are found by that column.

    Two sets that are alike share one of their rarest spots: of ``n`` spots, all but as many
    as they must have in common, and one more. Sets meet by such a spot and by length class.
    """
    if not 0 < at_least < 1:
        raise ValueError(f"at_least must be above 0 and below 1, not {at_least}")
    sets = stored(fingerprints.select("spots", "fingerprint").dropDuplicates(["fingerprint"]), "spot-sets")
    spread = sets.select("fingerprint", length_class(F.col("spots"), at_least).alias("class"), F.explode("spots").alias("spot"))
    counts = spread.groupBy("spot").agg(F.count(F.lit(1)).alias("n"))
    n_rarest = F.size("ranked") - F.ceil(F.size("ranked") * at_least - 1e-9).cast("int") + 1
    rarest = stored(
        spread.join(counts, "spot")
        .groupBy("fingerprint", "class")
        .agg(F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("ranked"))
        .select("fingerprint", "class", F.explode(F.slice("ranked", F.lit(1), n_rarest)).alias("rare"))
        .select("fingerprint", "class", F.col("rare.spot").alias("spot")),
        "rarest-spots",
    )
    # Each set meets those of its own class and of the next one.
    lower = rarest.select(
        F.col("fingerprint").alias("a"), "spot", F.col("class").alias("own"), F.explode(F.array("class", F.col("class") + 1)).alias("class")
    )
    met = lower.join(rarest.withColumnRenamed("fingerprint", "b"), ["spot", "class"])
    met = met.filter((F.col("own") < F.col("class")) | (F.col("a") < F.col("b")))
    pairs = met.select(F.least("a", "b").alias("fingerprint"), F.greatest("a", "b").alias("other")).distinct()
    others = sets.select(F.col("fingerprint").alias("other"), F.col("spots").alias("other_spots"))
    index = likeness(F.col("spots"), F.col("other_spots"), at_least - 1e-9)
    found = pairs.join(sets, "fingerprint").join(others, "other").select("fingerprint", "other", index.alias("likeness"))
    return found.filter(F.col("likeness") >= at_least)
