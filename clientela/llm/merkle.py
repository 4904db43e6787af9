"""Document fingerprints: a Merkle tree over a text's sections and paragraphs.

The root hashes the sections, a section its paragraphs (lines), and sections are set apart by an
empty line.  Two texts are equal when their roots are, and where they differ, only the branches with
different hashes have to be followed.  Below the paragraphs the tree keeps short hashes of pieces of
up to four words, which tell how much of a changed paragraph is still the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A piece ends after four words, or before that with a word that ends in a punctuation mark.
_PIECE = r"(?:[^\s.,;:!?]+\s+){0,3}\S+"


def merkle_tree(text: Column) -> Column:
    """``root, sections, pieces`` of a text; null counts as empty.

    ``sections`` holds for each section its hash and the hashes of its paragraphs, in order.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(
        F.split(text, "\n\n"), lambda section: F.transform(F.split(section, "\n"), lambda line: F.sha2(line, 256))
    )
    sections = F.transform(paragraphs, lambda p: F.struct(F.sha2(F.array_join(p, " "), 256).alias("hash"), p.alias("paragraphs")))
    return F.struct(sections.alias("sections"), pieces(text).alias("pieces"))


def pieces(text: Column) -> Column:
    """Distinct short hashes of a text's pieces."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0))
    return F.array_distinct(F.transform(found, lambda piece: F.xxhash64(piece)))


def root(tree: Column) -> Column:
    """The hash of the whole text."""
    return F.sha2(F.array_join(F.transform(tree["sections"], lambda s: s["hash"]), " "), 256)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal pieces in two trees, from 0 to 1; two texts without words are alike."""
    total = F.size(a["pieces"]) + F.size(b["pieces"])
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a["pieces"], b["pieces"])) / total)


def edits(a: Column, b: Column) -> Column:
    """Places ``section, paragraph`` (from 0) where text ``b`` differs from ``a``.

    Sections with equal hashes are not looked into.
    """
    count = F.greatest(F.size(a["sections"]), F.size(b["sections"]))

    def in_section(i: Column) -> Column:
        old, new = F.get(a["sections"], i), F.get(b["sections"], i)
        longest = F.greatest(F.size(old["paragraphs"]), F.size(new["paragraphs"]), F.lit(1))
        places = F.filter(
            F.sequence(F.lit(0), longest - 1), lambda j: ~F.get(old["paragraphs"], j).eqNullSafe(F.get(new["paragraphs"], j))
        )
        return F.when(old["hash"].eqNullSafe(new["hash"]), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
            F.transform(places, lambda j: F.struct(i.alias("section"), j.alias("paragraph")))
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), count - 1), in_section))
