"""Document fingerprints: a Merkle tree over the clauses, paragraphs and sections of a text.

A paragraph is a line, a section is eight paragraphs in a row, and the leaves are the clauses of a paragraph, each
with the punctuation and white space that ends it.  A node's digest is taken over the digests below it, so equal
roots mean equal texts and differing branches lead to what was edited.

A clause of more than a few words is cut into several leaves, so a long line has many whatever its punctuation.  A cut
falls where the text itself has a certain letter, so the leaves after an inserted word soon agree again.

The fingerprint is text: ``root|sections|paragraphs|leaves``, with the root's MD5 in full and the first eight
hexadecimal digits of every other node.  Sections and paragraphs are separated by spaces; the leaves of a
paragraph stand together and paragraphs are separated by spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.llm.staging import stage

CLAUSE_END = r"(?<=[.,;:!?|]\s|[。，、；：！？])"
# Up to 8 characters of a word and up to 16 of the white space and punctuation after it; longer ones count as several.
WORD = r"(?:[^\s\p{P}]{1,8}+[\s\p{P}]{0,16}+|[\s\p{P}]{1,16}+)"
# From 6 words on, a leaf ends after a word that ends in one of these letters, and after 16 words in any case.  The last
# choice gives an empty line its one leaf.
LEAF = rf"{WORD}{{6,16}}?(?<=[adnr][\s\p{{P}}]{{1,16}})|{WORD}{{1,16}}+|^$"
SECTION_PARAGRAPHS = 8
SLICE_ROWS = 2000


def _short(nodes: Column) -> Column:
    return F.transform(nodes, lambda node: F.substring(node, 1, 8))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; equal for equal texts only."""

    def cut(line: Column) -> Column:
        return F.flatten(F.transform(F.split(line, CLAUSE_END), lambda clause: F.regexp_extract_all(clause, F.lit(LEAF), F.lit(0))))

    leaves = F.transform(F.split(text, "\n"), lambda line: F.transform(cut(line), F.md5))

    def tree(found: Column) -> Column:
        paragraphs = F.transform(found, lambda clauses: F.md5(F.array_join(clauses, "")))
        starts = F.sequence(F.lit(1), F.size(found), F.lit(SECTION_PARAGRAPHS))
        return F.transform(F.array(paragraphs), lambda nodes: F.transform(F.array(F.transform(
            starts, lambda at: F.md5(F.array_join(F.slice(nodes, at, SECTION_PARAGRAPHS), "")))), lambda sections: F.concat_ws(
            "|",
            F.md5(F.array_join(sections, "")),
            F.array_join(_short(sections), " "),
            F.array_join(_short(nodes), " "),
            F.array_join(F.transform(found, lambda clauses: F.array_join(_short(clauses), "")), " "),
        ))[0])[0]

    # One-element arrays name a value that several expressions use, so that it is computed once.
    return F.transform(F.array(leaves), tree)[0]


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1; 1 if their roots are equal.

    This is the share of leaves that are equal place by place, or the share of different leaves that occur in both,
    whichever is larger: the first is right for repeated lines, the second for text that moved.
    """

    def leaves(of: Column) -> Column:
        return F.regexp_extract_all(F.substring_index(of, "|", -1), F.lit("[0-9a-f]{8}"), F.lit(0))

    def larger(a: Column, b: Column) -> Column:
        return F.greatest(F.size(a), F.size(b))

    def share(pair: Column) -> Column:
        a, b = pair["one"], pair["other"]
        in_place = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), lambda same: same))
        common = F.size(F.array_intersect(a, b)) / larger(F.array_distinct(a), F.array_distinct(b))
        return F.greatest(in_place / larger(a, b), common)

    pair = F.array(F.struct(leaves(one).alias("one"), leaves(other).alias("other")))
    same = F.substring_index(one, "|", 1) == F.substring_index(other, "|", 1)
    return F.when(same, F.lit(1.0)).otherwise(F.transform(pair, share)[0])


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Where two fingerprinted texts differ: an array of paragraph places, ``one`` and ``other``, counted from 0.

    Sections are compared first, then the paragraphs of differing sections.  If the texts have different numbers of
    paragraphs, those after the first difference are matched from the end, so what follows an inserted or removed
    paragraph is not reported.  A place is null where a text has no paragraph to match.
    """

    def nodes(of: Column, level: int) -> Column:
        return F.split(F.split(of, r"\|")[level], " ")

    def differ(a: Column, b: Column) -> Column:
        return ~a.eqNullSafe(b)

    def places(pair: Column) -> Column:
        a, b = pair["one"], pair["other"]
        longest = F.greatest(F.size(a), F.size(b))

        def edited(at: Column) -> Column:
            section = F.floor(at / SECTION_PARAGRAPHS).cast("int")
            sections = differ(F.get(pair["one_sections"], section), F.get(pair["other_sections"], section))
            return sections & differ(F.get(a, at), F.get(b, at))

        def from_end(at: Column, first: Column) -> Column:
            of_one, of_other = at - longest + F.size(a), at - longest + F.size(b)
            return F.struct(
                F.when(of_one >= first, of_one).alias("one"), F.when(of_other >= first, of_other).alias("other")
            )

        every = F.sequence(F.lit(0), longest - 1)
        in_place = F.filter(every, edited)
        return F.transform(F.array(in_place), lambda found: F.when(
            F.size(a) == F.size(b), F.transform(found, lambda at: F.struct(at.alias("one"), at.alias("other")))
        ).otherwise(F.filter(
            F.transform(F.filter(every, lambda at: at >= found[0]), lambda at: from_end(at, found[0])),
            lambda at: differ(F.get(a, at["one"]), F.get(b, at["other"])) | at["one"].isNull() | at["other"].isNull(),
        )))[0]

    pair = F.struct(
        nodes(one, 2).alias("one"), nodes(other, 2).alias("other"),
        nodes(one, 1).alias("one_sections"), nodes(other, 1).alias("other_sections"),
    )
    return F.transform(F.array(pair), places)[0]


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``, the given columns of the document that follows by descending doc_id.

    The first document follows the last.  Rows are dealt to slices of the id range; the first row of a slice is
    also sent to the slice before it, so each row finds its successor without a global sort.
    """
    bounds = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")).first()
    low, high, slices = bounds["low"] or 0, bounds["high"] or 0, bounds["n"] // SLICE_ROWS + 1
    at = F.coalesce(F.floor((F.lit(high) - F.col("doc_id")) / (high - low + 1) * slices), F.lit(slices - 1))
    heads = docs.groupBy(at.alias("slice_")).agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("slice_")
    before = F.coalesce(F.lag("slice_").over(order), F.max("slice_").over(Window.partitionBy()))
    heads = stage(heads.select("doc_id", before.alias("slice_")), "slice-heads")
    rows = docs.select("*", at.alias("slice_"), F.lit(False).alias("guest_"))
    guests = docs.join(heads, "doc_id").select(*docs.columns, "slice_", F.lit(True).alias("guest_"))
    following = Window.partitionBy("slice_").orderBy("guest_", F.desc_nulls_last("doc_id"), F.xxhash64(*columns))
    found = rows.unionByName(guests).withColumn("next", F.lead(F.struct(*columns)).over(following))
    return found.filter(~F.col("guest_")).drop("slice_", "guest_")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``fingerprint`` of each document; a null text counts as an empty one."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("fingerprint", fingerprint(F.col("text")))
