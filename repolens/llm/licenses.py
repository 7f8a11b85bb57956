"""Licence texts and notices recognised by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright
notices and a few spellings. The canonical form removes these differences, so a
single hash join with the digests of known texts recognises a copy.
"""

from __future__ import annotations

import json
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that licences spell in two ways, and the form used here.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "https": "http",
    "noninfringement": "non infringement",
    "favour": "favor",
    "whilst": "while",
}

#: Short licence texts and notices by SPDX identifier. Long texts are in TEXT_FOLDER.
LICENSE_TEXTS = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT
        OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
}


#: Where this package has full licence texts, and the line between the parts of one.
TEXT_FOLDER = "license_texts"
PART_LINE = "\n%%\n"
#: Titles that stand above short licences, in canonical form.
TITLES = (
    "mit license", "the mit license", "the mit license mit", "mit license mit", "expat license", "license", "isc license",
    "the isc license", "isc license isc", "the isc license isc", "apache license", "apache license version 2 0",
)
#: So many first words tell where a known text may begin; fewer if one is shorter.
OPENING_WORDS = 6
#: Stands on a line of its own for an empty line.
EMPTY_LINE = "\f"
#: What a copyright notice holds; found by a plain search before any pattern is tried.
COPYRIGHT_SIGNS = ("copyright", "(c)", "©", "all rights reserved")
#: Lines that are copyright notices: with a sign or a year, with a holder alone at
#: the start of a paragraph, or reserving all rights. Sentences of a licence can be
#: wrapped before the word 'copyright' or begin with '(c)' in a list; these stay.
COPYRIGHT_NOTICE = (
    r"(?m)^[^\w\n]*(?:"
    r"copyright[^\w\n]*(?:\(c\)|©|\d{4}|yyyy|year\b)[^\n]*"
    r"|\(c\)[^\w\n]*(?:copyright\b|\d{4}|yyyy|year\b)[^\n]*"
    r"|©[^\n]*"
    r"|all rights reserved[^\w\n]*"
    r"|(?<=(?:\A|\n[ \t\r]{0,9}\n)[^\w\n]{0,9})copyright[ \t]+(?!(?:and|or|holders?|owners?|notices?|laws?|licen[sc]es?)\b)\w[^\n]*"
    r")$"
)


def _canonical_lines(text: Column) -> Column:
    """Lower-case words without punctuation, copyright notices and differences of
    spelling, still in lines. Words and line ends have spaces around them. Empty
    lines between others hold EMPTY_LINE."""
    lower = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit(EMPTY_LINE), F.lit(" "))
    signed = reduce(or_, (F.contains(lower, F.lit(sign)) for sign in COPYRIGHT_SIGNS))
    without = F.regexp_replace(lower, COPYRIGHT_NOTICE, " - ")
    lines = F.regexp_replace(F.when(signed, without).otherwise(lower), r"\n[ \t\r]*(?=\n)", f"\n{EMPTY_LINE}")
    words = F.regexp_replace(lines, rf"[^\p{{L}}\p{{N}}\n{EMPTY_LINE}]+", " ")
    words = F.concat(F.lit(" "), F.replace(words, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, form in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {form} "))
    return words


def _flat(lines: Column) -> Column:
    """The words of canonical lines with single spaces between them."""
    return F.trim(F.regexp_replace(lines, rf"[ \n{EMPTY_LINE}]+", " "))


def full_texts() -> list[tuple[str, str, str]]:
    """``(license, text, title)`` of the licences in TEXT_FOLDER. A file has the
    title, the terms and any appendices, with PART_LINE between them; the terms
    count as a text of their own, and so do they with each further appendix. What
    follows '@' in a file's name tells apart several wordings of one licence."""
    texts = []
    for file in sorted((files(__package__) / TEXT_FOLDER).iterdir(), key=lambda f: f.name):
        title, *parts = file.read_text(encoding="utf-8").split(PART_LINE)
        name = file.name.removesuffix(".txt").split("@")[0]
        texts += [(name, "\n".join(parts[: i + 1]), title) for i in range(len(parts))]
    return texts


def known_licenses(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """For each known text its ``license``, the ``digest`` of its canonical form,
    the ``opening`` words of that, its numbers of words and characters,
    ``n_words`` and ``n_chars``, and the ``title`` that may stand above it.
    ``texts`` replaces the texts of this package."""
    rows = [(name, text, "") for name, known in (texts or LICENSE_TEXTS).items() for text in known]
    rows += [] if texts else full_texts()
    canonical = [_flat(_canonical_lines(F.col(c))).alias(name) for c, name in (("text", "flat"), ("title", "title"))]
    flat = spark.createDataFrame(rows, "license string, text string, title string").select("license", *canonical)
    return flat.select(
        F.sha2("flat", 256).alias("digest"),
        "license",
        F.substring_index("flat", " ", OPENING_WORDS).alias("opening"),
        F.size(F.split("flat", " ")).alias("n_words"),
        F.char_length("flat").alias("n_chars"),
        "title",
    ).distinct()


def _numbered_lines(lines: Column) -> Column:
    """The lines that have words, as ``line, paragraph, words``; both numbers
    count from 1, and every empty line begins a paragraph."""
    paragraphs = F.transform(
        F.split(lines, EMPTY_LINE),
        lambda p, k: F.transform(F.split(p, "\n"), lambda line: F.struct((k + 1).alias("paragraph"), F.trim(line).alias("words"))),
    )
    # An empty line is cut in two by its mark, so each paragraph before adds one to the index.
    numbered = F.transform(
        F.flatten(paragraphs),
        lambda x, i: F.struct((i + 2 - x["paragraph"]).alias("line"), x["paragraph"].alias("paragraph"), x["words"].alias("words")),
    )
    return F.filter(numbered, lambda x: x["words"] != "")


def _openings(lines: Column, words: int) -> Column:
    """For each line that has words, the next ``words`` words from its start on
    (fewer at the end of the text), with single spaces between them."""
    word, gap = rf"[^ \n{EMPTY_LINE}]++", rf"[ \n{EMPTY_LINE}]++"
    found = F.regexp_extract_all(lines, F.lit(rf"(?:\A|\n) *+(?=({word}(?:{gap}{word}){{0,{words - 1}}}))"), F.lit(1))
    # One pass over all of them is faster than one for each.
    return F.split(F.regexp_replace(F.array_join(found, "\r"), gap, " "), "\r")


def find_licenses(df: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Recognises known licences that make up a whole text, or whole lines of it,
    however the words are divided into lines and paragraphs.

    Returns a row for each place: ``doc_id``; ``part``, which is 'text',
    'paragraph' (one or more, between empty lines) or 'line' (one or more);
    ``position``, the number of the first such part from 1 (every empty line
    begins a paragraph); ``license``; and ``digest``. ``known`` is what
    :func:`known_licenses` gives; the driver reads the lengths and openings in it.
    Titles such as 'MIT License' and copyright
    notices may surround a whole text. A paragraph of one line counts as a line,
    and a text of one line only as a text. A whole text of several paragraphs
    has a row for them too. Null and wordless texts have no rows; other columns
    are ignored; repeated rows are reported each.

    A passage that opens like a known text is cut to the length of that text. Its
    digest is then looked up among the known ones by a hash join."""
    bounds = known.agg(F.min("n_words").alias("least"), F.max(F.size(F.split("title", " "))).alias("title")).first()
    opening_words = min(OPENING_WORDS, bounds.least or 1)
    title_words = max(bounds.title or 0, *(len(t.split()) for t in TITLES))
    lengths = known.groupBy(F.substring_index("opening", " ", opening_words).alias("opening")).agg(
        F.sort_array(F.collect_set(F.struct("n_words", "n_chars"))).alias("lengths")
    )
    by_opening = {r.opening: [n.asDict() for n in r.lengths] for r in lengths.collect()}
    lengths_of = F.from_json(F.lit(json.dumps(by_opening)), "map<string,array<struct<n_words:int,n_chars:int>>>")

    # Few texts have a line that opens like a licence; only these are taken apart.
    # The partition id keeps the filter from being moved below, where it would make every line canonical again.
    canonical = F.when(F.spark_partition_id() >= 0, _canonical_lines(F.col(text)))
    lines = df.select(F.col(doc_id).alias("doc_id"), canonical.alias("_lines"))
    opened = lines.withColumn("openings", _openings(F.col("_lines"), opening_words)).filter(
        F.arrays_overlap("openings", F.array(*map(F.lit, by_opening)).cast("array<string>"))
    )
    numbered = opened.select(
        "doc_id", "openings", _numbered_lines(F.col("_lines")).alias("lines"),
        F.contains("_lines", F.lit("\n")).alias("several_lines"), F.contains("_lines", F.lit(EMPTY_LINE)).alias("several_paragraphs"),
    )

    # A licence of n words fills n lines at most. Each line end takes one character, as a space does.
    starts = F.filter(F.transform("openings", lambda x, i: F.struct(i.alias("start"), lengths_of[x].alias("lengths"))), lambda x: x["lengths"].isNotNull())
    passages = F.flatten(F.transform(starts, lambda x: F.transform(x["lengths"], lambda n: F.struct(
        x["start"].alias("start"), n["n_chars"].alias("n_chars"),
        F.concat(F.array_join(F.slice("lines", x["start"] + 1, n["n_words"])["words"], "\n"), F.lit("\n")).alias("words"),
    ))))
    ended = F.filter(passages, lambda x: F.substring(x["words"], x["n_chars"] + 1, F.lit(1)) == "\n")
    cut = F.transform(ended, lambda x: F.struct(x["start"].alias("start"), F.substring(x["words"], F.lit(1), x["n_chars"]).alias("words")))

    def line(i: Column) -> Column:
        return F.get("lines", i)

    def described(x: Column) -> Column:
        """Where a passage is, and what joins and places it."""
        start, one_line = x["start"], ~F.contains(x["words"], F.lit("\n"))
        end = start + F.size(F.split(x["words"], "\n"))
        paragraphs = (
            F.col("several_paragraphs") & ~one_line
            & ~line(start - 1)["paragraph"].eqNullSafe(line(start)["paragraph"])
            & ~line(end)["paragraph"].eqNullSafe(line(end - 1)["paragraph"])
        )
        # A title of n words fills n lines at most, so it can't stand above a later start.
        above = F.when((end == F.size("lines")) & (start <= title_words), F.array_join(F.slice("lines", F.lit(1), start)["words"], " "))
        return F.struct(
            F.sha2(F.translate(x["words"], "\n", " "), 256).alias("digest"), above.alias("above"), one_line.alias("one_line"),
            paragraphs.alias("paragraphs"), line(start)["paragraph"].alias("paragraph"), line(start)["line"].alias("line"),
        )

    # explode_outer, since explode() would filter by the array's size first and compute it twice.
    found = numbered.select("doc_id", "several_lines", F.explode_outer(F.transform(cut, described)).alias("x")).select("doc_id", "several_lines", "x.*")
    joined = found.join(known.select("digest", "license", "title"), "digest")

    whole = F.coalesce(F.col("above").isin("", *TITLES) | (F.col("above") == F.col("title")), F.lit(False))

    def place(part: str, position: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), position.cast("int").alias("position"))

    inside = F.when(F.col("paragraphs"), place("paragraph", F.col("paragraph"))).when(
        F.col("several_lines") & (F.col("one_line") | ~whole), place("line", F.col("line"))
    )
    places = F.explode(F.array_compact(F.array(F.when(whole, place("text", F.lit(1))), inside)))
    return joined.select("doc_id", "license", "digest", places.alias("place")).select("doc_id", "place.part", "place.position", "license", "digest")
