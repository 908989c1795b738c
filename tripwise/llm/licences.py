"""Licence scan by canonical digests.

A text is brought to a canonical form: lower case, no punctuation, no copyright lines,
one spelling for words that licences spell differently. Known licences and notices are
brought to the same form, and the digests are joined. Only a text, or a line of it,
that is a known one from start to end matches.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal in licence texts.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "organisation": "organization",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: Titles that short licences are headed with; their texts come without one.
HEADINGS = {
    "0BSD": ("Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License", "BSD Zero Clause License (0BSD)", "Zero-Clause BSD (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License", "Simplified BSD License", "BSD License", "The BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License", "New BSD License", "Modified BSD License", "BSD License", "The BSD License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "ISC"),
    "MIT": ("MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "MIT"),
}

#: What follows this line in a licence tells how to apply it, and is often left out.
TERMS_END = "END OF TERMS AND CONDITIONS"

#: Words that follow "copyright" in the wording of licences, where it doesn't start a statement.
WORDING = "also|and|are|disclaimers?|doctrines|holders?|if|interests?|in|is|laws?|licen[cs]es?|like|lines?|notices?|of|on|or|owners?|ownership|patent|permission|resulting|statements?|those|to|treaty"

#: A line that states a copyright: the word with a sign, a year, a placeholder or a holder's name after it, or a sign with a year. Also the reservation of rights under it.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©]*(?:"
    r"(?i:copyright)[ \t:,]*(?:(?i:\(c\)|©|(?:by[ \t]+)?(?:\d{4}|yyyy|[<\[{]))|(?<=[ \t:,])(?:(?i:by)[ \t]+)?(?!(?i:" + WORDING + r")\b|THE\b)\p{Lu})[^\n]*"
    r"|(?:\((?i:c)\)[ \t]*(?:\d{4}|[<\[{]|(?i:copyright))|©)[^\n]*"
    r"|(?i:all rights reserved)[^\p{L}\p{N}\n]*)$"
)


def canonical(text: Column) -> Column:
    """The words of a text with single spaces, its line breaks kept, copyright lines empty."""
    found = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    found = F.regexp_replace(found, r"[^\p{L}\p{N}\n]+", " ")
    words = "|".join(sorted(SPELLINGS))
    if_any = F.regexp_replace
    changed = found
    for other, usual in SPELLINGS.items():
        changed = if_any(changed, rf"\b{other}\b", usual)
    return F.when(found.rlike(rf"\b(?:{words})\b"), changed).otherwise(found)


def digest(words: Column) -> Column:
    """Digest of a canonical text, line breaks counting as spaces; NULL if no word is left."""
    joined = F.trim(F.regexp_replace(words, r"\s+", " "))
    return F.when(joined != "", F.md5(joined.cast("binary")))


def known_licences(spark: SparkSession) -> DataFrame:
    """licence and text of the licences and notices that come with the library, in their usual forms.

    Short licences come without a title and with each usual one, long ones with and
    without the part on how to apply them.
    """
    folder, rows = resources.files(__package__) / "known_licences", []
    for file in sorted(folder.iterdir(), key=lambda f: f.name):
        name, _, kind = file.name.removesuffix(".txt").partition("~")
        text = file.read_text("utf-8")
        rows.append((name, text))
        if TERMS_END in text:
            terms = text.split(TERMS_END)[0]
            rows += [(name, terms), (name, terms + TERMS_END)]
        if kind not in ("notice", "header"):
            rows += [(name, f"{heading}\n\n{text}") for heading in HEADINGS.get(name, ())]
    return spark.createDataFrame(rows, "licence string, text string")


def scan_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """Add ``licence`` and ``notices`` to documents with doc_id and text.

    ``licence`` names the known licence that is the whole text, ``notices`` all known
    ones that are a line of it, sorted. NULL and empty texts have neither. If two known
    texts share a canonical form, the first name counts. ``licences`` is a catalogue and
    is broadcast. Repeated rows of a doc_id all get what any of them holds. Columns
    named licence or notices are replaced.
    """
    known = licences.select(digest(canonical(F.col("text"))).alias("digest"), "licence")
    known = known.where("digest is not null").groupBy("digest").agg(F.min("licence").alias("name"))
    words = documents.select("doc_id", canonical(F.col("text")).alias("words"))
    lines = F.transform(F.split("words", "\n"), digest)
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("words")).alias("digest"))), F.transform(lines, lambda d: F.struct(F.lit(False).alias("whole"), d.alias("digest"))))
    units = words.select("doc_id", F.explode(parts).alias("unit")).select("doc_id", "unit.*").where("digest is not null")
    matches = units.join(F.broadcast(known), "digest").groupBy(F.col("doc_id").alias("_id"))
    found = matches.agg(F.min(F.when(F.col("whole"), F.col("name"))).alias("licence"), F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices"))
    rows = documents.drop("licence", "notices")
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]), "left").drop("_id")
    return joined.withColumn("notices", F.coalesce("notices", F.array().cast("array<string>")))
