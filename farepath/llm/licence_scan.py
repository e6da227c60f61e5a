"""Recognising documents that are the whole text of a known licence.

Texts are reduced to a canonical form, so that layout, case, punctuation,
copyright notices and British or American spelling make no difference, and joined
to the known licences by a digest of it. All steps are Spark expressions.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The licence texts that come with the library, one file each.
FOLDER = Path(__file__).parent / "licences"

#: The digest of an empty text. Comparing with it reads a text once, comparing the text itself would reduce it twice.
NO_WORDS = hashlib.sha256(b"").hexdigest()

#: Spellings that count as the same word in licence texts.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "cancelled": "canceled",
    "favour": "favor",
    "honour": "honor",
    "licence": "license",
    "organisation": "organization",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
}

#: Parts of lower-case texts that name an owner, each removed in this order.
NOTICES = (
    # A notice still to be filled in, wherever line breaks fall.
    r"copyright\s+(?:(?:\(c\)|©)\s+)?(?:<year>|\[yyyy\]|19yy|year)\s+(?:<[^<>]{1,60}>|\[[^\[\]]{1,60}\]|your\s+name)",
    # The notice and address above the GNU licences share a paragraph with the sentence after them.
    r"copyright\s+\(c\)[\s\d,]{1,60}free\s+software\s+foundation[\s\S]{0,200}?(?=everyone\s+is\s+permitted)",
    r"\ball\s+rights\s+reserved\b",
    # Other notices take a line; sentences may also break before the word copyright.
    r"(?m)^[^\w\n]*(?:copyright\W{0,3}(?:\(c\)|©|<|\[|(?:19|20)\d\d\b)|copyright\s+(?:by|the)\b.*\b(?:19|20)\d\d\b|(?:\(c\)|©)\s*(?:19|20)\d\d\b).*$",
)


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text's lower-case words, without copyright notices and with spellings made equal.

    Null where no word remains.
    """
    plain = F.lower(text)
    for notice in NOTICES:
        plain = F.regexp_replace(plain, notice, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{other}(?=s?\b)", usual)
    return F.nullif(F.sha2(plain, 256), F.lit(NO_WORDS))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences that come with the library (licence, text)."""
    return spark.createDataFrame([(p.stem, p.read_text(encoding="utf-8")) for p in sorted(FOLDER.glob("*.txt"))], "licence string, text string")


def with_licence(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``docs`` with ``licence_digest`` and ``licence`` (added or replaced).

    ``licence`` names the known licence (``licences``: licence, text) that the
    whole text equals in canonical form, the first by name where several do, and
    is null elsewhere. Texts without words, null among them, have no digest.
    """
    known = licences.select("licence", canonical_digest(F.col("text")).alias("licence_digest")).groupBy("licence_digest").agg(F.min("licence").alias("licence"))
    own = docs.drop("licence", "licence_digest")
    found = own.withColumn("licence_digest", canonical_digest(F.col("text"))).join(known, "licence_digest", "left")
    return found.select(*own.columns, "licence_digest", "licence")
