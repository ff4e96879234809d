"""License scans: look canonical digests of texts up among known licences.

Two copies of a licence rarely agree byte for byte. Before hashing, a text loses what
may differ without changing its meaning: letter case, copyright lines, list numbers,
punctuation, line breaks and equivalent spellings. Equal digests then mean the same
licence. The same lookup, line by line, finds one-line notices such as "Released under the
MIT License." inside longer documents.

Null and empty texts have the digest of the empty text, which is no licence.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import table

#: Copyright lines, and the numbers and letters of lists.
VARYING_LINES = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright|\(c\)|©)(?:[ \t]*(?:\(c\)|©|[0-9<\[{]).*|[ \t]+by\b.*|)$"
    r"|all rights reserved[^\p{L}\p{N}\n]*$)|^[^\p{L}\p{N}\n]*(?:[0-9]{1,2}|[a-z])[.)](?=[ \t])"
)

#: Word beginnings that licence copies spell in two ways, and the spelling kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "https": "http",
    "initialis": "initializ",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "modernis": "moderniz",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "realis": "realiz",
    "recognis": "recogniz",
    "sub license": "sublicense",
    "utilis": "utiliz",
    "whilst": "while",
}

#: Addresses of the Free Software Foundation in copies of its licences, by age.
ADDRESS = re.compile(r"51 Franklin Street, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA")
OTHER_ADDRESSES = (
    "675 Mass Ave, Cambridge, MA 02139, USA",
    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "<https://fsf.org/>",
)

#: Names under which one-line notices mention a licence.
NOTICE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"),
    "MIT": ("MIT License", "MIT"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL-2.0"),
}
NOTICE_SUBJECTS = ("", "This work is ", "This software is ", "This project is ", "This file is ")
NOTICE_VERBS = ("licensed under ", "released under ", "distributed under ", "available under ")


def canonical(text: Column) -> Column:
    """The text as it is hashed: lower-case words joined by one space."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), VARYING_LINES, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {other}"), F.lit(f" {kept}"))
    return F.regexp_replace(F.trim(plain), " {2,}", " ")


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def _digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    rows = spark.createDataFrame(texts, "license string, text string")
    return rows.groupBy(digest(F.col("text")).alias("known")).agg(F.min("license").alias("license"))


def usual_forms(text: str) -> set[str]:
    """A licence as its copies have it: with older addresses, without the title line, the advice on its use or the frame."""
    forms = {text, text.replace("licenses/why-not-lgpl", "philosophy/why-not-lgpl"), *(ADDRESS.sub(a, text) for a in OTHER_ADDRESSES)}
    for form in list(forms):
        terms, end, _ = form.partition("END OF TERMS AND CONDITIONS")
        forms |= {terms, terms + end}
        framed = re.split(r"(?m)^={60,}$", form)  # title, introduction, licence, closing words
        if len(framed) == 4:
            forms.add(framed[2])
    return forms | {form.partition("\n")[2] for form in forms}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(known digest, license) of the full texts in the folder `licenses`, in their usual forms.

    A file is named after its licence; a further wording of the same licence has a suffix after `_`.
    """
    texts = []
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        forms = usual_forms(path.read_text(encoding="utf-8"))
        texts += [(path.stem.partition("_")[0], form) for form in sorted(forms)]
    return _digests(spark, texts)


def known_notices(spark: SparkSession) -> DataFrame:
    """(known digest, license) of one-line notices."""
    return _digests(
        spark,
        [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NOTICE_NAMES]
        + [
            (spdx, f"{subject}{verb}{article}{name}")
            for spdx, names in NOTICE_NAMES.items()
            for name in names
            for subject in NOTICE_SUBJECTS
            for verb in NOTICE_VERBS
            for article in ("", "the ")
        ],
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest, license (the whole text is one; else null), notices (sorted ids).

    Both tables of digests are lists kept with the code, so they are small enough to broadcast.
    """
    line = F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    found = (
        docs.select(F.col("doc_id").alias("notice_doc"), line)
        .select("notice_doc", digest(F.col("line")).alias("known"))
        .join(F.broadcast(notices), "known")
        .groupBy("notice_doc")
        .agg(F.array_sort(F.collect_set("license")).alias("notices"))
    )
    whole = docs.select("doc_id", digest(F.col("text")).alias("digest"))
    return (
        whole.join(F.broadcast(licenses), F.col("digest") == F.col("known"), "left")
        .join(found, F.col("doc_id") == F.col("notice_doc"), "left")
        .select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(table(spark, data_dir, "documents"), known_licenses(spark), known_notices(spark))
