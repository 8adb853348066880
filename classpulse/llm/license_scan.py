"""Recognise licence texts and notices by the digest of their canonical form.

The full texts and standard headers lie in ``licenses/``, a folder per licence.
A file named body... holds a text without a title, which copies often add.
"""

from __future__ import annotations

import re
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm import textblocks as tb

#: Licences by SPDX identifier, with the names that notices call them by.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: Sentences that notices consist of; {} is the name.
NOTICES = [
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "This work is licensed under {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}.",
]
#: Spellings that mean the same in licence texts.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sub-license": "sublicense",
    "organisation": "organization",
    "favour": "favor",
    "honour": "honor",
    "fulfill": "fulfil",
    "noncommercial": "non-commercial",
    "https": "http",
}
#: Lines that name the holder of rights, which differ from copy to copy. Sentences of a licence, which may be
#: wrapped before any word, go on with one of the words excluded here.
COPYRIGHT_LINE = (
    r"(?im)^\s*(copyright\b(?![\".;-]|,? (and|are|disclaimer|doctrines|holder|if|interest|law|license|notice|on|owner|patent"
    r"|permission|statement|the|treaty)(s|ship)?\b)|\(c\)(?! (you|under)\b)|©|all rights reserved).*$"
)
#: A run of lines: its first word, the word after its last, whether it is the whole text, and its digest.
RUN = ["at", "until", "whole", "digest"]
RUN_TYPES = "at long, until long, whole boolean, digest long"


def canonical(text: Column) -> Column:
    """Lines in lower case with one spelling, without copyright lines, punctuation, repeated white space and empty lines."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    for spelling, common in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(common))
    text = F.regexp_replace(text, r"[\p{Punct}\p{P}\s&&[^\n]]+", " ")
    text = F.regexp_replace(text, r" ?\n[ \n]*", "\n")
    return F.regexp_replace(F.trim(text, F.lit(" \n")), r"\bcopyright([ \n])owner", "copyright$1holder")


def _line_runs(lengths: np.ndarray | None = None):
    """Digests of runs of whole lines that have as many words as one of ``lengths``; of whole texts if not given."""

    def digests(batches):
        for batch in batches:
            for b in tb.numbered_blocks(pa.chunked_array([batch["text"]])):
                found = tb.words(b)
                n = len(found.text)
                breaks = np.searchsorted(found.start, np.flatnonzero(b.data == 10))
                edge = np.zeros(n + 1, dtype=bool)
                edge[breaks], edge[found.bounds] = True, True
                size = np.diff(found.bounds)
                if lengths is None:
                    start = found.bounds[:-1][size > 0]
                    end = start + size[size > 0]
                else:
                    lines = np.flatnonzero(edge[:n])
                    below = found.bounds[1:][found.text[lines]]
                    runs = [(lines[fits], lines[fits] + k) for k in lengths for fits in [_ends_line(lines, k, below, edge)]]
                    start, end = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*runs) if runs else ((), ())))
                text = found.text[start]
                at = start - found.bounds[text]
                columns = [at, at + end - start, end - start == size[text]]
                digest = tb.Fingerprints(tb.word_hashes(b, found)).of(start, end).view(np.int64)
                own = [batch[c].take(pa.array(text + b.first)) for c in batch.schema.names if c != "text"]
                yield pa.record_batch([*own, *map(pa.array, columns), pa.array(digest)], names=[*(c for c in batch.schema.names if c != "text"), *RUN])

    return digests


def _ends_line(lines: np.ndarray, length: int, below: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Which lines begin a run of ``length`` words that ends with a line of the same text."""
    end = lines + length
    return (end <= below) & edge[np.minimum(end, len(edge) - 1)]


def _full_texts() -> list[tuple[str, str]]:
    """Rows (license, text) of the texts in ``licenses/``, in the forms that copies have."""
    rows = []
    for folder in files(__package__).joinpath("licenses").iterdir():
        for file in folder.iterdir():
            spdx, text = folder.name, file.read_text(encoding="utf-8")
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            forms = [text, terms, terms + end] if end else [text]
            if file.name.startswith("body"):
                forms.append(re.sub(r"(?m)^[0-9]\. ", "* ", text))
                titles = [t for name in NAMES[spdx] for t in (name, f"The {name}", f"{name} ({spdx})", f"The {name} ({spdx})")]
                forms += [f"{title}\n{form}" for title in titles for form in forms]
            rows += [(spdx, form) for form in forms]
    return rows


def known_notices(spark: SparkSession) -> DataFrame:
    """Rows (license, text) of full licence texts, their standard headers and common notices."""
    rows = [(spdx, notice.format(name)) for spdx, names in NAMES.items() for name in names for notice in NOTICES]
    rows += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES] + _full_texts()
    return spark.createDataFrame(rows, "license string, text string")


def license_digests(known: DataFrame) -> DataFrame:
    """Rows (length, digest, license): number of words and digest of each known text in canonical form."""
    texts = known.select("license", canonical(F.col("text")).alias("text"))
    found = texts.mapInArrow(_line_runs(), f"license string, {RUN_TYPES}")
    return found.groupBy(F.col("until").alias("length"), "digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the ``known`` texts (license, text) that a document is or holds as a run of lines.

    Whole documents, and their runs of lines that have as many words as a known
    text, are joined with the known texts by digest. One row per document:
    ``doc_id``, ``licenses`` (names found, sorted), ``n_notices`` (runs of lines
    that are a known text and lie in no longer one) and ``whole_text`` (the name
    if the entire document is one). Case, punctuation, white space, line breaks
    within a text, copyright lines and equivalent spellings do not count. NULL
    and empty texts hold none; a NULL id is kept; rows that repeat an id are
    reported each; known texts that are empty in canonical form are ignored; an
    empty table gives an empty result. Texts of any length are searched whole,
    and other columns, whatever their names, are not looked at. The driver sees
    only the distinct lengths of the known texts.
    """
    digests = license_digests(known)
    lengths = np.array(sorted(r.length for r in digests.select("length").distinct().collect()), dtype=np.int64)
    text = F.col(f"`{text_column}`")
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    texts = rows.where("text is not null").withColumn("text", canonical(F.col("text")))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    runs = texts.mapInArrow(_line_runs(lengths), f"doc_id {id_type}, text_key long, {RUN_TYPES}")
    runs = runs.withColumn("length", F.col("until") - F.col("at")).join(digests, ["length", "digest"])
    # Rows that repeat whole find the same runs.
    runs = runs.select("doc_id", "text_key", "at", "until", "whole", "license").distinct()
    above = Window.partitionBy("doc_id", "text_key").orderBy("at", F.desc("until")).rowsBetween(Window.unboundedPreceding, -1)
    outermost = runs.withColumn("reach", F.max("until").over(above)).where("reach is null or until > reach")
    found = outermost.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.count("*").alias("n_notices"),
        F.max(F.when(F.col("whole"), F.col("license"))).alias("whole_text"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return rows.drop("text").join(found, same, "left").select(
        "doc_id",
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        "whole_text",
    )
