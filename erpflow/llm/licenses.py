"""Licence scan: match notices to licence templates, then inherit licences down the folders.

An SPDX tag is read as it stands.  Otherwise the whole text of a licence file and the comments at
the head of any other file are compared with full licence texts.  Where none is close, each line
that speaks of licences or rights is a notice and is compared with short wordings.  Both go by the
cosine of sparse TF-IDF vectors, each distinct text once, however many files carry it.  A text that
names another version than its closest template, and a licence file that is close to none, is of an
unknown licence.  A file without a notice takes the licence of the nearest folder above it that has
a licence file.  Everything is DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import stored

#: Usual wording of licence notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms",
    "MPL-1.1": "Subject to the Mozilla Public License, version 1.1",
    "MPL-2.0": "This source code form is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal",
    "Proprietary": "Copyright. All rights reserved",
}
#: Full licence texts and the headers they prescribe, by SPDX identifier and kind.
FULL_TEXTS = {f"{file.parent.name}/{file.stem}": file.read_text(encoding="utf-8")
              for file in sorted((Path(__file__).parent / "license_texts").glob("*/*.txt"))}
#: Cosine from which a notice counts as a template's, and a whole text as a licence text.
LEAST_COSINE, LEAST_TEXT_COSINE = 0.4, 0.8
#: Grants nothing, so it holds only for files where no other licence is found.
RESERVED = "Proprietary"
#: Licence of a text that speaks of one without matching any template.
UNKNOWN = "unknown"

_SPDX = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+:-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9.+:-]+\)?)*)"
_VERSION = r"(?i)\bv(?:ersion|\.)?[\s#*/;-]*([0-9]+(?:\.[0-9]+)?)"
_NOTICE = (r"(?i)licen[sc]e|copyright|rights reserved|public domain|creative commons|spdx"
           r"|permission is hereby granted|redistribution and use")
_HEADER = (r"^\s*+(?:(?:(?:#|//|--|;|%)[^\n]*+|/\*(?s:.*?)\*/|<!--(?s:.*?)-->"
           r"|\"\"\"(?s:.*?)\"\"\"|'''(?s:.*?)''')\s*+)++")
_LICENCE_FILE = r"(?i)^(licen[sc]e|copying|copyright|notice)([.-].*)?$"


def _terms(lines: DataFrame, key: str, text: Column) -> DataFrame:
    """``key``, ``term`` and how often it occurs."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}0-9]+(?:\.[0-9]+)*)"), F.lit(1))
    return lines.select(key, F.explode(words).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))


def match_notices(notices: DataFrame, templates: dict[str, str] = TEMPLATES, least_cosine: float = LEAST_COSINE,
                  text_col: str = "notice") -> DataFrame:
    """The best template of each distinct ``notice``: ``license`` and ``cosine``, if it is close enough.

    With another ``text_col``, ``notice`` is a key of the texts there.  What follows a slash in the
    name of a template tells several templates of one licence apart.  Where the first version that a
    text names is not that of any close template, the licence is ``UNKNOWN``.
    """
    spark = notices.sparkSession
    wording = spark.createDataFrame(list(templates.items()), "license string, wording string")
    notices = notices.dropDuplicates(["notice"])
    terms = stored(_terms(notices, "notice", F.col(text_col)), "notice-terms")
    versions = notices.select("notice", F.regexp_extract(text_col, _VERSION, 1).try_cast("double").alias("version"))
    known = _terms(wording, "license", F.col("wording"))
    n_notices = terms.select("notice").distinct().count()
    rarity = (known.select("term").distinct().join(terms.groupBy("term").agg(F.count("*").alias("df")), "term", "left")
              .select("term", (1 + F.log((n_notices + 1) / (F.coalesce("df", F.lit(0)) + 1))).alias("idf")))
    unseen = 1.0  # a term that no template has adds to the length of a notice only

    def weighted(df: DataFrame, key: str) -> DataFrame:
        rows = df.join(rarity, "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(unseen)))
        length = rows.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
        return rows.where("idf is not null").join(length, key).select(key, "term", (F.col("w") / F.col("length")).alias("w"))

    pairs = (weighted(terms, "notice").join(weighted(known, "license").withColumnRenamed("w", "v"), "term")
             .groupBy("notice", "license").agg(F.sum(F.col("w") * F.col("v")).alias("cosine")).where(F.col("cosine") >= least_cosine))
    named = F.regexp_extract("license", r"-([0-9]+\.[0-9]+)", 1).try_cast("double")
    other = F.coalesce(F.col("version") != named, F.lit(False)).alias("other")
    best = F.min(F.struct(other, (-F.round("cosine", 9)).alias("cosine"), "license")).alias("best")
    return pairs.join(versions, "notice").groupBy("notice").agg(best).select(
        "notice", F.when(F.col("best.other"), UNKNOWN).otherwise(F.substring_index("best.license", "/", 1)).alias("license"),
        (-F.col("best.cosine")).alias("cosine"))


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, str] = TEMPLATES,
         least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per path: its ``license``, ``cosine`` and ``origin``.

    The origin is ``notice`` for a licence found in the file, else the path of the folder it is
    inherited from, or null without any.  An SPDX tag wins over a full licence text, and that over
    single lines; among these the closest one wins, and ties go to the first licence by name.  A
    licence file that speaks of a licence without matching any is ``UNKNOWN``, with a cosine of 0.
    Files with a null or empty text only inherit; a null path has a row of its own and inherits
    nothing; repeated paths count as one file.
    """
    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))
    carried = stored(rows.select("path", F.explode(F.array_distinct(F.filter(
        F.split("text", "\n"), lambda line: line.rlike(_NOTICE)))).alias("notice")), "notices")
    matched = stored(match_notices(carried.select("notice"), templates, least_cosine), "matched-notices")
    licence_file = F.element_at(F.split("path", "/"), -1).rlike(_LICENCE_FILE)
    tagged = rows.select("path", F.regexp_extract("text", _SPDX, 1).alias("license")).where("license != ''")
    whole = (rows.select("path", F.when(licence_file, F.col("text"))
                         .otherwise(F.regexp_extract("text", _HEADER, 0)).alias("block"))
             .where(F.col("block").rlike(r"\S")).withColumn("notice", F.xxhash64("block")))
    known = stored(match_notices(whole, FULL_TEXTS, LEAST_TEXT_COSINE, "block"), "matched-texts")
    found = (whole.join(known, "notice").select("path", F.lit(0).alias("rank"), "cosine", "license")
             .union(carried.join(matched, "notice").select(
                 "path", F.when(F.col("license") == RESERVED, 2).otherwise(1), "cosine", "license"))
             .union(tagged.select("path", F.lit(-1), F.lit(1.0), "license"))
             .union(carried.where(licence_file).select("path", F.lit(3), F.lit(0.0), F.lit(UNKNOWN))))
    own = found.groupBy("path").agg(F.min(F.struct("rank", (-F.col("cosine")).alias("cosine"), "license")).alias("best"))
    judged = stored(rows.select("path").distinct().join(own.withColumnRenamed("path", "own_path"),
                                                        F.col("path").eqNullSafe(F.col("own_path")), "left")
                    .select("path", "best.license", (-F.col("best.cosine")).alias("cosine"), "best.rank"), "own-licenses")

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    folders = (judged.where(F.col("license").isNotNull() & licence_file)
               .groupBy(folder.alias("folder")).agg(F.min(F.struct("rank", (-F.col("cosine")).alias("c"), "license")).alias("best"))
               .select("folder", F.col("best.license").alias("inherited"), (-F.col("best.c")).alias("inherited_cosine")))
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.struct(
        n.alias("depth"), F.when(n > 0, F.array_join(F.slice(parts, 1, F.greatest(n, F.lit(1))), "/")).otherwise("").alias("folder")))
    nearest = (judged.where("license is null and path is not null").select("path", F.explode(above).alias("a")).select("path", "a.*")
               .join(folders, "folder").groupBy("path").agg(F.max(F.struct("depth", "folder", "inherited", "inherited_cosine")).alias("near")))
    return (judged.join(nearest, "path", "left")
            .select("path", F.coalesce("license", "near.inherited").alias("license"),
                    F.coalesce("cosine", "near.inherited_cosine").alias("cosine"),
                    F.when(F.col("license").isNotNull(), "notice").otherwise(F.col("near.folder")).alias("origin")))
