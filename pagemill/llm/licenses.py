"""Which licence a file is under.

Comment headers and whole licence files are compared with the texts of known licences, and
sentences that speak of licences with the wording of known notices, by the cosine of their
TF-IDF vectors.  An SPDX tag is taken at its word.  A file that states no licence takes that
of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.sources.workspace import materialize

TEXTS = [(file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
# But for its name and one section the Affero licence has the text of the GPL.
TEXTS += [("AGPL-3.0", text.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL"))
          for name, text in TEXTS if name == "GPL-3.0"]

GNU = [("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007")]
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
# Usual short notices, first sentences of headers and titles of common licences.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    *[(name, f"Licensed under the GNU {kind} Public License, version {v}.") for name, kind, v, _ in GNU[2:]],
    *[(name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
             f"published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.")
      for name, kind, v, _ in GNU],
    *[(name, f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
             f"version {v} as published by the Free Software Foundation.") for name, kind, v, _ in GNU],
    *[(name, f"GNU {kind} Public License Version {v}, {date}") for name, kind, v, date in GNU],
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in CREATIVE_COMMONS],
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for short, name in CREATIVE_COMMONS],
    *[(f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International Public License") for short, name in CREATIVE_COMMONS],
]
SPEAKS_OF_LICENCES = r"(?i)licen[cs]e|copyright|permission|redistribution|spdx"
# Each of TEXTS holds one of these.
MAY_BE_A_TEXT = r"(?i)warrant|lesser general public license"
# The repeat is possessive, so that a tag of any length is read without recursion.
SPDX_TAG = r"(?i)spdx-license-identifier:[ \t]*\(?([a-z0-9][a-z0-9.+\-]*+(?:[ \t]++(?:and|or|with)[ \t]++\(?[a-z0-9][a-z0-9.+\-]*+\)?)*+)"
COMMENT_MARK = r"(?:/\*+!?|\*+|//+!?|#+|;+|--+|%+|<!--)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.\-].*)?$"


def terms(text: str):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+|\.(?=\s|$)"), lambda t: t != "")


def passages(text: Column, licence_file: Column) -> Column:
    """The parts of a text to compare, as an array of (``whole``, ``line``): comments and what
    stands between them, and a licence file as a whole, with ``whole`` true; the sentences of
    its lines and paragraphs with ``whole`` false.  Only parts that may state a licence."""
    # A control character, which text hardly holds, parts comments from the rest.
    parted = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), r"\*/|-->|\"\"\"|'''", "\n\u0001\n")
    parted = F.regexp_replace(parted, rf"(?m)^([ \t]*{COMMENT_MARK}.*)\n(?![ \t]*{COMMENT_MARK})", "$1\n\u0001\n")
    bare = F.regexp_replace(parted, rf"(?m)^[ \t]*(?:{COMMENT_MARK}[ \t]*)?", "")
    part = lambda whole, lines: F.transform(lines, lambda line: F.struct(F.lit(whole).alias("whole"), F.trim(line).alias("line")))
    blocks = F.concat(F.split(bare, "\u0001"), F.when(licence_file, F.array(F.translate(bare, "\u0001", ""))).otherwise(F.array().cast("array<string>")))
    paragraphs = F.transform(F.split(bare, r"\n\s*\n|\u0001"), lambda p: F.regexp_replace(p, r"\s*\n\s*", " "))
    sentences = F.flatten(F.transform(F.concat(F.split(bare, r"\n"), paragraphs), lambda p: F.split(p, r"(?<=[.!?])\s+(?=[\"'(]?\p{Lu})")))
    return F.array_distinct(F.concat(part(True, F.filter(blocks, lambda b: b.rlike(MAY_BE_A_TEXT) & b.rlike(SPEAKS_OF_LICENCES))),
                                     part(False, F.filter(sentences, lambda line: line.rlike(SPEAKS_OF_LICENCES)))))


def vectors(texts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Sparse unit vectors: (``key``, ``term``, ``weight``)."""
    counts = texts.select(key, F.explode(terms("line")).alias("term")).groupBy(key, "term").agg(F.count("*").alias("tf"))
    weighed = counts.join(idf, "term").select(key, "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighed.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias("weight"))


def match_passages(parts: DataFrame, notices: DataFrame, least: float) -> DataFrame:
    """(``part``, ``whole``, ``licence``, ``similarity``): the closest notice (``notice``,
    ``whole``, ``licence``, ``line``) of the same kind for each of ``parts`` (``part``,
    ``whole``, ``line``), if its cosine is at least ``least``; ties go to the first name.
    A term's weight falls with the number of different parts and notices that hold it."""
    every = parts.select("line").unionByName(notices.select("line")).distinct()
    total = every.agg(F.count("*").cast("double").alias("n"))
    idf = (every.select(F.explode(F.array_distinct(terms("line"))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
           .crossJoin(F.broadcast(total)).select("term", (F.log((F.col("n") + 1) / F.col("df")) + 0.1).alias("idf")))
    kinds = notices.select("notice", "whole", "licence")
    known = vectors(notices, "notice", idf).join(F.broadcast(kinds), "notice").select("notice", "whole", "licence", "term", F.col("weight").alias("known"))
    found = vectors(parts.withColumn("part", F.struct("part", "whole")), "part", idf).select("part.part", "part.whole", "term", "weight")
    close = (found.join(F.broadcast(known), ["term", "whole"]).groupBy("part", "whole", "notice", "licence")
             .agg(F.sum(F.col("weight") * F.col("known")).alias("similarity")).where(F.col("similarity") >= least))
    return close.groupBy("part", "whole").agg(F.min(F.struct((-F.round("similarity", 9)).alias("s"), "licence")).alias("best")).select(
        "part", "whole", F.col("best.licence").alias("licence"), (-F.col("best.s")).alias("similarity"))


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.7,
                  texts: list[tuple[str, str]] = TEXTS) -> DataFrame:
    """(``path``, ``licence``, ``similarity``, ``licence_path``) for each row of ``files``
    (``path``, ``text``).

    ``licence_path`` is the file that states the licence: the row's own path, or the licence
    file of the nearest directory above, or null with a null ``licence`` if there is none.
    An SPDX tag counts before a licence's text and that before a sentence, which may stand in
    several licences; of several statements of one kind the closest counts.  Null and empty
    texts state nothing.  A row without a path inherits nothing but keeps the licence that it
    states; rows that share a path are read each on its own.  Whole texts are read.
    """
    spark: SparkSession = files.sparkSession
    known = [(False, *n) for n in notices] + [(True, *t) for t in texts]
    known = spark.createDataFrame([(i, *n) for i, n in enumerate(known)], "notice int, whole boolean, licence string, line string")
    path, text = F.col("path").cast("string"), F.col("text")
    is_licence_file = F.coalesce(F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False))
    speaks = text.rlike(SPEAKS_OF_LICENCES)
    tag = F.regexp_replace(F.regexp_extract(text, SPDX_TAG, 1), r"(?i)(GPL-[0-9.]+|GFDL-[0-9.]+)(?:-only|-or-later|\+)", "$1")
    rows = materialize(files.select(F.monotonically_increasing_id().alias("row"), path.alias("path"), F.when(speaks & (tag != ""), tag).alias("tag"),
                                    F.when(speaks, passages(text, is_licence_file)).alias("parts")))
    stated = rows.select("row", F.explode("parts").alias("p")).select("row", F.md5("p.line").alias("part"), "p.whole", "p.line")
    matched = match_passages(stated.select("part", "whole", "line").distinct(), known, least)
    tagged = rows.where("tag is not null").select("row", F.lit(0).alias("rank"), F.lit(1.0).alias("similarity"), F.col("tag").alias("licence"))
    own = stated.select("row", "part", "whole").join(matched, ["part", "whole"]).select(
        "row", F.when(F.col("whole"), 1).otherwise(2).alias("rank"), "similarity", "licence").unionByName(tagged)
    own = own.groupBy("row").agg(F.min(F.struct("rank", (-F.col("similarity")).alias("s"), "licence")).alias("own"))
    own = own.select("row", F.col("own.licence").alias("own"), (-F.col("own.s")).alias("own_similarity"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    judged = materialize(rows.select("row", "path", folder.alias("folder")).join(own, "row", "left"))
    named = judged.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE) & F.col("own").isNotNull())
    rules = named.groupBy(F.col("folder").alias("above")).agg(F.min(F.struct("path", "own", "own_similarity")).alias("rule"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = judged.where("path is not null").select("folder").distinct()
    nearest = (folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(rules, "above")
               .groupBy("folder").agg(F.max_by("rule", F.length("above")).alias("rule")))
    return (judged.join(nearest, "folder", "left")
            .select("path", F.coalesce("own", "rule.own").alias("licence"),
                    F.coalesce("own_similarity", "rule.own_similarity").alias("similarity"),
                    F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("rule.path")).alias("licence_path")))
