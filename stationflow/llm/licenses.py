"""Licence notices in texts, by the Dice coefficient over word bigrams.

Templates are usual wordings, standard headers, and for whole licence texts the passage
that tells a licence from all others. Compared with each are the windows of as many
words as it has that start with one of its bigrams, across line breaks, and each line
alone. Two sets of bigrams can only reach a coefficient of ``t`` if they share at least
``t / (2 - t)`` of the bigrams of either, so only texts with that many of a template's
bigrams are looked at closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED "
    "BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
)
_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)


def _gnu(name: str, version: str, title: str) -> tuple[str, ...]:
    """Notices for one version alone, and the heading of the licence's own text."""
    return (
        f"This work is licensed under the GNU {name}, version {version}", f"under the GNU {name}, version {version}",
        f"under the GNU {name} version {version} only", f"under version {version} of the GNU {name}", f"GNU {name} Version {version}, {title} Free Software Foundation, Inc.",
    )


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0", f"under the CC {code} 4.0 license", f"under a Creative Commons {name} 4.0 International License",
        f"under the Creative Commons {name} 4.0 International License",
        f"Creative Commons {name} 4.0 International Public License By exercising the Licensed Rights (defined below), You accept and agree to be bound",
    )


# Under the identifiers of the SPDX licence list.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "MIT": (
        "Released under the MIT License", "under the MIT License", "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "BSD-2-Clause": ("Released under the 2-Clause BSD License", "under the 2-Clause BSD License", "under the BSD 2-Clause License", _BSD.format("")),
    "BSD-3-Clause": ("Released under the 3-Clause BSD License", "under the 3-Clause BSD License", "under the BSD 3-Clause License", _BSD.format(_NO_ENDORSEMENT)),
    "ISC": (
        "Released under the ISC License", "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL-2.0-only": _gnu("General Public License", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-2.0-or-later": (_GNU_HEADER.format("General Public License", "2"),),
    "GPL-3.0-only": _gnu("General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    "GPL-3.0-or-later": (_GNU_HEADER.format("General Public License", "3"),),
    "LGPL-2.1-only": _gnu("Lesser General Public License", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-2.1-or-later": (_GNU_HEADER.format("Lesser General Public License", "2.1"),),
    "LGPL-3.0-only": _gnu("Lesser General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-3.0-or-later": (_GNU_HEADER.format("Lesser General Public License", "3"),),
    "AGPL-3.0-only": _gnu("Affero General Public License", "3", "19 November 2007 Copyright (C) 2007"),
    "AGPL-3.0-or-later": (_GNU_HEADER.format("Affero General Public License", "3"),),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "under the Mozilla Public License, version 2.0",
        "under the Mozilla Public License 2.0",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to "
        "the creation of, or owns Covered Software.",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related rights to this work",
        "Creative Commons Legal Code CC0 1.0 Universal", "under the CC0 1.0 Universal license",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}


def _plain(text: Column) -> Column:
    """A text in lower case, with one spelling of "license"."""
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def with_bigrams(table: DataFrame, text: str) -> DataFrame:
    """Adds ``bigrams``, hashes of all pairs of neighbouring words, without case and punctuation."""
    words = F.split(F.trim(F.regexp_replace(_plain(F.col(text)), r"[^\p{L}\p{N}]+", " ")), " ")
    # a column of its own, or each use would split the text anew
    table = table.withColumn("words", words)
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b))
    return table.withColumn("bigrams", pairs).drop("words")


def notice_templates(spark: SparkSession, notices: dict[str, tuple[str, ...]] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """Each template's distinct bigrams, its length, and how many of them a match has at least."""
    table = spark.createDataFrame([(name, notice) for name, wordings in notices.items() for notice in wordings], "license string, notice string")
    table = with_bigrams(table, "notice").select("license", F.size("bigrams").alias("length"), F.array_distinct("bigrams").alias("wanted"))
    return table.withColumn("least", F.ceil(F.size("wanted") * F.lit(min_dice / (2 - min_dice)) - 1e-9).cast("int"))


def _spans(found: DataFrame) -> DataFrame:
    """What is compared with each template, as ``span``: first word, line, number of bigrams, and the bigrams."""
    # the line of each word, and the words that start a line
    words = F.transform(F.split("text", "\n"), lambda line: F.regexp_count(_plain(line), F.lit(r"[\p{L}\p{N}]+")))
    found = found.withColumn("words", words)
    found = found.withColumn("lines", F.flatten(F.transform("words", lambda count, at: F.array_repeat(at + 1, count))))
    starts = F.filter(F.transform("lines", lambda line, at: F.when((at == 0) | (F.get("lines", at - 1) != line), at + 1)), lambda at: at.isNotNull())
    found = found.withColumn("starts", starts).withColumn("sizes", F.filter("words", lambda count: count > 0))
    whole = F.zip_with("starts", "sizes", lambda start, count: F.struct(start.alias("first"), (count - 1).alias("size")))
    known = F.filter(F.transform("bigrams", lambda pair, at: F.when(F.array_contains("wanted", pair), at + 1)), lambda at: at.isNotNull())
    windows = F.transform(known, lambda start: F.struct(start.alias("first"), F.col("length").alias("size")))
    spans = F.concat(F.filter(whole, lambda span: span["size"] >= F.col("least")), windows)
    cut = lambda span: F.struct(
        span["first"].alias("first"), span["size"].alias("size"), F.get("lines", span["first"] - 1).alias("line"),
        F.slice("bigrams", span["first"], span["size"]).alias("bigrams"),
    )
    return found.select("doc_id", "text_hash", "license", "wanted", F.explode(F.transform(spans, cut)).alias("span"))


def _apart(found: Column) -> Column:
    """The best of the matches, and in turn each next one that overlaps none taken before."""
    overlap = lambda a, b: (a["first"] <= b["last"]) & (b["first"] <= a["last"])
    none = F.filter(found, lambda _: F.lit(False))
    return F.aggregate(F.sort_array(found, asc=False), none, lambda taken, new: F.when(F.exists(taken, lambda old: overlap(old, new)), taken).otherwise(F.concat(taken, F.array(new))))


def license_lines(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """Licence notices in ``docs(doc_id, text)``, each with the licence it matches best.

    Gives ``doc_id``, ``line`` (from 1) where the notice starts, ``license`` and ``dice``.
    Of matches that overlap only the best is given: the longest of equally good ones, then
    the last by name. A licence that starts twice in one line is given once, as are
    repeated rows. Null texts and texts of fewer than two words match nothing.
    """
    templates = notice_templates(docs.sparkSession, notices, min_dice)
    every = templates.agg(F.array_distinct(F.flatten(F.collect_list("wanted"))).alias("every"))
    texts = with_bigrams(docs.select("doc_id", "text"), "text").crossJoin(F.broadcast(every))
    texts = texts.select("doc_id", "text", "bigrams", F.array_intersect("every", "bigrams").alias("known"))
    # some dozen templates
    found = texts.join(F.broadcast(templates), F.size(F.array_intersect("known", "wanted")) >= F.col("least"))
    spans = _spans(found.withColumn("text_hash", F.xxhash64("text")))
    dice = 2 * F.size(F.array_intersect("span.bigrams", "wanted")) / (F.size(F.array_distinct("span.bigrams")) + F.size("wanted"))
    matched = spans.select("doc_id", "text_hash", "license", "span.first", "span.size", "span.line", dice.alias("dice")).where(F.col("dice") >= min_dice)
    match = F.struct("dice", "size", "license", "first", (F.col("first") + F.col("size")).alias("last"), "line")
    best = matched.groupBy("doc_id", "text_hash").agg(F.collect_set(match).alias("found")).select("doc_id", F.explode(_apart(F.col("found"))).alias("best"))
    return best.groupBy("doc_id", "best.line", "best.license").agg(F.max("best.dice").alias("dice"))
