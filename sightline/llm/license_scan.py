"""License notices in whole texts: MinHash bands retrieve templates, exact containment confirms them.

Texts and templates are words of a-z and 0-9 in lower case, and shingles of three
words, because notices are short. A template of n shingles is searched in windows of
w shingles, the power of two from n on, that begin every w/2 shingles: some window
then shares half of its shingles with a whole notice. Window and template are
compared by ``BANDS`` MinHash values. With a similarity of one half, the chance that
none agrees is 2**-32. Where one agrees, the notice is confirmed if the text around
the window holds at least 80 % of the template's shingles, and all of those that the
template marks with asterisks, such as the version.

A MinHash value can only agree if the window holds the very shingle that gives the
template its value. Windows without any of these few shingles are skipped unseen,
which changes no result and leaves one hash per word as the cost of a text.

Everything runs in DataFrame expressions. Defined cases: null and empty texts, and
texts of fewer than three words, have no notices; a notice that occurs several
times is reported once, where it is most complete and then first; templates of
fewer than three words are never found; repeated rows of one id give one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import staged, table

BANDS = 32
CONTAINED = 0.8
# How licenses are called in short notices, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0 license", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "CC0 license", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0"],
    "ISC": ["ISC License", "ISC licence"],
    "MIT": ["MIT License", "MIT licence", "MIT/X11 license", "Expat License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License", "zlib/libpng license"],
}
# The GNU licenses: name, abbreviation, version, and the date above the full text.
GNU = {
    "GPL-2.0": ("General", "GPL", "2", "June 1991"),
    "GPL-3.0": ("General", "GPL", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "LGPL", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "AGPL", "3", "19 November 2007"),
}
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
# File headers and passages of full texts. LicenseRef-BSD is what all BSD licenses share.
PASSAGES = [
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at *www.apache.org/licenses/LICENSE-2.0*"),
    ("Apache-2.0", "*Apache License Version 2.0, January 2004*"),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "other materials provided with *the distribution. THIS SOFTWARE* IS PROVIDED BY"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any *person or organization obtaining* a copy of the software"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("CC0-1.0", "*creativecommons.org/publicdomain/zero/1.0*"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, *provided that the above* copyright notice"),
    ("MIT", "Permission is hereby granted, free of charge, to any *person obtaining a copy* of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
    ("LicenseRef-all-rights-reserved", "All rights reserved"),
]


def all_notices() -> list[tuple[str, str]]:
    """Every wording with its license; what stands between asterisks tells a license from similar ones and must be there whole."""
    names = {x: list(y) for x, y in NAMES.items()}
    found = list(PASSAGES)
    for spdx, (kind, short, version, date) in GNU.items():
        full = f"GNU {kind} Public License"
        versions = [f"version {version}", f"v{version}", f"v. {version}", *([f"{version}.0", f"v{version}.0"] if "." not in version else [version])]
        names[spdx] = [f"{x} {v}" for x in (full, f"GNU {short}", short) for v in versions] + [f"{short}v{version}", f"GNU {short}v{version}"]
        found.append((spdx, f"under the terms of *the {full}* as published by the Free Software Foundation, either *version {version} of the License*"))
        found.append((spdx, f"*{full} Version {version}, {date}*"))
    for short, kinds in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            spdx = f"CC-{short}-{version}"
            names[spdx] = [f"CC {short} {version}", *(f"Creative Commons {x} {version}" for x in kinds)]
            found.append((spdx, f"*creativecommons.org/licenses/{short}/{version}*"))
    for spdx, own in names.items():
        found.append((spdx, f"*SPDX-License-Identifier: {spdx}*"))
        for name in own:
            # Three words are the least that can be found, so a name of one word needs the verb too.
            short = ("under",) if len(re.findall("[A-Za-z0-9]+", name)) > 1 else ("licensed under", "released under", "distributed under", "available under")
            found += [(spdx, f"{lead} *{name}*") for lead in ("under the", "under a", "terms of the", *short)]
    return found


NOTICES = all_notices()


def words_of(text: Column) -> Column:
    """The words of a text; an empty word can stand at either end."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+")


def shingles_of(words: Column) -> Column:
    """The hash of every three words in a row."""
    places = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def min_hash(shingles: Column, band: int) -> Column:
    """The smallest rehashed shingle, with the shingle that gives it."""
    return F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, F.lit(band)).alias("value"), s.alias("shingle"))))


def template_table(templates: DataFrame) -> DataFrame:
    """Per template (license, text): its number, shingles, window width and MinHash values."""
    words = F.filter(words_of(F.col("text")), lambda w: w != "")
    marked = F.regexp_extract_all("text", F.lit(r"\*([^*]+)\*"), F.lit(1))
    needed = F.flatten(F.transform(marked, lambda t: shingles_of(F.filter(words_of(t), lambda w: w != ""))))
    rows = templates.select("license", F.array_distinct(shingles_of(words)).alias("shingles"), needed.alias("needed")).filter(F.size("shingles") > 0)
    width = F.greatest(F.lit(2), F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))).cast("int")
    return rows.select(
        F.xxhash64("license", "shingles").alias("template"), "license", "shingles", "needed", width.alias("width"),
        F.array(*(min_hash(F.col("shingles"), b) for b in range(BANDS))).alias("bands"),
    )


def scan(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Per document and license found: doc_id, license, contained (0.8 to 1) and the number of the word near which it starts.

    The driver receives the templates' window widths and the shingles behind their
    MinHash values, at most ``BANDS`` for each template.
    """
    library = staged(template_table(templates), "templates")
    widths = [r["width"] for r in library.select("width").distinct().collect()]
    anchors = [r[0] for r in library.select(F.explode("bands.shingle")).distinct().collect()]
    if not widths:
        widths, anchors = [2], [0]
    # The explode keeps Spark from splitting a text anew for each use of its words.
    texts = docs.select(docs["doc_id"].alias("doc_id"), F.explode(F.array(words_of(docs["text"]))).alias("words"))
    places = F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3))
    words = F.col("words")
    hits = F.filter(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).isin(anchors))
    found = texts.select("doc_id", "words", F.explode(hits).alias("place"))
    # Each place lies in the window that begins at or before it, and in the one half a window earlier.
    windows = F.flatten(
        F.array(
            *(
                F.array(*(F.struct(F.lit(w).alias("width"), (F.floor(F.col("place") / (w // 2)) - back).alias("window")) for back in (0, 1)))
                for w in widths
            )
        )
    )
    start = F.col("window") * F.col("width") / 2
    around = found.select("doc_id", "words", F.inline(windows)).filter("window >= 0").select(
        "doc_id", "width", start.cast("int").alias("start"),
        # The window itself, with as much text again on both sides for notices that cross its ends.
        F.slice("words", F.greatest(F.lit(1), start.cast("int") + 1 - F.col("width")), F.col("width") * 3 + 2).alias("near"),
        F.slice("words", start.cast("int") + 1, F.col("width") + 2).alias("inside"),
    )
    around = around.dropDuplicates(["doc_id", "width", "start"])
    sketched = around.select("doc_id", "width", "start", shingles_of(F.col("near")).alias("near"), F.explode(F.array(shingles_of(F.col("inside")))).alias("inside"))
    bands = F.array(*(min_hash(F.col("inside"), b)["value"] for b in range(BANDS)))
    windows = sketched.filter(F.size("inside") > 0).select("doc_id", "width", "start", "near", F.posexplode(bands).alias("band", "value"))
    keys = library.select("template", "license", "shingles", "needed", "width", F.posexplode("bands.value").alias("band", "value"))
    retrieved = windows.join(keys, ["width", "band", "value"]).dropDuplicates(["doc_id", "start", "template"])
    contained = F.size(F.array_intersect("near", "shingles")) / F.size("shingles")
    best = F.max(F.struct(F.col("contained"), (-F.col("start")).alias("start")))
    confirmed = retrieved.withColumn("contained", contained).filter(F.col("contained") >= CONTAINED)
    confirmed = confirmed.filter(F.size(F.array_except("needed", "near")) == 0)
    return confirmed.groupBy("doc_id", "license").agg(best.alias("best")).select(
        "doc_id", "license", F.col("best.contained").alias("contained"), (-F.col("best.start")).alias("near_word")
    )


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(a).alias("license"), F.lit(b).alias("text")) for a, b in notices))))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice of NOTICES in every document."""
    return scan(table(spark, folder, "documents"), notice_table(spark, NOTICES))
