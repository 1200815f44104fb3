"""License notices in wordings that differ from the templates."""

from __future__ import annotations

from sightline.llm import license_scan

GNU = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
WORDINGS = [
    ("This project is licensed under the MIT License - see the LICENSE file", {"MIT"}),
    ("Licensed under the Apache License 2.0", {"Apache-2.0"}),
    (GNU.format("General", "2"), {"GPL-2.0"}),
    (GNU.format("General", "3"), {"GPL-3.0"}),
    (GNU.format("Lesser General", "2.1"), {"LGPL-2.1"}),
    (GNU.format("Affero General", "3"), {"AGPL-3.0"}),
    ("You can use it under the GNU General Public License, version 2 only", {"GPL-2.0"}),
    ("// SPDX-License-Identifier: BSD-2-Clause", {"BSD-2-Clause"}),
    ("and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE AUTHOR", {"BSD-2-Clause"}),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice", {"ISC"}),
    ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 License", {"CC-BY-SA-4.0"}),
    ("Data released under CC0 1.0 Universal", {"CC0-1.0"}),
    ("The license under which we met was a driving license of version 3", set()),
]


def test_usual_wordings_give_their_license_and_no_other(spark):
    docs = spark.createDataFrame([(i, f"Some words before it. {t} and some words after it") for i, (t, _) in enumerate(WORDINGS)], "doc_id long, text string")
    found: dict[int, set[str]] = {}
    for r in license_scan.scan(docs, license_scan.notice_table(spark, license_scan.NOTICES)).collect():
        found.setdefault(r["doc_id"], set()).add(r["license"])
    assert [found.get(i, set()) for i in range(len(WORDINGS))] == [x for _, x in WORDINGS]
