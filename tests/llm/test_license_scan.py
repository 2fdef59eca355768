"""License statements and longer templates, whole, changed and absent."""

from __future__ import annotations

import random

from labelflow.llm.license_scan import find_licenses
from labelflow.llm.license_texts import license_templates


def test_templates_are_found(spark):
    rng = random.Random(6)

    def filler(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    short, long = "Licensed under the Plain License, version 7.", filler(90)
    changed = long.split()
    changed[40] = "other"
    rows = [(i, f"{filler(rng.randrange(60))}\n{short.upper() if i % 2 else short} {filler(i)}") for i in range(60)]
    rows += [(100, filler(30) + " " + " ".join(changed)), (101, long[: len(long) // 2]), (102, filler(300)), (103, None), (104, ""), (105, "Licensed under"),
             (106, f"{short} {long}"), (None, short), (107, short), (107, short)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, license string")
    templates = spark.createDataFrame([("short", short), ("long", long), ("none", None), ("tiny", "a b")], "license string, text string")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.license) for r in find_licenses(docs, templates).collect())
    want = [(i, "short") for i in range(60)] + [(100, "long"), (106, "long"), (106, "short"), (-1, "short"), (107, "short"), (107, "short")]
    assert got == sorted(want)
    assert find_licenses(docs.limit(0), templates).count() == find_licenses(docs, templates.limit(0)).count() == 0


def test_common_licenses(spark):
    full = {k: t for k, t in license_templates() if len(t) > 500}
    cases = [
        ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file', {"Apache-2.0"}),
        ("It is released under the MIT License, see LICENSE", {"MIT"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("This work is licensed under the GNU General Public License.", {"GPL"}),
        ("Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}),
        ("subject to the terms of the license of the house", set()),
        *[(f"Copyright (c) 2020 A. Nobody\n\n{full[k]}", {k}) for k in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "LGPL-2.1", "GPL-2.0")],
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {i: set() for i in range(len(cases))}
    for r in find_licenses(docs, spark.createDataFrame(license_templates(), "license string, text string")).collect():
        got[r.doc_id].add(r.license)
    assert got == {i: want for i, (_, want) in enumerate(cases)}
