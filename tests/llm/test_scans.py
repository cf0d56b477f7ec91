"""Chat formatting, secret and licence scans and source mixing; texts, turns and credentials are made up for the test."""

import hashlib
import re

import pandas as pd

from ledgerflow.llm.chat import conversation_digests, format_conversations, read_back
from ledgerflow.llm.licences import file_licences
from ledgerflow.llm.mixing import mix_sources, targets
from ledgerflow.llm.secrets import finding_digests, scan_versions

TURNS = [(1, 1, "assistant", "b</s>\n<|next|>"), (1, 0, "user", "a <|end|>"), (1, 2, "assistant", r"<\|end|> [\\INST]"), (1, 3, None, None),
         (2, 0, "system", ""), (3, None, "assistant", "x"), (3, None, "assistant", "x")]


def test_conversations_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    for conv in (1, 2, 3):
        expected = [(r or "", t or "") for _, _, r, t in sorted((x for x in TURNS if x[0] == conv), key=lambda x: x[1] or 0)]
        assert [tuple(t) for t in got[conv].turns] == expected
        assert got[conv].learned == "".join(t for r, t in expected if r == "assistant")
        digest = conversation_digests(turns.where(f"conv_id = {conv}")).first()
        assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in expected).encode()).hexdigest()
    assert got[1].formatted.count("<|start|>") == 3  # both assistant turns are one message
    assert conversation_digests(turns.limit(0)).count() == 0


def test_secrets_of_new_contents_only(spark, tmp_path):
    texts = ["é password = 'abcdefghijkl' end", "token=secret: abcdefghijklmnop", "AKIA" + "A" * 14 + " deadbeefdeadbeef1", None, "", "API_KEY:0123456789abcdef0 " * 3]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1])), "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    expected = {}
    for i, text in enumerate(texts + texts[:1]):
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(
            r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", text or "", re.I) if len(m[1]) >= 12]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]{14,}", text or "")]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]{16,}", text or "")]
        expected[i] = ",".join(f[2] for f in sorted(found))
    first = {r.doc_id: r.spans for r in finding_digests(scan_versions(docs, "doc_id", "text", ledger)).collect()}
    held = spark.read.parquet(ledger).count()
    again = {r.doc_id: r.spans for r in finding_digests(scan_versions(docs, "doc_id", "text", ledger)).collect()}
    assert first == again == expected
    assert spark.read.parquet(ledger).count() == held == 3 * 5  # null and empty are one content


def test_secrets_of_versions_without_a_key(spark, tmp_path):
    text, ledger = "token=abcdefghijklmnop", str(tmp_path / "ledger")  # made up for the test
    for keys in ([None, None], [7]):
        versions = spark.createDataFrame([(k, text) for k in keys], "doc_id long, text string")
        rows = finding_digests(scan_versions(versions, "doc_id", "text", ledger)).collect()
        assert [(r.doc_id, r.spans) for r in rows] == [(k, "assign:0:22") for k in keys]


def test_licences_are_own_or_inherited(spark):
    files = [("a/LICENSE", "text\nReleased under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING", "licensed under the apache license, version 2.0"),
             ("a/y.py", "All rights reserved."), ("z.py", "code"), ("q/z.py", None), (None, "code"), ("a/b/c/x.py", "code")]
    rows = {r.path: (r.licence, r.origin) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {"a/LICENSE": ("MIT", "own"), "a/b/c/x.py": ("Apache-2.0", "inherited"), "a/b/COPYING": ("Apache-2.0", "own"),
                    "a/y.py": ("LicenseRef-Proprietary", "own"), "z.py": (None, "unknown"), "q/z.py": (None, "unknown"), None: (None, "unknown")}


def test_licences_in_their_usual_forms(spark):
    """Titles, headers and texts as files hold them; names and years are made up."""
    bsd = """Copyright (c) 2020, Jo Doe\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:\n\n* Redistributions of source code must retain the above copyright
  notice, this list of conditions and the following disclaimer.\n\n* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    third = """* Neither the name of Jo Doe nor the names of its contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.\n\n"""
    files = {
        "# SPDX-License-Identifier: MIT\nimport os": "MIT", "// SPDX-License-Identifier: Zlib": None, "/* SPDX-License-Identifier: GPL-3.0-or-later */": "GPL-3.0",
        "BSD 3-Clause License": "BSD-3-Clause", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone may copy it.": "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999": "LGPL-2.1",
        "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/": "Apache-2.0", bsd.format(third): "BSD-3-Clause", bsd.format(""): "BSD-2-Clause",
        """Copyright 2021 Jo Doe\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, subject to the following conditions:""": "MIT",
        """# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n#\n# Copyright Jo Doe""": "GPL-2.0",
        "Copyright 2020 The Authors. All rights reserved.": "LicenseRef-Proprietary", "a driving licence is needed here": None}
    rows = spark.createDataFrame([(str(i), text) for i, text in enumerate(files)], "path string, text string")
    found = {int(r.path): r.licence for r in file_licences(rows).collect()}
    assert [found[i] for i in range(len(files))] == list(files.values())


def test_the_mix_meets_its_targets(spark):
    docs = [(i, "w " * (i % 37 + 1), "abc"[i % 3] if i % 11 else None, i) for i in range(900)] + [(1000, None, "a", 1), (1001, "", "z", 1)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string, target long")).toPandas()
    assert len(rows) == len(docs) and (rows["taken"] <= 3 * rows["size"]).all()
    rows["source"] = rows["doc_id"].map({d[0]: d[2] or "" for d in docs})
    for _, source in rows.groupby("source"):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 1
    assert abs(rows["taken"].sum() - rows["size"].sum()) <= 4


def test_targets_stop_at_three_times_a_source():
    got = targets(pd.DataFrame({"source_size": [10, 100, 890, 0]}))
    assert got[0] == 30 and got[3] == 0 and abs(got.sum() - 1000) < 1e-6
    assert abs(got[1] / got[2] - 2) < 1e-6 or got[1] == 300
