"""Tests for license detection, using standard notice text with fictitious copyright holders."""

import random
import re
from textwrap import fill

from shopmart.llm.licenses import scan_licenses
from shopmart.llm.queries import stated_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

MIT = [
    "Copyright (c) 2020 Example Inc.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software, to deal in it without restriction, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
BSD = [
    "Copyright 2019 Example Ltd. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior permission.",
]
GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation; {}."
)
LATER = "either version {} of the License, or (at your option) any later version"


def format_comment(paragraphs: list[str], prefix: str = " * ") -> str:
    wrapped = (
        fill(text, 60, initial_indent=prefix, subsequent_indent=prefix)
        for text in paragraphs
    )
    return f"\n{prefix}\n".join(wrapped)


CASES = [
    (format_comment(MIT), ["MIT"], "permissive"),
    (format_comment(MIT[:2] + MIT[3:], "# "), ["MIT-0"], "permissive"),
    (format_comment(BSD, "// "), ["BSD-3-Clause"], "permissive"),
    (format_comment(BSD[:4]), ["BSD-2-Clause"], "permissive"),
    (format_comment([BSD[1], BSD[3], BSD[2]]), [], "unknown"),
    (
        format_comment([BSD[1], BSD[2], "Use for evil is forbidden.", BSD[3]]),
        [],
        "unknown",
    ),
    (MIT[0], [], "none"),
    (
        format_comment([GNU.format("", LATER.format(2))]),
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        format_comment([GNU.format("Lesser ", LATER.format(2.1))]),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        format_comment([GNU.format("Affero ", "version 3")]),
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"], "permissive"),
    (
        "SPDX-License-Identifier: Apache-2.0 AND GPL-3.0",
        ["GPL-3.0-only", "Apache-2.0"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: (BSD-3-Clause OR Apache-2.0) AND SSPL-1.0",
        ["Apache-2.0", "BSD-3-Clause", "SSPL-1.0"],
        "restricted",
    ),
    (
        "Dual licensed under the MIT and GPL licenses.",
        ["LicenseRef-GNU-Unversioned", "MIT"],
        "copyleft",
    ),
    ("Licensed under the MIT License and not the GPL.", ["MIT"], "permissive"),
    ("SPDX-License-Identifier: MIT-0", ["MIT-0"], "permissive"),
    (
        "The data is available under the Open Database License.",
        ["ODbL-1.0"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("RELEASED UNDER THE GPLv3!", ["GPL-3.0-only"], "copyleft"),
    (
        "Licenced under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence.",
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    (
        "Released under the MIT License.\nPictures.\nLicensed under CC BY-SA 4.0.",
        ["MIT", "CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "© 2021 Example. All rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "restricted",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("We compared the Apache License, Version 2.0 with others.", [], "unknown"),
    ("Released under the MIT License. " * 3000, ["MIT"], "permissive"),
    (
        generate_text(random.Random(1), 50_000) + "\nLicensed under CC0.",
        ["CC0-1.0"],
        "public_domain",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_detects_licenses_by_clause_content_and_order(spark):
    null_id_rows = [{"doc_id": None, "text": CASES[0][0]}] * 2
    actual = collect_sorted_rows(
        scan_licenses(
            make_documents_df(spark, [case[0] for case in CASES] + null_id_rows)
        )
    )
    assert [row[1:3] for row in actual[2:]] == [case[1:] for case in CASES]
    evidence = ["copyright", "mit-grant", "mit-notice", "as-is"]
    assert actual[:2] == [(None, ["MIT"], "permissive", evidence)] * 2


def test_stated_licenses_detects_notices_without_python_udfs_or_shuffle(
    spark, medium_shop, capsys
):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    result = stated_licenses(spark, medium_shop)
    licenses_by_id = collect_by_doc_id(result, "licenses")
    for row in read_parquet_rows(medium_shop):
        assert set(licenses_by_id[row["doc_id"]]) == {
            notices[x] for x in notices if x in row["text"]
        }
    result.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
