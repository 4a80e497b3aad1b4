"""Licences found in small invented documents."""

import pytest

from ordermart.llm.license_rules import LICENSE_RULES
from ordermart.llm.license_scan import LicenseScanner, scan_licenses


def test_scan(spark):
    rules = {name: sentences for name, sentences in LICENSE_RULES if len(sentences) > 1}
    three = rules["BSD-3-Clause"]
    cases = {
        1: ("Some words. Released under the MIT license.", {"MIT"}),
        2: ("no full stop here\nLicensed under CC BY-NC 4.0.\nmore", {"CC-BY-NC-4.0"}),
        3: ("Intro. " + " ".join(three).replace(" ", "\n  ") + " End.", {"BSD-3-Clause"}),
        4: ("\n".join(three[:3]), {"BSD-2-Clause"}),
        5: ("\n".join(reversed(three)), set()),
        6: ("The MIT License is short. We like it.", set()),
        7: ("Released under the MIT License. Licensed under CC0 1.0. Released under the MIT License.", {"MIT", "CC0-1.0"}),
        8: (None, set()),
        9: ("", set()),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, (t, _) in cases.items()], "doc_id long, text string, position int")
    rows = scan_licenses(docs, LICENSE_RULES).collect()
    assert len(rows) == len({(r.doc_id, r.license) for r in rows})
    assert {(r.doc_id, r.license) for r in rows} == {(i, x) for i, (_, found) in cases.items() for x in found}
    assert scan_licenses(docs.limit(0), LICENSE_RULES).isEmpty()


MIT = """MIT License

Copyright (c) 2020 John Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_2 = """Copyright (c) 2020, John Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""


def test_wrapped_notices():
    # The copyright holder is made up.
    scanner = LicenseScanner(LICENSE_RULES)
    for text, name in [(MIT, "MIT"), (BSD_2, "BSD-2-Clause"), (BSD_3, "BSD-3-Clause"), (GPL, "GPL-3.0-or-later"), (GPL.replace("3", "2"), "GPL-2.0-or-later")]:
        for written in (text, " ".join(text.split()), text.replace("\n", "\n * ")):
            assert set(scanner.licenses(written)) == {name}


def test_a_shorter_licence_beside_a_longer_one_is_found():
    scanner = LicenseScanner(LICENSE_RULES)
    for text in (BSD_2 + BSD_3, BSD_3 + BSD_2):
        assert scanner.licenses(text) == {"BSD-2-Clause": 3, "BSD-3-Clause": 4}


@pytest.mark.parametrize("text, name", [
    ("This project is licensed under the MIT License.", "MIT"),
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", "MIT"),
    ("The source code is released under the terms of the GNU Lesser General Public License v3.0.", "LGPL-3.0"),
    ("Distributed under the GNU GPLv3.", "GPL-3.0"),
    ("// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;", "AGPL-3.0-or-later"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", "MPL-2.0"),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, "
     "compile, sell, or\ndistribute this software, either in source code form or as a compiled\nbinary, for any purpose, commercial "
     "or non-commercial, and by any\nmeans.", "Unlicense"),
    ("ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
     "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
    ("The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.\n" + GPL, "GPL-3.0"),
    (BSD_3.replace("the copyright holder", "Example Org"), "BSD-3-Clause"),
    ("This project is not licensed under the MIT License.", None),
    ("It was released under the MIT License until 2019.", None),
])
def test_common_licences(text, name):
    # The texts around the notices are made up.
    assert set(LicenseScanner(LICENSE_RULES).licenses(text)) == ({name} if name else set())
