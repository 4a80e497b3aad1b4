"""Sentences of licence texts and notices, and the ordered sequences that make up a licence.

Each rule is a licence's SPDX identifier with its sentences in order. Case,
punctuation and line breaks do not matter. Rules may share sentences.

Covered are MIT, ISC, the Unlicense, BSD with two and three clauses, Apache-2.0,
MPL-2.0, GPL-2.0 and 3.0, LGPL-2.1 and 3.0, AGPL-3.0, CC0-1.0 and the Creative
Commons 4.0 licences BY, BY-SA, BY-NC, BY-ND, BY-NC-SA and BY-NC-ND: their texts
and headers (for Creative Commons BY licences only notices), one-line notices
and SPDX lines with one identifier.
"""

_NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated " \
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation " \
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to " \
    "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
_REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted provided " \
    "that the following conditions are met:"
_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the " \
    "following disclaimer in the documentation and/or other materials provided with the distribution."
# The name of the holder, which often stands in the text, comes before this.
_NAMES = "nor the names of its contributors may be used to endorse or promote products derived from this software without " \
    "specific prior written permission."
_FREE = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free " \
    "Software Foundation, either version {} of the License, or (at your option) any later version."
_ONLY = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free " \
    "Software Foundation, version {} of the License."
_ONLY_TOO = "you can redistribute it and/or modify it under the terms of the GNU {0}General Public License version {1} as published " \
    "by the Free Software Foundation."

# SPDX identifier, word before "General Public License", version, and a sentence that only the licence's own text has.
_GNU = [
    ("GPL-2.0", "", "2", "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free "
     "software--to make sure the software is free for all its users."),
    ("GPL-3.0", "", "3", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("LGPL-2.1", "Lesser ", "2.1", "This license, the Lesser General Public License, applies to some specially designated software "
     "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it."),
    ("LGPL-3.0", "Lesser ", "3", "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
     "version 3 of the GNU General Public License, supplemented by the additional permissions listed below."),
    ("AGPL-3.0", "Affero ", "3", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of "
     "works, specifically designed to ensure cooperation with the community in the case of network server software."),
]

# What one-line notices call each licence; "License" may follow.
_CALLED = {
    "MIT": ["MIT", "MIT/Expat", "Expat"],
    "ISC": ["ISC"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD 2-Clause \"Simplified\""],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD 3-Clause \"New\" or \"Revised\""],
    "Apache-2.0": ["Apache 2.0", "Apache 2", "Apache v2", "Apache v2.0", "Apache Version 2.0", "Apache License 2.0", "Apache License v2.0",
                   "Apache License, Version 2.0", "Apache Software License 2.0", "Apache Software License, Version 2.0"],
    "MPL-2.0": ["MPL 2.0", "MPL v2.0", "MPLv2", "Mozilla Public License 2.0", "Mozilla Public License v2.0",
                "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _id, _word, _version, _ in _GNU:
    _short, _full = _id.split("-")[0], f"{_word}General Public License"
    _CALLED[_id] = [
        f"{gnu}{name}{v}{n}" for gnu in ("", "GNU ") for name in (_short, _full) for v in (" ", " v", " version ", "v")
        for n in {_version, _id.split("-")[1]}
    ]
_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _long = "Creative Commons " + "-".join(_TERMS[x] for x in _kind.split("-"))
    _CALLED[f"CC-{_kind}-4.0"] = [f"CC {_kind} 4.0", f"{_long} 4.0", f"{_long} 4.0 International"]


def _notices() -> list[tuple[str, list[str]]]:
    verbs = ("Licensed", "Released", "Distributed", "Published", "Available", "Made available")
    under = ("under", "under the", "under the terms of the", "under a")
    return [
        (name, [f"{verb} {how} {called}{end}."])
        for name, all_called in _CALLED.items() for called in all_called for end in ("", " License", " Licence") for verb in verbs for how in under
    ]


LICENSE_RULES = [
    ("MIT", [_NOTICE, "The above copyright notice and this permission notice shall be included in all copies or substantial "
             "portions of the Software."]),
    ("MIT", [_NOTICE, "The above copyright notice and this permission notice (including the next paragraph) shall be included in "
             "all copies or substantial portions of the Software."]),
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("ISC", ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain.",
                   "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
                   "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."]),
    ("BSD-2-Clause", [_REDISTRIBUTION, _SOURCE, _BINARY]),
    ("BSD-3-Clause", [_REDISTRIBUTION, _SOURCE, _BINARY, "may not be used to endorse or promote products derived from this software "
                      "without specific prior written permission."]),
    ("BSD-3-Clause", [_REDISTRIBUTION, _SOURCE, _BINARY, _NAMES]),
    ("Apache-2.0", ["\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections "
                    "1 through 9 of this document."]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0 (the \"License\");",
                    "you may not use this file except in compliance with the License."]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    ("CC0-1.0", ["The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
                 "(defined below) upon the creator and subsequent owner(s)"]),
    *((name, [own]) for name, _, _, own in _GNU),
    # The text of a licence ends with the header to use, which is not a notice of its own there.
    *((name, [own, _FREE.format(word, version)]) for name, word, version, own in _GNU),
    *((f"{name}-or-later", [_FREE.format(word, version)]) for name, word, version, _ in _GNU),
    *((name, [only.format(word, version)]) for name, word, version, _ in _GNU for only in (_ONLY, _ONLY_TOO)),
    *((name, [f"SPDX-License-Identifier: {name}"]) for name in _CALLED),
    *((name, [f"SPDX-License-Identifier: {name}-only"]) for name, *_ in _GNU),
    *((f"{name}-or-later", [f"SPDX-License-Identifier: {name}-or-later"]) for name, *_ in _GNU),
    *_notices(),
]
