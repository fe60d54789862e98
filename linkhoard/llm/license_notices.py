"""License notices, and the words that tell licenses with the same notice apart.

Many licenses share their opening words: one sentence announces the GPL, LGPL
and AGPL in all versions, another all BSD licenses.  Such a notice stands for a
family, and the first telling words at its place decide the name.  A notice
that leaves the version or clauses open gets the name without them, as ``GPL``.
"""

from __future__ import annotations

import re

VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
CC_TERMS = ("NC", "SA", "ND", "1", "2", "3", "4", "license")


def _brief(name: str, *licenses: str) -> list[tuple[str, str]]:
    """One-line notices, as "released under the MIT License"."""
    return [(name, f"{start} the {x}") for x in licenses
            for start in (*(f"{verb} under" for verb in VERBS), "under", "under the terms of")]


# Licenses, or families of FAMILIES, and the notices that announce them.
NOTICES = [
    *_brief("Apache", "Apache License", "Apache Software License", "Apache 2", "Apache version"),
    ("Apache", "Apache License Version 2.0, January 2004"),
    *_brief("Artistic", "Artistic License"),
    *_brief("BSD", "BSD License", "BSD 2", "BSD 3", "BSD 4", "2-clause BSD", "3-clause BSD", "4-clause BSD",
            "New BSD", "Modified BSD", "Revised BSD", "Simplified BSD"),
    ("BSD", "governed by a BSD-style license"),
    ("BSD text", "Redistribution and use in source and binary forms, with or without modification, "
                 "are permitted provided that the following conditions are met"),
    *_brief("BSL", "Boost Software License"),
    ("BSL", "Boost Software License - Version 1.0 - August 17th, 2003"),
    *_brief("CC", "Creative Commons"),
    *[("CC", f"{verb} under a Creative Commons") for verb in VERBS],
    *[("CC", f"{start} CC BY {x}") for x in CC_TERMS for start in (*(f"{v} under" for v in VERBS),
                                                                 "under the", "under a")],
    *[("CC", f"Creative Commons Attribution{x} International Public License")
      for x in (" 4.0", "-ShareAlike 4.0", "-NoDerivatives 4.0", "-NonCommercial 4.0",
                "-NonCommercial-ShareAlike 4.0", "-NonCommercial-NoDerivatives 4.0")],
    *_brief("CC", "CC0 1.0", "CC0 license"),
    *[("CC", f"{verb} under CC0 1.0") for verb in VERBS],
    ("CC", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CDDL", "subject to the terms of the Common Development and Distribution License"),
    *_brief("EPL", "Eclipse Public License"),
    ("EPL", "under the terms of this Eclipse Public License"),
    *_brief("EUPL", "EUPL version", "EUPL v", "European Union Public"),
    *_brief("GNU", "GNU General Public License", "GNU Lesser General Public License",
            "GNU Library General Public License", "GNU Affero General Public License",
            "GNU Free Documentation License", "GNU GPL", "GNU LGPL", "GNU AGPL",
            *(f"{x}{v}" for x in ("GPL", "LGPL", "AGPL") for v in ("v2", "v3", " v2", " v3", " 2", " 3",
                                                                 " version", " license"))),
    *[("GNU", f"is licensed under version {v} of the GNU") for v in (1, 2, 3)],
    ("GNU", "you can redistribute it and/or modify it under the terms"),
    ("GNU", "GNU General Public License Version 1, February 1989"),
    ("GNU", "GNU General Public License Version 2, June 1991"),
    ("GNU", "GNU General Public License Version 3, 29 June 2007"),
    ("GNU", "GNU Library General Public License Version 2, June 1991"),
    ("GNU", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("GNU", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("GNU", "GNU Affero General Public License Version 3, 19 November 2007"),
    *_brief("ISC", "ISC License"),
    ("ISC text", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                 "without fee is hereby granted"),
    ("ISC text", "Permission to use, copy, modify, and distribute this software for any purpose with or "
                 "without fee is hereby granted"),
    *_brief("MIT", "MIT License"),
    ("MIT text", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files"),
    *_brief("MPL", "Mozilla Public License"),
    ("MPL", "The contents of this file are subject to the Mozilla Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *_brief("OFL", "SIL Open Font License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *_brief("Unlicense", "Unlicense license"),
    ("WTFPL", "Do what the fuck you want to public license"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely"),
    *_brief("Zlib", "zlib License"),
]

_CC, _NC = "(?:creative commons|cc) (?:attribution|by)", "(?: non ?commercial| nc)"
_SA, _ND = "(?: share ?alike| sa)", "(?: no ?deriv[a-z]*| nd)"

# Family: words after a notice that may tell, the name if none do, and for each
# license its telling words and versions.  The first telling words count, the
# longest of those that start together.
FAMILIES = {
    "Apache": (12, "Apache", [("Apache", "apache(?: software)?(?: license)?", "1.0 1.1 2.0")]),
    "Artistic": (8, "Artistic", [("Artistic", "artistic license", "1.0 2.0")]),
    "BSD": (6, "BSD", [("BSD-2-Clause", "2 clause|simplified", ""),
                       ("BSD-3-Clause", "3 clause|new|modified|revised", ""), ("BSD-4-Clause", "4 clause", "")]),
    "BSD text": (150, "BSD", [
        ("BSD-2-Clause", "this software is provided", ""),
        ("BSD-3-Clause", "endorse or promote", ""),
        ("BSD-4-Clause", "all advertising materials", ""),
        ("Apache-1.0", "all advertising materials(?: [^ ]+){0,25} apache group", ""),
        ("Apache-1.1", "includes software developed by the apache software foundation", ""),
        ("Sleepycat", "redistributions in any form must be accompanied", ""),
        ("OpenSSL", "all advertising materials(?: [^ ]+){0,25} openssl", "")]),
    "BSL": (6, "BSL", [("BSL", "boost software license", "1.0")]),
    "CC": (12, "CC", [
        ("CC", "creative commons|cc", ""), ("CC0", "(?:creative commons )?(?:legal code )?(?:cc0|zero)", "1.0"),
        *[(name, _CC + terms, "1.0 2.0 2.5 3.0 4.0") for name, terms in (
            ("CC-BY", ""), ("CC-BY-SA", _SA), ("CC-BY-ND", _ND), ("CC-BY-NC", _NC),
            ("CC-BY-NC-SA", _NC + _SA), ("CC-BY-NC-ND", _NC + _ND))]]),
    "CDDL": (8, "CDDL", [("CDDL", "common development and distribution license", "1.0 1.1")]),
    "EPL": (8, "EPL", [("EPL", "eclipse public license", "1.0 2.0")]),
    "EUPL": (8, "EUPL", [("EUPL", "eupl|european union public licen[cs]e", "1.0 1.1 1.2")]),
    "GNU": (28, None, [
        ("AGPL", "affero general public license|agpl", "1.0 3.0"),
        ("Artistic", "artistic license", "1.0 2.0"),
        ("GFDL", "free documentation license|gfdl", "1.1 1.2 1.3"),
        ("GPL", "general public license|gpl", "1.0 2.0 3.0"),
        ("LGPL", "(?:lesser|library) general public license|lgpl", "2.0 2.1 3.0")]),
    "ISC text": (12, "ISC", [("ISC", "provided that the above", ""), ("0BSD", "the software is provided", "")]),
    "MIT text": (200, "MIT", [
        ("MIT", "the software is provided", ""),
        ("MIT-0", "furnished to do so the software is provided", ""),
        ("JSON", "shall be used for good not evil", ""),
        ("NCSA", "redistributions of source code must retain", ""),
        ("X11", "the software is provided(?: [^ ]+){0,90} except as contained in this notice", "")]),
    "MPL": (8, "MPL", [("MPL", "mozilla public license", "1.0 1.1 2.0")]),
    "OFL": (8, "OFL", [("OFL", "(?:sil )?open font license", "1.0 1.1")]),
}
_TELLING = {family: [(name, re.compile(rf"\b(?:{words})(?=v?\d| |$)"), versions.split())
                     for name, words, versions in telling] for family, (_, _, telling) in FAMILIES.items()}
_NUMBER = r"(\d)(?: (\d))?(?= |$)"
_AFTER = re.compile(rf"(?: ?v ?| |(?: (?!gnu |licensed )[^ ]+){{0,9}}? (?:version |v ?)){_NUMBER}")
_BEFORE = re.compile(rf"\bversion {_NUMBER} (?:or (?:any )?(?:later|newer) (?:version )?)?of the (?:gnu )?$")


def reach(family: str) -> int:
    """Words after a notice that may decide its name."""
    return FAMILIES[family][0] if family in FAMILIES else 0


def name_license(family: str, words: list[str]) -> tuple[str | None, int]:
    """The license that a notice announces, and how many of its words that takes.

    ``words`` are those of the notice and what follows it, in lower case.  The
    name is None if the notice belongs to no known license.
    """
    if family not in FAMILIES:
        return family, 0
    text = " ".join(words)
    found = [(m.start(), -m.end(), name, versions) for name, pattern, versions in _TELLING[family]
             if (m := pattern.search(text))]
    if not found:
        return FAMILIES[family][1], 0
    start, end, name, versions = min(found)
    end = -end
    for m in (_BEFORE.search(text[:start]), _AFTER.match(text, end)) if versions else ():
        for version in (f"{m[1]}.{m[2]}", f"{m[1]}.0") if m else ():
            if version in versions:
                return f"{name}-{version}", len(text[:max(end, m.end())].split())
    return name, len(text[:end].split())
