"""Normalisation rules, sentence patterns and sentence sequence rules for licence detection.

Patterns are Java regular expressions over normalised sentences: lowercase words and numbers separated by single spaces.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of consecutive sentence ids to a licence and its ``kind``."""

    license: str
    kind: str
    sentences: tuple[str, ...]


# Licence kinds, ordered from least to most restrictive.
LICENSE_KINDS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# A sentence must contain one of these stems to count as licence-related.
KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "gpl",
    "commons",
    "domain",
    "spdx",
    "cc0",
    "cc by",
    "cc-by",
    "©",
)

# (pattern, replacement) pairs that normalise spelling variants, applied in order.
SYNONYMS = (
    (r"\+", " or later"),
    ("©", " copyright "),
    (r"[^\p{L}\p{N}]+", " "),
    ("licenc", "licens"),
    (r"\b(gnu )?affero (gnu )?(general public license|gpl)( agpl)?|\bgnu agpl", "agpl"),
    (
        r"\b(gnu )?(lesser|library) (general public license|gpl)( lgpl)?|\bgnu lgpl",
        "lgpl",
    ),
    (r"\b(gnu )?general public license( gpl)?|\bgnu gpl", "gpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons zero", "cc0"),
    ("creative commons attribution", "cc by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(ative work|ative|)s", "nd"),
    (" as published by the free software foundation( either)?", ""),
    (r"(\bversion |\bv ?|(?<=gpl)v?)(?=[0-9])", " "),
    (" {2,}", " "),
)

# Matches the text before a licence name: a non-negated grant phrase or a licence tag.
_LICENSED_UNDER_PATTERN = (
    r"((?<!not |never |no longer |not be )\b(licensed|released|distributed|available|published|provided|modify it) "
    r"under( the terms of)?( the| a| an)?|\b(governed by|subject to the terms of)( the| a| an)?"
    r"|\bspdx license identifier|^license)"
)
_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "2.0"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_CREATIVE_COMMONS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}


def _words(name: str) -> str:
    return name.lower().replace("-", " ").replace(".0", "( 0)?").replace(".", " ")


def _build_named_licenses() -> list[tuple[str, str, str]]:
    """Return (SPDX identifier, kind, pattern) for licences granted by name in one sentence, most specific first."""
    or_later_pattern = "( of the license)? or( at your option)?( any)? later"
    licenses = []
    for family, version in _GNU_VERSIONS:
        name_pattern = f"({_words(family)}( license)? {_words(version)}|{_words(version)} of the {_words(family)})"
        licenses.append(
            (
                f"{family}-{version}-or-later",
                "copyleft",
                name_pattern + or_later_pattern,
            )
        )
        licenses.append((f"{family}-{version}-only", "copyleft", name_pattern))
    licenses += [
        (family, "copyleft", _words(family)) for family in ("GPL", "LGPL", "AGPL")
    ]
    for terms, kind in _CREATIVE_COMMONS.items():
        licenses += [
            (f"CC-{terms}-{version}", kind, _words(f"CC-{terms}-{version}"))
            for version in ("3.0", "4.0")
        ]
        licenses.append(
            (f"CC-{terms}", kind, _words(f"CC-{terms}") + r"(?! (nc|sa|nd)\b)")
        )
    return [
        *licenses,
        ("Apache-2.0", "permissive", "apache( software)?( license)? 2"),
        ("MIT", "permissive", "(mit|expat)"),
        (
            "BSD-3-Clause",
            "permissive",
            "(bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(bsd 2 clause|2 clause bsd|simplified bsd)"),
        ("BSD", "permissive", "bsd"),
        ("ISC", "permissive", "isc"),
        ("BSL-1.0", "permissive", "(boost software license|bsl 1 0)"),
        ("MPL-2.0", "copyleft", "mpl 2"),
        ("EPL-2.0", "copyleft", "epl 2"),
        ("CC0-1.0", "public_domain", "(creative commons )?cc0"),
        ("Unlicense", "public_domain", "unlicense"),
    ]


_NAMED_LICENSES = _build_named_licenses()

# Patterns by sentence id, based on key phrases from the public licence texts. The first match wins.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "as-is": "the software is provided as is without warranty of any kind",
    "no-liability": "in no event shall .{0,100}be liable for any",
    "isc-grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "isc-as-is": "the software is provided as is and .{0,60}disclaims? all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-no-endorsement": "to endorse or promote products derived from this software without specific prior written",
    "bsd-as-is": "this software is provided by .{0,100}as is and any express(ed)? or implied warranties",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "software distributed under the license is distributed on an as is basis",
    "apache-see": "see the license for the specific language governing permissions",
    "gnu-no-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu-see": "see the [al]?gpl for more details",
    "gnu-copy": "you should have received a copy of the [al]?gpl",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    **{
        f"under-{name}": rf"{_LICENSED_UNDER_PATTERN} {pattern}\b"
        for name, _, pattern in _NAMED_LICENSES
    },
    "public-domain": r"(?<!not )\b(is|are|placed|released|dedicated) (in|into|to) the public domain",
    "rights-reserved": r"\ball rights reserved\b",
    "copyright": r"\bcopyright( c| copyright)? [0-9]{4}\b",
}

# Sentence ids that can appear anywhere and are ignored during rule matching.
NEUTRAL_SENTENCES = ("copyright",)

_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-no-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-grant", "isc-as-is")),
    LicenseRule("Unlicense", "public_domain", ("unlicense-grant",)),
    *(LicenseRule(name, kind, (f"under-{name}",)) for name, kind, _ in _NAMED_LICENSES),
    LicenseRule("Apache-2.0", "permissive", ("apache-as-is", "apache-see")),
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)

# Common licence header boilerplate. When it directly precedes another rule's sentences, it is part of that licence.
PREAMBLE = "rights-reserved"
